"""Channel growth reports over the snapshot history and stored uploads.

Snapshot counters are running totals, so a period's value is its maximum,
each counter taken separately, and never a sum over time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidlens.functions import period_start
from vidlens.operators.ranks import number_rows

COUNTERS = [("subscriber_count", "subscribers"), ("video_count", "videos"),
            ("view_count", "views")]


def _peaks(snapshots: DataFrame, grain: str, key: str) -> DataFrame:
    period = period_start("extracted_at", grain).alias(grain)
    return (snapshots.groupBy(period, F.col(key))
                     .agg(*[F.max(src).alias(dst) for src, dst in COUNTERS]))


def monthly_evolution(snapshots: DataFrame, key: str = "channel_title") -> DataFrame:
    """Peak subscribers, videos and views per channel and calendar month."""
    return _peaks(snapshots, "month", key).select("month", key, "subscribers", "videos", "views")


def weekly_peaks(snapshots: DataFrame, key: str = "channel_title") -> DataFrame:
    """Peak subscribers, videos and views per channel and Monday-based week."""
    return _peaks(snapshots, "week", key).select("week", key, "subscribers", "videos", "views")


def weekly_growth(snapshots: DataFrame, key: str = "channel_title") -> DataFrame:
    """Previous observed week's peaks and the change from them, per channel.

    "Previous" is the previous row of the channel's weekly series, however
    many calendar weeks lie between. A channel's first week has nulls.
    The window runs over weekly aggregates, at most one row per channel-week.
    """
    peaks = weekly_peaks(snapshots, key)
    w = Window.partitionBy(key).orderBy("week")
    out = [F.col("week"), F.col(key)]
    for name, prev, delta in [("subscribers", "prev_subscribers", "subscriber_delta"),
                              ("videos", "prev_videos", "video_delta"),
                              ("views", "prev_views", "view_delta")]:
        p = F.lag(name).over(w)
        out += [p.alias(prev), (F.col(name) - p).alias(delta)]
    return peaks.select(*out)


def weekly_uploads(videos: DataFrame, key: str = "channel_title") -> DataFrame:
    """Stored uploads per channel and UTC publication week; empty weeks have no row."""
    week = period_start("published_at", "week").alias("week")
    return (videos.where(F.col("published_at").isNotNull())
                  .groupBy(F.col(key), week)
                  .agg(F.count("published_at").alias("uploads")))


def cadence_vs_growth(videos: DataFrame, snapshots: DataFrame,
                      key: str = "channel_title") -> DataFrame:
    """Weekly uploads beside that week's peak subscribers and their change.

    Uploads and peaks are aggregated first, joined on channel and week, and
    only then lagged, so a week missing from either side is skipped and the
    change is against the previous joined week.
    """
    uploads = weekly_uploads(videos, key)
    peaks = weekly_peaks(snapshots, key).select("week", key, "subscribers")
    joined = uploads.join(peaks, on=[key, "week"], how="inner")
    w = Window.partitionBy(key).orderBy("week")
    prev = F.lag("subscribers").over(w)
    return joined.select(key, "uploads", "week", "subscribers",
                         prev.alias("prev_subscribers"),
                         (F.col("subscribers") - prev).alias("subscriber_delta"))


def growth_since_start(snapshots: DataFrame, key: str = "channel_title") -> DataFrame:
    """Subscriber and view change of every snapshot since its channel's first one.

    The first snapshot per channel is found with an aggregation (one row per
    channel), then joined back, so no window has to hold a channel's history.
    """
    first = (snapshots.groupBy(key)
                      .agg(F.min_by(F.struct("subscriber_count", "view_count"),
                                    "extracted_at").alias("_first")))
    joined = snapshots.join(first, on=key, how="inner")
    return joined.select(
        "extracted_at", key, "subscriber_count",
        (F.col("subscriber_count") - F.col("_first.subscriber_count")).alias("subscriber_change"),
        "view_count",
        (F.col("view_count") - F.col("_first.view_count")).alias("view_change"))


REPORT_VIEWS = ("monthly_evolution", "weekly_growth", "cadence_vs_growth")


def register_views(videos: DataFrame, snapshots: DataFrame, key: str = "channel_title") -> None:
    """Make the three reports queryable by name from SQL in this session.

    ``spark.sql("SELECT * FROM weekly_growth")`` then plans the report from
    the given tables; nothing is computed until a query runs.
    """
    monthly_evolution(snapshots, key).createOrReplaceTempView("monthly_evolution")
    weekly_growth(snapshots, key).createOrReplaceTempView("weekly_growth")
    cadence_vs_growth(videos, snapshots, key).createOrReplaceTempView("cadence_vs_growth")


def rank_movement(snapshots: DataFrame, key: str = "channel_title") -> DataFrame:
    """Each snapshot's subscriber rank within its run and the move since the channel's previous snapshot.

    A run is one extraction time. Channels rank by subscribers, most first,
    ties by title in code-point order; snapshots without a subscriber count
    are not ranked. ``rank_change`` is previous rank minus current rank, so
    climbing is positive; a channel's first ranked snapshot has nulls. Runs are
    ranked by range, so no task holds a whole run; the window holds a channel's runs.
    """
    counted = snapshots.where(F.col("subscriber_count").isNotNull()).select("extracted_at", key, "subscriber_count")
    ranked = number_rows(counted, [F.col("subscriber_count").desc(), F.col(key).asc()], "rank", by=["extracted_at"])
    ranked = ranked.withColumn("rank", F.col("rank").cast("int"))
    prev = F.lag("rank").over(Window.partitionBy(key).orderBy("extracted_at"))
    return ranked.select("extracted_at", key, "subscriber_count", "rank", prev.alias("prev_rank"),
                         (prev - F.col("rank")).alias("rank_change"))
