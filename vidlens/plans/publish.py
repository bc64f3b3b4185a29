"""Publish the channel reports after a load: by name, as figures for a dashboard, and as changes to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlens.operators import growth, merge
from vidlens.operators.reports import dashboard_totals as totals
from vidlens.plans.load import HISTORY_PLUS_NEW_SNAPSHOTS_SQL, MERGED_VIDEOS_SQL, refresh
from vidlens.plans.reports import CADENCE_VS_GROWTH_SQL, MONTHLY_PEAKS_SQL, WEEKLY_GROWTH_SQL
from vidlens.schemas import STORED_SNAPSHOTS, VIDEOS
from vidlens.session import materialize, new_run_folder, read_table, use_utc
from vidlens.sources.warehouse import AppendOnlyTable, VersionedTable

FIGURE = ["report", "channel_title", "period", "measure"]


def report_figures(videos: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The three channel reports in long form: one row per report row and measure, nulls kept."""
    reports = {"monthly_evolution": (growth.monthly_evolution(snapshots), "month"), "weekly_growth": (growth.weekly_growth(snapshots), "week"),
               "cadence_vs_growth": (growth.cadence_vs_growth(videos, snapshots), "week")}
    figures = None
    for name, (report, period) in reports.items():
        measures = [F.col(c).cast("bigint").alias(c) for c in report.columns if c not in ("channel_title", period)]
        rows = report.select("channel_title", F.col(period).cast("date").alias("period"), *measures).unpivot(["channel_title", "period"], None, "measure", "value")
        rows = rows.select(F.lit(name).alias("report"), *FIGURE[1:], "value")
        figures = rows if figures is None else figures.union(rows)
    return figures


def load_and_publish(spark: SparkSession, raw_videos: DataFrame, raw_log: DataFrame, videos: VersionedTable, snapshots: AppendOnlyTable) -> DataFrame:
    """Load both batches, then make the three reports queryable by name in this session; returns all their figures.

    If the load fails, the names keep the reports of the load before.
    """
    loaded = refresh(spark, raw_videos, raw_log, videos, snapshots)
    growth.register_views(loaded.videos, loaded.snapshots)
    return report_figures(loaded.videos, loaded.snapshots)


def figure_changes(old_videos: DataFrame, old_snapshots: DataFrame, videos: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The figures that differ between two states of the tables: ``change`` is ``new``, ``gone`` or ``changed``.

    Every report follows one channel at a time, and only new videos and new snapshots move its figures. So only the
    channels that have some, or lost some, are computed, on both sides.
    """
    both_ways = lambda new, old, key: (new.join(old.select(*key), key, "left_anti").select("channel_title")
                                       .union(old.join(new.select(*key), key, "left_anti").select("channel_title")))
    of_videos = ["video_id", "channel_title", "published_at"]
    of_snapshots = [*merge.SNAPSHOT_KEY, "subscriber_count", "video_count", "view_count"]
    known = lambda rows: rows.fillna(-1, of_snapshots[2:])
    touched = materialize(both_ways(videos, old_videos, of_videos).union(both_ways(known(snapshots), known(old_snapshots), of_snapshots)).distinct(), "touched-channels")
    only = lambda rows: rows.join(touched, "channel_title", "left_semi")
    before = report_figures(only(old_videos), only(old_snapshots)).select(*FIGURE, F.struct("value").alias("old"))
    after = report_figures(only(videos), only(snapshots)).select(*FIGURE, F.struct("value").alias("new"))
    both = before.join(after, FIGURE, "full").where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "gone").otherwise("changed")
    return both.select(*FIGURE, change.alias("change"), F.col("old.value").alias("old_value"), F.col("new.value").alias("new_value"))


def apply_changes(figures: DataFrame, changes: DataFrame) -> DataFrame:
    """``figures`` as they are after ``changes``."""
    kept = figures.join(changes.select(*FIGURE), FIGURE, "left_anti")
    return kept.union(changes.where("change <> 'gone'").select(*FIGURE, "new_value"))


def load_and_update(spark: SparkSession, raw_videos: DataFrame, raw_log: DataFrame, videos: VersionedTable, snapshots: AppendOnlyTable,
                    figures: VersionedTable) -> DataFrame:
    """Load both batches and bring the stored ``figures`` of the reports up to date; returns what changed.

    The first load computes all figures that the tables had before it.
    """
    use_utc(spark)
    old_videos, old_snapshots = merge.video_table(videos.read(schema=VIDEOS)), merge.snapshot_table(snapshots.read(schema=STORED_SNAPSHOTS))
    stored = figures.read() if figures.latest() is not None else report_figures(old_videos, old_snapshots)
    loaded = refresh(spark, raw_videos, raw_log, videos, snapshots)
    changes = materialize(figure_changes(old_videos, old_snapshots, loaded.videos, loaded.snapshots), "report-changes")
    figures.publish(figures.stage(apply_changes(stored, changes), (figures.latest() or 0) + 1))
    return changes


# ---- named queries -------------------------------------------------------

def _tables(spark: SparkSession, data_dir: str) -> tuple:
    use_utc(spark)
    base, run = data_dir.rstrip("/"), new_run_folder(spark, "published")
    return (read_table(spark, base, "video_extracts"), read_table(spark, base, "channel_log"),
            VersionedTable(spark, f"{run}/videos", seed=f"{base}/stored_videos.parquet"),
            AppendOnlyTable(spark, f"{run}/snapshots", seed=f"{base}/stored_snapshots.parquet"), VersionedTable(spark, f"{run}/figures"))


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """All figures of the three channel reports after loading the landed data."""
    return load_and_publish(spark, *_tables(spark, data_dir)[:4])


def report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report figures that loading the landed data changes."""
    return load_and_update(spark, *_tables(spark, data_dir))


def dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sums and counts of the stored videos by channel and hour, day, month and year."""
    use_utc(spark)
    return totals(read_table(spark, data_dir, "stored_videos"))


# ---- DuckDB SQL stating what the queries above return, used by the tests -------

_REPORTS = {"monthly_evolution": ("month", MONTHLY_PEAKS_SQL, ["subscribers", "videos", "views"]),
            "weekly_growth": ("week", WEEKLY_GROWTH_SQL, ["prev_subscribers", "subscriber_delta", "prev_videos", "video_delta", "prev_views", "view_delta"]),
            "cadence_vs_growth": ("week", CADENCE_VS_GROWTH_SQL, ["uploads", "subscribers", "prev_subscribers", "subscriber_delta"])}
_FIGURES = " UNION ALL ".join(
    f"SELECT '{name}' AS report, channel_title, CAST({period} AS DATE) AS period, '{m}' AS measure, CAST({m} AS BIGINT) AS value FROM ({sql})"
    for name, (period, sql, measures) in _REPORTS.items() for m in measures)
# Inside, the stored tables' names stand for the tables after the load.
PUBLISHED_FIGURES_SQL = f"""
WITH merged AS MATERIALIZED ({MERGED_VIDEOS_SQL}), history AS MATERIALIZED ({HISTORY_PLUS_NEW_SNAPSHOTS_SQL})
SELECT * FROM ({_FIGURES.replace("stored_videos", "merged").replace("stored_snapshots", "history")})
"""
CHANGED_FIGURES_SQL = f"""
WITH b AS ({_FIGURES}), a AS ({PUBLISHED_FIGURES_SQL})
SELECT report, channel_title, period, measure,
       CASE WHEN b.here IS NULL THEN 'new' WHEN a.here IS NULL THEN 'gone' ELSE 'changed' END AS change, b.value AS old_value, a.value AS new_value
FROM (SELECT *, 1 AS here FROM b) b FULL JOIN (SELECT *, 1 AS here FROM a) a USING (report, channel_title, period, measure)
WHERE b.here IS NULL OR a.here IS NULL OR a.value IS DISTINCT FROM b.value
"""

_AT = "(published_at AT TIME ZONE 'UTC')"
VIDEO_TOTALS_SQL = " UNION ALL ".join(f"""
SELECT {scope} AS channel_title, '{grain}' AS grain, {period} AS period, count(*) AS videos, count(*) FILTER (performance_class = 'viral') AS viral_videos,
       CAST(coalesce(sum(view_count), 0) AS BIGINT) AS views, CAST(coalesce(sum(like_count), 0) AS BIGINT) AS likes,
       CAST(coalesce(sum(comment_count), 0) AS BIGINT) AS comments, CAST(coalesce(sum(duration_seconds), 0) AS BIGINT) AS seconds,
       count(engagement_rate) AS engagement_videos, coalesce(sum(engagement_rate), 0) AS engagement_sum
FROM stored_videos GROUP BY ALL HAVING count(*) > 0""" for scope in ("channel_title", "CAST(NULL AS VARCHAR)") for grain, period in (
    ("all", "CAST(NULL AS TIMESTAMP)"), *((g, f"CAST(date_trunc('{g}', {_AT}) AS TIMESTAMP)") for g in ("hour", "day", "month", "year"))))
