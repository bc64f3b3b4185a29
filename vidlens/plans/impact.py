"""What moves a channel: its trend, the weeks in which it took off, videos with real impact, and good publishing slots."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlens.operators.cleaning import type_videos
from vidlens.operators.growth import weekly_growth, weekly_peaks
from vidlens.operators.quantiles import exact_percentiles, iqr_fences
from vidlens.plans.history import VIDEO_VIEW_GAINS_SQL, channel_ids, view_gains
from vidlens.plans.load import HISTORY_PLUS_NEW_SNAPSHOTS_SQL, append_snapshots
from vidlens.plans.transform import CLEAN_VIDEOS_SQL, raw_videos
from vidlens.session import materialize, read_table, use_utc

GROWING, STAGNANT, FALLING = "creciendo", "estancado", "cayendo"
IMPACT_DAYS = 28


def quarterly_trend(peaks: DataFrame, min_weeks: int = 3) -> DataFrame:
    """Least-squares slope of weekly peak subscribers per channel and quarter, and whether it differs from 0.

    A slope of at most two standard errors counts as stagnant. Weeks without subscribers are ignored, and quarters
    with fewer than ``min_weeks`` others have no row. A quarter has at most 14 weeks, so they are held in one array,
    and deviations from the means keep large counts exact.
    """
    at = (F.datediff("week", F.lit("1970-01-05")) / 7).alias("x")
    weeks = (peaks.where(F.col("subscribers").isNotNull())
             .groupBy("channel_title", F.trunc("week", "quarter").alias("quarter"))
             .agg(F.count("*").alias("weeks"), F.avg(at).alias("_mx"), F.avg("subscribers").alias("_my"),
                  F.collect_list(F.struct(at, F.col("subscribers").cast("double").alias("y"))).alias("_points"))
             .where(F.col("weeks") >= min_weeks))
    total = lambda f: F.aggregate("_points", F.lit(0.0), lambda acc, p: acc + f(p["x"] - F.col("_mx"), p["y"] - F.col("_my")))
    line = weeks.withColumn("_sxx", total(lambda x, y: x * x)).withColumn("_slope", total(lambda x, y: x * y) / F.col("_sxx"))
    off = total(lambda x, y: (y - F.col("_slope") * x) * (y - F.col("_slope") * x))
    line = line.withColumn("_error", F.sqrt(off / (F.col("weeks") - 2) / F.col("_sxx")))
    slope = F.when(F.abs("_slope") < 1e-6, 0.0).otherwise(F.col("_slope"))
    # The factor keeps a slope of exactly two errors stagnant despite rounding.
    flat = F.abs(slope) <= 2 * F.col("_error") * (1 + 1e-9)
    trend = F.when(flat | (slope == 0), STAGNANT).when(slope > 0, GROWING).otherwise(FALLING)
    return line.select("channel_title", "quarter", "weeks", slope.alias("subscribers_per_week"), trend.alias("trend"))


def channel_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each channel's audience grew, stagnated or fell in each quarter."""
    use_utc(spark)
    return quarterly_trend(weekly_peaks(append_snapshots(spark, data_dir)))


def takeoffs(growth: DataFrame, gains: DataFrame, listed: DataFrame, ids: DataFrame) -> DataFrame:
    """Weeks whose subscriber change is above the channel's upper fence, with the video that gained most views.

    ``growth`` is weekly growth, ``gains`` the views that videos gained between extractions, ``listed`` the titles
    under which each video was seen, ``ids`` the channel of each title. A video counts for its channel under any of
    the channel's titles. Ties go to the smallest video id.
    """
    deltas = growth.where(F.col("subscriber_delta").isNotNull()).select("week", "channel_title", "subscriber_delta")
    deltas = materialize(deltas, "weekly-deltas")
    fences = iqr_fences(deltas, "subscriber_delta", by=["channel_title"]).select("channel_title", F.col("upper").alias("fence"))
    channel = ids.select("channel_title", "channel_id")
    high = materialize(deltas.join(fences, "channel_title").where(F.col("subscriber_delta") > F.col("fence"))
                       .join(channel, "channel_title", "left"), "takeoffs")
    week = F.date_sub(F.to_date("extracted_at"), F.weekday(F.to_date("extracted_at")))
    gained = gains.where(F.col("view_delta").isNotNull()).groupBy("video_id", week.alias("week")).agg(F.sum("view_delta").alias("gain"))
    owners = listed.join(channel, "channel_title").select("video_id", "channel_id").distinct()
    wanted = high.select("week", "channel_id").distinct()
    top = (gained.join(wanted.select("week").distinct(), "week", "left_semi").join(owners, "video_id").join(wanted, ["week", "channel_id"], "left_semi")
           .groupBy("week", "channel_id").agg(F.min(F.struct((-F.col("gain")).alias("less"), "video_id")).alias("_top")))
    return high.join(top, ["week", "channel_id"], "left").select(
        "week", "channel_title", "subscriber_delta", "fence", F.col("_top.video_id").alias("top_video_id"), (-F.col("_top.less")).alias("top_gain"))


def takeoff_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weeks in which a channel took off, and what its audience watched then."""
    use_utc(spark)
    raw = raw_videos(spark, data_dir)
    return takeoffs(weekly_growth(append_snapshots(spark, data_dir)), view_gains(type_videos(raw).rows),
                    raw.select("video_id", "channel_title"), channel_ids(spark, data_dir))


def views_at_age(gains: DataFrame, published: DataFrame, days: int = IMPACT_DAYS) -> DataFrame:
    """Each video's views ``days`` after publication, on the straight line between the extractions around that age.

    Videos without an extraction both before and after that age have no row.
    """
    age = F.unix_micros(F.col("extracted_at").cast("timestamp")) - F.unix_micros("published_at")
    at = days * 86_400_000_000
    seen = gains.join(published, "video_id").select("video_id", F.struct(age.alias("age"), "view_count").alias("seen"))
    around = seen.groupBy("video_id").agg(F.max(F.when(F.col("seen.age").between(0, at), F.col("seen"))).alias("a"),
                                          F.min(F.when(F.col("seen.age") >= at, F.col("seen"))).alias("b"))
    part = (F.lit(at) - F.col("a.age")) / (F.col("b.age") - F.col("a.age"))
    views = F.when(F.col("b.age") == at, F.col("b.view_count").cast("double")).otherwise(
        F.col("a.view_count") + (F.col("b.view_count") - F.col("a.view_count")) * part)
    return around.where("a is not null and b is not null").select("video_id", views.alias(f"views_{days}d"))


def impact(views: DataFrame, channels: DataFrame, column: str = f"views_{IMPACT_DAYS}d") -> DataFrame:
    """Each video's views relative to the exact median of its channel; null where the median is 0."""
    rows = materialize(views.join(channels, "video_id"), "video-ages")
    medians = exact_percentiles(rows, column, [0.5], by=["channel"], names=["channel_median"]).drop("rows")
    ratio = F.when(F.col("channel_median") != 0, F.col(column) / F.col("channel_median"))
    return rows.join(medians, "channel").select("video_id", "channel", column, "channel_median", ratio.alias("impact"))


def first_month_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every video did in its first four weeks, compared with its own channel's usual figure."""
    use_utc(spark)
    rows = materialize(type_videos(raw_videos(spark, data_dir)).rows.select(
        "video_id", "channel_title", "published_at", "extracted_at", "view_count", "source_file"), "typed-videos")
    # All titles of a video belong to one channel, so any of them leads to it.
    known = rows.groupBy("video_id").agg(F.min("published_at").alias("published_at"), F.min("channel_title").alias("channel_title"))
    channels = known.join(channel_ids(spark, data_dir), "channel_title").select("video_id", F.col("first_title").alias("channel"))
    return impact(views_at_age(view_gains(rows), known.select("video_id", "published_at")), channels)


def slot_effects(videos: DataFrame) -> DataFrame:
    """How much publishing in each weekday and hour multiplies views, allowing for channels and the videos' months.

    ln(1 + views) is modelled as a base plus effects of channel, month and slot, by least squares with the squares of
    all effects added. Given the others, a channel's effect is its summed remainder over its number of videos plus one,
    so channels, however many, are taken out of the equations inside the tasks. What is left are equations for the months
    and the 168 slots, whose number depends on the calendar and not on the table; these are solved exactly.
    Rows without a publication time are ignored.
    """
    when = F.col("published_at")
    y = F.log1p(F.greatest(F.coalesce("view_count", F.lit(0)), F.lit(0)).cast("double"))
    cells = (videos.where(when.isNotNull())
             .groupBy("channel_title", (F.year(when) * 12 + F.month(when)).alias("month"), (F.weekday(when) * 24 + F.hour(when)).alias("slot"))
             .agg(F.count("*").alias("n"), F.sum(y).alias("y")))
    cells = materialize(cells, "slot-cells")
    slots = sorted(r.slot for r in cells.select("slot").distinct().collect())
    months = sorted(r.month for r in cells.select("month").distinct().collect())
    spark, out = videos.sparkSession, "publish_weekday int, publish_hour int, videos long, factor double"
    if not slots:
        return spark.createDataFrame([], out)
    slot_at = {s: 1 + i for i, s in enumerate(slots)}
    month_at = {m: 1 + len(slots) + i for i, m in enumerate(months)}
    size = 1 + len(slots) + len(months)  # base, slots, months; one more column holds the right-hand side

    def equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            for cells_of_one in batch["cells"]:
                used, y_sum, n_sum = {}, 0.0, 0
                for cell in cells_of_one:
                    at = [0, slot_at[cell["slot"]], month_at[cell["month"]]]
                    total[np.ix_(at, at)] += cell["n"]
                    total[at, size] += cell["y"]
                    for i in at:
                        used[i] = used.get(i, 0) + cell["n"]
                    y_sum, n_sum = y_sum + cell["y"], n_sum + cell["n"]
                at, n = np.array(list(used)), np.array(list(used.values()), float)
                total[np.ix_(at, at)] -= np.outer(n, n) / (n_sum + 1)
                total[at, size] -= n * y_sum / (n_sum + 1)
        i, j = np.nonzero(total)
        yield pd.DataFrame({"i": i, "j": j, "value": total[i, j]})

    # A channel has at most one cell for each month and slot, whatever its number of videos.
    by_channel = cells.groupBy("channel_title").agg(F.collect_list(F.struct("month", "slot", "n", "y")).alias("cells"))
    summed = by_channel.mapInPandas(equations, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas()
    system = np.zeros((size, size + 1))
    system[summed["i"], summed["j"]] = summed["value"]
    effects = np.linalg.solve(system[:, :size] + np.diag([0.0] + [1.0] * (size - 1)), system[:, size])
    factors = spark.createDataFrame([(s, float(np.exp(effects[slot_at[s]]))) for s in slots], "slot int, factor double")
    counts = cells.groupBy("slot").agg(F.sum("n").alias("videos"))
    return counts.join(F.broadcast(factors), "slot").select(
        F.floor(F.col("slot") / 24).cast("int").alias("publish_weekday"), (F.col("slot") % 24).cast("int").alias("publish_hour"), "videos", "factor")


def publish_slot_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which weekdays and hours bring more views, whoever publishes then."""
    use_utc(spark)
    return slot_effects(read_table(spark, data_dir, "stored_videos").select("channel_title", "published_at", "view_count"))


CHANNEL_TRENDS_SQL = f"""
WITH history AS ({HISTORY_PLUS_NEW_SNAPSHOTS_SQL}),
peaks AS (
  SELECT channel_title, CAST(date_trunc('week', extracted_at) AS DATE) AS week, max(subscriber_count) AS y
  FROM history GROUP BY ALL HAVING max(subscriber_count) IS NOT NULL),
points AS (
  SELECT channel_title, CAST(date_trunc('quarter', week) AS DATE) AS quarter, count(*) OVER w AS weeks,
         (epoch(week) - avg(epoch(week)) OVER w) / 604800 AS x, y - avg(y) OVER w AS y
  FROM peaks WINDOW w AS (PARTITION BY channel_title, date_trunc('quarter', week))),
lines AS (
  SELECT channel_title, quarter, weeks, sum(x * y) / sum(x * x) AS exact, sum(x * x) AS sxx,
         CASE WHEN abs(sum(x * y) / sum(x * x)) < 0.000001 THEN 0 ELSE sum(x * y) / sum(x * x) END AS slope
  FROM points WHERE weeks >= 3 GROUP BY channel_title, quarter, weeks),
tested AS (
  SELECT channel_title, quarter, weeks, slope, sqrt(sum((y - exact * x) ** 2) / (weeks - 2) / sxx) AS error
  FROM lines JOIN points USING (channel_title, quarter, weeks) GROUP BY channel_title, quarter, weeks, slope, sxx)
SELECT channel_title, quarter, weeks, slope AS subscribers_per_week,
       CASE WHEN abs(slope) <= 2 * error THEN 'estancado' WHEN slope > 0 THEN 'creciendo' ELSE 'cayendo' END AS trend
FROM tested
"""

# Titles are linked by the videos they share; the smallest one reached names the channel.
CHANNEL_NAMES_SQL = """
WITH RECURSIVE uses AS (
  SELECT video_id, channel_title FROM video_extracts UNION SELECT video_id, channel_title FROM stored_videos),
links AS (SELECT DISTINCT a.channel_title AS a, b.channel_title AS b FROM uses a JOIN uses b USING (video_id)),
reached AS (
  SELECT channel_title AS title, channel_title AS other FROM (
    SELECT channel_title FROM uses UNION SELECT channel_title FROM channel_log UNION SELECT channel_title FROM stored_snapshots)
  UNION SELECT title, b FROM reached JOIN links ON other = a)
SELECT title, min(other) AS channel FROM reached GROUP BY title
"""

TAKEOFF_WEEKS_SQL = f"""
WITH history AS ({HISTORY_PLUS_NEW_SNAPSHOTS_SQL}), names AS ({CHANNEL_NAMES_SQL}), gains AS ({VIDEO_VIEW_GAINS_SQL}),
peaks AS (SELECT channel_title, CAST(date_trunc('week', extracted_at) AS DATE) AS week, max(subscriber_count) AS peak FROM history GROUP BY ALL),
deltas AS (SELECT *, peak - lag(peak) OVER (PARTITION BY channel_title ORDER BY week) AS subscriber_delta FROM peaks),
fences AS (
  SELECT channel_title, quantile_cont(CAST(subscriber_delta AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(subscriber_delta AS DOUBLE), 0.75) AS q3
  FROM deltas GROUP BY channel_title),
high AS (
  SELECT week, channel_title, subscriber_delta, q3 + 1.5 * (q3 - q1) AS fence, channel
  FROM deltas JOIN fences USING (channel_title) JOIN names ON title = channel_title WHERE subscriber_delta > q3 + 1.5 * (q3 - q1)),
owners AS (SELECT DISTINCT video_id, channel FROM video_extracts JOIN names ON names.title = channel_title),
watched AS (
  SELECT channel, CAST(date_trunc('week', extracted_at) AS DATE) AS week, video_id, sum(view_delta) AS gain
  FROM gains JOIN owners USING (video_id) WHERE view_delta IS NOT NULL GROUP BY ALL),
best AS (SELECT *, row_number() OVER (PARTITION BY channel, week ORDER BY gain DESC, video_id) AS place FROM watched)
SELECT high.week, channel_title, subscriber_delta, fence, video_id AS top_video_id, gain AS top_gain
FROM high LEFT JOIN best ON best.channel = high.channel AND best.week = high.week AND place = 1
"""

FIRST_MONTH_IMPACT_SQL = f"""
WITH clean AS ({CLEAN_VIDEOS_SQL}), gains AS ({VIDEO_VIEW_GAINS_SQL}), names AS ({CHANNEL_NAMES_SQL}),
known AS (SELECT video_id, epoch_us(min(published_at)) AS published, min(channel_title) AS title FROM clean GROUP BY video_id),
seen AS (SELECT video_id, epoch_us(extracted_at) - published - 28 * 86400000000 AS late, published, view_count FROM gains JOIN known USING (video_id)),
around AS (
  SELECT video_id, max(late) FILTER (late <= 0 AND late >= -28 * 86400000000) AS a, min(late) FILTER (late >= 0) AS b FROM seen GROUP BY video_id),
ages AS (
  SELECT video_id, CASE WHEN b = 0 THEN last.view_count ELSE first.view_count + (last.view_count - first.view_count) * (-a / (b - a)) END AS views_28d
  FROM around JOIN seen first USING (video_id) JOIN seen last USING (video_id) WHERE first.late = a AND last.late = b),
named AS (SELECT video_id, channel, CAST(views_28d AS DOUBLE) AS views_28d FROM ages JOIN known USING (video_id) JOIN names USING (title)),
medians AS (SELECT channel, median(views_28d) AS channel_median FROM named GROUP BY channel)
SELECT video_id, channel, views_28d, channel_median, views_28d / nullif(channel_median, 0) AS impact FROM named JOIN medians USING (channel)
"""
