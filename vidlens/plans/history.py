"""What the landed history shows beyond one run: view gains, missed channels, renames, title words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidlens.functions import parse_wall_clock
from vidlens.operators import topics
from vidlens.operators.cleaning import type_videos
from vidlens.operators.components import connected_components
from vidlens.operators.topics import WORD, topic_report
from vidlens.plans.transform import CLEAN_VIDEOS_SQL, raw_videos
from vidlens.session import read_table, use_utc


def view_gains(videos: DataFrame) -> DataFrame:
    """Each video's views at every extraction, with the gain since its previous one, in all and per day.

    Of rows that share video and time, the one from the last landed file counts, then the one with
    the most views. Gains are null in a video's first row and can be negative.
    """
    last = F.max(F.struct("source_file", "view_count"))["view_count"]
    seen = videos.where(F.col("extracted_at").isNotNull()).groupBy("video_id", "extracted_at").agg(last.alias("view_count"))
    order = Window.partitionBy("video_id").orderBy("extracted_at")
    rows = (seen.withColumn("prev_views", F.lag("view_count").over(order))
                .withColumn("_before", F.lag("extracted_at").over(order))
                .withColumn("view_delta", F.col("view_count") - F.col("prev_views")))
    days = F.timestamp_diff("SECOND", F.col("_before"), F.col("extracted_at")) / F.lit(86400.0)
    return rows.select("video_id", "extracted_at", "view_count", "prev_views", "view_delta",
                       (F.col("view_delta") / days).alias("views_per_day"))


def video_view_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views gained by every long-form video between successive extractions."""
    use_utc(spark)
    return view_gains(type_videos(raw_videos(spark, data_dir)).rows)


def missed_channels(videos: DataFrame, channel_log: DataFrame) -> DataFrame:
    """Channels that a run lacks, by run date: ``no_videos``, ``no_snapshot`` or ``absent``.

    A run is a date on which either table has rows. A channel is absent if it has none, but had some
    at the run before; one that stays away is reported once.
    """
    def present(df: DataFrame, logged: bool) -> DataFrame:
        keys = df.select("extracted_at", "channel_title").distinct()
        return keys.select(F.to_date(parse_wall_clock("extracted_at")).alias("run_date"), "channel_title",
                           F.lit(logged).alias("logged"), F.lit(not logged).alias("listed")).where("run_date is not null")

    found = (present(videos, False).union(present(channel_log, True))
             .groupBy("run_date", "channel_title").agg(F.max("logged").alias("logged"), F.max("listed").alias("listed")))
    # One row per run date, so this window stays small whatever the number of channels.
    runs = found.select("run_date").distinct().withColumn("next_run", F.lead("run_date").over(Window.orderBy("run_date")))
    again = F.lead("run_date").over(Window.partitionBy("channel_title").orderBy("run_date"))
    absent = (found.withColumn("again", again).join(runs, "run_date")
              .where("next_run is not null and (again is null or again > next_run)")
              .select(F.col("next_run").alias("run_date"), "channel_title", F.lit("absent").alias("problem")))
    partly = found.where("not (logged and listed)").select(
        "run_date", "channel_title", F.when(F.col("logged"), "no_videos").otherwise("no_snapshot").alias("problem"))
    return partly.union(absent)


def incomplete_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which channels each weekly run missed, wholly or in part."""
    use_utc(spark)
    return missed_channels(read_table(spark, data_dir, "video_extracts"), read_table(spark, data_dir, "channel_log"))


def link_titles(titles: DataFrame, videos: DataFrame) -> DataFrame:
    """One ``channel_id`` for all titles (``channel_title``) that share videos, directly or through others.

    Each video links its titles to the smallest of them, so a video costs no more links than it has
    titles. The id is a hash of the channel's smallest title.
    """
    uses = videos.select("video_id", "channel_title").distinct()
    first = uses.groupBy("video_id").agg(F.min("channel_title").alias("a"), F.max("channel_title").alias("last")).where("a <> last")
    links = uses.join(first, "video_id").where("channel_title <> a").select("a", F.col("channel_title").alias("b")).distinct()
    roots = connected_components(links).withColumnRenamed("node", "channel_title")
    rooted = titles.distinct().join(roots, "channel_title", "left").withColumn("root", F.coalesce("root", "channel_title"))
    channels = rooted.groupBy("root").agg(F.min("channel_title").alias("first_title"), F.count("*").alias("titles"))
    return rooted.join(channels, "root").select("channel_title", F.xxhash64("first_title").alias("channel_id"), "first_title", "titles")


def channel_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """An id for each channel that survives renames."""
    tables = {name: read_table(spark, data_dir, name)
              for name in ("stored_videos", "video_extracts", "stored_snapshots", "channel_log")}
    videos = tables["stored_videos"].select("video_id", "channel_title").union(tables["video_extracts"].select("video_id", "channel_title"))
    titles = videos.select("channel_title")
    for name in ("stored_snapshots", "channel_log"):
        titles = titles.union(tables[name].select("channel_title"))
    return link_titles(titles, videos)


def word_performance(videos: DataFrame) -> DataFrame:
    """Per lower-case title word: videos using it, how many are viral, mean views and engagement."""
    words = F.array_distinct(F.transform(F.regexp_extract_all("title", F.lit(WORD), F.lit(0)), F.lower))
    used = videos.select(F.explode(words).alias("word"), "performance_class", "view_count", "engagement_rate")
    return used.groupBy("word").agg(
        F.count("*").alias("videos"), F.count_if(F.col("performance_class") == "viral").alias("viral_videos"),
        F.avg(F.coalesce("view_count", F.lit(0))).alias("mean_views"), F.avg("engagement_rate").alias("mean_engagement"))


def title_word_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which title words go with successful stored videos."""
    return word_performance(read_table(spark, data_dir, "stored_videos"))


def title_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topics of the stored videos by their titles, to find those with much engagement and few videos."""
    videos = read_table(spark, data_dir, "stored_videos")
    return topic_report(videos, *topics.title_topics(videos))


VIDEO_VIEW_GAINS_SQL = f"""
WITH clean AS ({CLEAN_VIDEOS_SQL}),
ranked AS (
  SELECT video_id, extracted_at, view_count,
         row_number() OVER (PARTITION BY video_id, extracted_at ORDER BY source_file DESC, view_count DESC) AS place
  FROM clean WHERE extracted_at IS NOT NULL),
seen AS (
  SELECT video_id, extracted_at, view_count, lag(view_count) OVER w AS prev_views, lag(extracted_at) OVER w AS before
  FROM ranked WHERE place = 1 WINDOW w AS (PARTITION BY video_id ORDER BY extracted_at))
SELECT video_id, extracted_at, view_count, prev_views, view_count - prev_views AS view_delta,
       (view_count - prev_views) / (epoch(extracted_at - before) / 86400.0) AS views_per_day
FROM seen
"""

MISSED_CHANNELS_SQL = r"""
WITH both_tables AS (
  SELECT extracted_at, channel_title, 1 AS logged, 0 AS listed FROM channel_log
  UNION ALL SELECT extracted_at, channel_title, 0, 1 FROM video_extracts),
found AS (
  SELECT CAST(try_strptime(extracted_at, '%Y-%m-%d %H:%M:%S') AS DATE) AS run_date, channel_title,
         max(logged) AS logged, max(listed) AS listed
  FROM both_tables WHERE regexp_full_match(extracted_at, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') GROUP BY ALL),
runs AS (SELECT run_date, lead(run_date) OVER (ORDER BY run_date) AS next_run FROM (SELECT DISTINCT run_date FROM found WHERE run_date IS NOT NULL))
SELECT run_date, channel_title, CASE WHEN logged = 1 THEN 'no_videos' ELSE 'no_snapshot' END AS problem
FROM found WHERE run_date IS NOT NULL AND logged + listed = 1
UNION ALL
SELECT next_run, channel_title, 'absent' FROM found JOIN runs USING (run_date)
WHERE next_run IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM found later WHERE later.run_date = runs.next_run AND later.channel_title = found.channel_title)
"""

TITLE_WORDS_SQL = r"""
WITH used AS (
  SELECT unnest(list_distinct(list_transform(regexp_extract_all(title, '[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*'), lambda x: lower(x)))) AS word,
         performance_class, view_count, engagement_rate
  FROM stored_videos)
SELECT word, count(*) AS videos, count(*) FILTER (performance_class = 'viral') AS viral_videos,
       avg(coalesce(view_count, 0)) AS mean_views, avg(engagement_rate) AS mean_engagement
FROM used GROUP BY word
"""
