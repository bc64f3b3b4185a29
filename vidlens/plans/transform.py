"""Transform job: raw extracts and channel log to typed, labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlens.functions import (
    counter_from_text, duration_seconds as iso_seconds, engagement_rate as engagement,
    parse_instant, publish_hour, publish_weekday, weekday_name,
)
from vidlens.operators import cleaning
from vidlens.operators.quantiles import iqr_fences
from vidlens.schemas import CLEAN_CHANNEL_LOG, CLEAN_VIDEOS, RAW_CHANNEL_LOG, RAW_VIDEOS
from vidlens.session import new_run_folder, read_table, use_utc
from vidlens.sources.files import read_csv, read_landed, write_csv


def raw_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed weekly extracts, read with the all-text raw schema."""
    return cleaning.as_raw_videos(read_table(spark, data_dir, "video_extracts"))


def clean_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, featured and labelled long-form videos, one row per kept extract row."""
    use_utc(spark)
    return cleaning.clean_videos(raw_videos(spark, data_dir)).rows


def clean_channel_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed channel snapshots, one per parseable channel_log row."""
    use_utc(spark)
    return cleaning.clean_channel_log(read_table(spark, data_dir, "channel_log")).rows


def duration_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct duration text of the extracts with its whole seconds."""
    durations = raw_videos(spark, data_dir).select("duration").distinct()
    return durations.select("duration", iso_seconds("duration").alias("duration_seconds"))


def long_form_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw extract rows at least five minutes long, copied unchanged."""
    return cleaning.long_form_only(raw_videos(spark, data_dir))


def publish_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC instant, date, hour, weekday and day name of every publication time text."""
    use_utc(spark)
    texts = (raw_videos(spark, data_dir).select("published_at")
             .where(F.col("published_at").isNotNull()).distinct())
    ts = parse_instant("published_at")
    return texts.select(
        "published_at", ts.alias("published_utc"), F.to_date(ts).alias("publish_date"),
        publish_hour(ts).alias("publish_hour"), publish_weekday(ts).alias("publish_weekday"),
        weekday_name(publish_weekday(ts)).alias("weekday_name"))


def engagement_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement of every raw row; counters parse from text, bad text counting 0."""
    raw = raw_videos(spark, data_dir)
    counters = raw.select(
        "video_id", "extracted_at", "source_file",
        counter_from_text("view_count").alias("view_count"),
        counter_from_text("like_count").alias("like_count"),
        counter_from_text("comment_count").alias("comment_count"))
    return counters.withColumn("engagement_rate",
                               engagement("like_count", "comment_count", "view_count"))


def batch_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact view fences of each landed batch, as the transform job labels it."""
    use_utc(spark)
    kept = cleaning.type_videos(raw_videos(spark, data_dir)).rows
    fences = iqr_fences(kept, "view_count", k=1.5, by=["source_file"])
    return fences.select("source_file", "rows", "q1", "q3", "lower", "upper")


def export_clean_csv_job(spark: SparkSession, raw: DataFrame, out_path: str) -> DataFrame:
    """Write cleaned videos as header CSV with a byte-order mark and read them back.

    The read uses the explicit clean schema; the returned rows equal the
    written ones, titles byte for byte and timestamps to the microsecond.
    """
    use_utc(spark)
    clean = cleaning.clean_videos(raw).rows
    write_csv(clean, out_path, bom=True)
    return read_csv(spark, out_path, CLEAN_VIDEOS)


def export_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned videos after a CSV round trip through a fresh folder of the shared checkpoint root."""
    return export_clean_csv_job(spark, raw_videos(spark, data_dir),
                                f"{new_run_folder(spark, 'export')}/clean_videos.csv")


# ---- DuckDB SQL stating what the queries above return, used by the tests -------

# Whole seconds of an ISO 8601 duration in column ``duration``, null when invalid.
DURATION_SECONDS_EXPR = r"""
CASE WHEN regexp_full_match(duration, '^P(\d+W)?(\d+D)?(T(\d+H)?(\d+M)?(\d+(\.\d+)?S)?)?$')
          AND duration <> 'P' AND NOT ends_with(duration, 'T')
     THEN TRY_CAST(
            coalesce(TRY_CAST(nullif(regexp_extract(duration, '(\d+)W', 1), '') AS DECIMAL(38,0)), 0) * 604800
          + coalesce(TRY_CAST(nullif(regexp_extract(duration, '(\d+)D', 1), '') AS DECIMAL(38,0)), 0) * 86400
          + coalesce(TRY_CAST(nullif(regexp_extract(duration, '(\d+)H', 1), '') AS DECIMAL(38,0)), 0) * 3600
          + coalesce(TRY_CAST(nullif(regexp_extract(duration, '(\d+)M', 1), '') AS DECIMAL(38,0)), 0) * 60
          + floor(coalesce(TRY_CAST(nullif(regexp_extract(duration, '(\d+(?:\.\d+)?)S', 1), '') AS DECIMAL(38,9)), 0))
          AS BIGINT)
END"""

DISTINCT_DURATION_SECONDS_SQL = f"""
SELECT duration, {DURATION_SECONDS_EXPR} AS duration_seconds
FROM (SELECT DISTINCT duration FROM video_extracts)
"""

LONG_FORM_ROWS_SQL = f"""
SELECT extracted_at, channel_title, video_id, published_at, title, view_count, like_count,
       comment_count, duration, source_file
FROM video_extracts
WHERE coalesce({DURATION_SECONDS_EXPR}, 0) >= 300
"""

# Counter parsed from decimal text; null, empty or bad text is 0.
def _counter(col: str) -> str:
    return f"coalesce(CAST(floor(TRY_CAST({col} AS DECIMAL(38,9))) AS BIGINT), 0)"


INSTANT_REGEX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}(:?\d{2})?)$"
WEEKDAY_LIST = "['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo']"

PUBLISH_TIME_FEATURES_SQL = f"""
WITH t AS (SELECT DISTINCT published_at FROM video_extracts WHERE published_at IS NOT NULL),
p AS (SELECT published_at,
             CASE WHEN regexp_full_match(published_at, '{INSTANT_REGEX}')
                  THEN TRY_CAST(published_at AS TIMESTAMPTZ) END AS ts FROM t),
u AS (SELECT published_at, ts, timezone('UTC', ts) AS wall FROM p)
SELECT published_at, ts AS published_utc, CAST(wall AS DATE) AS publish_date,
       CAST(hour(wall) AS INTEGER) AS publish_hour,
       CAST(isodow(wall) - 1 AS INTEGER) AS publish_weekday,
       list_extract({WEEKDAY_LIST}, isodow(wall)) AS weekday_name
FROM u
"""

ENGAGEMENT_RATES_SQL = f"""
WITH c AS (SELECT video_id, extracted_at, source_file, {_counter('view_count')} AS view_count,
                  {_counter('like_count')} AS like_count, {_counter('comment_count')} AS comment_count
           FROM video_extracts)
SELECT *, CASE WHEN view_count = 0 THEN 0.0
               ELSE CAST(like_count + comment_count AS DOUBLE) / view_count END AS engagement_rate
FROM c
"""

# The cleaned rows of every landed batch with their per-batch fences.
_CLEAN_BASE = f"""
WITH kept AS (
  SELECT *, {DURATION_SECONDS_EXPR} AS secs FROM video_extracts
), typed AS (
  SELECT CASE WHEN regexp_full_match(extracted_at, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}$')
              THEN try_strptime(extracted_at, '%Y-%m-%d %H:%M:%S') END AS extracted_at,
         channel_title, video_id,
         TRY_CAST(published_at AS TIMESTAMPTZ) AS published_at, title,
         {_counter('view_count')} AS view_count, {_counter('like_count')} AS like_count,
         {_counter('comment_count')} AS comment_count,
         coalesce(secs, 0) AS duration_seconds, source_file
  FROM kept
  WHERE coalesce(secs, 0) >= 300 AND published_at IS NOT NULL
    AND regexp_full_match(published_at, '{INSTANT_REGEX}')
    AND TRY_CAST(published_at AS TIMESTAMPTZ) IS NOT NULL
), fences AS (
  SELECT source_file, count(*) AS n,
         quantile_cont(view_count, 0.25) AS q1, quantile_cont(view_count, 0.75) AS q3
  FROM typed GROUP BY source_file
)"""

CLEAN_VIDEOS_SQL = _CLEAN_BASE + f"""
SELECT t.extracted_at, t.channel_title, t.video_id, t.published_at, t.title, t.view_count,
       t.like_count, t.comment_count, t.duration_seconds,
       CAST(hour(timezone('UTC', t.published_at)) AS INTEGER) AS publish_hour,
       CAST(isodow(timezone('UTC', t.published_at)) - 1 AS INTEGER) AS publish_weekday,
       list_extract({WEEKDAY_LIST}, isodow(timezone('UTC', t.published_at))) AS weekday_name,
       CASE WHEN t.view_count = 0 THEN 0.0
            ELSE CAST(t.like_count + t.comment_count AS DOUBLE) / t.view_count END AS engagement_rate,
       CASE WHEN t.view_count > f.q3 + 1.5 * (f.q3 - f.q1) THEN 'viral'
            WHEN t.view_count < f.q1 - 1.5 * (f.q3 - f.q1) THEN 'bajo'
            ELSE 'normal' END AS performance_class,
       t.source_file
FROM typed t JOIN fences f USING (source_file)
"""

BATCH_FENCES_SQL = _CLEAN_BASE + """
SELECT source_file, n AS rows, CAST(q1 AS DOUBLE) AS q1, CAST(q3 AS DOUBLE) AS q3,
       q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
FROM fences
"""

CLEAN_CHANNEL_LOG_SQL = """
SELECT try_strptime(extracted_at, '%Y-%m-%d %H:%M:%S') AS extracted_at, channel_title,
       subscriber_count, video_count, view_count, source_file
FROM channel_log
WHERE regexp_full_match(extracted_at, '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}$')
  AND try_strptime(extracted_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""


def quarantined_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw extract rows the transform sets aside (long-form rows whose publication time does not parse)."""
    return cleaning.type_videos(raw_videos(spark, data_dir)).quarantined

QUARANTINED_ROWS_SQL = f"""
SELECT extracted_at, channel_title, video_id, published_at, title, view_count, like_count,
       comment_count, duration, source_file, 'unparseable published_at' AS reason
FROM video_extracts
WHERE coalesce({DURATION_SECONDS_EXPR}, 0) >= 300 AND published_at IS NOT NULL
  AND NOT (regexp_full_match(published_at, '{INSTANT_REGEX}')
           AND TRY_CAST(published_at AS TIMESTAMPTZ) IS NOT NULL)
"""


def run_transform(spark: SparkSession, videos_path: str, channel_log_path: str, out_dir: str,
                  fmt: str = "csv") -> dict[str, DataFrame]:
    """The transform job: landed extract and channel log in, cleaned CSV exports out.

    Both inputs are read with explicit schemas (all text for the extract).
    Cleaned videos and channel snapshots are written as header CSV with a
    byte-order mark; quarantined rows are written beside them with their
    reason. Returns the written tables read back.
    """
    use_utc(spark)
    raw = read_landed(spark, videos_path, RAW_VIDEOS, fmt)
    log = read_landed(spark, channel_log_path, RAW_CHANNEL_LOG, fmt)
    videos = cleaning.clean_videos(raw)
    channels = cleaning.clean_channel_log(log)
    base = out_dir.rstrip("/")
    write_csv(videos.rows, f"{base}/clean_videos", bom=True)
    write_csv(channels.rows, f"{base}/clean_channel_log", bom=True)
    write_csv(videos.quarantined, f"{base}/quarantine/videos")
    write_csv(channels.quarantined, f"{base}/quarantine/channel_log")
    return {"clean_videos": read_csv(spark, f"{base}/clean_videos", CLEAN_VIDEOS),
            "clean_channel_log": read_csv(spark, f"{base}/clean_channel_log", CLEAN_CHANNEL_LOG)}
