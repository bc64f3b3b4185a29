"""Load job: validate cleaned batches, merge videos, append snapshots, report checks."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlens.functions import parse_wall_clock
from vidlens.operators import cleaning, merge, quality
from vidlens.plans.transform import CLEAN_CHANNEL_LOG_SQL, CLEAN_VIDEOS_SQL, raw_videos
from vidlens.schemas import RAW_CHANNEL_LOG, RAW_VIDEOS, STORED_SNAPSHOTS, VIDEO_COLUMNS, VIDEOS
from vidlens.session import materialize, new_run_folder, read_table, use_utc
from vidlens.sources.files import CHANNEL_CSV_NAMES, VIDEO_CSV_NAMES, read_landed, read_named_csv
from vidlens.sources.warehouse import AppendOnlyTable, VersionedTable

VIDEO_NOT_NULL = ["video_id", "extracted_at", "channel_title", "published_at"]
# Order of rows inside each written videos file: reports filter on channel and publication time.
VIDEO_FILE_ORDER = ["channel_title", "published_at"]
SNAPSHOT_NOT_NULL = ["extracted_at", "channel_title"]


def video_checks(videos: DataFrame) -> DataFrame:
    """Not-null and primary-key violations of a videos table."""
    return quality.constraint_violations(videos, VIDEO_NOT_NULL, ["video_id"], "primary_key")


def snapshot_checks(snapshots: DataFrame) -> DataFrame:
    """Not-null and unique-key violations of a snapshots table or batch."""
    return quality.constraint_violations(snapshots, SNAPSHOT_NOT_NULL, merge.SNAPSHOT_KEY, "unique")


def videos_per_channel_report(videos: DataFrame, n: int = 10) -> DataFrame:
    """The n channels with the most videos, and how many channels are left out."""
    return quality.top_with_remainder(quality.count_per(videos, "channel_title", "videos"),
                                      "videos", n=n)


def snapshots_per_channel_report(snapshots: DataFrame, n: int = 10) -> DataFrame:
    """The n channels with the most snapshots, and how many channels are left out."""
    return quality.top_with_remainder(quality.count_per(snapshots, "channel_title", "snapshots"),
                                      "snapshots", n=n)


def video_null_audit_report(raw: DataFrame, sample: int = 5) -> DataFrame:
    """Incoming video rows missing the channel, extraction time or publication time."""
    return quality.null_audit(
        raw, ["channel_title", "extracted_at", "published_at"],
        order=["video_id", "extracted_at", "source_file"], sample=sample,
        keep=["video_id", "extracted_at", "channel_title", "published_at", "source_file"])


def snapshot_null_audit_report(raw_log: DataFrame, sample: int = 5) -> DataFrame:
    """Incoming channel rows missing the channel or a parseable extraction time."""
    offending = F.col("channel_title").isNull() | parse_wall_clock("extracted_at").isNull()
    order = [F.col(c).asc_nulls_first() for c in ("source_file", "extracted_at", "channel_title")]
    return quality.null_audit(raw_log, [], order=order, sample=sample,
                              keep=["extracted_at", "channel_title", "source_file"],
                              offending=offending)


@dataclass
class RefreshResult:
    """Tables after the load and the post-load reports."""

    videos: DataFrame
    snapshots: DataFrame
    reports: dict[str, DataFrame] = field(default_factory=dict)


def stage_merged(videos: VersionedTable, clean_batch: DataFrame) -> tuple[str, int]:
    """Write the videos table with ``clean_batch`` folded in as an unpublished version: its folder and number.

    The table keeps the order keys of what it was merged from, so batch loads and streams can take turns, and
    files that arrive late, in any load, give the same table as in order.
    """
    latest = videos.latest()
    version = 1 if latest is None else latest + 1
    merged = merge.merge_video_state(merge.as_video_state(videos.read(latest, schema=VIDEOS)), clean_batch)
    return videos.stage(merged, version, sort_within=VIDEO_FILE_ORDER), version


def load_videos(raw_video_batch: DataFrame, videos: VersionedTable, quarantine: str | None = None) -> DataFrame:
    """Clean one batch of landed video files, check the merged table and publish it; returns the videos table.

    Rows whose publication time can't be read are written to ``quarantine`` with the reason.
    """
    cleaned = cleaning.clean_videos(raw_video_batch)
    if quarantine:
        cleaned.quarantined.write.mode("append").parquet(quarantine)
    staged, version = stage_merged(videos, cleaned.rows)
    try:
        quality.check_constraints(video_checks(videos.read_staged(staged)), "videos")
    except quality.ConstraintError:
        videos.discard(staged)
        raise
    videos.publish(staged)
    return merge.video_table(videos.read(version))


def refresh(spark: SparkSession, raw_video_batch: DataFrame, raw_channel_log: DataFrame,
            videos: VersionedTable, snapshots: AppendOnlyTable,
            batch_id: str | None = None) -> RefreshResult:
    """Clean both batches, check them, merge videos and append snapshots.

    Fails before any write when a cleaned batch is empty. The new videos
    version and snapshot part are staged, both tables' constraints are
    checked on the staged data, and only then are both published; a failed
    check leaves the warehouse as it was.
    """
    use_utc(spark)
    batch_id = batch_id or uuid.uuid4().hex
    clean_log = cleaning.clean_channel_log(raw_channel_log).rows
    quality.require_rows({"videos": cleaning.type_videos(raw_video_batch).rows, "channel_log": clean_log})
    # The labelled batch is read more than once by the merge: write it once, so the
    # fences run as their own job rather than inside the merge.
    clean_videos = materialize(cleaning.clean_videos(raw_video_batch).rows, "clean-videos")
    clean_log = materialize(clean_log, "clean-channel-log")

    staged_videos, version = stage_merged(videos, clean_videos)

    history = snapshots.read(schema=STORED_SNAPSHOTS)
    staged_snapshots = None
    if not snapshots.has_part(batch_id):
        staged_snapshots = snapshots.stage(merge.snapshots_to_store(history, clean_log), batch_id)

    try:
        new_videos = videos.read_staged(staged_videos)
        quality.check_constraints(video_checks(new_videos), "videos")
        all_snapshots = history
        if staged_snapshots:
            all_snapshots = history.unionByName(snapshots.read_staged(staged_snapshots))
        quality.check_constraints(snapshot_checks(merge.snapshot_table(all_snapshots)), "snapshots")
    except quality.ConstraintError:
        # Nothing is published; the staged folders this run wrote are dropped.
        videos.discard(staged_videos)
        if staged_snapshots:
            snapshots.discard(staged_snapshots)
        raise

    videos.publish(staged_videos)
    if staged_snapshots:
        snapshots.publish(staged_snapshots)

    table = merge.video_table(videos.read(version))
    history = merge.snapshot_table(snapshots.read(schema=STORED_SNAPSHOTS))
    reports = {
        "videos_per_channel": videos_per_channel_report(table),
        "publication_range": quality.publication_range(table),
        "video_null_audit": video_null_audit_report(raw_video_batch),
        "snapshots_per_channel": snapshots_per_channel_report(history),
        "snapshot_null_audit": snapshot_null_audit_report(raw_channel_log),
    }
    return RefreshResult(table, history, reports)


def refresh_warehouse_job(spark: SparkSession, video_batch_path: str, channel_log_path: str,
                          warehouse_root: str, seed_videos: str | None = None,
                          seed_snapshots: str | None = None, fmt: str = "parquet",
                          batch_id: str | None = None) -> RefreshResult:
    """The load job's entry point: batch locations in, warehouse location to update.

    ``fmt`` is ``parquet``, ``csv`` or ``named-csv``: CSV files under the API's own column names, in any order.
    """
    def landed(path: str, names: dict[str, str], schema) -> DataFrame:
        return read_named_csv(spark, path, names, schema) if fmt == "named-csv" else read_landed(spark, path, schema, fmt)

    raw, log = landed(video_batch_path, VIDEO_CSV_NAMES, RAW_VIDEOS), landed(channel_log_path, CHANNEL_CSV_NAMES, RAW_CHANNEL_LOG)
    videos = VersionedTable(spark, f"{warehouse_root}/videos", seed=seed_videos)
    snaps = AppendOnlyTable(spark, f"{warehouse_root}/snapshots", seed=seed_snapshots)
    return refresh(spark, raw, log, videos, snaps, batch_id)


# ---- named queries -------------------------------------------------------

def _stored_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_videos")


def _stored_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_snapshots")


def _clean_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_channel_log(read_table(spark, data_dir, "channel_log")).rows


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load into a fresh warehouse seeded from the stored tables; the new videos table."""
    base = data_dir.rstrip("/")
    result = refresh_warehouse_job(
        spark, f"{base}/video_extracts.parquet", f"{base}/channel_log.parquet",
        new_run_folder(spark, "warehouse"), seed_videos=f"{base}/stored_videos.parquet",
        seed_snapshots=f"{base}/stored_snapshots.parquet")
    return result.videos.select(*VIDEO_COLUMNS)


def upsert_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored videos after folding every cleaned batch in, written as a new version."""
    use_utc(spark)
    base = data_dir.rstrip("/")
    table = VersionedTable(spark, f"{new_run_folder(spark, 'videos')}/videos",
                           seed=f"{base}/stored_videos.parquet")
    batch = cleaning.clean_videos(raw_videos(spark, data_dir)).rows
    merged = merge.upsert_videos(table.read().select(*VIDEO_COLUMNS), batch)
    staged = table.stage(merged, 1, sort_within=VIDEO_FILE_ORDER)
    table.publish(staged)
    return table.read(1).select(*VIDEO_COLUMNS)


def append_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored history plus the unseen channel snapshots of the log."""
    use_utc(spark)
    return merge.append_snapshots(_stored_snapshots(spark, data_dir), _clean_log(spark, data_dir))


def assign_snapshot_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct snapshot key of the log with its stable id."""
    use_utc(spark)
    return merge.assign_snapshot_ids(_clean_log(spark, data_dir))


def require_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of both incoming batches and whether each is empty."""
    return quality.row_counts(spark, {
        "video_extracts": read_table(spark, data_dir, "video_extracts"),
        "channel_log": read_table(spark, data_dir, "channel_log")})


def video_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five landed video rows missing channel, extraction or publication time, with the total."""
    return video_null_audit_report(raw_videos(spark, data_dir))


def snapshot_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five landed channel rows missing the channel or a valid time, with the total."""
    log = read_table(spark, data_dir, "channel_log").select(
        *[F.col(f.name).cast(f.dataType) for f in RAW_CHANNEL_LOG.fields])
    return snapshot_null_audit_report(log)


def video_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Not-null and primary-key violation counts of the stored videos."""
    return video_checks(_stored_videos(spark, data_dir))


def snapshot_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log checked against the snapshot table's constraints (times kept as text)."""
    return snapshot_checks(read_table(spark, data_dir, "channel_log"))


def videos_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post-load check: the ten channels with the most stored videos."""
    return videos_per_channel_report(_stored_videos(spark, data_dir))


def snapshots_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post-load check: the ten channels with the most stored snapshots."""
    return snapshots_per_channel_report(_stored_snapshots(spark, data_dir))


def publication_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post-load check: earliest and latest publication among stored videos."""
    use_utc(spark)
    return quality.publication_range(_stored_videos(spark, data_dir))


def view_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum and mean views of stored videos per channel."""
    return quality.view_stats(_stored_videos(spark, data_dir))


# ---- DuckDB SQL stating what the queries above return, used by the tests -------
# The surrogate id: 'sn' and the SHA-256 hex of the fixed-width time, '|' and the title.
_SNAPSHOT_ID = "'sn' || sha256(strftime(extracted_at, '%Y-%m-%d %H:%M:%S.%f') || '|' || channel_title)"

NEW_SNAPSHOTS_SQL = f"""
WITH b AS ({CLEAN_CHANNEL_LOG_SQL}),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY extracted_at, channel_title
      ORDER BY source_file NULLS FIRST, subscriber_count NULLS FIRST, video_count NULLS FIRST,
               view_count NULLS FIRST) AS n FROM b) WHERE n = 1)
SELECT {_SNAPSHOT_ID} AS snapshot_id, extracted_at, channel_title, subscriber_count, video_count, view_count
FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM stored_snapshots h
                  WHERE h.extracted_at = f.extracted_at AND h.channel_title = f.channel_title)
"""

HISTORY_PLUS_NEW_SNAPSHOTS_SQL = f"""
SELECT snapshot_id, extracted_at, channel_title, subscriber_count, video_count, view_count
FROM stored_snapshots
UNION ALL
SELECT * FROM ({NEW_SNAPSHOTS_SQL})
"""

SNAPSHOT_KEY_IDS_SQL = f"""
SELECT extracted_at, channel_title, {_SNAPSHOT_ID} AS snapshot_id
FROM (SELECT DISTINCT extracted_at, channel_title FROM ({CLEAN_CHANNEL_LOG_SQL}))
"""

_ORDER_ASC = ("extracted_at NULLS FIRST, source_file NULLS FIRST, view_count NULLS FIRST, "
              "like_count NULLS FIRST, comment_count NULLS FIRST")
_ORDER_DESC = ("extracted_at DESC NULLS LAST, source_file DESC NULLS LAST, view_count DESC NULLS LAST, "
               "like_count DESC NULLS LAST, comment_count DESC NULLS LAST")

MERGED_VIDEOS_SQL = f"""
WITH b AS ({CLEAN_VIDEOS_SQL}),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY {_ORDER_ASC}) AS n
                          FROM b) WHERE n = 1),
lasts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY {_ORDER_DESC}) AS n
                         FROM b) WHERE n = 1),
batch AS (
  SELECT f.video_id, f.extracted_at, f.channel_title, f.published_at, f.title,
         l.view_count, l.like_count, l.comment_count, f.duration_seconds, f.publish_hour,
         f.publish_weekday, f.weekday_name, l.engagement_rate, l.performance_class
  FROM firsts f JOIN lasts l USING (video_id))
SELECT s.video_id, s.extracted_at, s.channel_title, s.published_at, s.title,
       CASE WHEN b.video_id IS NULL THEN s.view_count ELSE b.view_count END AS view_count,
       CASE WHEN b.video_id IS NULL THEN s.like_count ELSE b.like_count END AS like_count,
       CASE WHEN b.video_id IS NULL THEN s.comment_count ELSE b.comment_count END AS comment_count,
       s.duration_seconds, s.publish_hour, s.publish_weekday, s.weekday_name,
       CASE WHEN b.video_id IS NULL THEN s.engagement_rate ELSE b.engagement_rate END AS engagement_rate,
       CASE WHEN b.video_id IS NULL THEN s.performance_class ELSE b.performance_class END AS performance_class
FROM stored_videos s LEFT JOIN batch b USING (video_id)
UNION ALL
SELECT b.* FROM batch b WHERE NOT EXISTS (SELECT 1 FROM stored_videos s WHERE s.video_id = b.video_id)
"""

BATCH_ROW_COUNTS_SQL = """
SELECT 'video_extracts' AS table_name, count(*) AS rows, count(*) = 0 AS empty FROM video_extracts
UNION ALL
SELECT 'channel_log', count(*), count(*) = 0 FROM channel_log
"""

MISSING_VIDEO_FIELDS_SQL = """
WITH bad AS (SELECT video_id, extracted_at, channel_title, published_at, source_file FROM video_extracts
             WHERE channel_title IS NULL OR extracted_at IS NULL OR published_at IS NULL)
SELECT *, (SELECT count(*) FROM bad) AS offending FROM bad
ORDER BY video_id NULLS FIRST, extracted_at NULLS FIRST, source_file NULLS FIRST LIMIT 5
"""

MISSING_SNAPSHOT_FIELDS_SQL = """
WITH bad AS (SELECT extracted_at, channel_title, source_file FROM channel_log
             WHERE channel_title IS NULL OR extracted_at IS NULL
                OR NOT regexp_full_match(extracted_at, '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}$')
                OR try_strptime(extracted_at, '%Y-%m-%d %H:%M:%S') IS NULL)
SELECT *, (SELECT count(*) FROM bad) AS offending FROM bad
ORDER BY source_file NULLS FIRST, extracted_at NULLS FIRST, channel_title NULLS FIRST LIMIT 5
"""

VIDEO_CONSTRAINT_COUNTS_SQL = """
SELECT 'not_null' AS constraint_type, 'video_id' AS column_name, count(*) FILTER (WHERE video_id IS NULL) AS violations FROM stored_videos
UNION ALL SELECT 'not_null', 'extracted_at', count(*) FILTER (WHERE extracted_at IS NULL) FROM stored_videos
UNION ALL SELECT 'not_null', 'channel_title', count(*) FILTER (WHERE channel_title IS NULL) FROM stored_videos
UNION ALL SELECT 'not_null', 'published_at', count(*) FILTER (WHERE published_at IS NULL) FROM stored_videos
UNION ALL SELECT 'primary_key', 'video_id', count(*) - count(DISTINCT video_id) FROM stored_videos
"""

RAW_LOG_CONSTRAINT_COUNTS_SQL = """
SELECT 'not_null' AS constraint_type, 'extracted_at' AS column_name, count(*) FILTER (WHERE extracted_at IS NULL) AS violations FROM channel_log
UNION ALL SELECT 'not_null', 'channel_title', count(*) FILTER (WHERE channel_title IS NULL) FROM channel_log
UNION ALL SELECT 'unique', 'extracted_at,channel_title',
       count(*) FILTER (WHERE extracted_at IS NOT NULL AND channel_title IS NOT NULL)
       - (SELECT count(*) FROM (SELECT DISTINCT extracted_at, channel_title FROM channel_log
                                WHERE extracted_at IS NOT NULL AND channel_title IS NOT NULL))
FROM channel_log
"""


def _top_channels_sql(table: str, measure: str) -> str:
    return f"""
WITH c AS (SELECT channel_title, count(*) AS {measure} FROM {table} GROUP BY ALL),
r AS (SELECT CAST(row_number() OVER (ORDER BY {measure} DESC, channel_title) AS INTEGER) AS rank,
             channel_title, {measure}, greatest(count(*) OVER () - 10, 0) AS remaining_channels FROM c)
SELECT rank, channel_title, {measure}, CAST(remaining_channels AS BIGINT) AS remaining_channels
FROM r WHERE rank <= 10
"""


TOP_CHANNELS_BY_VIDEOS_SQL = _top_channels_sql("stored_videos", "videos")
TOP_CHANNELS_BY_SNAPSHOTS_SQL = _top_channels_sql("stored_snapshots", "snapshots")

PUBLICATION_SPAN_SQL = """
SELECT min(published_at) AS earliest, max(published_at) AS latest, count(*) AS videos FROM stored_videos
"""

VIEWS_PER_CHANNEL_STATS_SQL = """
SELECT channel_title, count(*) AS videos, min(view_count) AS min_views, max(view_count) AS max_views,
       avg(view_count) AS mean_views
FROM stored_videos GROUP BY ALL
"""
