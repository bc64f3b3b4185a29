"""Keyed merges: the current-state videos table and the append-only channel history.

Videos
    A batch inserts new ids and, for known ids, refreshes only the metrics
    (views, likes, comments, engagement and class); nothing is deleted. Batch
    rows apply in order of ``(extracted_at, source_file)``, ties going to the
    larger view count. A new video takes its other columns from its first
    batch row and its metrics from its last.

    The merge is written as an associative fold so that a stream may apply
    files in any grouping: the state keeps, per video, the order key of the
    row its attributes came from and of the row its metrics came from
    (``_attr_key`` / ``_metric_key``, both null for rows loaded before any
    batch). Folding a late file therefore never rolls metrics back past a
    newer row, and a late older row can still supply a new video's
    first-seen attributes.

Snapshots
    Only unseen ``(extracted_at, channel_title)`` keys are added; the first
    write wins, so replaying a batch changes nothing. Stored rows keep their
    landing file, and the first write is the one from the earliest file,
    also if that file arrives late: its row is added, and readers take the
    earliest of each key (:func:`snapshot_table`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidlens.schemas import SNAPSHOT_COLUMNS, VIDEO_ATTRIBUTES, VIDEO_COLUMNS, VIDEO_METRICS

SNAPSHOT_KEY = ["extracted_at", "channel_title"]
_STATE_KEYS = ["_attr_key", "_metric_key"]


def batch_order_key() -> Column:
    """Order in which batch rows apply: extraction time, landing file, larger views last."""
    return F.struct(F.col("extracted_at").alias("t"), F.col("source_file").alias("f"),
                    F.col("view_count").alias("v"), F.col("like_count").alias("l"),
                    F.col("comment_count").alias("c"))


def as_video_state(videos: DataFrame) -> DataFrame:
    """A stored videos table as merge state. Without order keys, its rows predate every batch."""
    if set(_STATE_KEYS) <= set(videos.columns):
        return videos.select(*VIDEO_COLUMNS, *_STATE_KEYS)
    order_type = "struct<t: timestamp_ntz, f: string, v: bigint, l: bigint, c: bigint>"
    return videos.select(*VIDEO_COLUMNS, *[F.lit(None).cast(order_type).alias(k) for k in _STATE_KEYS])


def reduce_batch(batch: DataFrame) -> DataFrame:
    """One row per video: first row's attributes, last row's metrics, and their order keys.

    ``min_by`` / ``max_by`` combine map-side, so an id repeated across many
    runs costs a few aggregation buffers rather than a sorted group.
    """
    key = batch_order_key()
    return (batch.withColumn("_k", key)
                 .groupBy("video_id")
                 .agg(F.min_by(F.struct(*VIDEO_ATTRIBUTES), "_k").alias("_a"),
                      F.min("_k").alias("_attr_key"),
                      F.max_by(F.struct(*VIDEO_METRICS), "_k").alias("_m"),
                      F.max("_k").alias("_metric_key")))


def merge_video_state(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Fold a cleaned batch into the video state (see the module notes)."""
    b = reduce_batch(batch)
    s = state.select("video_id", F.struct(*VIDEO_ATTRIBUTES).alias("_sa"),
                     F.struct(*VIDEO_METRICS).alias("_sm"),
                     F.col("_attr_key").alias("_s_ak"), F.col("_metric_key").alias("_s_mk"),
                     F.lit(True).alias("_in_state"))
    j = s.join(b, on="video_id", how="full_outer")
    in_state = F.col("_in_state").isNotNull()
    in_batch = F.col("_attr_key").isNotNull()
    # Stored attributes win unless the state row itself came from a later batch row.
    take_batch_attrs = in_batch & (~in_state | (F.col("_s_ak").isNotNull()
                                                & (F.col("_attr_key") < F.col("_s_ak"))))
    take_batch_metrics = in_batch & (~in_state | F.col("_s_mk").isNull()
                                     | (F.col("_metric_key") >= F.col("_s_mk")))
    attrs = F.when(take_batch_attrs, F.col("_a")).otherwise(F.col("_sa"))
    metrics = F.when(take_batch_metrics, F.col("_m")).otherwise(F.col("_sm"))
    merged = j.select(
        "video_id", attrs.alias("_A"), metrics.alias("_M"),
        F.when(take_batch_attrs, F.col("_attr_key")).otherwise(F.col("_s_ak")).alias("_attr_key"),
        F.when(take_batch_metrics, F.col("_metric_key")).otherwise(F.col("_s_mk")).alias("_metric_key"))
    cols = {c: F.col(f"_A.{c}") for c in VIDEO_ATTRIBUTES}
    cols.update({c: F.col(f"_M.{c}") for c in VIDEO_METRICS})
    return merged.select("video_id", *[cols[c].alias(c) for c in VIDEO_COLUMNS[1:]], *_STATE_KEYS)


def video_table(state: DataFrame) -> DataFrame:
    """The public videos table: the state without its order keys."""
    return state.select(*VIDEO_COLUMNS)


def upsert_videos(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Current-state videos after applying ``batch`` to a stored table."""
    return video_table(merge_video_state(as_video_state(current), batch))


def snapshot_id(extracted_at: Column | str = "extracted_at",
                channel_title: Column | str = "channel_title") -> Column:
    """A surrogate id that depends only on the key.

    The time is rendered at fixed width, so time plus title encodes the key
    without ambiguity, and SHA-256 keeps different keys apart.
    """
    ts = F.col(extracted_at) if isinstance(extracted_at, str) else extracted_at
    title = F.col(channel_title) if isinstance(channel_title, str) else channel_title
    text = F.concat(F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit("|"), title)
    return F.concat(F.lit("sn"), F.sha2(text, 256))


def first_snapshot_per_key(batch: DataFrame) -> DataFrame:
    """One batch row per key: the earliest landing file, ties by the smallest counters, nulls first."""
    order = F.struct("source_file", "subscriber_count", "video_count", "view_count")
    return (batch.groupBy(*SNAPSHOT_KEY)
                 .agg(F.min_by(F.struct("subscriber_count", "video_count", "view_count"), order)
                       .alias("_r"))
                 .select(*SNAPSHOT_KEY, "_r.*"))


def new_snapshots(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Snapshot rows for keys absent from ``history``, with their ids."""
    firsts = first_snapshot_per_key(batch)
    unseen = firsts.join(history.select(*SNAPSHOT_KEY), on=SNAPSHOT_KEY, how="left_anti")
    return unseen.select(snapshot_id().alias("snapshot_id"), *SNAPSHOT_COLUMNS[1:])


def snapshot_table(stored: DataFrame) -> DataFrame:
    """The public history: of the stored rows of each key, the one from the earliest landing file."""
    first = F.min(F.struct("source_file", "subscriber_count", "video_count", "view_count", "snapshot_id")).alias("_r")
    return stored.groupBy(*SNAPSHOT_KEY).agg(first).select("_r.snapshot_id", *SNAPSHOT_KEY, *(f"_r.{c}" for c in SNAPSHOT_COLUMNS[3:]))


def snapshots_to_store(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch rows that the stored history lacks, or has only from later landing files, with id and file."""
    order = F.struct("source_file", "subscriber_count", "video_count", "view_count")
    known = stored.groupBy(*SNAPSHOT_KEY).agg(F.min(order).alias("_known"))
    firsts = batch.groupBy(*SNAPSHOT_KEY).agg(F.min(order).alias("_r")).join(known, SNAPSHOT_KEY, "left")
    return (firsts.where(F.col("_known").isNull() | (F.col("_r") < F.col("_known")))
                  .select(snapshot_id().alias("snapshot_id"), *SNAPSHOT_KEY, *(f"_r.{c}" for c in SNAPSHOT_COLUMNS[3:]), "_r.source_file"))


def append_snapshots(history: DataFrame, batch: DataFrame) -> DataFrame:
    """History unchanged plus one row per unseen key."""
    return history.select(*SNAPSHOT_COLUMNS).unionByName(new_snapshots(history, batch))


def assign_snapshot_ids(snapshots: DataFrame) -> DataFrame:
    """One row per distinct key with its stable surrogate id."""
    keys = snapshots.select(*SNAPSHOT_KEY).distinct()
    return keys.select(*SNAPSHOT_KEY, snapshot_id().alias("snapshot_id"))
