"""The transform step: raw extracts to typed, featured, labelled rows."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidlens.functions import (
    counter_from_text, duration_seconds_or_zero, engagement_rate, parse_instant,
    parse_wall_clock, publish_hour, publish_weekday, weekday_name,
)
from vidlens.operators.outliers import classify_outliers
from vidlens.operators.quantiles import iqr_fences
from vidlens.schemas import CLEAN_VIDEO_COLUMNS, RAW_CHANNEL_LOG, RAW_VIDEO_COLUMNS
from vidlens.session import materialize as materialize_table

LONG_FORM_SECONDS = 300


class Cleaned(NamedTuple):
    """Rows that passed, and rows set aside with the reason."""

    rows: DataFrame
    quarantined: DataFrame


def as_raw_videos(df: DataFrame) -> DataFrame:
    """Project a landed extract onto the all-text raw schema, by name."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in RAW_VIDEO_COLUMNS])


def long_form_only(raw: DataFrame, min_seconds: int = LONG_FORM_SECONDS,
                   duration: str = "duration") -> DataFrame:
    """Keep rows at least ``min_seconds`` long; null or invalid durations count as 0."""
    return raw.where(duration_seconds_or_zero(duration) >= min_seconds)


def type_videos(raw: DataFrame, min_seconds: int = LONG_FORM_SECONDS) -> Cleaned:
    """Typed long-form published rows (without the outlier label), and the quarantine.

    * Durations below ``min_seconds`` are dropped (null or invalid count as 0).
    * A null publication time drops the row; text that is not an ISO 8601
      instant sends it to quarantine.
    * Counters parse from decimal text; null, empty or bad text becomes 0.
    * Hour and weekday are in UTC; engagement is (likes + comments) / views.
    """
    rows = as_raw_videos(raw)
    rows = rows.withColumn("_seconds", duration_seconds_or_zero("duration"))
    rows = rows.where(F.col("_seconds") >= min_seconds)
    rows = rows.where(F.col("published_at").isNotNull())
    rows = rows.withColumn("_published", parse_instant("published_at"))
    quarantined = (rows.where(F.col("_published").isNull())
                       .select(*RAW_VIDEO_COLUMNS, F.lit("unparseable published_at").alias("reason")))
    kept = rows.where(F.col("_published").isNotNull())
    typed = kept.select(
        parse_wall_clock("extracted_at").alias("extracted_at"),
        "channel_title", "video_id",
        F.col("_published").alias("published_at"),
        "title",
        counter_from_text("view_count").alias("view_count"),
        counter_from_text("like_count").alias("like_count"),
        counter_from_text("comment_count").alias("comment_count"),
        F.col("_seconds").alias("duration_seconds"),
        publish_hour("_published").alias("publish_hour"),
        publish_weekday("_published").alias("publish_weekday"),
        "source_file",
    )
    typed = typed.select(
        "*",
        weekday_name("publish_weekday").alias("weekday_name"),
        engagement_rate("like_count", "comment_count", "view_count").alias("engagement_rate"),
    )
    return Cleaned(typed, quarantined)


def clean_videos(raw: DataFrame, min_seconds: int = LONG_FORM_SECONDS, k: float = 1.5,
                 batch: str = "source_file", materialize: bool = True) -> Cleaned:
    """Type raw video rows, keep long-form published ones, add features and labels.

    Typing is :func:`type_videos`. ``performance_class`` then compares views
    with exact IQR fences computed over the kept rows of the same landed
    batch, never over the stored table. Repeated rows stay repeated and text
    is not altered.

    The typed rows are read three times (two passes for the exact fences and
    one to label), so by default they are written once as Parquet under the
    shared checkpoint folder: the raw text is parsed once, the lineage is cut,
    and the fence passes read only the two columns they need.
    """
    typed, quarantined = type_videos(raw, min_seconds)
    if materialize:
        typed = materialize_table(typed, "typed-videos")
    return Cleaned(label_batches(typed, k, batch), quarantined)


def label_batches(typed: DataFrame, k: float = 1.5, batch: str = "source_file") -> DataFrame:
    """Label typed rows against exact view fences of their own landed batch."""
    fences = iqr_fences(typed, "view_count", k=k, by=[batch])
    return classify_outliers(typed, fences, by=[batch]).select(*CLEAN_VIDEO_COLUMNS)


def clean_channel_log(raw: DataFrame) -> Cleaned:
    """Type the raw channel log; rows whose time does not parse go to quarantine.

    Titles and counters are copied unchanged: null counters stay null and a
    trailing space makes a different channel.
    """
    rows = raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_CHANNEL_LOG.fields])
    rows = rows.withColumn("_ts", parse_wall_clock("extracted_at"))
    quarantined = (rows.where(F.col("_ts").isNull())
                       .select(*[f.name for f in RAW_CHANNEL_LOG.fields],
                               F.lit("unparseable extracted_at").alias("reason")))
    clean = rows.where(F.col("_ts").isNotNull()).select(
        F.col("_ts").alias("extracted_at"), "channel_title", "subscriber_count",
        "video_count", "view_count", "source_file")
    return Cleaned(clean, quarantined)


def stamp_batch(df: DataFrame, at, column: str = "extracted_at") -> DataFrame:
    """Add the extraction time of a run: a value passed in (never the clock, so a replay
    keeps its key) or a column such as a response's ``fetched_at``."""
    value = at if isinstance(at, Column) else F.lit(at)
    return df.withColumn(column, value)


def drop_unpublished(df: DataFrame, column: str = "published_at") -> DataFrame:
    """Drop rows with no publication time."""
    return df.where(F.col(column).isNotNull())


def combine_batches(*dfs: DataFrame) -> DataFrame:
    """Concatenate pages, channels or runs by column name, keeping duplicates."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
