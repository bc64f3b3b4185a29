"""Announce videos once, when a newly landed file first shows them to be viral."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vidlens.operators.cleaning import type_videos
from vidlens.operators.outliers import shared_fences
from vidlens.operators.quantiles import iqr_fences
from vidlens.plans.transform import CLEAN_VIDEOS_SQL, BATCH_FENCES_SQL
from vidlens.schemas import RAW_VIDEOS
from vidlens.session import materialize, use_utc
from vidlens.sources.warehouse import AppendOnlyTable
from vidlens.streaming.ingest import read_landing, stream_tag

ALERTS = ("video_id string, source_file string, extracted_at timestamp_ntz, channel_title string, title string, "
          "view_count bigint, upper_fence double")


def viral_videos(raw: DataFrame) -> DataFrame:
    """One alert per video that is above the upper view fence of any landed file in ``raw``.

    The first such file counts, and in it the earliest extraction (null last), then the most views.
    """
    typed = materialize(type_videos(raw).rows, "typed-videos")
    fences = shared_fences(iqr_fences(typed, "view_count", by=["source_file"]).select("source_file", F.col("upper").alias("upper_fence")))
    order = F.struct("source_file", F.col("extracted_at").isNull().alias("undated"), "extracted_at", (-F.col("view_count")).alias("fewer"),
                     "channel_title", "title", "view_count", "upper_fence")
    viral = typed.join(fences, "source_file").where(F.col("view_count") > F.col("upper_fence"))
    first = viral.groupBy("video_id").agg(F.min(order).alias("_first"))
    return first.select("video_id", *(f"_first.{c}" for c in ("source_file", "extracted_at", "channel_title", "title", "view_count", "upper_fence")))


def viral_alerts_stream(spark: SparkSession, landing: str, alerts: AppendOnlyTable, checkpoint: str, fmt: str = "csv",
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append an alert for every video that landed files show to be viral for the first time.

    The table of alerts is what the job remembers: a video in it is never announced again. A micro-batch that Spark
    replays after a failure finds its part published and adds nothing.
    """
    use_utc(spark)

    def apply(batch: DataFrame, batch_id: int) -> None:
        part = f"{stream_tag(checkpoint)}-{batch_id:09d}"
        if not alerts.has_part(part):
            known = alerts.read(schema=ALERTS).select("video_id")
            alerts.publish(alerts.stage(viral_videos(batch).join(known, "video_id", "left_anti"), part))

    stream = read_landing(spark, landing, RAW_VIDEOS, fmt, max_files_per_trigger)
    return stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


FIRST_VIRAL_ROWS_SQL = f"""
WITH clean AS ({CLEAN_VIDEOS_SQL}), fences AS ({BATCH_FENCES_SQL}),
placed AS (
  SELECT clean.*, upper AS upper_fence, row_number() OVER (
    PARTITION BY video_id ORDER BY source_file, extracted_at NULLS LAST, view_count DESC, channel_title NULLS FIRST, title NULLS FIRST) AS place
  FROM clean JOIN fences USING (source_file) WHERE performance_class = 'viral')
SELECT video_id, source_file, extracted_at, channel_title, title, view_count, upper_fence FROM placed WHERE place = 1
"""
