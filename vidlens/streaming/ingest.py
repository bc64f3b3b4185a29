"""Incremental ingestion of landed files with Structured Streaming.

Both jobs read a landing folder as a file stream with an explicit schema,
record progress in a checkpoint folder, and apply every micro-batch through
``foreachBatch`` idempotently: a micro-batch that Spark replays after a
failure changes nothing. There is no
watermark: a late row of any age is accepted, and the target table itself
is the state.

``trigger(availableNow=True)`` consumes everything that has landed and then
stops, which suits a weekly schedule; the same job can run continuously with
a processing-time trigger instead.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vidlens.operators import cleaning, merge
from vidlens.plans.load import stage_merged
from vidlens.schemas import RAW_CHANNEL_LOG, RAW_VIDEOS, STORED_SNAPSHOTS
from vidlens.session import use_utc
from vidlens.sources.files import CSV_OPTIONS, READ_ONLY
from vidlens.sources.warehouse import AppendOnlyTable, VersionedTable


def read_landing(spark: SparkSession, landing: str, schema, fmt: str,
                  max_files_per_trigger: int | None) -> DataFrame:
    """New files of ``landing`` as a stream.

    Fences are computed per ``source_file``, so all its rows must come in one micro-batch. Where they are written as
    several part files, leave ``max_files_per_trigger`` unset: a run then takes all that has landed in one step.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "csv":
        return reader.options(**CSV_OPTIONS, **READ_ONLY).csv(landing)
    return reader.parquet(landing)


def stream_tag(checkpoint: str) -> str:
    """Parts written by one stream are named after its checkpoint, so two streams never collide."""
    return hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:10]


def _write_quarantine(rows: DataFrame, path: str | None, batch_id: int) -> None:
    if path:
        rows.write.mode("overwrite").parquet(f"{path}/batch={batch_id:09d}")


def ingest_snapshots_stream(spark: SparkSession, landing: str, history: AppendOnlyTable,
                            checkpoint: str, quarantine: str | None = None, fmt: str = "csv",
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append the snapshots of newly landed channel-log files, once per key.

    The earliest landing file wins a key, as in the batch job, in whatever
    order and grouping the files arrive. Read the result with
    :func:`vidlens.operators.merge.snapshot_table`.
    """
    use_utc(spark)
    tag = stream_tag(checkpoint)

    def apply(batch: DataFrame, batch_id: int) -> None:
        part = f"{tag}-{batch_id:09d}"
        if history.has_part(part):
            return
        cleaned = cleaning.clean_channel_log(batch)
        _write_quarantine(cleaned.quarantined, quarantine, batch_id)
        new = merge.snapshots_to_store(history.read(schema=STORED_SNAPSHOTS), cleaned.rows)
        history.publish(history.stage(new, part))

    stream = read_landing(spark, landing, RAW_CHANNEL_LOG, fmt, max_files_per_trigger)
    return (stream.writeStream.foreachBatch(apply)
                  .option("checkpointLocation", checkpoint)
                  .trigger(availableNow=True).start())


def ingest_videos_stream(spark: SparkSession, landing: str, videos: VersionedTable, checkpoint: str,
                         quarantine: str | None = None, fmt: str = "csv",
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Fold newly landed extract files into the current-state videos table.

    Every landed file is one batch for cleaning, so outlier fences are
    computed per file and never depend on how files group into micro-batches.
    The table is that of the batch load: each continues from what the other
    left. Every micro-batch adds a version, whatever its number, so a
    stream with a new checkpoint folder continues an existing table. The merge
    is idempotent and independent of order: a replayed micro-batch changes
    nothing, and a late file never rolls metrics back past a newer row.
    """
    use_utc(spark)

    def apply(batch: DataFrame, batch_id: int) -> None:
        cleaned = cleaning.clean_videos(batch)
        _write_quarantine(cleaned.quarantined, quarantine, batch_id)
        staged, _ = stage_merged(videos, cleaned.rows)
        videos.publish(staged)

    stream = read_landing(spark, landing, RAW_VIDEOS, fmt, max_files_per_trigger)
    return (stream.writeStream.foreachBatch(apply)
                  .option("checkpointLocation", checkpoint)
                  .trigger(availableNow=True).start())
