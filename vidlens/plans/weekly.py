"""The scheduled weekly run: fetch, land, clean, merge and validate.

Stages run in order and the run stops at the first one that fails; a
failure names its stage. The fetch stage is a callable returning the landed
responses, so the same run works against the live API (``fetch_pages`` with
an HTTP transport) or against responses landed earlier.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vidlens.plans import extract, load
from vidlens.schemas import RAW_CHANNEL_LOG, RAW_VIDEOS, VIDEO_COLUMNS
from vidlens.session import new_run_folder, read_table, use_utc
from vidlens.sources.files import read_csv
from vidlens.sources.responses import require_channels
from vidlens.sources.warehouse import AppendOnlyTable, VersionedTable


class StageError(RuntimeError):
    """A stage of the weekly run failed; later stages did not run."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"stage {stage!r} failed: {cause}")
        self.stage, self.cause = stage, cause


def _stage(name: str, fn: Callable):
    try:
        return fn()
    except Exception as exc:
        raise StageError(name, exc) from exc


def weekly_run(spark: SparkSession, fetch: Callable[[], DataFrame], landing_root: str,
               warehouse_root: str, seed_videos: str | None = None,
               seed_snapshots: str | None = None, strict: bool = False) -> load.RefreshResult:
    """Run every stage; returns the refreshed tables and the validation reports.

    By default a failed channel response only drops that channel (and is
    reported with the rejected responses); ``strict`` stops the run at the
    fetch stage instead.
    """
    use_utc(spark)
    responses = _stage("fetch", fetch)
    if strict:
        _stage("fetch", lambda: require_channels(responses))
    raw_path, log_path = f"{landing_root}/raw_videos", f"{landing_root}/channel_log"
    landed = _stage("land", lambda: extract.land_extract(responses, raw_path, log_path,
                                                         f"{landing_root}/rejected"))
    raw = read_csv(spark, raw_path, RAW_VIDEOS)
    log = read_csv(spark, log_path, RAW_CHANNEL_LOG)
    videos = VersionedTable(spark, f"{warehouse_root}/videos", seed=seed_videos)
    snaps = AppendOnlyTable(spark, f"{warehouse_root}/snapshots", seed=seed_snapshots)
    result = _stage("load", lambda: load.refresh(spark, raw, log, videos, snaps))
    result.reports["rejected_responses"] = landed["rejected"]
    return result


def weekly_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly run over already landed responses, into a fresh warehouse seeded from the stored tables."""
    base = data_dir.rstrip("/")
    run = new_run_folder(spark, "weekly")
    result = weekly_run(spark, lambda: read_table(spark, data_dir, "api_responses"),
                        f"{run}/landing", f"{run}/warehouse",
                        seed_videos=f"{base}/stored_videos.parquet",
                        seed_snapshots=f"{base}/stored_snapshots.parquet")
    return result.videos.select(*VIDEO_COLUMNS)

