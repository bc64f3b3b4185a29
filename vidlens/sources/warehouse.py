"""Warehouse tables on plain Parquet folders, safe for one writer.

Parquet has no ``MERGE``, and a job must never overwrite the folder it is
reading. So:

* A **versioned table** (the current-state videos) writes every merge to a
  new folder, where it stays. It counts only once it is complete, validated
  and named by an empty marker file under ``_published``; readers take the
  highest published version.
* An **append-only table** (the channel history) adds one folder per applied
  batch in the same way. A batch id that is already published is skipped, so
  replays are no-ops.

Publishing never moves data, so it is one small write on any storage.

Both may start from a *seed*: an existing table (for example a previous
warehouse export) that is read as version 0 or as the first part.

Markers and folder listings go through Hadoop's FileSystem API, so the same code
works on a local disk, HDFS or an object store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

PUBLISHED = "_published"


class _FS:
    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self.root = self._Path(root)
        self.fs = self.root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, *parts: str):
        p = self.root
        for part in parts:
            p = self._Path(p, part)
        return p

    def published(self, prefix: str) -> dict[str, str]:
        """Folder by published name, for names such as ``v=000000001``."""
        if not self.fs.exists(self.path(PUBLISHED)):
            return {}
        folders = [status.getPath().getName() for status in self.fs.listStatus(self.path(PUBLISHED))]
        return {f.rsplit(".", 1)[0]: f for f in sorted(folders) if f.startswith(prefix)}

    def publish(self, folder: str) -> None:
        self.fs.create(self.path(PUBLISHED, folder), False).close()

    def delete_unpublished(self, folder: str) -> None:
        """Remove one folder that this run wrote and will not publish."""
        self.fs.delete(self.path(folder), True)


class VersionedTable:
    """A table whose every write is a new committed version."""

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None):
        self.spark, self.root, self.seed = spark, root.rstrip("/"), seed
        self._fs = _FS(spark, self.root)

    def versions(self) -> list[int]:
        return sorted(int(n.split("=", 1)[1]) for n in self._fs.published("v="))

    def latest(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def read(self, version: int | None = None, schema=None) -> DataFrame:
        """The given version, the latest one, or the seed when nothing is committed.

        A table with neither a version nor a seed reads as empty when its
        ``schema`` is given.
        """
        version = self.latest() if version is None else version
        if version is None:
            if self.seed is None:
                if schema is None:
                    raise FileNotFoundError(f"no committed version under {self.root}")
                return self.spark.createDataFrame([], schema)
            return self.spark.read.parquet(self.seed)
        return self.read_staged(self._fs.published("v=")[f"v={version:09d}"])

    def stage(self, df: DataFrame, version: int, sort_within: list[str] | None = None) -> str:
        """Write ``df`` as an unpublished version; returns its folder.

        ``sort_within`` sorts each file by those columns (a local sort, no
        shuffle), so Parquet statistics let filters on them skip row groups.
        """
        name = f"v={version:09d}.{uuid.uuid4().hex[:8]}"
        if sort_within:
            df = df.sortWithinPartitions(*sort_within)
        df.write.mode("errorifexists").parquet(f"{self.root}/{name}")
        return name

    def read_staged(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}")

    def publish(self, name: str) -> None:
        self._fs.publish(name)

    def discard(self, name: str) -> None:
        """Drop a version staged in this run that failed its checks."""
        self._fs.delete_unpublished(name)


class AppendOnlyTable:
    """A table that only grows by committed parts, one per applied batch."""

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None):
        self.spark, self.root, self.seed = spark, root.rstrip("/"), seed
        self._fs = _FS(spark, self.root)

    def parts(self) -> list[str]:
        return sorted(self._fs.published("part="))

    def has_part(self, part_id: str) -> bool:
        return f"part={part_id}" in self.parts()

    def read(self, schema=None) -> DataFrame:
        """Seed plus every committed part."""
        paths = ([self.seed] if self.seed else []) + [f"{self.root}/{p}" for p in self._fs.published("part=").values()]
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"nothing committed under {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*paths)

    def stage(self, df: DataFrame, part_id: str) -> str:
        name = f"part={part_id}.{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(f"{self.root}/{name}")
        return name

    def read_staged(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}")

    def publish(self, name: str) -> None:
        self._fs.publish(name)

    def discard(self, name: str) -> None:
        """Drop a part staged in this run that failed its checks."""
        self._fs.delete_unpublished(name)
