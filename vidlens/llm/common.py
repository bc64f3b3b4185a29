"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words are runs of anything but ASCII white space; bytes.split() cuts UTF-8 the same way.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class Memo(dict):
    """Values by key, made on first use. When it holds ``most`` keys, the later half goes: what was
    met first tends to be what is most frequent. Keys of over ``longest`` characters are not kept: in
    texts without spaces a word can be a whole text."""

    def __init__(self, make: Callable, most: int = 400_000, longest: int = 100):
        super().__init__()
        self.make, self.most, self.longest = make, most, longest

    def __missing__(self, key):
        if len(key) > self.longest:
            return self.make(key)
        if len(self) >= self.most:
            for old in list(self)[self.most // 2:]:
                del self[old]
        value = self[key] = self.make(key)
        return value


def small_batches(spark: SparkSession, rows: int = 500) -> None:
    """Hand texts to Python workers in batches of at most ``rows``, so that long ones fit in memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def map_batches(df: DataFrame, make: Callable[[], Callable], schema: str) -> DataFrame:
    """``mapInPandas`` with state: ``make()`` runs once a task and returns the function for a batch."""
    small_batches(df.sparkSession)

    def run(batches: Iterator) -> Iterator:
        work = make()
        for batch in batches:
            yield work(batch)

    return df.mapInPandas(run, schema)


def whole_row(docs: DataFrame) -> Column:
    """All columns of a row as one column ``_row``, so that their names can't clash with an operator's own."""
    return F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row")


def other_columns(docs: DataFrame, *apart: str) -> Column:
    """All columns but ``apart`` as one column ``_row``, so that long texts kept beside it are not carried twice."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in apart]
    return F.struct(*(others or [F.lit(True).alias("none")])).alias("_row")


def from_other_columns(docs: DataFrame, *apart: str) -> list[Column]:
    """The columns of ``docs``, in order, from ``apart`` and the ``_row`` that :func:`other_columns` made."""
    return [F.col(c) if c in apart else F.col(f"_row.`{c}`") for c in docs.columns]


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: unsigned integers in, well-spread ones out."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def fold(doc_id: str, folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, by a checksum of its id."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds


def most_frequent(table: DataFrame, count: str, most: int) -> DataFrame:
    """The rows of ``table`` whose ``count`` (1 or more) is highest: all above some limit, ``most`` rows at most.

    The limit comes from a histogram with about 600 steps, so nothing is sorted and no partition sends rows
    that are not used.
    """
    step = F.floor(F.log2(count) * 10)
    sizes = table.groupBy(step.alias("step")).agg(F.count("*").alias("rows"), F.min(count).alias("least")).collect()
    limit, rows = None, 0
    for size in sorted(sizes, key=lambda size: -size["step"]):
        rows += size["rows"]
        if rows > most:
            break
        limit = size["least"]
    return table.where(F.lit(False) if limit is None else F.col(count) >= limit)
