"""Row numbers in a total order, without gathering a table or a large group in one task.

A window without partitions numbers a whole table in one task, and one over groups holds a whole group.
Here the rows are sorted by range, so that every task has one stretch of the order, and written with their
place in it. How many rows lie before each stretch then follows from one count per stretch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidlens.session import materialize

# monotonically_increasing_id() keeps the partition above this bit and the row's place in it below.
_PLACE_BITS = 33
_PLACE_MASK = (1 << _PLACE_BITS) - 1


def _sorted_once(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``df`` in ``order``, written once, with ``_stretch`` and the 0-based ``_place`` in it."""
    rows = materialize(df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()), "ranks")
    return rows.withColumn("_stretch", F.shiftright("_id", _PLACE_BITS)).withColumn("_place", F.col("_id").bitwiseAND(F.lit(_PLACE_MASK)))


def number_rows(df: DataFrame, order: Sequence[Column], name: str, by: Sequence[str] = ()) -> DataFrame:
    """``df`` with each row's 1-based number in ``order`` as ``name``, counted within each group of ``by``.

    Null keys form a group. Rows that tie in ``order`` get different numbers, in no fixed order.
    """
    rows = _sorted_once(df, [*(F.col(c).asc() for c in by), *order])
    # One row per shuffle partition, so this window and the broadcast stay small whatever the table's size.
    counts = rows.groupBy("_stretch").agg(F.count("*").alias("_n"))
    before = counts.select("_stretch", (F.sum("_n").over(Window.orderBy("_stretch")) - F.col("_n")).alias("_before"))
    rows = rows.join(F.broadcast(before), "_stretch").withColumn(name, F.col("_before") + F.col("_place") + 1)
    if by:
        starts = rows.groupBy(*(F.col(c).alias(f"_by{i}") for i, c in enumerate(by))).agg((F.min(name) - 1).alias("_start"))
        same = [F.col(c).eqNullSafe(F.col(f"_by{i}")) for i, c in enumerate(by)]
        rows = rows.join(starts, same).withColumn(name, F.col(name) - F.col("_start"))
    return rows.select(*df.columns, name)


def rows_between(df: DataFrame, order: Sequence[Column], offset: int, limit: int, name: str) -> DataFrame:
    """Rows ``offset + 1`` to ``offset + limit`` of ``order``, numbered; the rows before them are counted, not gathered."""
    rows = _sorted_once(df, order)
    before, ids = 0, []
    for stretch, n in sorted(tuple(r) for r in rows.groupBy("_stretch").count().collect()):  # one row per shuffle partition
        low, high = max(offset - before, 0), min(offset + limit - before, n)
        if low < high:
            ids += [(stretch << _PLACE_BITS) + low, (stretch << _PLACE_BITS) + high - 1]
        before += n
    found = rows.where(F.col("_id").between(ids[0], ids[-1]) if ids else F.lit(False))
    return found.withColumn(name, F.row_number().over(Window.orderBy("_id")).cast("long") + offset).select(*df.columns, name)
