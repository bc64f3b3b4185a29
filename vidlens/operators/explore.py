"""Lookups, substring search, paging and reproducible sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidlens.operators.ranks import rows_between

# Most rows up to the end of a page that one task gathers and sorts.
TOP_ROWS = 100_000


def where_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; a null never matches."""
    return df.where(F.col(column) == F.lit(value))


def where_contains(df: DataFrame, column: str, text: str) -> DataFrame:
    """Rows whose ``column`` contains ``text``, case-sensitively; null never matches."""
    return df.where(F.col(column).contains(F.lit(text)))


def page(df: DataFrame, order: Sequence[Column], limit: int, offset: int = 0,
         position: str = "row_no") -> DataFrame:
    """One page of rows in a total order, each with its 1-based position.

    Spark plans ``orderBy(...).limit(offset + limit)`` as a per-partition
    top-k, so no global sort of the table is needed; the window then numbers
    only the rows kept. For a page that ends beyond :data:`TOP_ROWS` the table
    is sorted by range instead, and only the page itself is gathered.
    """
    if offset + limit > TOP_ROWS:
        return rows_between(df, order, offset, limit, position)
    head = df.orderBy(*order).limit(offset + limit)
    numbered = head.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("long"))
    return numbered.where(F.col(position) > offset)


def sample_entities(df: DataFrame, key: str, n: int = 1, seed: int = 0,
                    draw: str = "draw") -> DataFrame:
    """The ``n`` rows with the smallest MD5 of ``'<seed>:<key>'``, numbered from 1.

    The same seed always draws the same rows, in any partitioning.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    head = df.withColumn("_digest", digest).orderBy("_digest", key).limit(n)
    return (head.withColumn(draw, F.row_number().over(Window.orderBy("_digest", key)).cast("int"))
                .drop("_digest"))


def top_n_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int,
                    position: str = "position") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered from 1.

    ``row_number() <= n`` lets Spark cut each group while sorting
    (a window group limit), so no group is carried whole past the limit.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= n)


def latest_per_channel(videos: DataFrame, n: int = 400, key: str = "channel_title") -> DataFrame:
    """Each channel's newest ``n`` uploads when no listing order is at hand:
    latest publication first, ties by video id."""
    order = [F.col("published_at").desc_nulls_last(), F.col("video_id").asc()]
    return top_n_per_group(videos, [key], order, n)
