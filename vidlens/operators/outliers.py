"""Outlier labels against interquartile fences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlens.operators.quantiles import iqr_fences
from vidlens.session import materialize

# Labels for values above the upper fence, inside the fences and below the lower fence.
VIRAL, NORMAL, LOW = "viral", "normal", "bajo"


def label(value, lower, upper):
    """Strict fences: a value on a fence is normal."""
    return (F.when(value > upper, F.lit(VIRAL))
             .when(value < lower, F.lit(LOW))
             .otherwise(F.lit(NORMAL)))


# Most fence rows (one per group) that are broadcast; a larger fence table is joined by shuffle.
MAX_BROADCAST_FENCES = 1_000_000


def shared_fences(fences: DataFrame) -> DataFrame:
    """``fences`` (one row per group) written once, and broadcast up to :data:`MAX_BROADCAST_FENCES` rows.

    A join with them then leaves the other side's rows where they are, however large a group is.
    """
    written = materialize(fences, "group-fences")
    return F.broadcast(written) if written.count() <= MAX_BROADCAST_FENCES else written


def classify_outliers(df: DataFrame, fences: DataFrame, by: Sequence[str] = (),
                      column: str = "view_count", out: str = "performance_class") -> DataFrame:
    """Add ``out``: viral above the upper fence, bajo below the lower, else normal.

    With no grouping the fences are one row and are attached as a scalar
    subquery. Per group, the fences (one row per group) are written once and
    counted: up to :data:`MAX_BROADCAST_FENCES` rows they are broadcast, so
    the labelled rows are never shuffled by group and a hot group costs
    nothing extra. Beyond that the join shuffles, and adaptive execution
    splits a hot group's partition.
    """
    value = F.coalesce(F.col(column), F.lit(0))
    if not by:
        # One scalar subquery holding both fences, referenced through one column.
        bounds = fences.select(F.struct("lower", "upper")).scalar()
        with_bounds = df.withColumn("_fences", bounds)
        return (with_bounds.withColumn(out, label(value, F.col("_fences.lower"), F.col("_fences.upper")))
                           .drop("_fences"))
    f = shared_fences(fences.select(*[F.col(c).alias(f"_f_{c}") for c in by], "lower", "upper"))
    cond = [df[c].eqNullSafe(f[f"_f_{c}"]) for c in by]
    joined = df.join(f, on=cond, how="left")
    return (joined.withColumn(out, label(value, F.col("lower"), F.col("upper")))
                  .drop(*[f"_f_{c}" for c in by], "lower", "upper"))


def global_view_fences(videos: DataFrame, k: float = 1.5) -> DataFrame:
    """Exact fences of views over a whole table, nulls counted as 0."""
    return iqr_fences(videos.select(F.coalesce(F.col("view_count"), F.lit(0)).alias("view_count")),
                      "view_count", k=k)


def relabel_videos(videos: DataFrame, k: float = 1.5) -> DataFrame:
    """Relabel every video against the global (not per channel) view fences."""
    return classify_outliers(videos, global_view_fences(videos, k))


def outlier_slice(videos: DataFrame, which: str = VIRAL, k: float = 1.5) -> DataFrame:
    """Rows whose global label equals ``which``; the subset follows the label exactly."""
    if which not in (VIRAL, NORMAL, LOW):
        raise ValueError(f"unknown class: {which}")
    return relabel_videos(videos, k).where(F.col("performance_class") == which)


def class_counts(videos: DataFrame) -> DataFrame:
    """Rows per stored label, null being a label of its own."""
    return videos.groupBy("performance_class").agg(F.count(F.lit(1)).alias("videos"))
