"""Load checks: empty inputs, constraints, null audits and post-load summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class EmptyInputError(ValueError):
    """An incoming batch holds no rows, so nothing may be written."""


class ConstraintError(ValueError):
    """A table would violate its not-null or key constraints."""


def row_counts(spark: SparkSession, inputs: dict[str, DataFrame]) -> DataFrame:
    """One row per named input: its row count and whether it is empty."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in inputs.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "rows", (F.col("rows") == 0).alias("empty"))


def require_rows(inputs: dict[str, DataFrame]) -> None:
    """Fail before any write when an input is empty (a cheap existence probe each)."""
    empty = [name for name, df in inputs.items() if df.isEmpty()]
    if empty:
        raise EmptyInputError(f"empty input: {', '.join(empty)}")


def constraint_violations(df: DataFrame, not_null: Sequence[str], key: Sequence[str],
                          key_type: str = "primary_key") -> DataFrame:
    """Violation counts of not-null constraints and one key constraint, in one pass.

    For a primary key a null key value is a violation; for a unique
    constraint rows with a null in the key are exempt. Either way the rest is
    rows minus distinct key values. ``count_distinct`` ignores rows with a
    null in any of its columns, which is exactly the set of exempt rows.
    """
    key_cols = [F.col(c) for c in key]
    any_null = None
    for c in key_cols:
        any_null = c.isNull() if any_null is None else (any_null | c.isNull())
    if key_type == "primary_key":
        keyed_rows = F.count(F.lit(1))
    else:
        keyed_rows = F.count_if(~any_null)
    aggs = [F.count_if(F.col(c).isNull()).alias(f"nn_{i}") for i, c in enumerate(not_null)]
    aggs += [(keyed_rows - F.count_distinct(*key_cols)).alias("key_violations")]
    counts = df.agg(*aggs)
    rows = [F.struct(F.lit("not_null").alias("constraint_type"), F.lit(c).alias("column_name"),
                     F.col(f"nn_{i}").alias("violations")) for i, c in enumerate(not_null)]
    rows.append(F.struct(F.lit(key_type).alias("constraint_type"),
                         F.lit(",".join(key)).alias("column_name"),
                         F.col("key_violations").alias("violations")))
    return counts.select(F.inline(F.array(*rows)))


def check_constraints(violations: DataFrame, table: str) -> None:
    """Raise if any constraint of ``table`` is violated (reads a handful of rows)."""
    bad = violations.where(F.col("violations") > 0).collect()
    if bad:
        detail = ", ".join(f"{r.constraint_type}({r.column_name})={r.violations}" for r in bad)
        raise ConstraintError(f"{table}: {detail}")


def null_audit(df: DataFrame, columns: Sequence[str], order: Sequence[Column | str],
               sample: int = 5, keep: Sequence[str] | None = None,
               offending: Column | None = None) -> DataFrame:
    """The first ``sample`` offending rows in ``order``, each with the offending total.

    A row offends when any of ``columns`` is null (or when ``offending`` is
    true, if given). The sample is a top-k (no global sort); the total is an
    aggregate attached as a scalar subquery. No rows when nothing offends.
    """
    cond = offending
    if cond is None:
        for c in columns:
            cond = F.col(c).isNull() if cond is None else (cond | F.col(c).isNull())
    bad = df.where(cond)
    total = bad.agg(F.count(F.lit(1))).scalar()
    keep = list(keep) if keep else df.columns
    return bad.orderBy(*order).limit(sample).select(*keep, total.alias("offending"))


def top_with_remainder(counts: DataFrame, measure: str, key: str = "channel_title",
                       n: int = 10) -> DataFrame:
    """Top ``n`` keys by ``measure`` (ties by key, code point order) plus how many are left out."""
    remaining = counts.agg(F.greatest(F.count(F.lit(1)) - n, F.lit(0))).scalar()
    top = counts.orderBy(F.col(measure).desc(), F.col(key).asc()).limit(n)
    # The window sees only the n rows left after the top-k.
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col(measure).desc(), F.col(key).asc())))
    return ranked.select(F.col("rank").cast("int"), key, measure, remaining.cast("long").alias("remaining_channels"))


def count_per(df: DataFrame, key: str, measure: str) -> DataFrame:
    """Rows per distinct value of ``key``."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(measure))


def publication_range(videos: DataFrame) -> DataFrame:
    """Earliest and latest publication and the row count; one row even when empty."""
    return videos.agg(F.min("published_at").alias("earliest"),
                      F.max("published_at").alias("latest"),
                      F.count(F.lit(1)).alias("videos"))


def view_stats(videos: DataFrame, key: str = "channel_title") -> DataFrame:
    """Rows and min, max and mean of non-null views per channel."""
    return videos.groupBy(key).agg(F.count(F.lit(1)).alias("videos"),
                                   F.min("view_count").alias("min_views"),
                                   F.max("view_count").alias("max_views"),
                                   F.avg("view_count").alias("mean_views"))
