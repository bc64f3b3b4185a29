"""Exact and approximate quantiles that stay distributed.

``F.percentile`` keeps every value of a group in one aggregation buffer, so a
hot group (one batch holding a third of the rows) would land in one task.
:func:`exact_percentiles` instead finds the order statistics in two passes:

1. A histogram over value buckets. A bucket is a fixed relative range of the
   value (sign, binary exponent and the top 8 bits of the mantissa), so it
   needs no statistics up front and every bucket is a contiguous value range.
   The aggregation combines map-side, so hot groups cost no more than others.
2. Running counts over the (small) histogram locate the bucket holding each
   wanted rank; only the rows in those buckets are counted per distinct value
   to read the exact order statistic.

Quantiles interpolate linearly: for n sorted values the p-quantile sits at
0-based position p(n - 1), between its two neighbours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidlens.session import materialize

MANTISSA_BUCKETS = 256
_V = "_q_value"


# Exponent given to infinite values: above every finite double's binary exponent.
_INFINITE_EXPONENT = 1 << 20


def _bucket_key(v: Column, mantissa_buckets: int = MANTISSA_BUCKETS) -> list[Column]:
    """Three columns whose lexicographic order is monotone in ``v``."""
    a = F.abs(v)
    infinite = a == F.lit(float("inf"))
    e = F.when(infinite, F.lit(_INFINITE_EXPONENT)).otherwise(F.floor(F.log2(a)))
    m = F.when(infinite, F.lit(0)).otherwise(
        F.floor((a / F.pow(F.lit(2.0), e) - 1.0) * mantissa_buckets))
    sign = F.signum(v).cast("int")
    return [sign.alias("_q_s"),
            F.when(v == 0, 0).otherwise(e * sign).cast("long").alias("_q_e"),
            F.when(v == 0, 0).otherwise(m * sign).cast("long").alias("_q_m")]


_BUCKET = ["_q_s", "_q_e", "_q_m"]
# Extra mantissa bits that split one bucket into sub-buckets in the second pass.
SUB_BUCKET_BITS = 16
# Most target rows (two per wanted rank per group) that are broadcast.
MAX_BROADCAST_TARGETS = 1_000_000


def _sub_bucket(v: Column, mantissa_buckets: int) -> Column:
    """Position of ``v`` within its bucket, at SUB_BUCKET_BITS more bits; monotone inside a bucket."""
    a = F.abs(v)
    infinite = a == F.lit(float("inf"))
    e = F.floor(F.log2(a))
    fine = F.floor((a / F.pow(F.lit(2.0), e) - 1.0) * (mantissa_buckets << SUB_BUCKET_BITS))
    return F.when((v == 0) | infinite, F.lit(0)).otherwise(fine * F.signum(v)).cast("long")


def exact_percentiles(df: DataFrame, value: str | Column, probs: Sequence[float],
                      by: Sequence[str] = (), names: Sequence[str] | None = None,
                      mantissa_buckets: int = MANTISSA_BUCKETS) -> DataFrame:
    """Exact linearly interpolated percentiles of ``value`` per group.

    Returns one row per group holding at least one non-null value, with the
    group columns, ``rows`` (the number of non-null values) and one double
    column per probability, named by ``names`` (default ``p25``, ``p75`` ...).
    Values compare as doubles, which is exact for integers below 2**53; NaN
    is ignored like null.

    Memory per task: the histogram holds at most ``mantissa_buckets`` rows per
    binary exponent per group; the second pass orders at most 2**16 sub-bucket
    totals per wanted rank, then the distinct values of one sub-bucket (a
    relative range of 1/(``mantissa_buckets`` * 2**16)).
    """
    by = list(by)
    names = list(names) if names else [f"p{int(round(p * 100))}" for p in probs]
    value_col = F.col(value) if isinstance(value, str) else value
    vals = (df.select(*by, value_col.cast("double").alias(_V))
              .where(F.col(_V).isNotNull() & ~F.isnan(F.col(_V))))
    keyed = vals.select(*by, F.col(_V), *_bucket_key(F.col(_V), mantissa_buckets))

    # Pass 1: histogram of buckets, then running counts within each group.
    hist = keyed.groupBy(*by, *_BUCKET).agg(F.count(F.lit(1)).alias("_q_c"),
                                            F.min(_V).alias("_q_lo"))
    group_w = Window.partitionBy(*by)
    run_w = group_w.orderBy("_q_lo").rowsBetween(Window.unboundedPreceding, -1)
    hist = (hist.withColumn("_q_n", F.sum("_q_c").over(group_w))
                .withColumn("_q_before", F.coalesce(F.sum("_q_c").over(run_w), F.lit(0))))

    # Every wanted 0-based rank: floor and ceil of p(n - 1) for each p.
    wanted = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("_q_n") - 1)
        wanted.append(F.struct(F.lit(i).alias("k"), F.lit(0).alias("side"),
                               F.floor(pos).cast("long").alias("r")))
        wanted.append(F.struct(F.lit(i).alias("k"), F.lit(1).alias("side"),
                               F.ceil(pos).cast("long").alias("r")))
    targets = (hist.select(*by, *_BUCKET, "_q_n", "_q_before", "_q_c",
                           F.explode(F.array(*wanted)).alias("_q_t"))
                   .where((F.col("_q_t.r") >= F.col("_q_before"))
                          & (F.col("_q_t.r") < F.col("_q_before") + F.col("_q_c")))
                   .select(*by, *_BUCKET, "_q_n", F.col("_q_t.k").alias("_q_k"),
                           F.col("_q_t.side").alias("_q_side"),
                           (F.col("_q_t.r") - F.col("_q_before")).alias("_q_r")))

    # Pass 2: only rows in a target bucket, counted per distinct value and target
    # rank (a bucket holds at most a few targets). The value counts are rolled up into
    # sub-buckets (the next SUB_BUCKET_BITS mantissa bits) to find the sub-bucket holding
    # each rank, and only that sub-bucket's distinct values are ordered, so no window
    # holds more than a sliver of one bucket whatever the distribution.
    # The targets hold at most two rows per wanted rank per group. They are broadcast (grouped
    # ones behind a count), so rows are counted where they are and a hot group is never moved;
    # beyond the limit the join shuffles. The counts are read twice below, so they are written.
    if by:
        targets = materialize(targets, "quantile-targets")
    if not by or targets.count() <= MAX_BROADCAST_TARGETS:
        targets = F.broadcast(targets)
    in_targets = keyed.join(targets, on=[*by, *_BUCKET])
    target = [*by, *_BUCKET, "_q_n", "_q_k", "_q_side", "_q_r"]
    counts = materialize(in_targets.groupBy(*target, _V).agg(F.count(F.lit(1)).alias("_q_vc")), "quantile-counts")
    counts = counts.withColumn("_q_sub", _sub_bucket(F.col(_V), mantissa_buckets))
    subs = counts.groupBy(*target, "_q_sub").agg(F.sum("_q_vc").alias("_q_sc"),
                                                 F.min(_V).alias("_q_slo"))
    sub_w = (Window.partitionBy(*by, *_BUCKET, "_q_k", "_q_side").orderBy("_q_slo")
             .rowsBetween(Window.unboundedPreceding, -1))
    subs = subs.withColumn("_q_sbefore", F.coalesce(F.sum("_q_sc").over(sub_w), F.lit(0)))
    hit = (subs.where((F.col("_q_r") >= F.col("_q_sbefore"))
                      & (F.col("_q_r") < F.col("_q_sbefore") + F.col("_q_sc")))
               .select(*target, "_q_sub", (F.col("_q_r") - F.col("_q_sbefore")).alias("_q_sr")))
    in_sub = counts.join(hit, on=[*target, "_q_sub"])
    value_w = (Window.partitionBy(*by, *_BUCKET, "_q_k", "_q_side").orderBy(_V)
               .rowsBetween(Window.unboundedPreceding, -1))
    in_sub = in_sub.withColumn("_q_vbefore", F.coalesce(F.sum("_q_vc").over(value_w), F.lit(0)))
    picked = (in_sub.where((F.col("_q_sr") >= F.col("_q_vbefore"))
                           & (F.col("_q_sr") < F.col("_q_vbefore") + F.col("_q_vc")))
                    .select(*by, "_q_n", "_q_k", "_q_side", F.col(_V)))

    aggs = [F.max("_q_n").alias("rows")]
    for i in range(len(probs)):
        for side in (0, 1):
            aggs.append(F.max(F.when((F.col("_q_k") == i) & (F.col("_q_side") == side),
                                     F.col(_V))).alias(f"_q_{i}_{side}"))
    joined = picked.groupBy(*by).agg(*aggs) if by else picked.agg(*aggs)
    out = [*by, F.col("rows").cast("long").alias("rows")]
    for i, (p, name) in enumerate(zip(probs, names)):
        pos = F.lit(float(p)) * (F.col("rows") - 1)
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"_q_{i}_0"), F.col(f"_q_{i}_1")
        # Equal neighbours need no interpolation (and inf - inf would give NaN).
        out.append(F.when(lo == hi, lo).otherwise(lo + (hi - lo) * frac).alias(name))
    return joined.select(*out)


def iqr_fences(df: DataFrame, value: str | Column, k: float = 1.5,
               by: Sequence[str] = ()) -> DataFrame:
    """Exact interquartile fences: ``q1 - k*iqr`` and ``q3 + k*iqr`` per group."""
    q = exact_percentiles(df, value, [0.25, 0.75], by=by, names=["q1", "q3"])
    iqr = F.col("q3") - F.col("q1")
    return q.select(*by, "rows", "q1", "q3", iqr.alias("iqr"),
                    (F.col("q1") - F.lit(k) * iqr).alias("lower"),
                    (F.col("q3") + F.lit(k) * iqr).alias("upper"))


def approx_iqr_fences(df: DataFrame, value: str | Column, k: float = 1.5,
                      accuracy: int = 10000) -> DataFrame:
    """Approximate fences for very large inputs, on explicit request only.

    ``percentile_approx`` returns input values whose rank error is at most
    ``n / accuracy``; the default keeps it under 0.01% of the rows. ``rows``
    is exact.
    """
    value_col = F.col(value) if isinstance(value, str) else value
    q = df.agg(F.count(F.lit(1)).alias("rows"),
               F.percentile_approx(value_col, [0.25, 0.75], accuracy).alias("_q"))
    q1, q3 = F.col("_q")[0].cast("double"), F.col("_q")[1].cast("double")
    return q.select(F.col("rows"), q1.alias("q1"), q3.alias("q3"), (q3 - q1).alias("iqr"),
                    (q1 - F.lit(k) * (q3 - q1)).alias("lower"),
                    (q3 + F.lit(k) * (q3 - q1)).alias("upper"))
