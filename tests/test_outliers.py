"""Exact quantiles and outlier labels against brute-force values."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from vidlens.operators.outliers import classify_outliers, outlier_slice
from vidlens.operators.quantiles import approx_iqr_fences, exact_percentiles, iqr_fences


def _fences(spark, values, by=None):
    rows = [(by or "b", v) for v in values]
    df = spark.createDataFrame(rows, "g string, v bigint")
    return iqr_fences(df, "v", by=["g"]).collect()


def test_fences_of_hand_cases(spark):
    f = _fences(spark, [69, 70, 100, 100, 105, 108, 110, 112, 115, 120, 120, 150, 151])[0]
    assert (f.q1, f.q3, f.lower, f.upper, f.rows) == (100.0, 120.0, 70.0, 150.0, 13)
    f = _fences(spark, [1, 2, 3, 10])[0]
    assert (f.q1, f.q3, f.upper) == (1.75, 4.75, 9.25)


def test_labels_are_strict(spark):
    views = [69, 70, 100, 100, 105, 108, 110, 112, 115, 120, 120, 150, 151]
    df = spark.createDataFrame([(f"v{i}", "b", v) for i, v in enumerate(views)], "video_id string, g string, view_count bigint")
    fences = iqr_fences(df, "view_count", by=["g"])
    out = {r.view_count: r.performance_class for r in classify_outliers(df, fences, by=["g"]).collect()}
    assert out[69] == "bajo" and out[151] == "viral"
    assert out[70] == "normal" and out[150] == "normal"
    viral = outlier_slice(df.drop("g"), "viral").collect()
    assert [r.view_count for r in viral] == [151]


def test_single_and_equal_rows_are_normal(spark):
    df = spark.createDataFrame([("a", 5), ("b", 5), ("c", 5)], "video_id string, view_count bigint")
    assert {r.performance_class for r in outlier_slice(df, "normal").collect()} == {"normal"}
    one = spark.createDataFrame([("a", 7)], "video_id string, view_count bigint")
    assert outlier_slice(one, "normal").count() == 1


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_percentiles_match_numpy(spark, seed):
    rng = random.Random(seed)
    groups = {"hot": [rng.randint(0, 10_000_000) for _ in range(5000)],
              "small": [rng.choice([0, 1, 2, 3, 1 << 40]) for _ in range(37)],
              "neg": [rng.uniform(-1e6, 1e6) for _ in range(999)],
              "one": [42.0]}
    rows = [(g, float(v)) for g, vs in groups.items() for v in vs] + [("hot", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {r.g: r for r in exact_percentiles(df, "v", probs, by=["g"]).collect()}
    for g, vs in groups.items():
        want = np.quantile(np.array(vs, dtype=float), probs, method="linear")
        assert got[g].rows == len(vs)
        assert [got[g][f"p{int(round(p * 100))}"] for p in probs] == pytest.approx(list(want), rel=1e-12)


def test_global_percentiles_without_groups(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 10]], "v double")
    r = exact_percentiles(df, "v", [0.25, 0.75], names=["q1", "q3"]).collect()[0]
    assert (r.q1, r.q3, r.rows) == (1.75, 4.75, 4)


def test_approx_fences_rank_error(spark):
    vals = list(range(10_000))
    df = spark.createDataFrame([(v,) for v in vals], "view_count bigint")
    r = approx_iqr_fences(df, "view_count").collect()[0]
    n = len(vals)
    for p, q in [(0.25, r.q1), (0.75, r.q3)]:
        below = sum(1 for v in vals if v < q)
        at_or_below = sum(1 for v in vals if v <= q)
        assert below <= (p + 0.01) * n and at_or_below >= (p - 0.01) * n
    assert r.rows == n and r.upper == pytest.approx(r.q3 + 1.5 * (r.q3 - r.q1))


def test_fences_do_not_depend_on_partitioning(spark):
    rows = [("b", v) for v in range(1000)]
    df = spark.createDataFrame(rows, "g string, v bigint")
    a = iqr_fences(df.repartition(1), "v", by=["g"]).collect()
    b = iqr_fences(df.repartition(13, F.col("v")), "v", by=["g"]).collect()
    assert a == b


def test_infinite_values_take_the_ends(spark):
    rows = [(float(v),) for v in range(1, 10)] + [(float("inf"),), (float("-inf"),), (float("nan"),)]
    df = spark.createDataFrame(rows, "v double")
    r = exact_percentiles(df, "v", [0.0, 0.5, 1.0]).collect()[0]
    assert (r.rows, r.p0, r.p50, r.p100) == (11, float("-inf"), 5.0, float("inf"))


def test_finer_buckets_give_the_same_answer(spark):
    rows = [(float(v) / 1000.0,) for v in range(5000)]
    df = spark.createDataFrame(rows, "v double")
    a = exact_percentiles(df, "v", [0.25, 0.5, 0.75]).collect()
    b = exact_percentiles(df, "v", [0.25, 0.5, 0.75], mantissa_buckets=1 << 16).collect()
    assert a == b


def test_values_crowded_into_one_bucket(spark):
    vals = [1.0 + i * 1e-9 for i in range(4000)] + [1.0 + i * 1e-12 for i in range(3000)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    probs = [0.1, 0.25, 0.5, 0.75, 0.9]
    got = exact_percentiles(df, "v", probs).collect()[0]
    want = np.quantile(np.array(vals), probs, method="linear")
    assert [got[f"p{int(round(p * 100))}"] for p in probs] == pytest.approx(list(want), rel=1e-15)
