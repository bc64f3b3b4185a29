"""Links within buckets."""

from pyspark.sql import functions as F

from vidlens.llm.buckets import links_within, with_both_ends
from vidlens.operators.components import connected_components


def test_links_connect_bucket_members_and_skip_lonely_ones(spark):
    # Numbers up to 40 share a bucket and are linked if they differ by 8; the others are alone in theirs.
    rows = [(n, 0 if n < 40 else n) for n in range(100)]
    asked, compared = [], []

    def checker(near):
        asked.extend(r.content for r in near.collect())

        def linked(pairs):
            compared.append(pairs)
            return pairs.where(F.abs(F.col("a") - F.col("b")) == 8)
        return linked

    links = links_within(spark.createDataFrame(rows, "content long, bucket long"), checker)
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert sorted(asked) == list(range(40)) and len(compared) > 1
    assert all((roots[a] == roots[b]) == (a % 8 == b % 8) for a in range(40) for b in range(40))
    # Pairs are stored before they are compared: their number is then known, and few of them move few contents.
    assert all(len(pairs.inputFiles()) > 0 and "Aggregate" not in pairs._jdf.queryExecution().optimizedPlan().toString() for pairs in compared)


def test_both_ends_of_pairs(spark):
    contents = spark.createDataFrame([(n, f"t{n}") for n in range(9)], "content long, text string")
    pairs = spark.createDataFrame([(1, 2), (1, 3), (3, 8)], "a long, b long")
    found = with_both_ends(pairs, contents).select("a", "b", "row_a.text", F.col("row_b.text").alias("other")).collect()
    assert sorted(map(tuple, found)) == [(1, 2, "t1", "t2"), (1, 3, "t1", "t3"), (3, 8, "t3", "t8")]


def test_only_members_within_each_others_reach_are_compared(spark):
    # All share a bucket. Those of size 10 can be linked with each other and the largest ones with none.
    rows = [(n, 0, 10, 12) if n < 20 else (n, 0, 20, 12) for n in range(300)]
    compared = []

    def linked(pairs):
        compared.append(pairs.count())
        return pairs

    links = links_within(spark.createDataFrame(rows, "content long, bucket long, size long, most long"), lambda near: linked)
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert sorted(roots) == list(range(20)) and len(set(roots.values())) == 1
    assert sum(compared) == 19
