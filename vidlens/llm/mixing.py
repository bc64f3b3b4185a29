"""Mix sources to target weights: which documents a training run reads, how often, in which shard.

Every source is cut into blocks of documents by a hash. Its target decides how many blocks are drawn,
in a permuted order, once more from the start when all were drawn. The draws are dealt to output
shards by a splitting tree: at each node the draws of all sources are divided between the two halves
of the shards by a multivariate hypergeometric draw. Quotas therefore add up exactly, shards are
disjoint and each looks like a random sample of the mix. A shard follows its own path down the tree,
so no process holds the whole tree, and the same seed gives the same mix.

What to take is planned from the sizes alone. The plan has a row for each block, so it comes to the
documents, and texts move only once: to their shards.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vidlens.llm.common import WORD_PATTERN
from vidlens.session import materialize, read_table

WEIGHTS = (5, 2, 1)
SHARE = 1.5  # of all words
MOST_REPEATS = 2
BLOCK_WORDS, SHARD_WORDS = 100_000, 5_000_000


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source_no`` and ``target`` for each row of ``sizes`` (``source``, ``source_size``).

    Sources in code point order, null last, get the weights in turn. No target exceeds
    ``MOST_REPEATS`` times its source; what is cut off is shared among the others by weight. The
    common rate per weight is the highest that any number of capped sources leaves for the rest.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), ((F.col("source_no") - 1) % len(WEIGHTS) + 1).cast("int"))
    rows = (sizes.withColumn("source_no", F.row_number().over(by_name)).withColumn("weight", weight)
            .withColumn("cap", F.col("source_size") * float(MOST_REPEATS)))
    rising = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    everything = Window.partitionBy()
    capped = F.coalesce(F.sum("cap").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    rate = (F.sum("source_size").over(everything) * SHARE - capped) / weights
    return (rows.withColumn("rate", rate).withColumn("rate", F.max("rate").over(everything))
            .withColumn("target", F.least("cap", F.col("rate") * F.col("weight"))).drop("weight", "cap", "rate"))


def shard_draws(spark: SparkSession, quotas: list[int], shards: int, seed: int) -> DataFrame:
    """``source_no``, ``draw`` and ``shard`` of every block draw; ``quotas`` has the draws by source."""

    def run(batches):
        for batch in batches:
            out = []
            for shard in batch["id"]:
                low, high = 0, shards
                counts, first = np.array(quotas, np.int64), np.zeros(len(quotas), np.int64)
                while high - low > 1:
                    middle = (low + high) // 2
                    rng = np.random.default_rng([seed, low, high])
                    left = rng.multivariate_hypergeometric(counts, int(counts.sum()) * (middle - low) // (high - low), method="marginals")
                    if shard < middle:
                        counts, high = left, middle
                    else:
                        counts, first, low = counts - left, first + left, middle
                out.append(pd.DataFrame({"source_no": np.repeat(np.arange(1, len(quotas) + 1), counts), "shard": shard,
                                         "draw": np.concatenate([np.arange(f, f + n) for f, n in zip(first, counts)] or [[]])}))
            yield pd.concat(out) if out else pd.DataFrame({"source_no": [], "shard": [], "draw": []})

    return spark.range(shards).mapInPandas(run, "source_no int, shard long, draw long")


def mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` (with ``source`` and ``size``, in words) plus what the mix takes of every row.

    Added columns: ``source_size``; ``target``, the words to take of the source; ``places``, an array
    with the shard and the order within it for each time that the row is taken. Words taken differ
    from the target by half a document at most. Null ids and repeated rows are ordinary rows; null
    sizes count as 0. An empty table gives an empty one. ``docs`` is read more than once.
    """
    spark = docs.sparkSession
    plain = docs.drop("source_size", "target", "places").withColumn("size", F.coalesce("size", F.lit(0)).cast("long"))
    marked = plain.withColumn("_mix", F.xxhash64(F.lit(seed), "doc_id", "size"))
    rows = materialize(marked.select("source", "size", "_mix"), "mix-rows")
    sources = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")))
    total = rows.agg(F.sum("size")).first()[0] or 0
    # A block holds a hundred-thousandth of all words at least: that bounds the table of blocks.
    blocks = F.greatest(F.lit(1), F.ceil(F.col("source_size") / max(BLOCK_WORDS, total // 100_000)))
    sources = materialize(sources.withColumn("blocks", blocks), "mix-sources").withColumnRenamed("source", "_source")
    in_blocks = lambda rows: (rows.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
                              .withColumn("block", F.pmod("_mix", "blocks")))
    named = in_blocks(rows)

    permuted = Window.partitionBy("source_no").orderBy(F.xxhash64(F.lit(seed + 1), "block"), "block")
    whole = F.floor(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0))
    plan = (named.groupBy("source_no", "block").agg(F.sum("size").alias("words"), F.first("target").alias("target"), F.first("source_size").alias("source_size"))
            .withColumn("rank", F.row_number().over(permuted) - 1).withColumn("before", F.sum("words").over(permuted) - F.col("words"))
            .withColumn("last", F.count("*").over(Window.partitionBy("source_no")))
            .withColumn("passes", whole).withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size") - F.col("before"))
            .withColumn("times", F.col("passes") + (F.col("rest") > 0).cast("int")))
    plan = materialize(plan, "mix-plan")
    by_source = dict(plan.groupBy("source_no").agg(F.sum("times")).collect())  # one number a source
    quotas = [int(by_source.get(n) or 0) for n in range(1, max(by_source, default=0) + 1)]
    draws = shard_draws(spark, quotas, max(1, ceil(total * SHARE / SHARD_WORDS)), seed)
    each = plan.withColumn("time", F.explode(F.sequence(F.lit(0), F.greatest(F.col("times") - 1, F.lit(0))))).where("time < times")
    dealt = (each.withColumn("draw", (F.col("time") * F.col("last") + F.col("rank")).cast("long")).join(draws, ["source_no", "draw"])
             .groupBy("source_no", "block").agg(F.array_sort(F.collect_list(F.struct("time", "shard"))).alias("dealt")))
    # The last pass over a block takes its first rows only. ``last`` is where they end: rows with equal
    # ``_mix`` are repeated ones (``rows``), of which it may take some (``more``).
    inside = Window.partitionBy("source_no", "block").orderBy("_mix").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.sum("size").over(inside) - F.col("size") / 2
    last = (named.select("source_no", "block", "_mix", "size").join(plan.select("source_no", "block", "rest"), ["source_no", "block"])
            .withColumn("more", (middle < F.col("rest")).cast("int"))
            .groupBy("source_no", "block", "_mix").agg(F.count("*").alias("rows"), F.sum("more").alias("more")).where("more > 0")
            .groupBy("source_no", "block").agg(F.max(F.struct("_mix", "rows", "more")).alias("last")))
    plan = materialize(plan.select("source_no", "block", "passes").join(dealt, ["source_no", "block"], "left")
                       .join(last, ["source_no", "block"], "left"), "mix-places")

    placed = in_blocks(marked).join(plan, ["source_no", "block"])
    whole = placed.withColumn("_more", F.coalesce(F.col("_mix") <= F.col("last._mix"), F.lit(False)))
    if not plan.where("last.more < last.rows").isEmpty():
        cut = F.coalesce((F.col("_mix") == F.col("last._mix")) & (F.col("last.more") < F.col("last.rows")), F.lit(False))
        number = F.row_number().over(Window.partitionBy("source_no", "block").orderBy("doc_id"))
        whole = whole.where(~cut).union(placed.where(cut).withColumn("_more", number <= F.col("last.more")))
    taken = F.col("passes") + F.col("_more").cast("int")
    place = lambda d: F.struct(d["shard"].alias("shard"), F.xxhash64(F.col("_mix"), d["time"]).alias("order"))
    places = F.transform(F.filter(F.coalesce("dealt", F.array()), lambda d: d["time"] < F.col("_taken")), place)
    return whole.withColumn("_taken", taken).select(*(F.col(f"`{c}`") for c in plain.columns), "source_size", "target", places.alias("places"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the training mix takes, and in which shards and places."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", word_count("text").alias("size"))
    taken = (F.col("size") * F.size("places")).alias("taken")
    return mix(docs).select("doc_id", "size", "source_size", "target", taken, "places")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``: a row for each time that one is taken.

    Each shard lies in one partition, its rows shuffled by the order that the mix gives them.
    """
    names = [F.col(f"_doc.`{c}`") for c in docs.columns]
    packed = docs.select("doc_id", "source", word_count("text").alias("size"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_doc"))
    placed = mix(packed).select("_doc", F.explode("places").alias("_place"))
    return placed.repartition("_place.shard").sortWithinPartitions("_place.shard", "_place.order").select(*names)
