"""Near-duplicate documents: ProbMinHash signatures, banding, exact verification.

Texts are compared as sets of five-word shingles; two texts are linked if their Jaccard similarity
is at least 0.8, and documents that are linked directly or through others form one class.

*Signatures.* Each shingle of a text sends arrivals at exponential intervals, faster the more it
weighs, and each arrival falls on one of the registers. A register keeps the shingle that arrives
first, so two texts agree in a register with the probability Jaccard similarity of their weighted
shingles. A shingle stops as soon as its next arrival would be later than every register's first,
which leaves little more than one arrival a shingle. All shingles weigh the same, as in the
similarity that defines links. Texts that repeat shingles have a second signature, in which a
shingle weighs more the more often it occurs (by the logarithm).

*Candidates.* Texts whose signatures agree in a whole band with that of another text are candidates. Most texts
that share a band are less alike than a link needs, and with many versions of one text their pairs grow with the
square of the versions. So candidates are not paired by bands: the exact join of
:mod:`vidlens.llm.shingle_join` links them, which pairs only texts that have rare shingles in common, and loses no link
between candidates. Large groups of copies cost about one comparison each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from vidlens.llm.common import Memo, from_other_columns, mixed, other_columns, small_batches
from vidlens.llm.shingle_join import linked_sets, shingle_sets
from vidlens.operators.components import connected_components
from vidlens.session import materialize, read_table

SHINGLE_WORDS = 5
PERCENT = 80
BANDS, ROWS = 20, 5  # a pair at 0.8 shares a bucket with probability 0.9997
SIGNATURE = StructType([StructField("content", BinaryType()), StructField("bands", ArrayType(LongType()))])


def word_hashes() -> Memo:
    return Memo(lambda word: xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass")))


def shingles(words: list[str], hashes: Memo) -> np.ndarray:
    """64-bit hashes of the five-word runs; a shorter text is one run, an empty one has none."""
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    if not words:
        return each
    size = min(SHINGLE_WORDS, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + each[i:len(words) - size + 1 + i]
    return mixed(runs)


def signatures(texts: list[np.ndarray], weights: list[np.ndarray], registers: int = BANDS * ROWS) -> np.ndarray:
    """A row of ``registers`` shingle hashes for each text, given its distinct shingles and weights."""
    doc = np.repeat(np.arange(len(texts)), [len(x) for x in texts])
    item, weight = np.concatenate(texts), np.concatenate(weights)
    first = np.full((len(texts), registers), np.inf)
    holder = np.zeros((len(texts), registers), np.uint64)
    time, draw = np.zeros(len(item)), item
    while len(item):
        draw = mixed(draw + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log1p(-(draw >> np.uint64(11)).astype(np.float64) / 2.0**53) / weight
        at = doc * registers + (mixed(draw ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first.reshape(-1), at, time)
        won = first.reshape(-1)[at] == time
        holder.reshape(-1)[at[won]] = item[won]
        more = time < first.max(axis=1)[doc]
        doc, item, weight, time, draw = doc[more], item[more], weight[more], time[more], draw[more]
    return holder


def band_keys(texts: list[np.ndarray], weights: list[np.ndarray]) -> np.ndarray:
    """The hash of each band of the signature, a row for each text."""
    signs = signatures(texts, weights)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(texts), 1))
    for row in range(ROWS):
        keys = mixed(keys * np.uint64(31) + signs[:, row::ROWS])
    return keys.view(np.int64)


@F.pandas_udf(SIGNATURE)
def signature_of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Content digest of the words, and the hash of each band; null and empty texts have no bands."""
    hashes = word_hashes()
    for batch in batches:
        words = [(text or "").split() for text in batch]
        content = [xxhash.xxh3_128_digest(" ".join(w).encode("utf-8", "surrogatepass")) for w in words]
        full = [i for i, w in enumerate(words) if w]
        bands: list = [[] for _ in words]
        if full:
            counted = [np.unique(shingles(words[i], hashes), return_counts=True) for i in full]
            for i, keys in zip(full, band_keys([x for x, _ in counted], [np.ones(len(x)) for x, _ in counted])):
                bands[i] = keys
            repeating = [(i, x, n) for i, (x, n) in zip(full, counted) if n.max() > 1]
            if repeating:
                for (i, _, _), keys in zip(repeating, band_keys([x for _, x, _ in repeating], [1 + np.log(n) for _, _, n in repeating])):
                    bands[i] = np.union1d(bands[i], keys)
        yield pd.DataFrame({"content": content, "bands": bands})


def text_shingles() -> Callable[[str | None], np.ndarray]:
    """The function that gives the distinct shingles of a text."""
    hashes = word_hashes()
    return lambda text: np.unique(shingles((text or "").split(), hashes))


def content_links(signed: DataFrame) -> DataFrame:
    """Links between different contents that connect every near-duplicate class."""
    contents = signed.groupBy("content").agg(F.any_value("bands").alias("bands"))
    buckets = contents.select("content", F.explode("bands").alias("bucket"))
    shared = materialize(buckets.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1").select("bucket"), "shared-buckets")
    near = buckets.join(shared, "bucket", "left_semi").select("content").distinct()
    texts = signed.select("content", "text").join(near, "content", "left_semi").groupBy("content").agg(F.any_value("text").alias("text"))
    texts = materialize(texts.withColumn("doc_id", F.monotonically_increasing_id()), "candidate-texts")
    # Each text stays a content of its own here, also if another has the same shingles.
    sets = shingle_sets(texts, text_shingles, PERCENT).withColumn("content", F.col("doc_id"))
    a, b = (texts.select(F.col("doc_id").alias(end), F.col("content").alias(f"content_{end}")) for end in "ab")
    links = linked_sets(sets, PERCENT).join(a, "a").join(b, "b")
    return materialize(links.select(F.col("content_a").alias("a"), F.col("content_b").alias("b")), "content-links")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``docs`` with ``class_id``, ``class_size``, ``n_links`` and ``kept``.

    ``class_id`` is the smallest ``doc_id`` of the class (null if it has none), ``class_size`` its
    number of rows, ``n_links`` the number of other contents that the row's own was linked to by a
    comparison. ``kept`` is true for one row of each class, that with the smallest id. Texts with the
    same words are one content, so repeated rows, copies and all null or blank texts each form a
    class. Columns named like the added ones are replaced.
    """
    small_batches(docs.sparkSession)
    plain = docs.drop("class_id", "class_size", "n_links", "kept")
    names = plain.columns
    signed = plain.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"), signature_of("text").alias("signature"))
    signed = materialize(signed.withColumn("row_no", F.monotonically_increasing_id()), "signatures")
    links = content_links(signed.select("signature.*", "row.text"))
    roots = connected_components(links).select(F.col("node").alias("content"), "root")
    ends = links.select(F.col("a").alias("content"), F.col("b").alias("other")).union(links.select("b", "a"))
    degrees = ends.distinct().groupBy("content").agg(F.count("*").alias("n_links"))
    linked = materialize(roots.join(degrees, "content"), "classes")
    first = F.struct(F.col("id").isNull(), "id", "row_no")
    rows = (signed.select("row_no", F.col("row.doc_id").alias("id"), F.col("signature.content").alias("content"))
            .join(linked, "content", "left")
            .select("row_no", "id", F.coalesce("root", "content").alias("root"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))
    classes = rows.groupBy("root").agg(F.min(first).alias("first"), F.count("*").alias("class_size"))
    found = rows.join(classes, "root").select("row_no", F.col("first.id").alias("class_id"), "class_size", "n_links",
                                              (F.col("row_no") == F.col("first.row_no")).alias("kept"))
    return signed.join(found, "row_no").select("row.*", "class_id", "class_size", "n_links", "kept")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicate_classes(docs).select("doc_id", "class_id", "class_size", "n_links", "kept")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each near-duplicate class, with the columns of ``docs``."""
    apart = "doc_id", "text"
    return near_duplicate_classes(docs.select(*apart, other_columns(docs, *apart))).where("kept").select(*from_other_columns(docs, *apart))
