"""Join documents by the Jaccard similarity of their shingle sets, exactly.

Two documents are linked if they share at least 85 % of the distinct four-word shingles that either has.
Then a set lacks few of the other's shingles, so that few of each set, taken in one order for all documents,
must already have something in common: its prefix. Rare shingles come first in that order, and every shingle of a
prefix is indexed.

* A shingle that no other document has needs no index: a set with enough of those is linked with nothing.
* Two sets whose first common shingle comes late in one of them lack much of each other. How large the other set can
  then still be is known from the place of the shingle, and only sets that are small enough are compared. So versions of
  one text that each have changes of their own are not compared with each other, however many there are.

How many documents have a shingle is counted without shuffling documents. Each batch of them sends its
hashes to the tasks that own their ranges, and gets back those that others have too. These are also all that is
needed to compare two sets, since only shared shingles can be common. A shingle that is frequent within
a batch is sent once, so that one in every document burdens no task.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from vidlens.llm.buckets import links_within, with_both_ends
from vidlens.llm.common import Memo, mixed, small_batches
from vidlens.operators.components import connected_components
from vidlens.session import materialize, read_table

SHINGLE_WORDS = 4
PERCENT = 85
HASH_BITS = 48  # of a shared shingle
BATCH_WORDS, BATCH_DOCS = 1_000_000, 50_000
RANGE_CHARS = 8_000_000  # of the texts whose shingles one range of hashes holds
LEVELS = 4  # steps in which shingles are ordered, for each doubling of their number of documents
COMMON, HIGHEST = 64, 255  # a shingle in so many documents of a batch has the highest level at once
SENT = "part long, batch long, hashes binary, docs binary, levels binary, about binary"
ROWS = "doc_id long, n_shingles long, content binary, shared binary, keys array<long>"


def shingles(words: list[bytes], hashes: Memo) -> np.ndarray:
    """Distinct 64-bit hashes of all four-word runs; fewer words are one run, none have none."""
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words))
    runs = np.zeros(len(words) - size + 1 if words else 0, np.uint64)
    for i in range(size):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + each[i:len(runs) + i]
    return np.unique(mixed(runs))


def text_shingles() -> Callable[[str | None], np.ndarray]:
    """The function that gives the shingles of a text, A-Z in lower case."""
    word_hashes = Memo(xxhash.xxh3_64_intdigest)
    return lambda text: shingles((text or "").encode("utf-8", "surrogatepass").lower().split(), word_hashes)


def packed(rising: np.ndarray) -> bytes:
    """Rising numbers as their differences, bytes of equal weight together: most are zero and compress away."""
    return np.diff(rising.astype("<u8"), prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel(), dtype=np.uint64)


def send_shingles(docs: DataFrame, ranges: int, reader: Callable) -> DataFrame:
    """For each batch of documents, a row for every range of hashes and one that stays its own (a negative ``part``)."""
    width = np.uint64(-(-(1 << HASH_BITS) // ranges))

    def sent(batch: int, ids: list, contents: list[bytes], sets: list[np.ndarray]) -> pd.DataFrame:
        hashes = np.concatenate(sets) >> np.uint64(64 - HASH_BITS)
        owners = np.repeat(np.arange(len(sets), dtype="<u2"), [len(s) for s in sets])
        order = np.argsort(hashes, kind="stable")
        hashes, owners = hashes[order], owners[order]
        first = np.flatnonzero(np.diff(hashes, prepend=np.uint64(1 << 63)))
        times = np.diff(first, append=len(hashes))
        common = np.repeat(times >= COMMON, times)
        known = {"ids": ids, "contents": contents, "sizes": [len(s) for s in sets]}
        rows = [(-1 - batch, batch, packed(hashes[common]), owners[common].tobytes(), bytes([HIGHEST]) * int(common.sum()), pickle.dumps(known))]
        keep = ~common
        keep[first] = True
        hashes, owners, levels = hashes[keep], owners[keep], np.where(common, HIGHEST, 0).astype("u1")[keep]
        cuts = np.searchsorted(hashes, np.arange(ranges + 1, dtype=np.uint64) * width)
        for part in np.flatnonzero(np.diff(cuts)).tolist():
            at = slice(cuts[part], cuts[part + 1])
            rows.append((part, batch, packed(hashes[at]), owners[at].tobytes(), levels[at].tobytes(), b""))
        return pd.DataFrame(rows, columns=["part", "batch", "hashes", "docs", "levels", "about"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read = reader()
        batch, ids, contents, sets, held = TaskContext.get().partitionId() << 32, [], [], [], 0
        for frame in batches:
            for doc_id, text in zip(frame["doc_id"].astype(object).where(frame["doc_id"].notna(), None), frame["text"]):
                found = read(text)
                ids.append(None if doc_id is None else int(doc_id))
                contents.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else b"")
                sets.append(found)
                held += len(found)
                if held > BATCH_WORDS or len(ids) == BATCH_DOCS:
                    yield sent(batch, ids, contents, sets)
                    batch, ids, contents, sets, held = batch + 1, [], [], [], 0
        if ids:
            yield sent(batch, ids, contents, sets)

    small_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(run, SENT)


def find_shared(rows: pd.DataFrame) -> pd.DataFrame:
    """Keeps, of the hashes that all batches sent for one range, those of more than one document, with their levels."""
    if rows["part"].iloc[0] < 0:
        return rows
    each = list(map(unpacked, rows["hashes"]))
    levels = np.frombuffer(b"".join(rows["levels"]), "u1")
    hashes, where, times = np.unique(np.concatenate(each), return_inverse=True, return_counts=True)
    level = np.minimum(LEVELS * np.log2(times), HIGHEST - 1).astype("u1")
    level[where[levels == HIGHEST]] = HIGHEST
    # A batch already knows those that are common in it.
    level, shared = level[where], (level[where] > 0) & (levels != HIGHEST)
    out, start = [], 0
    for batch, own, docs in zip(rows["batch"], each, rows["docs"]):
        at = np.flatnonzero(shared[start:start + len(own)])
        if len(at):
            out.append((0, batch, packed(own[at]), np.frombuffer(docs, "<u2")[at].tobytes(), level[start + at].tobytes(), b""))
        start += len(own)
    return pd.DataFrame(out, columns=rows.columns) if out else rows[:0]


def index_keys(shared: np.ndarray, levels: np.ndarray, size: int, percent: int) -> np.ndarray:
    """The prefix of a set of ``size`` shingles, rarest first, without those that no other document has.

    Any linked set has one of them.
    """
    lacking = size - -(-percent * size // 100)  # of a linked set, at most
    return shared[np.lexsort((shared, levels))[:max(0, lacking + 1 - (size - len(shared)))]].view(np.int64)


def gather_sets(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """The documents of one batch, each with its shared shingles and index keys."""
    about = pickle.loads(next(data for data in rows["about"] if data))
    hashes = np.concatenate(list(map(unpacked, rows["hashes"])))
    owners, levels = np.frombuffer(b"".join(rows["docs"]), "<u2"), np.frombuffer(b"".join(rows["levels"]), "u1")
    order = np.lexsort((hashes, owners))
    hashes, levels = hashes[order], levels[order]
    stops = np.cumsum(np.bincount(owners, minlength=len(about["sizes"])))
    shared, keys = [], []
    for size, start, stop in zip(about["sizes"], [0, *stops[:-1].tolist()], stops.tolist()):
        keys.append(index_keys(hashes[start:stop], levels[start:stop], size, percent))
        shared.append(packed(hashes[start:stop]) if len(keys[-1]) else b"")
    out = pd.DataFrame({"doc_id": pd.array(about["ids"], "Int64"), "n_shingles": about["sizes"], "content": about["contents"]})
    return out.assign(shared=shared, keys=keys)


@F.pandas_udf(LongType())
def common_shingles(pairs: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """How many shingles two documents have in common, given the shared ones of both."""
    for left, right in pairs:
        sets = {data: unpacked(data) for data in {*left, *right}}
        yield pd.Series([len(np.intersect1d(sets[a], sets[b], assume_unique=True)) for a, b in zip(left, right)], dtype="int64")


def shingle_sets(docs: DataFrame, reader: Callable, percent: int) -> DataFrame:
    """The shingles of each row of ``docs`` (``doc_id``, ``text``) that others have too, and its prefix for links of ``percent``.

    ``reader`` makes the function that gives the distinct hashes of a text, in rising order.
    """
    characters = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    answered = send_shingles(docs, max(1, -(-characters // RANGE_CHARS)), reader).groupBy("part").applyInPandas(find_shared, SENT)
    return materialize(answered.groupBy("batch").applyInPandas(lambda rows: gather_sets(rows, percent), ROWS), "shingle-sets")


def linked_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Links between the different contents of ``sets`` that connect all that are linked."""
    indexed = sets.where(F.size("keys") > 0).groupBy("content").agg(F.any_value(F.struct("n_shingles", "shared", "keys")).alias("set"))
    indexed = materialize(indexed.select("content", "set.*"), "indexed-sets")

    def checker(near: DataFrame):
        known = materialize(indexed.drop("keys").join(near, "content", "left_semi"), "candidate-sets")

        def linked(pairs: DataFrame) -> DataFrame:
            size_a, size_b = F.col("row_a.n_shingles"), F.col("row_b.n_shingles")
            near_sizes = with_both_ends(pairs, known).where(100 * F.least(size_a, size_b) >= percent * F.greatest(size_a, size_b))
            counted = near_sizes.select("a", "b", (size_a + size_b).alias("sizes"), common_shingles("row_a.shared", "row_b.shared").alias("common"))
            return counted.where(100 * F.col("common") >= percent * (F.col("sizes") - F.col("common"))).select("a", "b")

        return linked

    # A set whose first common shingle is this one has at most ``rest`` in common, which bounds the size of the other.
    keys = indexed.select("content", F.col("n_shingles").alias("size"), (F.octet_length("shared") / 8).cast("long").alias("n_shared"), F.posexplode("keys").alias("place", "bucket"))
    rest = F.col("n_shared") - F.col("place")
    most = F.floor(rest * (100 + percent) / percent + 1e-6) - F.col("size")
    return links_within(keys.select("content", "bucket", "size", most.alias("most")), checker)


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    ``component_id`` is the smallest id among the documents that are reached by links, itself included. Null texts and
    texts without words have no shingles and are linked with nothing. Rows with equal sets are linked; null ids stay
    null and never name a component with other ids. Other columns are ignored; an empty table gives an empty one.
    """
    sets = shingle_sets(docs, text_shingles, PERCENT)
    roots = connected_components(linked_sets(sets, PERCENT)).withColumnRenamed("node", "content")
    rows = sets.where("n_shingles > 0").select("doc_id", "n_shingles", "content").join(roots, "content", "left")
    rows = rows.select("doc_id", "n_shingles", F.coalesce("root", "content").alias("root"))
    least = rows.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    found = rows.join(least, "root").select("doc_id", "n_shingles", "component_id")
    return found.union(sets.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents belong together because they share nearly all their wording."""
    return similar_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"))
