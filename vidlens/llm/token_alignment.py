"""Align the tokens of two tokenizers over the same texts, and count which tokens go together.

Both tokenizers cut the bytes of a text. Where both end a token at the same byte, a group of tokens
ends: whatever lies between two such places covers the same bytes in both. To find them, the text with
fewer tokens drives: each of its token ends is looked for in the other list by steps of doubling size
from where it should be, then by halving the last step. Indices of the common ends slice the groups, and
their differences say how many tokens of each side a group holds.

Every token of a group is linked with every token of the other side in it. How many documents hold a
linked pair of ids, over the whole corpus, tells which counterpart of a token is the usual one: the
start of a table for moving embeddings or token statistics from one vocabulary to the other.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlens.llm.common import most_frequent, small_batches
from vidlens.session import materialize, read_table

# How byte-level tokenizers cut a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE = "▁"  # stands for a space in the other vocabulary
LOOKUP = 1_000_000  # pairs whose counts travel to the tasks; the counts of others are joined
STRIDE = 32  # between the places from which the search for common ends starts
ID_BITS = 20  # of a token id: a text's number and two ids fit in 64 bits
BATCH_BYTES = 8_000_000  # of the ids that are aligned at once
MOST_WORDS, LONGEST = 1_000_000, 100  # words that a worker keeps the ids of, and their characters
CROWDED = 4096  # links in a group above which equal pairs are counted before they are listed
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def search(values: np.ndarray, within: np.ndarray) -> np.ndarray:
    """For each of the sorted ``values``, the index of the first entry of ``within`` that is not below it."""
    size, place = len(within), np.arange(len(values))
    if len(values) > STRIDE:  # every so many values first: each of them starts the search of those after it
        guess = np.repeat(search(values[::STRIDE], within), STRIDE)[:len(values)] + place % STRIDE
    else:
        guess = place * size // max(1, len(values))
    guess = np.minimum(guess, size - 1)
    ahead = within[guess] < values
    low, high = np.where(ahead, guess, guess - 1), np.where(ahead, guess + 1, guess)
    moving, step = place, 1
    while len(moving):  # until within[low] < value <= within[high]
        right = ahead[moving]
        edge = np.where(right, high[moving], low[moving])
        further = (edge >= 0) & (edge < size) & ((within[np.clip(edge, 0, size - 1)] < values[moving]) == right)
        moving, edge, right = moving[further], edge[further], right[further]
        low[moving] = np.where(right, edge, np.maximum(-1, edge - step))
        high[moving] = np.where(right, np.minimum(size, edge + step), edge)
        step *= 2
    wide = np.flatnonzero(high - low > 1)
    while len(wide):
        middle = (low[wide] + high[wide]) // 2
        below = within[middle] < values[wide]
        low[wide], high[wide] = np.where(below, middle, low[wide]), np.where(below, high[wide], middle)
        wide = wide[high[wide] - low[wide] > 1]
    return high


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices in ``a`` and in ``b``, both rising, of the values that they share."""
    if len(a) > len(b):
        return common_ends(b, a)[::-1]
    at = search(a, b)
    found = np.flatnonzero(at < len(b))
    found = found[b[at[found]] == a[found]]
    return found, at[found]


class Alignment:
    """The token groups of several texts, one after the other: a text's end is always a common one.

    ``rows`` has the number of each text, ``a`` and ``b`` the ids of both sides, ``size_a`` and ``size_b``
    their numbers by text; ``n_a`` and ``n_b`` are those by group, and ``owner`` is each group's text.
    """

    def __init__(self, rows: list[int], a: list[bytes], b: list[bytes], length_a: np.ndarray, length_b: np.ndarray):
        self.rows = np.array(rows, np.int64)
        self.a, self.b = (np.frombuffer(b"".join(side), "<i4").astype(np.int64) for side in (a, b))
        self.size_a, self.size_b = (np.array([len(ids) // 4 for ids in side], np.int64) for side in (a, b))
        last_a, last_b = common_ends(np.cumsum(length_a[self.a]), np.cumsum(length_b[self.b]))
        self.stop_a, self.stop_b = last_a + 1, last_b + 1
        self.n_a, self.n_b = np.diff(self.stop_a, prepend=0), np.diff(self.stop_b, prepend=0)
        self.owner = np.searchsorted(np.cumsum(self.size_a), last_a, "right")

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's distinct linked pairs: its place in ``rows``, the pair, and how often it is linked there."""
        sizes = self.n_a * self.n_b
        start_a, start_b = self.stop_a - self.n_a, self.stop_b - self.n_b
        plain = np.flatnonzero(sizes <= CROWDED)
        group = np.repeat(plain, sizes[plain])
        place = np.arange(len(group)) - np.repeat(np.cumsum(sizes[plain]) - sizes[plain], sizes[plain])
        left, right = np.divmod(place, self.n_b[group])
        keys = [(self.owner[group] << 2 * ID_BITS) + (self.a[start_a[group] + left] << ID_BITS) + self.b[start_b[group] + right]]
        times = [np.ones(len(group), np.int64)]
        for g in np.flatnonzero(sizes > CROWDED):
            ids_a, times_a = np.unique(self.a[start_a[g]:self.stop_a[g]], return_counts=True)
            ids_b, times_b = np.unique(self.b[start_b[g]:self.stop_b[g]], return_counts=True)
            keys.append(np.add.outer((self.owner[g] << 2 * ID_BITS) + (ids_a << ID_BITS), ids_b).ravel())
            times.append(np.multiply.outer(times_a, times_b).ravel())
        flat, times = np.concatenate(keys), np.concatenate(times)
        order = np.argsort(flat, kind="stable")
        flat = flat[order]
        first = np.flatnonzero(np.diff(flat, prepend=-1))
        times = np.add.reduceat(times[order], first) if len(first) else times
        return flat[first] >> 2 * ID_BITS, flat[first] & ((1 << 2 * ID_BITS) - 1), times

    def digests(self, marked: list[str]) -> Iterator[str]:
        """SHA-256 of each text's groups as text; ``marked`` has each id followed by a comma, a bar and a semicolon."""
        out = np.empty(len(self.a) + len(self.b), np.int64)
        a, b = self.a * 3, self.b * 3
        a[self.stop_a - 1] += 1
        b[self.stop_b - 1] += 2
        out[np.arange(len(a)) + np.repeat(self.stop_b - self.n_b, self.n_a)] = a
        out[np.arange(len(b)) + np.repeat(self.stop_a, self.n_b)] = b
        for ids in np.split(out, np.cumsum(self.size_a + self.size_b)[:-1]):
            yield hashlib.sha256("".join(map(marked.__getitem__, ids.tolist()))[:-1].encode()).hexdigest()


class TokenPair:
    """Cuts texts by a byte-level tokenizer (its JSON file's text) and by a sentencepiece model (its bytes).

    Neither ever has a token that runs from a word into the next space, so texts are cut there and what lies
    between is looked up once it is known.
    """

    def __init__(self, byte_json: str, piece_model: bytes):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        # Byte-level vocabularies write printable Latin-1 bytes as themselves and the others from U+0100 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_of = {chr(x): x for x in plain} | {chr(0x100 + i): x for i, x in enumerate(sorted({*range(256)} - {*plain}))}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in json.loads(byte_json)["model"]["vocab"].items()}
        encode = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        pieces = SentencePieceProcessor(model_proto=piece_model)
        names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
        spelled = [bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace(SPACE, " ").encode() for i, n in enumerate(names)]
        self.length_a = np.zeros(max(ranks.values()) + 1, np.int64)
        self.length_a[list(ranks.values())] = [len(token) for token in ranks]
        self.length_b = np.array([len(token) for token in spelled], np.int64)
        self.marked = [f"{i}{mark}" for i in range(max(len(self.length_a), len(self.length_b))) for mark in ",|;"]
        alone = [pieces.piece_to_id(SPACE)]
        pack = [struct.Struct(f"<{n}i").pack for n in range(64)]
        as_bytes = lambda ids: pack[len(ids)](*ids) if len(ids) < 64 else np.array(ids, "<i4").tobytes()

        def cut(words: list[str]) -> Iterator[tuple[bytes, bytes] | None]:
            """Ids of a space and each word; the model itself puts a space before any text but an empty one."""
            for word, b in zip(words, pieces.encode(words, num_threads=1)):
                b = b or alone
                restored = b"".join([spelled[i] for i in b]) == f" {word}".encode()
                yield (as_bytes(encode(f" {word}")), as_bytes(b)) if restored else None

        self.cut, self.known, self.long = cut, {}, []
        self.apart = re.compile(r"(?<!\s) ").split

    def learn(self, texts: list[list[str]]) -> None:
        """Look up the words that are new. Too many known ones: the later half goes; very long ones are not kept."""
        if len(self.known) > MOST_WORDS:
            self.known = dict(islice(self.known.items(), MOST_WORDS // 2))
        for word in self.long:
            self.known.pop(word, None)
        new = list(set().union(*texts).difference(self.known))
        self.known.update(zip(new, self.cut(new)))
        self.long = [word for word in new if len(word) > LONGEST]

    def align(self, texts: Iterable[str | None]) -> Iterator[Alignment]:
        """Alignments of the texts, each with a space before it, for some texts at a time.

        Empty texts, and those that a vocabulary can't restore byte by byte, are in none.
        """
        words = [self.apart(" " + text)[1:] if text else [] for text in texts]
        self.learn(words)
        rows, a, b, held = [], [], [], 0
        for row, each in enumerate(words):
            cut = list(map(self.known.__getitem__, each))
            if cut and None not in cut:
                rows.append(row)
                a.append(b"".join([ids for ids, _ in cut]))
                b.append(b"".join([ids for _, ids in cut]))
                held += len(a[-1])
            if held > BATCH_BYTES:
                yield Alignment(rows, a, b, self.length_a, self.length_b)
                rows, a, b, held = [], [], [], 0
        if rows:
            yield Alignment(rows, a, b, self.length_a, self.length_b)


@lru_cache(maxsize=1)  # Spark's Python workers serve many tasks and keep what they have looked up
def token_pair(byte_json: str, piece_model: bytes) -> TokenPair:
    return TokenPair(byte_json, piece_model)


def pair_counts(docs: DataFrame, models) -> DataFrame:
    """``pair``, ``a``, ``docs`` (rows that hold the pair linked) and ``best`` (no pair of ``a`` is in more)."""
    small_batches(docs.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, found, held = token_pair(*models.value), [], 0
        for batch in batches:
            for aligned in tokens.align(batch["text"]):
                found.append(aligned.links()[1])
                held += len(found[-1])
            if held > 2_000_000:
                yield pd.DataFrame(dict(zip(("pair", "docs"), np.unique(np.concatenate(found), return_counts=True))))
                found, held = [], 0
        if found:
            yield pd.DataFrame(dict(zip(("pair", "docs"), np.unique(np.concatenate(found), return_counts=True))))

    counts = docs.select("text").mapInPandas(run, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs"))
    counts = materialize(counts.withColumn("a", F.shiftright("pair", ID_BITS)), "pair-counts")
    most = counts.groupBy("a").agg(F.max("docs").alias("most"))
    return materialize(counts.join(most, "a").select("pair", "a", "docs", (F.col("docs") == F.col("most")).alias("best")), "pair-counts")


def align_tokens(docs: DataFrame, byte_json: str, piece_model: bytes, lookup: int = LOOKUP) -> DataFrame:
    """One row for each row of ``docs``: sizes of both token lists, their groups and links.

    ``n_best`` counts the links to the counterpart that is in most documents (ties included), ``count_sum``
    adds up in how many documents each link's pair occurs. Null and empty texts, and those that the
    vocabularies can't restore byte by byte, have zeros and an empty digest. Repeated rows count as separate
    documents, null ids stay null, other columns are ignored, and an empty table gives an empty one.
    """
    spark = docs.sparkSession
    models = spark.sparkContext.broadcast((byte_json, piece_model))
    counts = pair_counts(docs, models)
    top = most_frequent(counts.select("pair", "docs", "best"), "docs", lookup).toPandas().sort_values("pair")
    table = spark.sparkContext.broadcast(tuple(top[c].to_numpy() for c in ("pair", "docs", "best")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, (known, in_docs, best) = token_pair(*models.value), table.value
        for batch in batches:
            size = len(batch)
            out = batch[["row_no", "doc_id"]].copy()
            numbers = np.zeros((6, size), np.int64)
            digests, rest = np.full(size, "", object), [[] for _ in range(size)]
            for aligned in tokens.align(batch["text"]):
                owner, pairs, times = aligned.links()
                at = np.minimum(np.searchsorted(known, pairs), max(0, len(known) - 1))
                hit = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
                for row, pair, n in zip(aligned.rows[owner[~hit]].tolist(), pairs[~hit].tolist(), times[~hit].tolist()):
                    rest[row].append({"pair": pair, "times": n})
                at, often, of = at[hit], times[hit], owner[hit]
                sums = lambda which, values: np.bincount(which, values, len(aligned.rows)).astype(np.int64)
                numbers[:, aligned.rows] = [aligned.size_a, aligned.size_b, np.bincount(aligned.owner, minlength=len(aligned.rows)),
                                            sums(owner, times), sums(of, often * best[at]), sums(of, often * in_docs[at])]
                digests[aligned.rows] = list(aligned.digests(tokens.marked))
            for name, values in zip(["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"], numbers):
                out[name] = values
            yield out.assign(groups_sha256=digests, rest=rest).astype({"doc_id": "Int64"})

    rows = docs.select(F.monotonically_increasing_id().alias("row_no"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = materialize(rows.mapInPandas(run, f"row_no long, {RESULT}, rest array<struct<pair: long, times: long>>"), "alignments")
    rest = found.select("row_no", F.inline("rest")).join(counts, "pair").groupBy("row_no").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("docs")).alias("more_sum"))
    more = lambda column, extra: (F.col(column) + F.coalesce(extra, F.lit(0))).alias(column)
    return found.join(rest, "row_no", "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", more("n_best", "more_best"),
                                                     more("count_sum", "more_sum"), "groups_sha256")


def document_alignments(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as byte_file, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as piece_file:
        return align_tokens(read_table(spark, data_dir, "documents").select("doc_id", "text"), byte_file.read(), piece_file.read())
