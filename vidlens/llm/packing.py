"""Pack documents into training sequences of a fixed number of tokens.

Documents are tokenized, ended by a separator, and cut only if they are longer than a sequence.
The pieces are placed by the sum-of-squares rule: of all open sequences, take the one that leaves the
squared counts of sequences per remaining gap smallest. That keeps a sequence of nearly every gap
open, so that later pieces find an exact fit.

Which piece goes where needs only lengths. They are dealt at random to groups of about 100,000, each
packed on its own: the few sequences that stay open at its end are all that the division costs.
"""

from __future__ import annotations

import json
import os
import struct
import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlens.llm.common import Memo, map_batches
from vidlens.session import materialize, read_table

SEQUENCE = 4096
SEPARATOR = 1
GROUP_PIECES = 100_000
PIECES = "row_no long, doc_id long, piece int, start long, length long, ids_crc32 long"


@lru_cache(maxsize=1)  # Spark's Python workers serve many tasks and keep what they have looked up
def word_encoder(tokenizer_json: str) -> Memo:
    """Token ids, as little-endian 32-bit numbers, of the text between two spaces.

    For tokenizers that normalize, cut texts by a pattern that matches no white space, and then
    encode each part alone. Known parts are looked up, since most new words are known parts with
    other punctuation or case.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    model, normal, split = tokenizer.model, tokenizer.normalizer, tokenizer.pre_tokenizer
    pattern = json.loads(tokenizer_json)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
    parts = regex.compile(pattern).findall
    special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    as_bytes = lambda ids: struct.pack(f"<{len(ids)}I", *ids)

    def encode_part(part: str) -> bytes:
        # Printable ASCII stands for itself in a byte-level vocabulary.
        pieces = [part] if part.isascii() and part.isprintable() else [piece for piece, _ in split.pre_tokenize_str(part)]
        return as_bytes([token.id for piece in pieces for token in model.tokenize(piece)])

    by_part = Memo(encode_part)

    def encode(chunk: str) -> bytes:
        if "<" in chunk and any(token in chunk for token in special):
            return as_bytes(tokenizer.encode(chunk, add_special_tokens=False).ids)
        clean = chunk.lower() if chunk.isascii() else normal.normalize_str(chunk)
        return b"".join([by_part[part] for part in parts(clean)])

    return Memo(encode, 700_000)


def token_pieces(docs: DataFrame, tokenizer_json: str, sequence: int = SEQUENCE) -> DataFrame:
    """Each document's pieces of at most ``sequence`` tokens, by ``row_no`` and ``piece``."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([SEPARATOR], "<u4").tobytes()

    def make():
        encode = word_encoder(shared.value)

        def work(batch: pd.DataFrame) -> pd.DataFrame:
            out = []
            for row_no, doc_id, text in zip(batch["row_no"], batch["doc_id"], batch["text"]):
                ids = b"".join(map(encode.__getitem__, text.split(" "))) + end
                for piece, at in enumerate(range(0, len(ids), 4 * sequence)):
                    part = ids[at:at + 4 * sequence]
                    out.append((row_no, doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            frame = pd.DataFrame(out, columns=["row_no", "doc_id", "piece", "start", "length", "ids_crc32"])
            return frame.astype({"doc_id": "Int64"})
        return work

    rows = docs.select(F.monotonically_increasing_id().alias("row_no"), F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return map_batches(rows, make, PIECES)


def sum_of_squares(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it for each length, longest first."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(size + 1)]  # by gap
    counts = np.zeros(size + 1, np.int64)  # of open bins by gap; full ones do not count
    used = 0
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        # Moving a bin from gap g to g - length changes the sum of squares by 2 * (change + 1).
        change = counts[:size + 1 - length] - counts[length:]
        change[0] -= 1
        change = np.where(counts[length:] > 0, change, size * size)
        gap = int(change.argmin()) + length
        fresh = counts[size - length] if length < size else -1
        if counts[gap] == 0 or fresh < change[gap - length]:
            gap, chosen = size, used
            used += 1
        else:
            chosen = open_bins[gap].pop()
            counts[gap] -= 1
        bins[i], offsets[i] = chosen, size - gap
        if gap > length:
            open_bins[gap - length].append(chosen)
            counts[gap - length] += 1
    return bins, offsets


def pack(docs: DataFrame, tokenizer_json: str, sequence: int = SEQUENCE) -> DataFrame:
    """One row per piece: where it starts in its document, its length and checksum, and its place.

    ``sequence_id`` numbers the sequences (with gaps), ``offset`` is the place there. Null and empty
    texts are one separator. Repeated rows are packed as often as they occur; null ids stay null.
    """
    pieces = materialize(token_pieces(docs, tokenizer_json, sequence), "pieces")
    groups = max(1, -(-pieces.count() // GROUP_PIECES))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["row_no", "piece"], ignore_index=True)
        bins, group["offset"] = sum_of_squares(group["length"].to_numpy(), sequence)
        group["sequence_id"] = group["group"] * (1 << 32) + bins
        return group.drop(columns=["group", "row_no"])

    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("row_no", "piece"), F.lit(groups)))
    return dealt.groupBy("group").applyInPandas(place, PIECES.removeprefix("row_no long, ") + ", offset long, sequence_id long")


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's text; by default ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pack(docs, read_tokenizer()).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
