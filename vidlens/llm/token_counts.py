"""Token counts of a unigram tokenizer, without producing the tokens.

A unigram tokenizer cuts a text into the vocabulary pieces with the highest total score. An
Aho-Corasick automaton lists the pieces that end at each character, and dynamic programming
carries two numbers per position: the best score, and how many pieces that best cut has. Of two
cuts with equal scores the one whose last piece starts earlier wins, as in the tokenizer itself.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlens.llm.common import Memo, map_batches
from vidlens.session import read_table

SPACE = "▁"  # stands for a space in the vocabulary
UNKNOWN_PENALTY = 10.0  # below the lowest score, for a character without a piece


class UnigramCounter:
    """Counts the pieces of texts under ``pieces``, a list of (piece, score).

    With ``byte_fallback`` a character outside the vocabulary counts as its UTF-8 bytes; without
    it, a run of such characters counts once.
    """

    def __init__(self, pieces: list[tuple[str, float]], byte_fallback: bool = True):
        self.byte_fallback = byte_fallback
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.pieces = ahocorasick.Automaton()
        for piece, score in pieces:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        # If no piece runs from a word into the next space, the best cut of a text is made of the
        # best cuts of its words, and each distinct word is solved once.
        apart = all(SPACE not in piece.lstrip(SPACE) for piece, _ in pieces)
        self.chunks = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if apart else r"(?s).+").findall
        self.by_chunk = Memo(self.solve)

    def solve(self, chunk: str) -> int:
        ends: list[list[tuple[int, float]]] = [[] for _ in chunk]
        for end, match in self.pieces.iter(chunk):  # longest first at each end
            ends[end].append(match)
        best, count, unknown = [0.0], [0], [False]
        for end, matches in enumerate(ends):
            top, pieces, odd = None, 0, False
            for length, score in matches:
                start = end + 1 - length
                if top is None or best[start] + score > top:
                    top, pieces = best[start] + score, count[start] + 1
            if not matches or matches[-1][0] > 1:
                if top is None or best[end] + self.unknown > top:
                    top, odd = best[end] + self.unknown, True
                    if self.byte_fallback:
                        pieces = count[end] + len(chunk[end].encode("utf-8", "surrogatepass"))
                    else:
                        pieces = count[end] + (not unknown[end])
            best.append(top)
            count.append(pieces)
            unknown.append(odd)
        return count[-1]

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        return sum(map(self.by_chunk.__getitem__, self.chunks(SPACE + text.replace(" ", SPACE))))


@lru_cache(maxsize=1)  # Spark's Python workers serve many tasks and keep what they have solved
def shared_counter(pieces: tuple[tuple[str, float], ...], byte_fallback: bool) -> UnigramCounter:
    return UnigramCounter(list(pieces), byte_fallback)


def read_pieces(model_file: str) -> list[tuple[str, float]]:
    """The matchable pieces and scores of a sentencepiece model file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i))]


def token_counts(docs: DataFrame, pieces: list[tuple[str, float]], byte_fallback: bool = True) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row, in any order.

    Null and empty texts have 0 tokens. Repeated rows and null ids are counted as they are; other
    columns are ignored. The vocabulary travels to each task once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(pieces))

    def make():
        counter = shared_counter(shared.value, byte_fallback)
        return lambda batch: pd.DataFrame({"doc_id": batch["doc_id"], "n_tokens": batch["text"].map(counter.count, na_action=None)})

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return map_batches(rows, make, "doc_id long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """How many tokens each document has, for budgeting a training run."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts(read_table(spark, data_dir, "documents"), read_pieces(model_file))
