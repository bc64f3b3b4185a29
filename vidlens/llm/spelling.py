"""Group spelling variants: words one edit apart, each led to the far more frequent form it comes from.

An edit lies in one half of a word, so the other half of a near word is the same. A bidirectional index of
a delimited word list finds both cases: it matches a half exactly, together with the delimiter next to it,
then extends the match over the other half, where it may leave the word once by a replaced, an additional
or a missing character. The index is a pair of suffix arrays, of the list and of the list reversed. A match is
the range of ranks of the suffixes that start with it, and every character added on either side narrows
the ranges of both.

Words are dealt to indexes of bounded size by their halves, so a word is only looked for where a near
word can be, and all words of one index are searched together.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlens.llm.common import small_batches
from vidlens.session import materialize

RUN = re.compile("[A-Za-zÀ-ÿ]+")
SHORTEST, LEAST = 6, 5  # code points of a word, and its occurrences
MORE_FREQUENT = 5  # times, for a near word to count as the right form
INDEX_WORDS = 8_000
END, BETWEEN, LETTERS = 0, 1, 2  # codes: the list's end, the delimiter between words, the first letter


class RankIndex:
    """Suffix ranks of a delimited word list and of the same list reversed.

    A match is kept as ``low``, the first rank of the list's suffixes that start with it, ``back``, the same in the
    reversed list for the match reversed, and ``size``, the number of both.
    """

    def __init__(self, words: list[str]):
        joined = np.frombuffer("\0".join(["", *words, ""]).encode("utf-32-le"), "<u4")
        self.letters = np.setdiff1d(joined, [0])
        text = np.where(joined == 0, BETWEEN, np.searchsorted(self.letters, joined) + LETTERS)
        self.unknown = len(self.letters) + LETTERS
        self.starts = np.flatnonzero(text == BETWEEN)
        self.order, self.before = self.rank(np.append(text, END))
        _, self.after = self.rank(np.append(text[::-1], END))
        self.first = self.before[-1]

    def rank(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes in order, and how many smaller characters than each stand before those below each rank."""
        ranks, width = text, 1
        while True:  # order by twice as many characters each time
            both = ranks * (len(text) + 1) + np.append(ranks[width:] + 1, np.zeros(min(width, len(text)), np.int64))[:len(text)]
            order = np.argsort(both, kind="stable")
            ranks = np.empty(len(text), np.int64)
            ranks[order] = np.cumsum(np.diff(both[order], prepend=both[order[0]]) != 0)
            if ranks[order[-1]] == len(text) - 1:
                break
            width *= 2
        counts = np.zeros((len(text) + 1, self.unknown + 2), np.int32)
        counts[np.arange(1, len(text) + 1), text[order - 1] + 1] = 1
        return order, np.cumsum(np.cumsum(counts, axis=0, dtype=np.int32), axis=1, dtype=np.int32)

    def codes(self, word: str) -> np.ndarray:
        letters = np.frombuffer(word.encode("utf-32-le"), "<u4")
        at = np.searchsorted(self.letters, letters)
        known = self.letters[np.minimum(at, len(self.letters) - 1)] == letters
        return np.where(known, at + LETTERS, self.unknown)

    def extend(self, match: np.ndarray, letter: np.ndarray, forward: bool) -> np.ndarray:
        """The matches with one more ``letter``: after them if ``forward``, else before them."""
        low, back, size = match
        table, own, other = (self.after, back, low) if forward else (self.before, low, back)
        below = table[own, letter]
        smaller = table[own + size, letter] - below
        equal = table[own, letter + 1] - below
        found = table[own + size, letter + 1] - table[own, letter + 1] - smaller
        own, other = self.first[letter] + equal, other + smaller
        return np.stack([other, own, found] if forward else [own, other, found])

    def next_letters(self, match: np.ndarray, forward: bool) -> tuple[np.ndarray, np.ndarray]:
        """Every match with every letter that stands next to it somewhere."""
        table, own = (self.after, match[1]) if forward else (self.before, match[0])
        present = np.diff(table[own + match[2]] - table[own], axis=1) > 0
        row, letter = np.nonzero(present[:, LETTERS:])
        return row, letter + LETTERS

    def near(self, words: list[str], forward: bool) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a place in ``words`` and the place of an indexed word one edit away from it.

        ``forward`` matches the first half and extends to the right; otherwise it is the second half, to the left.
        """
        codes = [self.codes(word)[::1 if forward else -1] for word in words]
        length = np.array([len(code) for code in codes])
        pattern = np.full((len(words), length.max(initial=0) + 2), BETWEEN)
        for row, code in enumerate(codes):
            pattern[row, 1:len(code) + 1] = code
        # A near word may be shorter by one, and then only that length's half is sure to be the same.
        half = (length - 1 if forward else length) // 2
        match = np.stack([np.zeros_like(length), np.zeros_like(length), np.full_like(length, len(self.order))])
        for at in range(int(half.max(initial=-1)) + 1):
            on = np.flatnonzero(at <= half)
            match[:, on] = self.extend(match[:, on], pattern[on, at], forward)
        query = np.flatnonzero(match[2] > 0)
        match, place, edited = match[:, query], half[query] + 1, np.zeros(len(query), bool)
        sources, found = [query[:0]], [query[:0]]
        while len(query):
            ended = place == length[query] + 2
            sources.append(query[ended & edited])
            found.append(np.searchsorted(self.starts, self.order[match[0][ended & edited]]))
            query, place, edited, match = query[~ended], place[~ended], edited[~ended], match[:, ~ended]
            wanted = pattern[query, place]
            plain = np.flatnonzero(~edited)
            row, letter = self.next_letters(match[:, plain], forward)
            row = plain[row]
            other = (letter != wanted[row]) & (wanted[row] != BETWEEN)
            lacking = plain[wanted[plain] != BETWEEN]
            # The next character as it is, another one in its place, one more before it, or none for it.
            of = np.concatenate([np.arange(len(query)), row[other], row])
            matches = self.extend(match[:, of], np.concatenate([wanted, letter[other], letter]), forward)
            moved = np.concatenate([place + 1, place[row[other]] + 1, place[row]])
            spent = np.concatenate([edited, np.ones(len(of) - len(query), bool)])
            alive = matches[2] > 0
            query, place = np.append(query[of][alive], query[lacking]), np.append(moved[alive], place[lacking] + 1)
            edited = np.append(spent[alive], np.ones(len(lacking), bool))
            match = np.concatenate([matches[:, alive], match[:, lacking]], axis=1)
        pairs = np.unique(np.stack([np.concatenate(sources), np.concatenate(found)]), axis=1)
        return pairs[0], pairs[1]


def word_totals(texts: DataFrame) -> DataFrame:
    """``word`` and ``n`` of the words in column ``text``: letters between others, with A to Z in lower case.

    Words of fewer than six code points or five occurrences are left out. Each task sums before the shuffle.
    """
    small_batches(texts.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(RUN.findall((text or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")))
            if len(counts) > 300_000:
                yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
                counts = Counter()
        if counts:
            yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    totals = texts.select("text").mapInPandas(run, "word string, n long").where(F.char_length("word") >= SHORTEST)
    return totals.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST)


def near_words(words: DataFrame, index_words: int = INDEX_WORDS) -> DataFrame:
    """``word``, ``near`` and ``near_n``: all pairs of different ``words`` (with ``n``) one edit apart, both ways.

    The shorter word of a pair has at least one whole half in common with the other, so each word goes to the
    indexes of both its halves, as they are in its own length and in the length below. If an index has too many
    words for one task, its words are split, and each is looked for in all parts.
    """
    length = F.char_length("word")
    keys = []
    for shorter in (0, 1):
        size = length - shorter
        first, second = F.floor(size / 2).cast("int"), F.ceil(size / 2).cast("int")
        keys += [F.struct(F.lit(True).alias("forward"), F.xxhash64(F.lit(1), size, F.substring("word", F.lit(1), first)).alias("key")),
                 F.struct(F.lit(False).alias("forward"), F.xxhash64(F.lit(2), size, F.substring("word", length - second + 1, second)).alias("key"))]
    shards = max(1, -(-words.count() * len(keys) // index_words))
    dealt = words.select("word", "n", F.explode(F.array(*keys)).alias("half"))
    dealt = dealt.select("word", "n", "half.forward", F.pmod("half.key", F.lit(shards)).alias("shard")).distinct()
    sizes = dealt.groupBy("shard", "forward").agg(F.ceil(F.count("*") / (4 * index_words)).alias("parts"))
    dealt = dealt.join(sizes, ["shard", "forward"]).withColumn("own", F.pmod(F.xxhash64(F.lit(3), "word"), "parts"))
    each = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    pair = lambda indexed, asked: F.struct(indexed.alias("indexed"), asked.alias("asked"))
    both = F.concat(F.transform(each, lambda k: pair(F.col("own"), k)), F.transform(each, lambda k: pair(k, F.col("own"))))
    dealt = dealt.withColumn("part", F.explode(F.array_distinct(both))).select("shard", "forward", "own", "part.*", "word", "n")

    def search(group: pd.DataFrame) -> pd.DataFrame:
        indexed, asked = group[group["own"] == group["indexed"]], group[group["own"] == group["asked"]]
        source = found = np.zeros(0, np.int64)
        if len(indexed) and len(asked):
            source, found = RankIndex(indexed["word"].tolist()).near(asked["word"].tolist(), bool(group["forward"].iloc[0]))
        return pd.DataFrame({"word": asked["word"].to_numpy()[source], "near": indexed["word"].to_numpy()[found], "near_n": indexed["n"].to_numpy()[found]})

    return dealt.groupBy("shard", "forward", "indexed", "asked").applyInPandas(search, "word string, near string, near_n long").distinct()


def spelling_variants(words: DataFrame) -> DataFrame:
    """The usual form of every word of ``words``, which has distinct ``word`` and their number ``n``.

    ``form`` is the most frequent word one edit away (of equals the first in code point order) if it occurs at
    least five times as often, else null; ``form_n`` is its number and ``n_near`` that of all words one edit
    away. ``root`` is where following forms ends: the word itself without a form. Rows without a word are left
    out, other columns are ignored, and an empty table gives an empty one.
    """
    words = materialize(words.where("word is not null").select("word", "n"), "words")
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    right = F.col("best.near_n") >= MORE_FREQUENT * F.col("n")
    found = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                                    F.when(right, F.col("best.near")).alias("form"), F.when(right, F.col("best.near_n")).alias("form_n"))
    found = materialize(found, "forms")
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # every round doubles the length of the chains that are followed
        ends = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(ends, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return found.join(roots.drop("moved"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
