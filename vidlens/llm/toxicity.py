"""Toxicity scores from subword vectors, so that unseen misspellings are recognised.

A word is the mean of the vectors of its character n-grams, a passage the mean of its words, and a
linear softmax turns a passage into the probability of being toxic. Vectors and softmax are trained
together. A text is as toxic as its worst passage of 24 words, in training as in scoring: an insult
weighs the same in a short text and in a very long one.

Because all of this is linear up to the softmax, a trained model is one number per n-gram, and
scoring needs one lookup per word.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import repeat
from math import fsum

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlens.llm.common import Memo, fold, small_batches, whole_row
from vidlens.session import materialize, read_table

BUCKETS = 1 << 16
LONGEST, OVERLAP = 40, 5  # characters of a word; so many are shared that every n-gram is whole in one part
PASSAGE = 24
TOXIC_AT = 0.7


def split_words(text: str | None) -> list[str]:
    """Words between white space. Longer runs, as in scripts without spaces, are cut into parts that each count as a word."""
    words = (text or "").split()
    if all(len(w) <= LONGEST for w in words):
        return words
    return [w[at:at + LONGEST] for w in words for at in range(0, max(1, len(w) - OVERLAP), LONGEST - OVERLAP)]


def subwords(word: str) -> list[int]:
    """32-bit hashes of the distinct character 3- to 6-grams of a word, without outer punctuation or case."""
    core = word.lower().strip(".,;:!?\"'()[]{}<>|*#$%&") or word
    marked = f"<{core}>"
    grams = {marked, *(marked[i:i + n] for n in (3, 4, 5, 6) for i in range(len(marked) - n + 1))}
    return [zlib.crc32(g.encode("utf-8", "surrogatepass")) for g in grams]


def worst_passage(words: np.ndarray) -> tuple[float, int]:
    """The highest mean over ``PASSAGE`` consecutive words (all, if fewer), and where it starts."""
    if len(words) <= PASSAGE:
        return (float(words.mean()) if len(words) else 0.0), 0
    sums = np.cumsum(np.concatenate([[0.0], words]))
    means = (sums[PASSAGE:] - sums[:-PASSAGE]) / PASSAGE
    return float(means.max()), int(means.argmax())


@dataclass
class ToxicityModel:
    """``weights``: what each n-gram adds to the log-odds; ``bias``: the log-odds of an empty text.

    ``known`` has the sorted hashes of the n-grams that were seen in training. Others share buckets with those, but
    say nothing: a text made of unseen n-grams alone scores like an empty one.
    """

    weights: np.ndarray
    bias: float
    known: np.ndarray

    def __getstate__(self) -> dict:
        return {"weights": self.weights, "bias": self.bias, "known": self.known}

    @cached_property
    def by_gram(self) -> dict[int, float]:
        return dict(zip(self.known.tolist(), self.weights[self.known % BUCKETS].tolist()))

    def weigh(self, word: str) -> float:
        grams = subwords(word)
        return fsum(map(self.by_gram.get, grams, repeat(0.0))) / len(grams)

    @cached_property  # a broadcast model keeps its known words from one task of a worker to the next
    def score(self) -> Callable[[str | None], float]:
        by_word = Memo(self.weigh)

        def score(text: str | None) -> float:
            words = split_words(text)
            worst, _ = worst_passage(np.fromiter(map(by_word.__getitem__, words), np.float64, len(words)))
            return float(1 / (1 + np.exp(-np.clip(worst + self.bias, -30, 30))))

        return score


def train(texts: list[str], toxic: list[int], size: int = 8, epochs: int = 8, rate: float = 0.03,
          seed: int = 7) -> ToxicityModel:
    """Fit the n-gram vectors and the softmax together (Adam, batches of 256 texts).

    The vectors start along the softmax's own direction, by how much more common an n-gram is among
    toxic texts (log-odds, smoothed by 1 % of the texts, so rare n-grams start at zero). Every epoch
    first finds each text's worst passage under the current model. Both classes weigh the same. Without texts of both
    classes nothing can be told apart, and every text scores as if it were clean.
    """
    if len(set(toxic)) < 2:
        return ToxicityModel(np.zeros(BUCKETS), -30.0, np.zeros(0, np.int64))
    rng = np.random.default_rng(seed)
    numbers: dict[str, int] = {}
    docs = [np.array([numbers.setdefault(w, len(numbers)) for w in split_words(t)], np.int64) for t in texts]
    grams = [np.array(sorted(subwords(w)), np.int64) for w in numbers]
    lengths = np.array([len(g) for g in grams] or [1])
    starts = np.concatenate([[0], np.cumsum(lengths)])
    flat = np.concatenate(grams or [np.zeros(1, np.int64)])
    known, flat = np.unique(flat), flat % BUCKETS
    grams = [g % BUCKETS for g in grams]
    target = np.asarray(toxic, np.float64)
    importance = np.where(target == 1, 0.5 / max(target.mean(), 1e-9), 0.5 / max(1 - target.mean(), 1e-9)) if len(target) else target
    soft, bias = rng.normal(0, 1, (size, 2)), np.array([1.0, -1.0])
    seen = np.zeros((2, BUCKETS))
    for d, label in zip(docs, toxic):
        seen[int(label), np.unique(np.concatenate([grams[w] for w in np.unique(d)] or [flat[:0]]))] += 1
    smooth = 2 + 0.002 * len(docs)
    odds = [np.log((seen[k] + smooth * (seen.sum(axis=0) + 1) / (len(docs) + 2)) / ((target == k).sum() + smooth)) for k in (0, 1)]
    slope = soft[:, 1] - soft[:, 0]
    vectors = np.outer(PASSAGE * (odds[1] - odds[0]), slope / (slope @ slope))
    mean, square, step = np.zeros_like(vectors), np.zeros_like(vectors), 0
    for _ in range(epochs if docs else 0):
        by_word = np.add.reduceat((vectors @ (soft[:, 1] - soft[:, 0]))[flat], starts[:-1]) / lengths
        bags = [d[(at := worst_passage(by_word[d])[1]):at + PASSAGE] for d in docs]
        for batch in np.array_split(rng.permutation(len(docs)), -(-len(docs) // 256)):
            used = [bags[i] for i in batch]
            sizes = np.array([len(b) for b in used])
            owner = np.repeat(np.arange(len(batch)), sizes)
            words, spot = np.unique(np.concatenate(used), return_inverse=True)
            of_word = np.repeat(np.arange(len(words)), lengths[words])
            rows = flat[np.arange(len(of_word)) + np.repeat(starts[words] - np.cumsum(lengths[words]) + lengths[words], lengths[words])]
            sums = lambda at, values, n: np.stack([np.bincount(at, values[:, k], n) for k in range(size)], 1)
            word_vectors = sums(of_word, vectors[rows], len(words)) / lengths[words, None]
            share = 1 / np.maximum(1, sizes)[:, None]
            bag = sums(owner, word_vectors[spot], len(batch)) * share
            logits = bag @ soft + bias
            chance = np.exp(logits - logits.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            error = (chance - np.stack([1 - target[batch], target[batch]], 1)) * importance[batch, None] / len(batch)
            on_word = sums(spot, ((error @ soft.T) * share)[owner], len(words)) / lengths[words, None]
            gradient = sums(rows, on_word[of_word], BUCKETS)
            step += 1
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient * gradient - square)
            vectors -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
            soft -= rate * bag.T @ error
            bias -= rate * error.sum(axis=0)
    slope = soft[:, 1] - soft[:, 0]
    return ToxicityModel(vectors @ slope, float(bias[1] - bias[0]), known)


def sample_labelled(docs: DataFrame, labels: DataFrame, per_class: int = 3000) -> DataFrame:
    """``doc_id``, ``text`` and ``toxic`` of at most ``per_class`` texts of each label, chosen by a hash of the id.

    This bounds training.

    Rows without an id, a text or a label, and ids with more than one label, are left out.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
             .groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most")).where("toxic = most").drop("most"))
    chosen = [known.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for value in (0, 1)]
    ids = chosen[0].union(chosen[1])
    rows = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(ids), "doc_id")
    return rows.groupBy("doc_id").agg(F.min("text").alias("text"), F.min("toxic").alias("toxic"))


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1: how likely the text is toxic.

    Null and empty texts get the score of a text without words. Columns named ``score`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of = shared.value.score
        for texts in batches:
            yield pd.Series([of(t) for t in texts], dtype="float64")

    small_batches(docs.sparkSession)
    return docs.withColumn("score", score("text"))


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` whose score is below ``TOXIC_AT``, unchanged."""
    return toxicity_scores(docs.select("text", whole_row(docs)), model).where(F.col("score") < TOXIC_AT).select("_row.*")


def model_for(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model trained on labelled documents outside the held-out third.

    One task reads the sample and trains; only the model's numbers come to the driver.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"doc_id": [], "text": [], "toxic": []}), *batches]).sort_values("doc_id")
        model = train(rows["text"].tolist(), rows["toxic"].astype(int).tolist())
        yield pd.DataFrame({"weights": [model.weights.tobytes()], "bias": [model.bias], "known": [model.known.tobytes()]})

    sample = materialize(sample_labelled(docs, labels.where(fold("doc_id", 3) != 1)), "labelled-sample")
    found = sample.coalesce(1).mapInPandas(run, "weights binary, bias double, known binary").first()
    if found is None:
        return train([], [])
    return ToxicityModel(np.frombuffer(found["weights"]), found["bias"], np.frombuffer(found["known"], np.int64))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity score, by a model that never saw the held-out third's labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = model_for(docs, read_table(spark, data_dir, "labels"))
    return toxicity_scores(docs, model).select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score",
                                               (F.col("score") >= TOXIC_AT).cast("int").alias("predicted"))
