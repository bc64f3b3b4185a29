"""Score whole texts by a recurrent language model trained on the corpus itself.

Word counts cover every training text. The most frequent words are the network's vocabulary, and all
others are one entry, within which a word has its share of the smoothed counts; so every text has
a proper probability. The network trains where the data is: each task starts from the same weights,
passes over runs of words from its own texts, and the weights are averaged over tasks. This repeats a
few times. Every text is cut into runs from its first word to its last, and each run is learned once.
"""

from __future__ import annotations

from copy import deepcopy

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlens.llm.common import fold, map_batches, most_frequent, small_batches
from vidlens.llm.recurrent import PADDING, RecurrentModel
from vidlens.session import materialize, read_table

END = b""  # the token after the last word; no word is empty
VOCABULARY = 4095  # words that the network knows, besides the entry for all others
LOOKUP = 200_000  # words whose counts travel to the tasks; the counts of others are joined
RUN = 64  # words in a training run
ROUNDS, TASK_RUNS = 3, 20_000
SMOOTHING = 0.1


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case, and the end token."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def token_array(texts: pd.Series) -> tuple[pa.Array, np.ndarray]:
    """The :func:`tokens` of all texts in one array, and how many each text has."""
    bare = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(pa.array(texts, pa.string()), "")))
    # A text that ends in one space splits into its words and an empty one, which is the end token.
    lists = pc.ascii_split_whitespace(pc.if_else(pc.equal(bare, ""), bare, pc.binary_join_element_wise(bare, "", " ")))
    return lists.flatten().cast(pa.binary()), pc.list_value_length(lists).to_numpy(zero_copy_only=False)


def token_totals(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, its count in all texts. Each task sums before the shuffle."""
    small_batches(docs.sparkSession)

    def counted(words: list[pa.Array]) -> pd.DataFrame:
        found = pa.chunked_array(words).value_counts()
        return pd.DataFrame({"word": found.field("values").to_pandas(), "n": found.field("counts").to_pandas()})

    def run(batches):
        words: list[pa.Array] = []
        for batch in batches:
            words.append(token_array(batch["text"])[0])
            if sum(map(len, words)) > 3_000_000:
                yield counted(words)
                words = []
        if words:
            yield counted(words)

    return docs.select("text").mapInPandas(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def training_runs(docs: DataFrame, numbers) -> DataFrame:
    """``run``: the word numbers of each text, ``RUN`` at a time, the last run padded at the end."""

    def make():
        known, other = numbers.value, min(VOCABULARY, len(numbers.value))
        frequent = pa.array(sorted(known, key=known.get)[:other], pa.binary())

        def work(batch: pd.DataFrame) -> pd.DataFrame:
            words, sizes = token_array(batch["text"])
            padded = -(-sizes // RUN) * RUN
            out = np.full(padded.sum(), PADDING, "<i2")
            moved = np.cumsum(padded) - padded - (np.cumsum(sizes) - sizes)
            out[np.arange(len(words)) + np.repeat(moved, sizes)] = pc.index_in(words, frequent).fill_null(other).to_numpy(zero_copy_only=False)
            return pd.DataFrame({"run": [run.tobytes() for run in out.reshape(-1, RUN)]})
        return work

    return map_batches(docs.select("text"), make, "run binary")


def average_weights(trained: DataFrame) -> np.ndarray:
    """The mean over tasks of the weights, which come in numbered parts and are summed part by part."""

    def run(batches):
        sums: dict[int, list] = {}
        for batch in batches:
            for part, values in zip(batch["part"], batch["values"]):
                total = sums.setdefault(part, [0, 0.0])
                total[0] += 1
                total[1] = total[1] + np.frombuffer(values, "<f4").astype(np.float64)
        yield pd.DataFrame({"part": list(sums), "values": [(s / n).astype("<f4").tobytes() for n, s in sums.values()]})

    rows = trained.repartition("part").mapInPandas(run, "part int, values binary").toPandas().sort_values("part")
    return np.concatenate([np.frombuffer(v, "<f4") for v in rows["values"]])


def train(runs: DataFrame, counts: np.ndarray) -> RecurrentModel:
    """Train on the ``runs`` in rounds of separate passes, each followed by averaging."""
    spark = runs.sparkSession
    model = RecurrentModel(counts)
    runs = materialize(runs.withColumn("round", F.pmod(F.xxhash64("run"), F.lit(ROUNDS))), "training-runs")
    tasks = max(1, -(-runs.count() // (ROUNDS * TASK_RUNS)))
    for number in range(ROUNDS):
        start = spark.sparkContext.broadcast(model)

        def run(batches, start=start):
            found = [run for batch in batches for run in batch["run"]]
            if found:
                own = deepcopy(start.value)  # a worker's next task must start from the same weights
                own.train(np.frombuffer(b"".join(sorted(found)), "<i2").reshape(-1, RUN)[np.random.default_rng(0).permutation(len(found))].astype(np.int64))
                parts = np.array_split(own.flat(), 16)
                yield pd.DataFrame({"part": range(16), "values": [p.astype("<f4").tobytes() for p in parts]})

        mine = runs.where(F.col("round") == number).select("run").coalesce(tasks)
        trained = materialize(mine.mapInPandas(run, "part int, values binary"), "trained")
        if not trained.isEmpty():
            model.set_flat(average_weights(trained))
    return model


def language_scores(docs: DataFrame, training: DataFrame, batch_tokens: int = 2_000_000) -> DataFrame:
    """Score every row of ``docs``, learning from the texts of ``training``.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score`` (log10 probability under smoothed word counts) and ``score`` (under the network).
    Null and empty texts are one end token. Without training texts both scores are those of
    unseen words. Repeated rows and null ids are scored as they are.
    """
    spark = docs.sparkSession
    totals = materialize(token_totals(training), "token-totals")
    all_tokens, distinct = totals.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = most_frequent(totals, "n", LOOKUP).toPandas().sort_values(["n", "word"], ascending=[False, True])
    known = {word: i for i, word in enumerate(map(bytes, top["word"]))}
    counts = top["n"].to_numpy(np.float64)
    others = all_tokens - counts[:VOCABULARY].sum()
    numbers = spark.sparkContext.broadcast(known)
    model = train(training_runs(training, numbers), np.append(counts[:VOCABULARY], others))
    everything = np.log10(all_tokens + SMOOTHING * (distinct + 1))
    # What the words outside the network's vocabulary share, one unseen word included.
    rest = np.log10(others + SMOOTHING * (max(0, distinct - VOCABULARY) + 1))
    shared = spark.sparkContext.broadcast((model, np.append(np.log10(counts + SMOOTHING), 0.0)))
    small_batches(spark)

    def run(batches):
        network, logs = shared.value
        frequent = pa.array(sorted(numbers.value, key=numbers.value.get), pa.binary())
        unknown, other = len(logs) - 1, min(VOCABULARY, len(logs) - 1)
        frames, texts, held = [], [], 0

        def flush():
            frame = pd.concat(frames)
            frame["own"] += network.log_probabilities(texts) / np.log(10)
            return frame.astype({"doc_id": "Int64"})

        for batch in batches:
            if not len(batch):
                continue
            words, sizes = token_array(batch["text"])
            ids = pc.index_in(words, frequent).fill_null(unknown).to_numpy(zero_copy_only=False)
            ends = np.cumsum(sizes)
            total = lambda values: np.add.reduceat(values, ends - sizes, dtype=values.dtype if values.dtype != bool else np.int64)
            each, missing, outside = logs[ids], ids == unknown, ids >= other
            n_missing, rare = total(missing), np.empty(len(sizes), object)
            rare[:] = [words.slice(end - size, size).filter(pa.array(missing[end - size:end])).to_pylist() if n else [] for end, size, n in zip(ends, sizes, n_missing)]
            frames.append(pd.DataFrame({
                "row_no": batch["row_no"].to_numpy(), "doc_id": batch["doc_id"].to_numpy(), "n_tokens": sizes, "n_known": sizes - n_missing,
                "base": total(each) - everything * sizes, "own": total(each * outside) - rest * total(outside), "rare": rare}))
            texts += np.split(np.minimum(ids, other), ends[:-1])
            held += len(ids)
            if held >= batch_tokens:
                yield flush()
                frames, texts, held = [], [], 0
        if frames:
            yield flush()

    numbered = docs.select(F.monotonically_increasing_id().alias("row_no"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    scored = materialize(numbered.mapInPandas(run, "row_no long, doc_id long, n_tokens long, n_known long, base double, own double, rare array<binary>"), "scored")
    rare = scored.select("row_no", F.explode("rare").alias("word")).join(totals, "word", "left")
    rare = rare.groupBy("row_no").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("logs"), F.count("n").alias("seen"))
    logs, seen = F.coalesce("logs", F.lit(0.0)), F.coalesce("seen", F.lit(0))
    return scored.drop("rare").join(rare, "row_no", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + seen).alias("n_known"), F.lit(int(all_tokens)).cast("long").alias("train_tokens"),
        (F.col("base") + logs).alias("base_score"), (F.col("own") + logs).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of all documents, by a model that did not see the held-out tenth."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scores = language_scores(docs, docs.where(fold("doc_id", 10) != 0))
    return scores.select("doc_id", (fold("doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
