"""Quality rules: fixed minimums, then outliers against what is usual for a language and source.

Each text becomes a vector of four statistics. For every language and source the minimum covariance
determinant method estimates the usual vector and covariance from the three quarters of texts that
lie closest together, so junk does not widen the norm that it is judged by. Texts whose Mahalanobis
distance from it is too large are rejected. Everything is SQL aggregation: a group may hold any
number of rows, because only sums leave the tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlens.llm.common import whole_row
from vidlens.session import materialize, read_table

SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 8
LEAST_WORDS, MOST_REPEATED = 20, 30  # words; percent
KEPT_SHARE = 0.75  # of a group, from which its norm is estimated
CONSISTENCY = 1.49  # makes the covariance of the closest 75 % right for normal data in 4 dimensions
STEPS = 3
DISTANCE = 18.47  # squared; the 99.9 % quantile of chi-squared with 4 degrees of freedom
STATISTICS = ("word_length", "symbols", "repeated_lines", "repeated_words")
NORMAL = 1.4826  # turns the median deviation of normal data into its standard deviation


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text``, plus ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and ``n_repeat_words`` (words
    inside eight-word windows that occur at least twice, the first occurrence included).

    Null and empty texts have zeros throughout.
    """
    others = [c for c in docs.columns if c not in ("text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    text = F.coalesce("text", F.lit(""))
    filled = lambda parts: F.filter(parts, lambda part: part != "")
    hashed = lambda parts: F.transform(parts, lambda part: F.xxhash64(part))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = docs.select(*(F.col(f"`{c}`") for c in others), filled(F.split(text, SPACES)).alias("words"), hashed(lines).alias("lines"),
                       F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"))
    plain = [F.col(f"`{c}`") for c in others]
    rows = rows.select(*plain, "n_symbols", F.size("words").cast("long").alias("n_words"),
                       F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
                       (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), hashed("words").alias("run"))
    joined = lambda width: F.transform("run", lambda x, i: F.xxhash64(x, F.get("run", i + width)))
    for width in (1, 2, 4):  # runs of one word become runs of 2, 4, then 8
        rows = rows.withColumn("run", joined(width))
    rows = rows.withColumn("run", F.slice("run", F.lit(1), F.greatest(F.col("n_words").cast("int") - (WINDOW - 1), F.lit(0))))
    ordered = F.sort_array(F.transform("run", lambda x, i: F.struct(x.alias("run"), i.alias("at"))))
    repeats = F.size(F.array_distinct("run")) < F.size("run")
    rows = rows.withColumn("ordered", F.when(repeats, ordered)).drop("run")
    twice = F.filter("ordered", lambda x, i: F.coalesce(x["run"] == F.get("ordered", i - 1)["run"], F.lit(False))
                     | F.coalesce(x["run"] == F.get("ordered", i + 1)["run"], F.lit(False)))
    starts = F.sort_array(F.transform(twice, lambda x: x["at"]))
    covered = F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda done, at: F.struct(
        (done["n"] + at + WINDOW - F.greatest(done["end"], at)).alias("n"), (at + WINDOW).alias("end")), lambda done: done["n"])
    return rows.select(*plain, "n_words", "word_chars", "n_symbols", "n_dup_lines", F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def statistic_vector() -> dict[str, Column]:
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return {"word_length": F.log1p(share("word_chars", "n_words")), "symbols": F.sqrt(share("n_symbols", "word_chars")),
            "repeated_lines": F.log1p(F.col("n_dup_lines")) / F.log1p(F.col("n_words") + 1), "repeated_words": share("n_repeat_words", "n_words")}


def least_steps() -> dict[str, Column]:
    """How far a statistic moves by one more character, symbol, equal line or window that occurs twice."""
    n = F.col("n_words")
    return {"word_length": 1 / (n + F.col("word_chars")), "symbols": F.sqrt(1 / F.col("word_chars")),
            "repeated_lines": F.log(F.lit(2.0)) / F.log1p(n + 1), "repeated_words": 2 * WINDOW / n}


def usual_spreads(rows: DataFrame) -> dict[str, float]:
    """The spread of each statistic below which differences say nothing about quality.

    That is its usual deviation from the group's median ``mid_...``, over all groups, or the least step that a
    text of usual length can make, where most texts do not deviate at all.
    """
    found = rows.agg(*(F.greatest(NORMAL * F.percentile_approx(F.abs(F.col(x) - F.col(f"mid_{x}")), 0.5),
                                  F.percentile_approx(step, 0.5)).alias(x) for x, step in least_steps().items())).first()
    return {x: found[x] or 1.0 for x in STATISTICS}


def norms(rows: DataFrame, by: list[str], spreads: dict[str, float]) -> DataFrame:
    """Per group: ``n``, the mean ``m_i`` of each statistic, and ``w_i_j``, the rows of a triangular
    matrix that turns deviations into independent ones of spread 1 (the inverse Cholesky factor)."""
    names = STATISTICS
    size = range(len(names))
    found = rows.groupBy(*by).agg(F.count("*").alias("n"), *(F.avg(x).alias(f"m_{i}") for i, x in enumerate(names)),
                                  *(F.covar_pop(names[i], names[j]).alias(f"c_{i}_{j}") for i in size for j in range(i + 1)))
    for i in size:
        for j in range(i + 1):
            floor = spreads[names[i]] ** 2 if i == j else 0.0
            left = F.col(f"c_{i}_{j}") * CONSISTENCY + floor - sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
            found = found.withColumn(f"l_{i}_{j}", F.sqrt(left) if i == j else left / F.col(f"l_{j}_{j}"))
    for i in size:
        for j in range(i + 1):
            above = sum((F.col(f"l_{i}_{k}") * F.col(f"w_{k}_{j}") for k in range(j, i)), F.lit(0.0))
            found = found.withColumn(f"w_{i}_{j}", ((1.0 if i == j else 0.0) - above) / F.col(f"l_{i}_{i}"))
    determinant = sum((F.log(F.col(f"l_{i}_{i}")) for i in size), F.lit(0.0))
    return found.select(*by, *(f"m_{i}" for i in size), *(f"w_{i}_{j}" for i in size for j in range(i + 1)), determinant.alias("log_volume"))


def distance() -> Column:
    """The squared Mahalanobis distance of a row that is joined with its group's norm."""
    away = [F.col(x) - F.col(f"m_{i}") for i, x in enumerate(STATISTICS)]
    return sum((F.pow(sum((F.col(f"w_{i}_{j}") * away[j] for j in range(i + 1)), F.lit(0.0)), F.lit(2.0)) for i in range(len(away))), F.lit(0.0))


def robust_norms(rows: DataFrame, by: list[str]) -> DataFrame:
    """Minimum covariance determinant norms of each group.

    Two starts are refined side by side: the texts nearest to the group's medians, and all texts.
    Each step keeps the closest three quarters under the last norm and estimates anew, which never
    enlarges the determinant. The start that ends with the smaller one wins.
    """
    medians = rows.groupBy(*by).agg(*(F.percentile_approx(x, 0.5).alias(f"mid_{x}") for x in STATISTICS))
    rows = rows.join(medians, by)
    spreads = usual_spreads(rows)
    off = sum((F.pow((F.col(x) - F.col(f"mid_{x}")) / spread, F.lit(2.0)) for x, spread in spreads.items()), F.lit(0.0))
    rows = rows.select(*by, *STATISTICS, off.alias("off"))
    edge = rows.groupBy(*by).agg(F.percentile_approx("off", KEPT_SHARE).alias("edge"))
    both = materialize(rows.join(edge, by).withColumn("start", F.explode(F.array(F.lit(0), F.lit(1))))
                       .withColumn("first", (F.col("start") == 1) | (F.col("off") <= F.col("edge"))).drop("off", "edge"), "quality-starts")
    key = [*by, "start"]
    found = materialize(norms(both.where("first"), key, spreads), "quality-norms")
    for _ in range(STEPS):
        near = both.join(found, key).withColumn("d", distance())
        edge = near.groupBy(*key).agg(F.percentile_approx("d", KEPT_SHARE).alias("edge"))
        found = materialize(norms(near.select(*key, *STATISTICS, "d").join(edge, key).where("d <= edge"), key, spreads), "quality-norms")
    best = found.groupBy(*by).agg(F.min_by("start", F.struct("log_volume", "start")).alias("start"))
    return found.join(best, key).drop("start", "log_volume")


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text``, with its statistics, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed``: fewer than 20 words, or over 30 % of them in repeated windows. ``kept`` is false
    for those and for outliers. Null languages and sources form groups of their own; repeated rows
    count as often as they occur; an empty table gives an empty one.
    """
    base_failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    group = F.to_json(F.array("lang", "source"))
    added = ["text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance", "kept"]
    docs = docs.select("text", "lang", "source", whole_row(docs.drop(*added)))
    rows = materialize(text_statistics(docs).withColumn("base_failed", base_failed).withColumns(statistic_vector()).withColumn("_group", group), "quality")
    norm = robust_norms(rows.where("not base_failed").select("_group", "n_words", "word_chars", *STATISTICS), ["_group"])
    judged = rows.join(norm, "_group", "left").withColumn("distance", F.when(~F.col("base_failed"), F.sqrt(distance())))
    kept = ~F.col("base_failed") & (F.col("distance") <= DISTANCE**0.5)
    return judged.withColumn("kept", F.coalesce(kept, F.lit(False))).select(
        "_row.*", *(c for c in rows.columns if c not in (*STATISTICS, "_group", "_row", "lang", "source")), "distance", "kept")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are worth training on, with the statistics behind it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    return quality_verdicts(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
