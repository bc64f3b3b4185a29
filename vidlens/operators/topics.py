"""Topics of videos, from the words that go together in their titles.

Each word joins the more frequent word with which it appears most consistently, if any is close enough. These links
form trees, and each tree is a topic, named by its most frequent word. Everything follows from exact counts, so the
same table always gives the same topics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidlens.operators.components import connected_components
from vidlens.session import materialize

# A letter or decimal digit, then letters, decimal digits and combining marks.
WORD = r"[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*"
NEARBY = 10  # words after a word that count as appearing with it; bounds the pairs of a long title


def word_topics(words: DataFrame, counts: DataFrame, min_closeness: float) -> DataFrame:
    """``word`` and ``topic`` for every row of ``counts``; ``words`` has each title's distinct words in an array.

    Closeness is the number of titles with both words nearby, over the geometric mean of the titles that have each.
    """
    pairs = (words.select(F.posexplode("words").alias("at", "a"), "words")
             .select("a", F.explode(F.slice("words", F.col("at") + 2, NEARBY)).alias("b"))
             .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.count("*").alias("both")))
    of = lambda end: counts.select(F.col("word").alias(end), F.col("titles").alias(f"n_{end}"))
    close = (pairs.join(of("a"), "a").join(of("b"), "b")
             .withColumn("closeness", F.col("both") / F.sqrt(F.col("n_a") * F.col("n_b"))).where(F.col("closeness") >= min_closeness))
    # The more frequent word of a pair is the parent, by equal counts the smaller one.
    a_leads = (F.col("n_a") > F.col("n_b")) | ((F.col("n_a") == F.col("n_b")) & (F.col("a") < F.col("b")))
    joins = close.select(F.when(a_leads, F.col("b")).otherwise(F.col("a")).alias("word"),
                         F.struct((-F.col("closeness")).alias("apart"), F.when(a_leads, F.col("a")).otherwise(F.col("b")).alias("parent")).alias("to"))
    links = materialize(joins.groupBy("word").agg(F.min("to").alias("to")).select(F.col("word").alias("a"), F.col("to.parent").alias("b")), "topic-links")
    rooted = (counts.join(connected_components(links).withColumnRenamed("node", "word"), "word", "left")
              .withColumn("root", F.coalesce("root", "word")))
    names = rooted.groupBy("root").agg(F.min(F.struct((-F.col("titles")).alias("rarity"), "word"))["word"].alias("topic"))
    return rooted.join(names, "root").select("word", "titles", "topic")


def title_topics(videos: DataFrame, min_titles: int = 3, min_closeness: float = 0.25) -> tuple[DataFrame, DataFrame]:
    """The topic of every video (``video_id``, ``topic``), and the words of every topic (``word``, ``titles``, ``topic``).

    Words in fewer than ``min_titles`` titles are ignored. A title's topic is the one whose words in it are rarest
    together, each counted by the logarithm of all titles over those with the word; ties go to the smaller name.
    The topic is null for titles without such words and for null titles.
    """
    found = F.array_distinct(F.transform(F.regexp_extract_all("title", F.lit(WORD), F.lit(0)), F.lower))
    titles = materialize(videos.select("video_id", found.alias("words")), "title-words")
    used = titles.select("video_id", F.explode("words").alias("word"))
    counts = materialize(used.groupBy("word").agg(F.count("*").alias("titles")).where(F.col("titles") >= min_titles), "title-word-counts")
    words = materialize(word_topics(titles, counts, min_closeness), "topic-words")
    weight = F.sum(F.log((F.lit(titles.count()) + 1) / F.col("titles")))
    # Rounded, so that the order of summing can't decide between topics of equal weight.
    scored = used.join(words, "word").groupBy("video_id", "topic").agg(F.round(weight, 9).alias("weight"))
    best = scored.groupBy("video_id").agg(F.min(F.struct((-F.col("weight")).alias("less"), "topic"))["topic"].alias("topic"))
    return titles.select("video_id").join(best, "video_id", "left"), words


def topic_report(videos: DataFrame, topics: DataFrame, words: DataFrame, top_words: int = 10) -> DataFrame:
    """Videos, mean views and engagement of each topic, with its most frequent words, most frequent first.

    ``opportunity`` is the topic's mean engagement over that of all videos, divided by its share of them relative to an
    average topic: high where few videos meet much engagement.
    """
    facts = videos.select("video_id", "view_count", "engagement_rate", "performance_class").join(topics, "video_id").where(F.col("topic").isNotNull())
    per = materialize(facts.groupBy("topic").agg(
        F.count("*").alias("videos"), F.avg(F.coalesce("view_count", F.lit(0))).alias("mean_views"), F.avg("engagement_rate").alias("mean_engagement"),
        F.count_if(F.col("performance_class") == "viral").alias("viral_videos")), "topic-figures")
    place = F.row_number().over(Window.partitionBy("topic").orderBy(F.col("titles").desc(), "word"))
    top = (words.withColumn("place", place).where(F.col("place") <= top_words).groupBy("topic")
           .agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda w: w["word"]).alias("words")))
    usual = per.agg(F.struct(F.avg("videos").alias("videos"), (F.sum(F.col("mean_engagement") * F.col("videos")) / F.sum("videos")).alias("engagement"))
                    .alias("usual")).scalar()
    return (per.join(top, "topic").withColumn("_usual", usual).select(
        "topic", "words", "videos", "viral_videos", "mean_views", "mean_engagement",
        (F.col("mean_engagement") / F.nullif(F.col("_usual.engagement"), F.lit(0.0)) / (F.col("videos") / F.col("_usual.videos"))).alias("opportunity")))
