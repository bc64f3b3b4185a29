"""View gains, missed channels, channel ids and title words, on small rows invented for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.conftest import data_root
from tests.support import assert_same, duck
from vidlens.plans import history


@pytest.mark.parametrize("query, sql", [
    (history.video_view_gains, history.VIDEO_VIEW_GAINS_SQL),
    (history.incomplete_runs, history.MISSED_CHANNELS_SQL),
    (history.title_word_performance, history.TITLE_WORDS_SQL),
])
def test_same_as_sql(spark, query, sql):
    data_dir = os.path.join(data_root(), "sf0.01")
    assert_same(query(spark, data_dir), duck(data_dir), sql)


def test_gains_take_the_last_file_and_count_days(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    rows = [("v", day(1), 10, "a"), ("v", day(3), 99, "a"), ("v", day(3), 30, "b"), ("v", None, 5, "c"), ("w", day(1), 7, "a")]
    df = spark.createDataFrame(rows, "video_id string, extracted_at timestamp_ntz, view_count long, source_file string")
    got = {(r.video_id, r.extracted_at.day): (r.view_count, r.view_delta, r.views_per_day) for r in history.view_gains(df).collect()}
    assert got == {("v", 1): (10, None, None), ("v", 3): (30, 20, 10.0), ("w", 1): (7, None, None)}


def test_missed_channels_are_reported_once(spark):
    at = "2025-01-{:02d} 10:30:00".format
    videos = spark.createDataFrame([(at(1), "a"), (at(8), "b"), (at(15), "b"), (at(22), "a"), ("junk", "c")], "extracted_at string, channel_title string")
    log = spark.createDataFrame([(at(1), "a"), (at(8), "b"), (at(22), "b"), (at(22), "a")], "extracted_at string, channel_title string")
    got = {(r.run_date.day, r.channel_title, r.problem) for r in history.missed_channels(videos, log).collect()}
    assert got == {(8, "a", "absent"), (15, "b", "no_snapshot"), (22, "b", "no_videos")}


def test_titles_are_linked_through_others(spark):
    videos = spark.createDataFrame([("1", "c"), ("1", "b"), ("2", "b"), ("2", "a"), ("3", "d"), ("3", "d")], "video_id string, channel_title string")
    titles = videos.select("channel_title").union(spark.createDataFrame([("a ",)], "channel_title string"))
    got = {r.channel_title: r for r in history.link_titles(titles, videos).collect()}
    assert {t: (r.first_title, r.titles) for t, r in got.items()} == {
        "a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1), "a ": ("a ", 1)}
    assert len({r.channel_id for r in got.values()}) == 3


def test_title_words_ignore_case_and_keep_accents(spark):
    df = spark.createDataFrame([("¿Qué pasó? QUÉ [4K]", "viral", None, 0.5), ("que", "normal", 4, None), (None, "viral", 1, 1.0)],
                               "title string, performance_class string, view_count long, engagement_rate double")
    got = {r.word: tuple(r)[1:] for r in history.word_performance(df).collect()}
    assert got == {w: (1, 1, 0.0, 0.5) for w in ("qué", "pasó", "4k")} | {"que": (1, 0, 4.0, None)}
