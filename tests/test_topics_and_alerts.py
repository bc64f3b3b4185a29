"""Title topics and viral alerts, on small rows invented for the tests, and alerts against SQL."""

from __future__ import annotations

import os

from tests.conftest import data_root
from tests.support import assert_same, duck
from vidlens.operators.topics import title_topics, topic_report
from vidlens.schemas import RAW_VIDEOS
from vidlens.session import read_table
from vidlens.sources.warehouse import AppendOnlyTable
from vidlens.streaming import alerts

SPACE, SEA = ["Marte y la luna", "La luna de marte", "Viaje a marte: luna", "Luna, marte"], ["El océano profundo", "Océano profundo y azul", "Profundo océano"]


def test_words_that_go_together_form_a_topic(spark):
    titles = [*SPACE, *SEA, None, "", "única"]
    rows = [(f"v{i}", t, 10 * i, 0.1 if t in SPACE else 0.9, "normal") for i, t in enumerate(titles)]
    schema = "video_id string, title string, view_count long, engagement_rate double, performance_class string"
    reports = []
    for parts in (1, 4):
        videos = spark.createDataFrame(rows, schema).repartition(parts)
        topics, words = title_topics(videos)
        assert {r.video_id: r.topic for r in topics.collect()} == {
            f"v{i}": "luna" if t in SPACE else "océano" if t in SEA else None for i, t in enumerate(titles)}
        reports.append(sorted(topic_report(videos, topics, words).collect()))
    assert reports[0] == reports[1]
    space, sea = reports[0]
    assert (space.words, space.videos, space.mean_views) == (["luna", "marte"], 4, 15.0)
    assert (sea.words, sea.videos) == (["océano", "profundo"], 3) and sea.opportunity > 1 > space.opportunity


def test_topics_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "video_id string, title string, view_count long, engagement_rate double, performance_class string")
    assert topic_report(empty, *title_topics(empty)).isEmpty()


def test_alerts_same_as_sql(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    assert_same(alerts.viral_videos(read_table(spark, data_dir, "video_extracts")), duck(data_dir), alerts.FIRST_VIRAL_ROWS_SQL)


def test_rows_of_a_large_file_are_not_gathered(spark):
    rows = spark.createDataFrame([("2025-01-06 10:00:00", "c", f"v{n}", "2025-01-01T00:00:00Z", "t", str(n), "0", "0", "PT9M", "f") for n in range(9)], RAW_VIDEOS)
    before = {c: spark.conf.get(c) for c in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        for c, v in zip(before, ("false", "-1")):
            spark.conf.set(c, v)
        plan = alerts.viral_videos(rows)._jdf.queryExecution().executedPlan().toString()
    finally:
        for c, v in before.items():
            spark.conf.set(c, v)
    assert "BroadcastHashJoin" in plan and "hashpartitioning(source_file" not in plan


def test_every_video_is_announced_once(spark, scratch):
    def landed(file, day, views):
        return [(f"2025-01-{day:02} 10:00:00", "c", v, "2025-01-01T00:00:00Z", v, str(n), "0", "0", "PT9M", file) for v, n in views.items()]

    usual = {f"n{i}": 10 + i for i in range(8)}
    table = AppendOnlyTable(spark, f"{scratch}/alerts")
    for n, (day, hits) in enumerate([(6, {"x": 900}), (13, {"x": 12, "y": 800}), (20, {"x": 999, "y": 5, "z": 700})]):
        spark.createDataFrame(landed(f"f{n}", day, usual | hits), RAW_VIDEOS).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        for _ in range(2):  # the second run finds nothing new
            alerts.viral_alerts_stream(spark, f"{scratch}/landing", table, f"{scratch}/checkpoint", fmt="parquet").awaitTermination()
    assert {(r.video_id, r.source_file, r.view_count) for r in table.read().collect()} == {("x", "f0", 900), ("y", "f1", 800), ("z", "f2", 700)}
    assert table.read().count() == 3
