"""Loads in any order, and reports published, kept or updated by them; all rows are made up for the tests."""

from __future__ import annotations

import pytest

from vidlens.operators import quality
from vidlens.operators.merge import snapshot_table, video_table
from vidlens.plans import load, publish
from vidlens.schemas import RAW_CHANNEL_LOG, RAW_VIDEOS, STORED_SNAPSHOTS
from vidlens.sources.warehouse import AppendOnlyTable, VersionedTable
from vidlens.streaming import ingest


def video(day: int, video_id: str, views: int, title: str = "t"):
    return (f"2024-01-{day:02} 10:30:00", "ch", video_id, "2024-01-02T00:00:00Z", title, str(views), "1", "0", "PT20M", f"f{day:02}")


FILES = {6: [video(6, "a", 100, "first"), video(6, "b", 5)], 13: [video(13, "a", 900, "later"), video(13, "c", 7)], 20: [video(20, "a", 950), video(20, "b", 4)]}


def test_any_order_and_mix_of_loads_gives_one_table(spark, scratch):
    results = []
    for number, order in enumerate([(6, 13, 20), (20, 6, 13), (13, 20, 6)]):
        videos = VersionedTable(spark, f"{scratch}/{number}/videos")
        for turn, day in enumerate([*order, order[0]]):  # the first file comes once more at the end
            rows = spark.createDataFrame(FILES[day], RAW_VIDEOS)
            if (turn + number) % 2:
                landing = f"{scratch}/{number}/landing{turn}"
                rows.write.parquet(landing)
                ingest.ingest_videos_stream(spark, landing, videos, f"{scratch}/{number}/checkpoint{turn}", fmt="parquet").awaitTermination()
            else:
                load.load_videos(rows, videos)
        results.append(sorted(video_table(videos.read()).collect()))
    assert results[0] == results[1] == results[2]
    assert [(r.video_id, r.title, r.view_count) for r in results[0]] == [("a", "first", 950), ("b", "t", 4), ("c", "t", 7)]


def snapshots(spark, *rows):
    return spark.createDataFrame([(f"2024-01-{day:02} 10:30:00", "ch", count, 1, count * 10, f"f{day:02}") for day, count in rows], RAW_CHANNEL_LOG)


def test_failed_load_leaves_the_published_reports(spark, scratch):
    tables = VersionedTable(spark, f"{scratch}/videos"), AppendOnlyTable(spark, f"{scratch}/snapshots")
    figures = publish.load_and_publish(spark, spark.createDataFrame(FILES[6], RAW_VIDEOS), snapshots(spark, (6, 10)), *tables)
    assert figures.count() == 3 + 6 + 4
    before = spark.table("monthly_evolution").collect()
    broken = [*FILES[13], video(13, "d", 1)[:1] + (None,) + video(13, "d", 1)[2:]]
    with pytest.raises(quality.ConstraintError):
        publish.load_and_publish(spark, spark.createDataFrame(broken, RAW_VIDEOS), snapshots(spark, (13, 99)), *tables)
    assert spark.table("monthly_evolution").collect() == before and before[0].subscribers == 10


def test_stored_figures_follow_every_load(spark, scratch):
    videos, history = VersionedTable(spark, f"{scratch}/videos"), AppendOnlyTable(spark, f"{scratch}/snapshots")
    figures = VersionedTable(spark, f"{scratch}/figures")
    for day, count in ((6, 10), (20, 30), (13, 20), (13, 20)):
        changes = publish.load_and_update(spark, spark.createDataFrame(FILES[day], RAW_VIDEOS), snapshots(spark, (day, count)), videos, history, figures)
        afresh = publish.report_figures(video_table(videos.read()), snapshot_table(history.read(schema=STORED_SNAPSHOTS)))
        assert sorted(figures.read().collect(), key=str) == sorted(afresh.collect(), key=str)
    assert changes.isEmpty()  # the last load brought nothing new
