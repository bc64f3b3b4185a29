"""Keyed merges: partial video upserts, first-write-wins snapshots, replays."""

from __future__ import annotations

import datetime as dt

from vidlens.operators import merge
from vidlens.schemas import CLEAN_VIDEOS, VIDEOS

T0 = dt.datetime(2024, 1, 6, 10, 30)
T1 = dt.datetime(2024, 1, 13, 10, 30)
PUB = dt.datetime(2023, 5, 1, 12, 0, tzinfo=dt.timezone.utc)


def _stored(spark, rows):
    full = [(vid, T0, "ch", PUB, title, views, 1, 1, 600, 12, 0, "Lunes", 0.1, "normal") for vid, title, views in rows]
    return spark.createDataFrame(full, VIDEOS)


def _batch(spark, rows):
    full = [(at, "ch", vid, PUB, title, views, 2, 2, 700, 13, 1, "Martes", 0.2, "viral", f)
            for vid, title, views, at, f in rows]
    return spark.createDataFrame(full, CLEAN_VIDEOS)


def test_upsert_refreshes_only_metrics(spark):
    stored = _stored(spark, [("a", "old", 10), ("b", "kept", 5), ("d", "x", 7)])
    batch = _batch(spark, [("a", "new", 20, T1, "f2"), ("c", "first", 1, T0, "f1"),
                           ("c", "second", 2, T1, "f2"), ("d", "x", None, T1, "f2")])
    got = {r.video_id: r for r in merge.upsert_videos(stored, batch).collect()}
    assert (got["a"].title, got["a"].view_count, got["a"].extracted_at) == ("old", 20, T0)
    assert got["a"].duration_seconds == 600 and got["a"].performance_class == "viral"
    assert (got["b"].title, got["b"].view_count) == ("kept", 5)
    assert (got["c"].title, got["c"].view_count, got["c"].extracted_at) == ("first", 2, T0)
    assert (got["d"].title, got["d"].view_count) == ("x", None)
    assert len(got) == 4


def test_replaying_the_latest_batch_changes_nothing(spark):
    stored = _stored(spark, [("a", "old", 10)])
    batch = _batch(spark, [("a", "new", 20, T1, "f2"), ("z", "z", 3, T1, "f2")])
    once = merge.upsert_videos(stored, batch)
    twice = merge.upsert_videos(once, batch)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_fold_is_independent_of_batch_grouping_and_order(spark):
    stored = _stored(spark, [("a", "old", 10)])
    early = _batch(spark, [("a", "e", 11, T0, "f1"), ("n", "early title", 1, T0, "f1")])
    late = _batch(spark, [("a", "l", 30, T1, "f2"), ("n", "late title", 5, T1, "f2")])
    state = merge.as_video_state(stored)
    in_order = merge.video_table(merge.merge_video_state(merge.merge_video_state(state, early), late))
    reversed_ = merge.video_table(merge.merge_video_state(merge.merge_video_state(state, late), early))
    together = merge.video_table(merge.merge_video_state(state, early.unionByName(late)))
    a, b, c = (sorted(x.collect()) for x in (in_order, reversed_, together))
    assert a == b == c
    n = {r.video_id: r for r in a}["n"]
    assert (n.title, n.view_count) == ("early title", 5)


SNAP = "extracted_at timestamp_ntz, channel_title string, subscriber_count bigint, video_count bigint, view_count bigint, source_file string"


def test_snapshots_first_write_wins(spark):
    history = spark.createDataFrame([("sn-old", T0, "ch", 100, 10, 1000)],
                                    "snapshot_id string, extracted_at timestamp_ntz, channel_title string, "
                                    "subscriber_count bigint, video_count bigint, view_count bigint")
    batch = spark.createDataFrame([
        (T0, "ch", 999, 99, 9999, "f1"),                      # known key: ignored
        (T0 + dt.timedelta(seconds=1), "ch", 5, 5, 5, "f2"),  # one second later: new
        (T1, "ch", 7, 1, 1, "f3"), (T1, "ch", 6, 1, 1, "f2"),  # earliest landing file wins
        (T1, "ch ", 1, 1, 1, "f2"),                           # trailing space: another channel
    ], SNAP)
    out = merge.append_snapshots(history, batch)
    rows = {(r.extracted_at, r.channel_title): r for r in out.collect()}
    assert len(rows) == 4 and rows[(T0, "ch")].subscriber_count == 100
    assert rows[(T1, "ch")].subscriber_count == 6
    again = merge.append_snapshots(out, batch)
    assert sorted(again.collect()) == sorted(out.collect())


def test_snapshot_ids_are_stable_and_distinct(spark):
    keys = spark.createDataFrame([(T0, "a", 1, 1, 1, "f"), (T0, "a", 2, 2, 2, "g"), (T0, "b", 1, 1, 1, "f"),
                                  (T1, "a", 1, 1, 1, "f")], SNAP)
    ids = merge.assign_snapshot_ids(keys).collect()
    assert len(ids) == 3 and len({r.snapshot_id for r in ids}) == 3
    again = {(r.extracted_at, r.channel_title): r.snapshot_id
             for r in merge.assign_snapshot_ids(keys.repartition(3)).collect()}
    assert all(again[(r.extracted_at, r.channel_title)] == r.snapshot_id for r in ids)
