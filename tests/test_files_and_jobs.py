"""CSV round trips, the load job's checks, and the streaming jobs on small landed files."""

from __future__ import annotations

import gzip
import os
from collections import Counter

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from vidlens.operators import cleaning, merge, quality
from vidlens.plans import load
from vidlens.schemas import RAW_CHANNEL_LOG, RAW_VIDEOS, SNAPSHOTS, STORED_SNAPSHOTS, VIDEOS
from vidlens.sources import files
from vidlens.sources.files import VIDEO_CSV_NAMES, read_csv, read_named_csv, write_csv
from vidlens.sources.warehouse import AppendOnlyTable, VersionedTable
from vidlens.streaming import ingest

# Titles made up for the test, with every character class the CSV dialect must keep.
TITLES = ["a,b", 'say "hi"', "line1\nline2", "back\\slash", "  outer  ", "NA", "", "ñandú 😱", None]


def test_csv_round_trip_keeps_text(spark, scratch):
    rows = [(i, t, 12) for i, t in enumerate(TITLES)]
    df = spark.createDataFrame(rows, "i int, title string, n bigint")
    path = os.path.join(scratch, "out")
    write_csv(df, path, bom=True)
    with open(sorted(p for p in os.listdir(path) if p.startswith("part-"))[0] and
              os.path.join(path, sorted(p for p in os.listdir(path) if p.startswith("part-"))[0]), "rb") as fh:
        assert fh.read(3) == b"\xef\xbb\xbf"
    back = read_csv(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_files_stay_small_enough_for_one_task(spark, scratch, monkeypatch):
    monkeypatch.setattr(files, "ROWS_PER_FILE", 4)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TITLES)], "i int, title string").coalesce(1)
    write_csv(df, f"{scratch}/out", bom=True)
    parts = [f"{scratch}/out/{p}" for p in os.listdir(f"{scratch}/out") if p.startswith("part-")]
    assert sorted(read_csv(spark, p, df.schema).count() for p in parts) == [1, 4, 4]
    assert sorted(read_csv(spark, f"{scratch}/out", df.schema).collect()) == sorted(df.collect())


def test_counter_written_as_float_reads_back(spark, scratch):
    path = os.path.join(scratch, "raw")
    with open(path + ".csv", "w", encoding="utf-8") as fh:
        fh.write("extracted_at,channel_title,video_id,published_at,title,view_count,like_count,"
                 "comment_count,duration,source_file\n")
        fh.write('2024-01-06 10:30:00,c,v1,2024-01-01T00:00:00Z,"t, x",12.0,,3,PT5M,f1\n')
    raw = read_csv(spark, path + ".csv", RAW_VIDEOS)
    clean = cleaning.clean_videos(raw).rows.collect()
    assert [(r.view_count, r.like_count, r.comment_count, r.title) for r in clean] == [(12, 0, 3, "t, x")]


def _raw_videos(spark, rows):
    return spark.createDataFrame(rows, RAW_VIDEOS)


def _raw_log(spark, rows):
    return spark.createDataFrame(rows, RAW_CHANNEL_LOG)


VIDEO_ROWS = [("2024-01-06 10:30:00", "c", "v1", "2024-01-01T00:00:00Z", "t1", "10", "1", "1", "PT10M", "f1"),
              ("2024-01-13 10:30:00", "c", "v1", "2024-01-01T00:00:00Z", "t1b", "20", "2", "1", "PT10M", "f2"),
              ("2024-01-13 10:30:00", "c", "v2", "2024-01-02T00:00:00Z", "t2", "5", "0", "0", "PT20M", "f2"),
              ("2024-01-13 10:30:00", "c", "v3", "not a time", "t3", "5", "0", "0", "PT20M", "f2")]
LOG_ROWS = [("2024-01-06 10:30:00", "c", 100, 10, 1000, "f1"), ("2024-01-13 10:30:00", "c", 110, 11, 1100, "f2"),
            ("2024-13-40 99:00:00", "c", 1, 1, 1, "f2")]


def test_refresh_publishes_both_tables_and_replays_cleanly(spark, scratch):
    videos = VersionedTable(spark, os.path.join(scratch, "wh/videos"))
    snaps = AppendOnlyTable(spark, os.path.join(scratch, "wh/snapshots"))
    first = load.refresh(spark, _raw_videos(spark, VIDEO_ROWS), _raw_log(spark, LOG_ROWS), videos, snaps, "b1")
    got = {r.video_id: r for r in first.videos.collect()}
    assert set(got) == {"v1", "v2"} and got["v1"].title == "t1" and got["v1"].view_count == 20
    assert first.snapshots.count() == 2
    assert first.reports["video_null_audit"].count() == 0
    second = load.refresh(spark, _raw_videos(spark, VIDEO_ROWS), _raw_log(spark, LOG_ROWS), videos, snaps, "b2")
    assert sorted(second.videos.collect()) == sorted(first.videos.collect())
    assert sorted(second.snapshots.collect()) == sorted(first.snapshots.collect())
    assert videos.versions() == [1, 2]


def test_refresh_fails_before_writing_on_empty_batch(spark, scratch):
    videos = VersionedTable(spark, os.path.join(scratch, "wh/videos"))
    snaps = AppendOnlyTable(spark, os.path.join(scratch, "wh/snapshots"))
    with pytest.raises(quality.EmptyInputError):
        load.refresh(spark, _raw_videos(spark, VIDEO_ROWS), _raw_log(spark, []), videos, snaps)
    assert videos.versions() == [] and snaps.parts() == []


def test_refresh_rejects_null_channel_and_writes_nothing(spark, scratch):
    videos = VersionedTable(spark, os.path.join(scratch, "wh/videos"))
    snaps = AppendOnlyTable(spark, os.path.join(scratch, "wh/snapshots"))
    bad = VIDEO_ROWS + [("2024-01-13 10:30:00", None, "v9", "2024-01-02T00:00:00Z", "t", "5", "0", "0", "PT20M", "f2")]
    with pytest.raises(quality.ConstraintError):
        load.refresh(spark, _raw_videos(spark, bad), _raw_log(spark, LOG_ROWS), videos, snaps)
    assert videos.versions() == [] and snaps.parts() == []
    for root in ("wh/videos", "wh/snapshots"):
        staged = os.path.join(scratch, root)
        assert not os.path.exists(staged) or os.listdir(staged) == []


def _land(spark, df, folder, name):
    write_csv(df.coalesce(1), os.path.join(folder, name))


def test_streams_equal_batch_across_restarts(spark, scratch):
    landing_v, landing_s = os.path.join(scratch, "lv"), os.path.join(scratch, "ls")
    os.makedirs(landing_v)
    os.makedirs(landing_s)
    stored = spark.createDataFrame([], VIDEOS)
    state = VersionedTable(spark, os.path.join(scratch, "state"))
    history = AppendOnlyTable(spark, os.path.join(scratch, "history"))
    files = [[r for r in VIDEO_ROWS if r[-1] == f] for f in ("f2", "f1")]   # late file lands last
    logs = [[r for r in LOG_ROWS if r[-1] == f] for f in ("f1", "f2")]
    for i in range(2):
        _land(spark, _raw_videos(spark, files[i]), landing_v, f"batch{i}")
        _land(spark, _raw_log(spark, logs[i]), landing_s, f"batch{i}")
        ingest.ingest_videos_stream(spark, landing_v + "/*", state, os.path.join(scratch, "cv")).awaitTermination()
        ingest.ingest_snapshots_stream(spark, landing_s + "/*", history, os.path.join(scratch, "cs")).awaitTermination()
    batch_videos = merge.upsert_videos(stored, cleaning.clean_videos(_raw_videos(spark, VIDEO_ROWS)).rows)
    assert sorted(merge.video_table(state.read()).collect()) == sorted(batch_videos.collect())
    batch_snaps = merge.append_snapshots(spark.createDataFrame([], SNAPSHOTS),
                                         cleaning.clean_channel_log(_raw_log(spark, LOG_ROWS)).rows)
    assert sorted(merge.snapshot_table(history.read(schema=STORED_SNAPSHOTS)).collect()) == sorted(batch_snaps.collect())
    # A rerun with nothing new changes nothing.
    ingest.ingest_videos_stream(spark, landing_v + "/*", state, os.path.join(scratch, "cv")).awaitTermination()
    assert sorted(merge.video_table(state.read()).collect()) == sorted(batch_videos.collect())


def test_snapshot_stream_takes_the_earliest_file_in_any_landing_order(spark, scratch):
    at = "2024-01-06 10:30:00"
    logs = {f: [(at, "c", count, 1, None, f), (at, f"only {f}", count, 1, 1, f)] for f, count in (("f1", 50), ("f2", 10), ("f3", 30))}
    log = _raw_log(spark, [row for rows in logs.values() for row in rows])
    expected = merge.append_snapshots(spark.createDataFrame([], SNAPSHOTS), cleaning.clean_channel_log(log).rows).collect()
    for order in (("f3", "f1", "f2"), ("f2", "f3", "f1")):
        root = os.path.join(scratch, "".join(order))
        history = AppendOnlyTable(spark, f"{root}/history")
        for name in order:
            os.makedirs(f"{root}/landing", exist_ok=True)
            _land(spark, _raw_log(spark, logs[name]), f"{root}/landing", name)
            ingest.ingest_snapshots_stream(spark, f"{root}/landing/*", history, f"{root}/checkpoint").awaitTermination()
        assert sorted(merge.snapshot_table(history.read(schema=STORED_SNAPSHOTS)).collect()) == sorted(expected)


def test_video_stream_continues_under_a_new_checkpoint(spark, scratch):
    state = VersionedTable(spark, os.path.join(scratch, "state"))
    for i, name in enumerate(("f1", "f2")):
        landing = os.path.join(scratch, f"landing{i}")
        os.makedirs(landing)
        _land(spark, _raw_videos(spark, [r for r in VIDEO_ROWS if r[-1] == name]), landing, "batch")
        for checkpoint in (f"c{i}", f"again{i}"):  # the second run replays the same files
            ingest.ingest_videos_stream(spark, landing + "/*", state, os.path.join(scratch, checkpoint)).awaitTermination()
    whole = merge.upsert_videos(spark.createDataFrame([], VIDEOS), cleaning.clean_videos(_raw_videos(spark, VIDEO_ROWS)).rows)
    assert sorted(merge.video_table(state.read()).collect()) == sorted(whole.collect())


def test_batch_load_merges_the_labelled_rows_without_copying_them_first(spark, scratch, monkeypatch):
    copies = []
    monkeypatch.setattr(load, "materialize", lambda df, purpose: copies.append(purpose) or df)
    # Rows made up for the test: one comes twice, one has neither counters nor file, one has an unreadable time.
    rows = [*VIDEO_ROWS, VIDEO_ROWS[0], ("2024-01-20 10:30:00", "c", "v8", "2024-01-02T00:00:00Z", None, None, None, "", "PT10M", None)]
    videos = VersionedTable(spark, f"{scratch}/videos")
    expected = merge.upsert_videos(spark.createDataFrame([], VIDEOS), cleaning.clean_videos(_raw_videos(spark, rows)).rows).collect()
    for batch in (rows, rows, []):  # a repeated load and an empty one change nothing
        got = load.load_videos(_raw_videos(spark, batch), videos, f"{scratch}/quarantine")
        assert sorted(got.collect(), key=str) == sorted(expected, key=str)
    assert [r.video_id for r in spark.read.parquet(f"{scratch}/quarantine").collect()] == ["v3", "v3"]
    assert copies == []


def test_unparseable_publication_time_is_quarantined(spark):
    cleaned = cleaning.clean_videos(_raw_videos(spark, VIDEO_ROWS))
    assert [(r.video_id, r.reason) for r in cleaned.quarantined.collect()] == [("v3", "unparseable published_at")]
    assert "v3" not in {r.video_id for r in cleaned.rows.collect()}


def test_transform_job_exports_with_bom_and_quarantine(spark, scratch):
    from vidlens.plans import transform
    vids, logs = os.path.join(scratch, "v"), os.path.join(scratch, "l")
    write_csv(_raw_videos(spark, VIDEO_ROWS), vids)
    write_csv(_raw_log(spark, LOG_ROWS), logs)
    out = transform.run_transform(spark, vids, logs, os.path.join(scratch, "out"))
    assert out["clean_videos"].count() == 3 and out["clean_channel_log"].count() == 2
    part = sorted(p for p in os.listdir(os.path.join(scratch, "out", "clean_videos")) if p.startswith("part-"))[0]
    with open(os.path.join(scratch, "out", "clean_videos", part), "rb") as fh:
        assert fh.read(3) == b"\xef\xbb\xbf"
    with_reason = StructType(RAW_CHANNEL_LOG.fields + [StructField("reason", StringType())])
    q = read_csv(spark, os.path.join(scratch, "out", "quarantine", "channel_log"), with_reason)
    assert [r.extracted_at for r in q.collect()] == ["2024-13-40 99:00:00"]


def test_named_csv_is_read_in_one_pass_with_odd_files(spark, scratch):
    # Files made up for the test: odd names, a compressed one, repeated headers, empty fields, repeated rows, and no rows.
    header = "timestamp,channelTitle,id,publishedAt,title,viewCount,likeCount,commentCount,duration"
    row = lambda video: f'"2024-01-06 10:30:00",,{video},"","title, {video}",5,,1,PT10M'
    texts = {"a/50%+ñ [1].csv": f"\r\n\r\n{header}\r\n{row('v1')}\r\n{header}\r\n{row('v1')}\r\n", "b/same.csv": ",".join(f'"{c}"' for c in header.split(",")) + f"\n{row('v2')}",
             "c/same.csv": f"\ufeff{','.join(VIDEO_CSV_NAMES.get(c, c) for c in header.split(','))}\n,,,,,,,,\n", "empty.csv": "", "header.csv": header}
    for name, text in texts.items():
        os.makedirs(os.path.dirname(f"{scratch}/in/{name}"), exist_ok=True)
        with open(f"{scratch}/in/{name}", "w", encoding="utf-8", newline="") as f:
            f.write(text)
    with gzip.open(f"{scratch}/in/packed.csv.gz", "wt", encoding="utf-8") as f:
        f.write(f"{header}\n{row('v3')}\n")
    got = read_named_csv(spark, f"{scratch}/in", VIDEO_CSV_NAMES, RAW_VIDEOS)
    whole = lambda video, file: ("2024-01-06 10:30:00", None, video, None, f"title, {video}", "5", None, "1", "PT10M", file)
    expected = [whole("v1", "a/50%+ñ [1].csv")] * 2 + [whole("v2", "b/same.csv"), (*[None] * 9, "c/same.csv"), whole("v3", "packed.csv.gz")]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert Counter(map(tuple, got.collect())) == Counter(expected)
    assert plan.count("FileScan csv") == 1 and "LocalTableScan" in plan and "hashpartitioning" not in plan
    with open(f"{scratch}/in/none.csv", "w", encoding="utf-8") as f:
        f.write(row("v4") + "\n")
    with pytest.raises(Exception, match="no known header in none.csv"):
        read_named_csv(spark, f"{scratch}/in", VIDEO_CSV_NAMES, RAW_VIDEOS).collect()
    with pytest.raises(Exception, match="no known header in none.csv"):
        read_named_csv(spark, f"{scratch}/in/none.csv", VIDEO_CSV_NAMES, RAW_VIDEOS).collect()
    assert read_named_csv(spark, f"{scratch}/in/empty.csv", VIDEO_CSV_NAMES, RAW_VIDEOS).collect() == []


def test_csv_under_api_names_reads_in_any_column_order(spark, scratch):
    first = "timestamp,channelTitle,id,publishedAt,title,viewCount,likeCount,commentCount,duration"
    with open(os.path.join(scratch, "one week.csv"), "w", encoding="utf-8", newline="") as f:
        f.write("\ufeff" + first + '\n2024-01-06 10:30:00,c,v1,2024-01-01T00:00:00Z," a ""b"",\n\\ NA",5,,1,PT10M\n')
    with open(os.path.join(scratch, "two.csv"), "w", encoding="utf-8", newline="") as f:
        f.write(",".join(reversed(first.split(","))) + "\nPT6M,0,1,7,NA,2024-01-02T00:00:00Z,v2,c,2024-01-13 10:30:00\n")
    got = read_named_csv(spark, scratch, VIDEO_CSV_NAMES, RAW_VIDEOS)
    assert got.columns == RAW_VIDEOS.names
    assert sorted(tuple(r) for r in got.collect()) == [
        ("2024-01-06 10:30:00", "c", "v1", "2024-01-01T00:00:00Z", ' a "b",\n\\ NA', "5", None, "1", "PT10M", "one week.csv"),
        ("2024-01-13 10:30:00", "c", "v2", "2024-01-02T00:00:00Z", "NA", "7", "1", "0", "PT6M", "two.csv")]
    tables = VersionedTable(spark, os.path.join(scratch, "wh/videos")), AppendOnlyTable(spark, os.path.join(scratch, "wh/snapshots"))
    assert load.refresh(spark, got, _raw_log(spark, LOG_ROWS), *tables).videos.count() == 2
