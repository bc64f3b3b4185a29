"""Landed API responses: rejection reasons, listings with a failed page, id batches, records."""

from __future__ import annotations

import datetime as dt
import json

from vidlens.schemas import RESPONSES
from vidlens.sources import responses as r

# Every response body below is made up for the test.
T = dt.datetime(2026, 1, 3, 10, 30)


def _resp(endpoint, seed, page, body, status=200, at=T):
    return (endpoint, seed, page, at, status, 1, None if status == 200 else "HTTP", body)


def _playlist(ids, token=None):
    doc = {"items": [{"snippet": {"resourceId": {"videoId": i}}} for i in ids]}
    if token:
        doc["nextPageToken"] = token
    return json.dumps(doc)


def test_rejection_reasons(spark):
    rows = [_resp("videos", "s", 1, None, 500), _resp("videos", "s", 2, '{"items": [1]}', 403),
            _resp("videos", "s", 3, "not json"), _resp("videos", "s", 4, "[1, 2]"),
            _resp("videos", "s", 5, '{"kind": "x"}'), _resp("videos", "s", 6, '{"items": []}'),
            _resp("videos", "s", 7, '{"items": "abc"}'), _resp("videos", "s", 8, '{"items": [{}]}')]
    got = {x.page_no: x.reason for x in r.mark_responses(spark.createDataFrame(rows, RESPONSES)).collect()}
    assert got == {1: "http_error", 2: "http_error", 3: "bad_json", 4: "bad_json", 5: "no_items",
                   6: "no_items", 7: "no_items", 8: None}


def test_listing_stops_at_failed_page_and_caps(spark):
    ids = [f"id{i:03d}" for i in range(450)]
    pages = [_resp("playlistItems", "UU1", p + 1, _playlist(ids[p * 50:(p + 1) * 50], f"t{p}"))
             for p in range(9)]
    failing = [_resp("playlistItems", "UU2", 1, _playlist(["a", "b"], "t")),
               _resp("playlistItems", "UU2", 2, None, 500),
               _resp("playlistItems", "UU2", 3, _playlist(["c"]))]
    df = spark.createDataFrame(pages + failing + failing[:1], RESPONSES)
    kept = r.latest_uploads(df, n=400)
    uu1 = kept.where("playlist_id = 'UU1'").orderBy("entry_no").collect()
    assert len(uu1) == 400 and uu1[-1].video_id == "id399" and uu1[-1].page_no == 8
    assert [x.video_id for x in kept.where("playlist_id = 'UU2'").orderBy("entry_no").collect()] == ["a", "b"]
    batches = r.id_batches(kept).where("playlist_id = 'UU1'").orderBy("batch_no").collect()
    assert [b.n_ids for b in batches] == [50] * 8 and batches[0].ids.split(",")[0] == "id000"


def test_batches_of_120(spark):
    ids = [f"v{i}" for i in range(120)]
    pages = [_resp("playlistItems", "UU", p + 1, _playlist(ids[p * 50:(p + 1) * 50], "t" if p < 2 else None))
             for p in range(3)]
    b = r.id_batches(r.latest_uploads(spark.createDataFrame(pages, RESPONSES))).orderBy("batch_no").collect()
    assert [x.n_ids for x in b] == [50, 50, 20]


def test_video_records_default_counters(spark):
    body = json.dumps({"items": [{"id": "v1", "snippet": {"title": "t", "channelTitle": "c",
                                                           "publishedAt": "2024-01-01T00:00:00Z"},
                                  "statistics": {"viewCount": "12"}, "contentDetails": {"duration": "PT5M"}},
                                 {"id": "v2", "statistics": {"viewCount": 7, "likeCount": None}}]})
    rows = r.video_records(spark.createDataFrame([_resp("videos", "v1,v2,v3", 1, body)] * 2, RESPONSES)).collect()
    got = {x.video_id: (x.view_count, x.like_count, x.comment_count, x.duration) for x in rows}
    assert got == {"v1": (12, 0, 0, "PT5M"), "v2": (7, 0, 0, None)}


def test_channel_counters_are_required(spark):
    ok = json.dumps({"items": [{"snippet": {"title": "Canal"}, "statistics": {
        "subscriberCount": "100", "videoCount": 3, "viewCount": "900"},
        "contentDetails": {"relatedPlaylists": {"uploads": "UU1"}}}]})
    missing = json.dumps({"items": [{"snippet": {"title": "Otro"}, "statistics": {"subscriberCount": "1"}}]})
    df = spark.createDataFrame([_resp("channels", "UC1", 1, ok), _resp("channels", "UC2", 1, missing),
                                _resp("channels", "UC3", 1, '{"items": []}')], RESPONSES)
    parsed = r.parse_channel_responses(df)
    rows = parsed.rows.collect()
    assert [(x.channel_title, x.video_count, x.uploads_playlist) for x in rows] == [("Canal", 3, "UU1")]
    assert {x.seed: x.reason for x in parsed.rejected.collect()} == {"UC2": "bad_counters", "UC3": "no_items"}


def test_strict_mode_raises_on_a_failed_channel(spark):
    import pytest
    ok = json.dumps({"items": [{"snippet": {"title": "Canal"}, "statistics": {
        "subscriberCount": "1", "videoCount": "1", "viewCount": "1"}}]})
    good = spark.createDataFrame([_resp("channels", "UC1", 1, ok)], RESPONSES)
    r.require_channels(good)
    bad = spark.createDataFrame([_resp("channels", "UC1", 1, ok), _resp("channels", "UC2", 1, None, 403)], RESPONSES)
    with pytest.raises(r.ChannelFailure):
        r.require_channels(bad)


def test_listing_fetched_twice_in_a_day(spark):
    later = T + dt.timedelta(hours=2)
    rows = [_resp("playlistItems", "UU1", page, _playlist(ids), at=at)
            for at in (T, later) for page, ids in ((1, ["a", "b"]), (2, ["c"]))]
    got = r.playlist_entries(spark.createDataFrame(rows, RESPONSES)).orderBy("entry_no").collect()
    assert [(e.entry_no, e.page_no, e.video_id) for e in got] == [
        (1, 1, "a"), (2, 1, "b"), (3, 1, "a"), (4, 1, "b"), (5, 2, "c"), (6, 2, "c")]


def test_json_objects_with_white_space_and_repeated_keys(spark):
    bodies = ["\n\t" + json.dumps({"items": [1]}), '{"a": 1, "a": 2, "items": [1]}', "[1]", '"{"', "{"]
    rows = [_resp("videos", str(i), 1, body) for i, body in enumerate(bodies)]
    got = r.mark_responses(spark.createDataFrame(rows, RESPONSES)).orderBy("seed").collect()
    assert [x.reason for x in got] == [None, None, "bad_json", "bad_json", "bad_json"]


def test_parsers_do_not_shuffle_bodies(spark):
    frame = spark.createDataFrame([_resp("videos", "x", 1, "{}")], RESPONSES)
    for parsed in (r.video_records(frame), r.playlist_entries(frame), r.parse_channel_responses(frame).rows):
        plan = parsed._jdf.queryExecution().optimizedPlan().toString()
        shuffled = [line for line in plan.splitlines() if "Aggregate" in line]
        assert shuffled and not any("body#" in line for line in shuffled)
