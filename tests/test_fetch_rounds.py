"""The fetch in rounds, against a made-up API that rejects wrong parameters."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from vidlens.schemas import RESPONSE_COLUMNS
from vidlens.sources.rounds import ENDPOINTS, as_responses, fetch_from_handles, next_requests, sender

PARTS = {"channels": "contentDetails,statistics,snippet", "playlistItems": "snippet", "videos": "contentDetails,snippet,statistics"}
DAY = dt.date(2026, 1, 3)


def made_up_api(endpoint: str, params: dict) -> tuple[int, str]:
    """Made up for the test: channel @a has 120 uploads, @b 460, @down always fails and @new has no playlist."""
    params = dict(params)
    if params.pop("part", None) != PARTS[endpoint]:
        return 400, '{"error": {"code": 400}}'
    if endpoint == "channels" and [*params] == ["forHandle"]:
        name = params["forHandle"]
        if name == "@down":
            return 503, '{"error": {"code": 503}}'
        counts = {"subscriberCount": "1", "videoCount": "2", "viewCount": "3"}
        item = {"snippet": {"title": name, "customUrl": name}, "statistics": counts, "contentDetails": {"relatedPlaylists": {"uploads": f"UU{name}"}}}
        return 200, json.dumps({"items": [] if name == "@new" else [item]})
    if endpoint == "playlistItems" and {*params} <= {"playlistId", "maxResults", "pageToken"}:
        start, total = int(params.get("pageToken", 0)), {"UU@a": 120, "UU@b": 460}[params["playlistId"]]
        stop = min(total, start + params["maxResults"])
        ids = [f"{params['playlistId'][-1]}{i}" if i != 7 else None for i in range(start, stop)]
        page = {"items": [{"snippet": {"resourceId": {"videoId": i}}} for i in ids]}
        return 200, json.dumps(page | ({"nextPageToken": str(stop)} if stop < total else {}))
    if endpoint == "videos" and [*params] == ["id"]:
        return 200, json.dumps({"items": [{"id": i} for i in params["id"].split(",") if i != "a3"]})
    return 400, '{"error": {"code": 400}}'


def test_from_handles_to_videos(spark):
    handles = spark.createDataFrame([(DAY, h) for h in ("@a", "@b", "@down", "@new")], "fetch_date date, handle string")
    fetched = fetch_from_handles(handles, sender(made_up_api, wait=0.0, parallel=3))
    rows = {}
    for r in sorted(fetched.collect(), key=lambda r: (r.handle, r.request_no)):
        rows.setdefault(r.handle, []).append((r.endpoint, r.page_token, r.max_results, r["items"], r.status, r.attempts))
    first, pages = ("channels", None, None, 1, 200, 1), lambda n, last=None: [("playlistItems", str(50 * i) if i else None, 50, last if last and i == n - 1 else 50, 200, 1) for i in range(n)]
    lookup = lambda n: ("videos", None, None, n, 200, 1)
    assert rows["@a"] == [first, *pages(3, 20), lookup(49), lookup(50), lookup(19)]
    assert rows["@b"] == [first, *pages(8), *[lookup(50)] * 7, lookup(49)]
    assert rows["@down"] == [("channels", None, None, None, 503, 3)]
    assert rows["@new"] == [("channels", None, None, 0, 200, 1)]
    assert as_responses(fetched).columns == RESPONSE_COLUMNS


def test_each_round_asks_one_endpoint_that_the_optimizer_knows(spark):
    channel = '{"items": [{"contentDetails": {"relatedPlaylists": {"uploads": "UU"}}}]}'
    page = '{"items": [{"snippet": {"resourceId": {"videoId": "v"}}}, {"snippet": null}, {"snippet": {"resourceId": {"videoId": "v"}}}]'
    rounds = []

    def answer(requests):
        """Made up for the test: every channel has one playlist of three pages, which lists one video again and again."""
        other = [e for e in ENDPOINTS if "LocalRelation <empty>" in requests.where(F.col("endpoint") == e)._jdf.queryExecution().optimizedPlan().toString()]
        rounds.append([e for e in ENDPOINTS if e not in other])
        body = (F.when(F.col("endpoint") == "channels", F.when(F.col("target").isNotNull(), channel)).when(F.col("endpoint") == "videos", '{"items": [{"id": "v"}, {"id": "w"}]}')
                .when(F.col("page_no") < 3, page + ', "nextPageToken": "more"}').otherwise(page + "}"))
        return requests.withColumns({"body": body, "status": F.when(body.isNotNull(), 200).otherwise(404)})

    handles = spark.createDataFrame([(DAY, "@a"), (None, "@a"), (DAY, None)], "fetch_date date, handle string")
    fetched = fetch_from_handles(handles, answer).collect()
    assert rounds == [["channels"], *[["playlistItems"]] * 3, ["videos"]]
    found = {(date, handle): [(r.request_no, r.endpoint, r.target, r.page_token, r["items"]) for r in sorted(fetched, key=lambda r: r.request_no) if (r.fetch_date, r.handle) == (date, handle)]
             for date, handle in ((DAY, "@a"), (None, "@a"), (DAY, None))}
    whole = [(1, "channels", "@a", None, 1), (2, "playlistItems", "UU", None, 3), (3, "playlistItems", "UU", "more", 3), (4, "playlistItems", "UU", "more", 3),
             (5, "videos", "v,v,v,v,v,v", None, 1)]
    assert found == {(DAY, "@a"): whole, (None, "@a"): whole, (DAY, None): [(1, "channels", None, None, None)]}


def test_what_is_left_after_an_interruption(spark):
    at = dt.datetime(2026, 1, 3, 10)
    landed = lambda endpoint, seed, page_no, params: (endpoint, seed, page_no, at, *(lambda a: (a[0], 1, None, a[1]))(made_up_api(endpoint, {**params, "part": PARTS[endpoint]})))
    rows = [landed("channels", "@a", 1, {"forHandle": "@a"}), landed("channels", "@b", 1, {"forHandle": "@b"}),
            landed("channels", "@down", 1, {"forHandle": "@down"}), landed("channels", "@new", 1, {"forHandle": "@new"}),
            landed("playlistItems", "UU@a", 1, {"playlistId": "UU@a", "maxResults": 50}),
            landed("videos", "a0,a1,a2,a3", 1, {"id": "a0,a1,a2,a3"})]
    schema = "endpoint string, seed string, page_no int, fetched_at timestamp_ntz, status int, attempts int, error string, body string"
    found = {tuple(r)[1:] for r in next_requests(spark.createDataFrame(rows, schema)).collect()}
    rest = ",".join(f"a{i}" for i in range(4, 50) if i != 7)
    assert found == {("channels", "@down", PARTS["channels"], None, None), ("playlistItems", "UU@a", "snippet", 50, "50"),
                     ("playlistItems", "UU@b", "snippet", 50, None), ("videos", rest, PARTS["videos"], None, None)}
