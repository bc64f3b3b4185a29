"""The paged fetch against an in-process fake API (no network)."""

from __future__ import annotations

import json

from vidlens.sources.fetch import Paging, fetch_pages


class FakeApi:
    """Made up for the test: a playlist API that pages ids by token, with scripted failures."""

    def __init__(self, sizes: dict[str, int], fail: dict[tuple[str, int], int] | None = None,
                 flaky: dict[str, int] | None = None):
        self.sizes, self.fail, self.flaky = sizes, fail or {}, dict(flaky or {})

    def __call__(self, endpoint, params):
        seed = params["seed"]
        if self.flaky.get(seed, 0) > 0:
            self.flaky[seed] -= 1
            return 500, '{"error": {"code": 500}}'
        start = int(params.get("pageToken") or 0)
        page = start // 50 + 1
        if (seed, page) in self.fail:
            return self.fail[(seed, page)], '{"error": {}}'
        size = int(params.get("maxResults", 50))
        ids = [f"{seed}-{i}" for i in range(start, min(start + size, self.sizes[seed]))]
        doc = {"items": [{"snippet": {"resourceId": {"videoId": i}}} for i in ids]}
        if start + size < self.sizes[seed]:
            doc["nextPageToken"] = str(start + size)
        return 200, json.dumps(doc)


def _items(rows):
    return sum(len(json.loads(r.body)["items"]) for r in rows if r.status == 200)


def test_token_paging_with_cap(spark):
    seeds = spark.createDataFrame([("A",), ("B",)], "seed string")
    out = fetch_pages(seeds, FakeApi({"A": 120, "B": 450}), "playlistItems", Paging("token"),
                      max_items=400, wait=0.0, partitions=2).collect()
    a = sorted((r for r in out if r.seed == "A"), key=lambda r: r.page_no)
    b = sorted((r for r in out if r.seed == "B"), key=lambda r: r.page_no)
    assert [len(json.loads(r.body)["items"]) for r in a] == [50, 50, 20]
    assert len(b) == 8 and _items(b) == 400


def test_retries_then_success(spark):
    seeds = spark.createDataFrame([("A",)], "seed string")
    out = fetch_pages(seeds, FakeApi({"A": 10}, flaky={"A": 2}), "playlistItems", Paging("token"),
                      wait=0.0).collect()
    assert len(out) == 1 and out[0].attempts == 3 and out[0].status == 200


def test_failed_page_ends_the_listing(spark):
    seeds = spark.createDataFrame([("A",)], "seed string")
    out = sorted(fetch_pages(seeds, FakeApi({"A": 200}, fail={("A", 2): 403}), "playlistItems",
                             Paging("token"), wait=0.0, attempts=2).collect(), key=lambda r: r.page_no)
    assert [(r.page_no, r.status, r.attempts) for r in out] == [(1, 200, 1), (2, 403, 2)]
    assert out[1].error == "HTTP 403"


def test_page_number_paging_and_extra_columns(spark):
    class Numbered:
        def __call__(self, endpoint, params):
            page = int(params["page"])
            items = list(range(10)) if page < 3 else list(range(4))
            return 200, json.dumps({"items": items, "run": params["run"]})

    seeds = spark.createDataFrame([("S", "2026-01-03")], "seed string, run string")
    out = fetch_pages(seeds, Numbered(), "things", Paging("page_number"), max_items=None,
                      page_size=10, wait=0.0).collect()
    assert [r.page_no for r in sorted(out, key=lambda r: r.page_no)] == [1, 2, 3]
    assert {r.run for r in out} == {"2026-01-03"}


def test_offset_and_next_url_paging(spark):
    class Offsets:
        """Made up for the test: 23 numbered records served by offset and limit."""

        def __call__(self, endpoint, params):
            start, size = int(params["offset"]), int(params["maxResults"])
            return 200, json.dumps({"items": list(range(start, min(start + size, 23)))})

    class Linked:
        """Made up for the test: three pages chained by a next link in the body."""

        def __call__(self, endpoint, params):
            page = int(params.get("url", "page-1").split("-")[1])
            doc = {"items": [page] * 5, "next": f"page-{page + 1}" if page < 3 else None}
            return 200, json.dumps(doc)

    seeds = spark.createDataFrame([("S",)], "seed string")
    off = fetch_pages(seeds, Offsets(), "records", Paging("offset"), max_items=None, page_size=10,
                      wait=0.0).collect()
    assert sorted(len(json.loads(r.body)["items"]) for r in off) == [3, 10, 10]
    capped = fetch_pages(seeds, Offsets(), "records", Paging("offset"), max_items=15, page_size=10,
                         wait=0.0).collect()
    assert _items(capped) == 15
    linked = fetch_pages(seeds, Linked(), "records", Paging("next_url"), max_items=None, wait=0.0).collect()
    assert sorted(json.loads(r.body)["items"][0] for r in linked) == [1, 2, 3]


def test_last_page_that_repeats_ends_the_listing(spark):
    def stuck(endpoint, params):
        """Made up for the test: pages after the second, which is full, show the second again."""
        return 200, json.dumps({"items": [min(int(params["page"]), 2)] * 10})

    seeds = spark.createDataFrame([("S",)], "seed string")
    out = fetch_pages(seeds, stuck, "things", Paging("page_number"), max_items=None, page_size=10, wait=0.0).collect()
    assert [json.loads(r.body)["items"][0] for r in sorted(out, key=lambda r: r.page_no)] == [1, 2, 2]


def test_transport_errors_are_landed_not_raised(spark):
    def down(endpoint, params):
        raise OSError("connection refused")

    seeds = spark.createDataFrame([("S",)], "seed string")
    out = fetch_pages(seeds, down, "channels", Paging("none"), wait=0.0, attempts=2).collect()
    assert [(r.status, r.attempts, r.error, r.body) for r in out] == [(None, 2, "OSError", None)]


def test_pause_spaces_requests(spark):
    import time as clock
    seeds = spark.createDataFrame([("A",), ("B",)], "seed string")
    t0 = clock.time()
    out = fetch_pages(seeds, FakeApi({"A": 120, "B": 10}), "playlistItems", Paging("token"), wait=0.0,
                      pause=0.2, partitions=1).collect()
    assert len(out) == 4 and clock.time() - t0 >= 0.6
