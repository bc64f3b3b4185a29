"""Fetch in rounds of requests, each planned from the responses that the last one landed.

A channel's handle leads to its uploads playlist, the playlist's pages to its newest videos, and those to their
details. Each round is one table of requests, sent in parallel and written before the next is planned, so
a run that stops loses one round at most. :func:`next_requests` works out from any landed responses
what can be sent now, which is how an interrupted fetch goes on.
"""

from __future__ import annotations

import datetime as dt
import sys
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidlens.schemas import RESPONSES
from vidlens.session import materialize
from vidlens.sources import fetch
from vidlens.sources.responses import LOOKUP_BATCH, MAX_LISTING_ITEMS, latest_uploads, mark_responses, parse_channel_responses

# For each endpoint: the parameter that names what is asked for, and the parts of the answer.
ENDPOINTS = {"channels": ("forHandle", "contentDetails,statistics,snippet"), "playlistItems": ("playlistId", "snippet"),
             "videos": ("id", "contentDetails,snippet,statistics")}
REQUEST = ["fetch_date", "handle", "endpoint", "target", "page_no", "page_token", "max_results", "before"]
Answer = Callable[[DataFrame], DataFrame]


def request_parameters(endpoint: str, target: str, page_token: str | None = None, max_results: int | None = None) -> dict:
    """What is sent for one request, without the API key."""
    name, part = ENDPOINTS[endpoint]
    optional = {"pageToken": page_token, "maxResults": max_results}
    return {name: target, "part": part} | {k: v for k, v in optional.items() if v is not None}


def sender(transport: fetch.Transport, attempts: int = 3, wait: float = 5.0, pause: float = 0.0, parallel: int | None = None) -> Answer:
    """A function that sends a table of requests and returns it with the responses.

    A failed request is tried ``attempts`` times, ``wait`` seconds apart, and then returned with its error. ``parallel`` tasks
    send at a time, each with ``pause`` seconds between requests, which bounds the rate against the API quota.
    """
    # Ship this code with the tasks, so executors need no installed copy.
    for module in (fetch, sys.modules[__name__]):
        cloudpickle.register_pickle_by_value(module)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for row in batch.astype(object).where(batch.notna(), None).to_dict("records"):
                size = row["max_results"]
                fetched_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                parameters = request_parameters(row["endpoint"], row["target"], row["page_token"], None if size is None else int(size))
                status, body, tries, error = fetch._request(transport, row["endpoint"], parameters, attempts, wait)
                found.append((fetched_at, status, tries, error, body))
                time.sleep(pause)
            answers = pd.DataFrame(found, columns=["fetched_at", "status", "attempts", "error", "body"], index=batch.index)
            yield batch.join(answers.astype({"status": "Int32", "attempts": "Int32"}))

    def send(requests: DataFrame) -> DataFrame:
        spread = requests.repartition(parallel, "endpoint", "target") if parallel else requests
        added = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RESPONSES.fields if f.name in ("fetched_at", "status", "attempts", "error", "body"))
        own = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in requests.schema.fields)
        return spread.mapInPandas(run, f"{own}, {added}")

    return send


def _items(fields: str) -> Column:
    """The items of a successful answer, no more than were asked for; null without one."""
    items = F.when(F.col("status") == 200, F.from_json("body", f"nextPageToken string, items array<{fields}>")["items"])
    return F.when(F.col("max_results").isNull(), items).otherwise(F.slice(items, F.lit(1), F.col("max_results")))


def _token(body: str = "body") -> Column:
    return F.get_json_object(body, "$.nextPageToken")


def fetch_from_handles(handles: DataFrame, answer: Answer, most: int = MAX_LISTING_ITEMS, page_size: int = 50, batch: int = LOOKUP_BATCH) -> DataFrame:
    """All requests of a fetch with their responses, from channel handles to the details of their newest videos.

    ``handles`` has distinct ``fetch_date`` and ``handle``; ``answer`` sends requests (see :func:`sender`). ``request_no``
    numbers each handle's requests and ``items`` counts what each brought, null if it had no answer. A listing ends at
    an unanswered page, without a next page, or at ``most`` entries. A channel without an answer has one request.
    """
    null = lambda kind: F.lit(None).cast(kind)
    first = handles.select("fetch_date", "handle", F.lit("channels").alias("endpoint"), F.col("handle").alias("target"), F.lit(1).alias("page_no"),
                           null("string").alias("page_token"), null("int").alias("max_results"), F.lit(0).alias("before"))
    channels = materialize(answer(first), "fetched-channels")
    uploads = F.get(_items("struct<contentDetails: struct<relatedPlaylists: struct<uploads: string>>>"), 0)["contentDetails"]["relatedPlaylists"]["uploads"]
    requests = channels.withColumn("target", uploads).where("target is not null").select(
        "fetch_date", "handle", F.lit("playlistItems").alias("endpoint"), "target", "page_no", "page_token",
        F.lit(min(page_size, most)).alias("max_results"), "before")
    entry = "struct<snippet: struct<resourceId: struct<videoId: string>>>"
    pages = None
    while True:
        landed = materialize(answer(requests), "fetched-pages")
        pages = landed if pages is None else pages.unionByName(landed)
        # The endpoint is given anew: as a constant, it spares ``answer`` whatever it does for the other endpoints.
        counted = landed.select("fetch_date", "handle", F.lit("playlistItems"), "target", F.col("page_no") + 1, _token(), (F.col("before") + F.size(_items(entry))).alias("before"))
        further = counted.toDF("fetch_date", "handle", "endpoint", "target", "page_no", "page_token", "before").where(f"page_token is not null and before < {most}")
        further = further.withColumn("max_results", F.least(F.lit(page_size), F.lit(most) - F.col("before"))).select(*REQUEST)
        if further.isEmpty():
            break
        requests = further
    entries = pages.select("fetch_date", "handle", "before", F.posexplode(_items(entry)).alias("pos", "item"))
    entries = entries.select("fetch_date", "handle", (F.col("before") + F.col("pos")).alias("place"), F.col("item.snippet.resourceId.videoId").alias("id")).where("id is not null")
    place = F.row_number().over(Window.partitionBy("fetch_date", "handle").orderBy("place")) - 1  # a listing has ``most`` entries at most
    lookups = entries.withColumn("number", place).withColumn("page_no", F.floor(F.col("number") / batch).cast("int") + 1).groupBy("fetch_date", "handle", "page_no").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("number", "id"))), lambda e: e["id"]), ",").alias("target"))
    lookups = lookups.select("fetch_date", "handle", F.lit("videos").alias("endpoint"), "target", "page_no", null("string").alias("page_token"),
                             null("int").alias("max_results"), F.lit(0).alias("before"))
    videos = materialize(answer(lookups), "fetched-videos")
    everything = channels.unionByName(pages).unionByName(videos)
    found = F.transform(_items("struct<id: string>"), lambda item: item["id"])
    items = F.when(F.col("endpoint") == "videos", F.size(F.array_intersect(found, F.split("target", ",")))).otherwise(F.size(found))
    order = F.array_position(F.array(*map(F.lit, ENDPOINTS)), F.col("endpoint"))
    number = F.row_number().over(Window.partitionBy("fetch_date", "handle").orderBy(order, "page_no"))
    return everything.withColumn("items", F.when(found.isNotNull(), items)).withColumn("request_no", number).drop("before")


def as_responses(fetched: DataFrame) -> DataFrame:
    """Fetched requests in the form in which responses are landed."""
    return fetched.withColumnRenamed("target", "seed").select(*[F.col(f.name).cast(f.dataType) for f in RESPONSES.fields])


def next_requests(responses: DataFrame, most: int = MAX_LISTING_ITEMS, page_size: int = 50, batch: int = LOOKUP_BATCH) -> DataFrame:
    """Every request that can be sent now to complete the fetches that ``responses`` come from, by calendar date.

    A request counts as answered if a response to it is usable or has no items. What is left are channels without an
    answer, the page of each uploads playlist after those that were answered without a gap, if there is one and fewer than
    ``most`` entries came before, and listed videos that no answered lookup asked for.
    """
    marked = materialize(mark_responses(responses), "marked-responses")
    date = F.to_date("fetched_at").alias("fetch_date")
    answered = F.col("usable") | (F.col("reason") == "no_items")
    request = lambda rows, endpoint, token=F.lit(None), size=F.lit(None): rows.select(
        "fetch_date", F.lit(endpoint).alias("endpoint"), "target", F.lit(ENDPOINTS[endpoint][1]).alias("part"),
        size.cast("int").alias("max_results"), token.cast("string").alias("page_token"))

    channels = marked.where("endpoint = 'channels'").groupBy(date, F.col("seed").alias("target")).agg(F.max(answered).alias("done")).where("not done")

    playlists = parse_channel_responses(marked).rows.where("uploads_playlist is not null").select(
        F.to_date("extracted_at").alias("fetch_date"), F.col("uploads_playlist").alias("target")).distinct()
    latest = F.max_by(F.struct(_token().alias("token"), F.coalesce(F.size(F.from_json("body", "items array<string>")["items"]), F.lit(0)).alias("n")),
                      F.struct("fetched_at", F.xxhash64("body")))
    pages = marked.where(answered & (F.col("endpoint") == "playlistItems")).groupBy(date, F.col("seed").alias("target"), "page_no").agg(latest.alias("page"))
    in_order = F.row_number().over(Window.partitionBy("fetch_date", "target").orderBy("page_no"))
    before = (pages.where("page_no >= 1").withColumn("nth", in_order).where("page_no = nth").groupBy("fetch_date", "target")
              .agg(F.max_by("page.token", "page_no").alias("token"), F.sum("page.n").alias("n")))
    listings = playlists.join(before, ["fetch_date", "target"], "left").where(f"n is null or (token is not null and n < {most})")

    asked = marked.where(answered & (F.col("endpoint") == "videos")).select(date, F.explode(F.split("seed", ",")).alias("video_id")).distinct()
    listed = latest_uploads(marked, most).where("video_id is not null").groupBy(F.col("listing_date").alias("fetch_date"), "playlist_id", "video_id").agg(
        F.min("entry_no").alias("entry_no"))
    missing = listed.join(asked, ["fetch_date", "video_id"], "left_anti")
    row = F.floor((F.row_number().over(Window.partitionBy("fetch_date", "playlist_id").orderBy("entry_no")) - 1) / batch)
    videos = missing.withColumn("row", row).groupBy("fetch_date", "playlist_id", "row").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("entry_no", "video_id"))), lambda e: e["video_id"]), ",").alias("target"))
    size = F.least(F.lit(page_size), F.lit(most) - F.coalesce("n", F.lit(0)))
    return request(channels, "channels").union(request(listings, "playlistItems", F.col("token"), size)).union(request(videos, "videos"))
