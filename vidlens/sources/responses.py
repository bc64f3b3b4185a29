"""Landed API responses to typed rows.

The fetch step lands one row per request: ``(endpoint, seed, page_no,
fetched_at, status, attempts, error, body)``. Everything downstream is a
DataFrame job over that table, so a week's requests for any number of
channels are parsed in parallel and a replayed landing parses the same way.

Failure handling follows the source API's behaviour:

* a failed or empty channel response drops that channel (and is reported);
* a failed playlist page ends that listing, keeping the entries before it;
* a video lookup that returns no item for an id simply yields no row.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vidlens.functions import counter_from_text, duration_seconds_or_zero
from vidlens.schemas import CHANNEL_PAYLOAD, PLAYLIST_PAYLOAD, RESPONSE_COLUMNS, VIDEO_PAYLOAD

MAX_LISTING_ITEMS = 400
LOOKUP_BATCH = 50
INTEGER_TEXT = r"^-?\d+$"


class Parsed(NamedTuple):
    """Rows parsed from usable responses, and responses rejected with a reason."""

    rows: DataFrame
    rejected: DataFrame


def _variant() -> Column:
    return F.try_parse_json(F.col("body"))


def _is_object(v: Column) -> Column:
    return v.isNotNull() & F.schema_of_variant(v).startswith("OBJECT")


def _accept_repeated_keys(responses: DataFrame) -> None:
    """Let JSON objects that name a key twice parse; the last value counts."""
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def rejection_reason() -> Column:
    """First failing check: ``http_error``, ``bad_json`` or ``no_items``; null when usable."""
    v = _variant()
    items = F.try_variant_get(v, "$.items", "array<variant>")
    return (F.when((F.col("status") != 200) | F.col("status").isNull() | F.col("body").isNull(),
                   F.lit("http_error"))
             .when(~_is_object(v), F.lit("bad_json"))
             .when(items.isNull() | (F.size(items) == 0), F.lit("no_items")))


def mark_responses(responses: DataFrame) -> DataFrame:
    """Every response with ``reason`` and ``usable``; repeated rows stay repeated.

    Responses already marked (for example a marked table written once and
    read by several parsers) are returned as they are.
    """
    if "reason" in responses.columns and "usable" in responses.columns:
        return responses
    _accept_repeated_keys(responses)
    marked = responses.withColumn("reason", rejection_reason())
    return marked.withColumn("usable", F.col("reason").isNull())


def split_responses(responses: DataFrame) -> Parsed:
    """Usable responses and rejected ones (the side output), each with its reason."""
    marked = mark_responses(responses)
    return Parsed(marked.where("usable"), marked.where(~F.col("usable")))


def _parsed(responses: DataFrame, endpoint: str, payload: StructType) -> DataFrame:
    """Marked responses of one endpoint with their ``_items``; identical repeated ones count once.

    Bodies are parsed where they are read. Repeats are told by the request and a hash of the body,
    so only the parsed fields are shuffled. ``_body_hash`` also tells apart two fetches of one page.
    """
    marked = mark_responses(responses.where(F.col("endpoint") == endpoint))
    request = [c for c in RESPONSE_COLUMNS if c != "body"]
    items = F.when(F.col("usable"), F.from_json("body", payload)["items"])
    rows = marked.select(*request, "reason", "usable", F.xxhash64("body").alias("_body_hash"), items.alias("_items"))
    return rows.dropDuplicates([*request, "_body_hash"])


def _integer(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def parse_channel_responses(responses: DataFrame) -> Parsed:
    """Typed channel rows from ``items[0]``; counters are required integers.

    One row per distinct ``(seed, fetched_at)``. Responses that are unusable
    or lack a counter are returned as rejected with the reason.
    """
    marked = _parsed(responses, "channels", CHANNEL_PAYLOAD)
    item = F.get("_items", 0)
    parsed = marked.select(
        "seed", "fetched_at", "reason",
        item["snippet"]["title"].alias("channel_title"),
        _integer(item["statistics"]["subscriberCount"]).alias("subscriber_count"),
        _integer(item["statistics"]["videoCount"]).alias("video_count"),
        _integer(item["statistics"]["viewCount"]).alias("view_count"),
        item["contentDetails"]["relatedPlaylists"]["uploads"].alias("uploads_playlist"))
    counters_ok = (F.col("subscriber_count").isNotNull() & F.col("video_count").isNotNull()
                   & F.col("view_count").isNotNull())
    reason = F.coalesce(F.col("reason"), F.when(~counters_ok, F.lit("bad_counters")))
    parsed = parsed.withColumn("reason", reason)
    good = (parsed.where(F.col("reason").isNull())
                  .groupBy("seed", "fetched_at")
                  .agg(F.min(F.struct("channel_title", "subscriber_count", "video_count",
                                      "view_count", "uploads_playlist")).alias("_c"))
                  .select("seed", F.col("fetched_at").alias("extracted_at"), "_c.*"))
    rejected = parsed.where(F.col("reason").isNotNull()).select("seed", "fetched_at", "reason")
    return Parsed(good, rejected)


def _listing_pages(responses: DataFrame) -> DataFrame:
    """Usable playlist pages with their listing and item array."""
    pages = _parsed(responses, "playlistItems", PLAYLIST_PAYLOAD).where("usable")
    return pages.select(F.col("seed").alias("playlist_id"), F.to_date("fetched_at").alias("listing_date"),
                        "page_no", F.struct("fetched_at", "_body_hash").alias("_fetch"), "_items")


def _number_entries(pages: DataFrame) -> DataFrame:
    """One row per entry, numbered across the listing's pages in (page, position) order.

    Each entry's number is the count of entries on earlier pages plus its
    position. A page that was fetched twice on one date counts twice, the earlier fetch first.
    The running count is a window over the pages of a listing (one
    row per page), and the entries only join their page's offset, so no
    task ever holds a whole listing's entries, however long the listing.
    """
    page = ["playlist_id", "listing_date", "page_no", "_fetch"]
    sizes = pages.select(*page, F.size("_items").alias("_n"))
    w = (Window.partitionBy("playlist_id", "listing_date").orderBy("page_no", "_fetch")
         .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select(*page, F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    entries = pages.select(*page, F.posexplode("_items").alias("pos", "item"))
    numbered = entries.join(offsets, on=page)
    return numbered.select("playlist_id", "listing_date", "page_no", F.col("pos").cast("int"),
                           (F.col("_offset") + F.col("pos") + 1).cast("int").alias("entry_no"),
                           F.col("item.snippet.resourceId.videoId").alias("video_id"))


def playlist_entries(responses: DataFrame) -> DataFrame:
    """Every entry of the usable playlist pages, numbered per listing in (page, position) order.

    A listing is one playlist on one calendar date of ``fetched_at``.
    """
    return _number_entries(_listing_pages(responses))


def latest_uploads(responses: DataFrame, n: int = MAX_LISTING_ITEMS) -> DataFrame:
    """Each listing's first ``n`` entries, stopping at the first failed page.

    Listing order is the source's (newest first); nothing is re-sorted. With
    numbering by page offsets, the cap is a plain filter.
    """
    pages = mark_responses(responses.where(F.col("endpoint") == "playlistItems"))
    stops = (pages.where(~F.col("usable"))
                  .groupBy(F.col("seed").alias("playlist_id"),
                           F.to_date("fetched_at").alias("listing_date"))
                  .agg(F.min("page_no").alias("_stop")))
    kept = (_listing_pages(responses).join(stops, on=["playlist_id", "listing_date"], how="left")
                                     .where(F.col("_stop").isNull() | (F.col("page_no") < F.col("_stop")))
                                     .drop("_stop"))
    return _number_entries(kept).where(F.col("entry_no") <= n)


def id_batches(entries: DataFrame, size: int = LOOKUP_BATCH) -> DataFrame:
    """Comma-joined lookup batches of ``size`` ids per listing, in entry order; null ids skipped."""
    batched = entries.withColumn("batch_no", (F.floor((F.col("entry_no") - 1) / size) + 1).cast("int"))
    grouped = batched.groupBy("playlist_id", "listing_date", "batch_no").agg(
        F.array_sort(F.collect_list(F.struct("entry_no", "video_id"))).alias("_e"),
        F.count("video_id").cast("int").alias("n_ids"))
    return grouped.select("playlist_id", "listing_date", "batch_no",
                          F.array_join(F.transform("_e", lambda e: e["video_id"]), ",").alias("ids"),
                          "n_ids")


def video_records(responses: DataFrame) -> DataFrame:
    """One raw video record per item of the usable video lookups.

    Absent leaves are null, except counters, which default to 0; quoted and
    unquoted numbers both parse.
    """
    pages = _parsed(responses, "videos", VIDEO_PAYLOAD).where("usable")
    items = pages.select("fetched_at", F.explode("_items").alias("i"))
    return items.select(
        F.col("fetched_at").alias("extracted_at"),
        F.col("i.snippet.channelTitle").alias("channel_title"),
        F.col("i.id").alias("video_id"),
        F.col("i.snippet.publishedAt").alias("published_at"),
        F.col("i.snippet.title").alias("title"),
        counter_from_text("i.statistics.viewCount").alias("view_count"),
        counter_from_text("i.statistics.likeCount").alias("like_count"),
        counter_from_text("i.statistics.commentCount").alias("comment_count"),
        F.col("i.contentDetails.duration").alias("duration"))


RAW_BATCH_COLUMNS = ["extracted_at", "channel_title", "video_id", "published_at", "title",
                     "view_count", "like_count", "comment_count", "duration"]


def extract_video_batch(responses: DataFrame, n: int = MAX_LISTING_ITEMS,
                        min_seconds: int = 300) -> DataFrame:
    """The raw long-form batch of each channel and fetch date.

    Channel -> uploads listing (same date, capped at ``n``, cap applied before
    the duration filter) -> video records of that date. ``extracted_at`` is
    the channel response's time; a video with several records that date
    takes the earliest one.
    """
    channels = parse_channel_responses(responses).rows.select(
        "extracted_at", F.col("uploads_playlist").alias("playlist_id"),
        F.to_date("extracted_at").alias("listing_date"))
    entries = latest_uploads(responses, n).select("playlist_id", "listing_date", "video_id")
    wanted = channels.join(entries, on=["playlist_id", "listing_date"]).select(
        "extracted_at", "listing_date", "video_id")
    records = (video_records(responses)
               .withColumnRenamed("extracted_at", "_fetched")
               .withColumn("listing_date", F.to_date("_fetched"))
               .where(duration_seconds_or_zero("duration") >= min_seconds))
    joined = wanted.join(records, on=["video_id", "listing_date"])
    fields = [c for c in RAW_BATCH_COLUMNS if c not in ("extracted_at", "video_id")]
    first = joined.groupBy("video_id", "extracted_at").agg(
        F.min_by(F.struct(*fields), F.struct("_fetched", *fields)).alias("_r"))
    return first.select("extracted_at", "_r.channel_title", "video_id",
                        *[f"_r.{c}" for c in fields if c != "channel_title"])


def extract_channel_snapshots(responses: DataFrame) -> DataFrame:
    """One raw snapshot per channel title and fetch date, timed once per run.

    The run's time is the earliest ``fetched_at`` among that date's channel
    responses, usable or not, so every channel of a run shares it. Of several
    responses of a channel on one date the earliest counts, ties going to the
    smallest counters.
    """
    chans = responses.where(F.col("endpoint") == "channels")
    run_time = chans.groupBy(F.to_date("fetched_at").alias("_d")).agg(
        F.min("fetched_at").alias("extracted_at"))
    counters = F.struct("subscriber_count", "video_count", "view_count")
    rows = parse_channel_responses(responses).rows.groupBy(F.to_date("extracted_at").alias("_d"), "channel_title").agg(
        F.min(F.struct("extracted_at", counters.alias("counters"))).alias("first"))
    return rows.join(run_time, on="_d").select("extracted_at", "channel_title", "first.counters.*")


def _value_type(v: Column) -> Column:
    s = F.schema_of_variant(v)
    return (F.when(s.startswith("OBJECT"), "object").when(s.startswith("ARRAY"), "array")
             .when(s == "STRING", "string").when(s == "BOOLEAN", "boolean")
             .when(s == "VOID", "null").otherwise("number"))


def json_key_profile(responses: DataFrame) -> DataFrame:
    """Bodies per (endpoint, top-level key, value type), over bodies that are JSON objects."""
    _accept_repeated_keys(responses)
    v = _variant()
    objects = responses.where(_is_object(v))
    entries = objects.select("endpoint", F.explode(F.try_variant_get(v, "$", "map<string,variant>"))
                             .alias("key", "value"))
    return (entries.groupBy("endpoint", "key", _value_type(F.col("value")).alias("value_type"))
                   .agg(F.count(F.lit(1)).alias("bodies")))


class ChannelFailure(RuntimeError):
    """A channel response was unusable and the run was asked to be strict."""


def require_channels(responses: DataFrame) -> None:
    """Strict mode: raise when any channel response is rejected (reads at most five rows)."""
    bad = parse_channel_responses(responses).rejected.limit(5).collect()
    if bad:
        detail = ", ".join(f"{r.seed}@{r.fetched_at}: {r.reason}" for r in bad)
        raise ChannelFailure(f"rejected channel responses: {detail}")
