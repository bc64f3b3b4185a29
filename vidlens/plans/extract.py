"""Extract job: landed API responses to the raw weekly batch and the channel log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlens.plans.transform import DURATION_SECONDS_EXPR
from vidlens.schemas import RESPONSES
from vidlens.session import materialize, use_utc
from vidlens.sources import responses as r
from vidlens.sources.files import read_landed, write_csv
from vidlens.sources.rounds import next_requests


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed responses, read with the explicit responses schema."""
    use_utc(spark)
    return read_landed(spark, f"{data_dir.rstrip('/')}/api_responses.parquet", RESPONSES)


def split_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed response marked usable or rejected with its reason."""
    return r.mark_responses(_responses(spark, data_dir)).select(
        "endpoint", "seed", "page_no", "fetched_at", "status", "usable", "reason")


def parse_channel_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed channel rows from the usable channel responses."""
    return r.parse_channel_responses(_responses(spark, data_dir)).rows


def parse_playlist_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every upload entry of the usable playlist pages, numbered in listing order."""
    return r.playlist_entries(_responses(spark, data_dir))


def latest_uploads_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's first 400 entries, stopping at the first failed page."""
    return r.latest_uploads(_responses(spark, data_dir))


def video_id_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's kept ids as comma-joined lookup batches of 50."""
    return r.id_batches(r.latest_uploads(_responses(spark, data_dir)))


def parse_video_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw video record per item of the usable video lookups."""
    return r.video_records(_responses(spark, data_dir))


def extract_video_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw long-form video batch of each channel and fetch date."""
    return r.extract_video_batch(_responses(spark, data_dir))


def extract_channel_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw snapshot per channel per fetch date, timed once per run."""
    return r.extract_channel_snapshots(_responses(spark, data_dir))


def resume_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request that can be sent now to complete the landed fetches."""
    return next_requests(_responses(spark, data_dir))


def json_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bodies per endpoint, top-level key and value type."""
    return r.json_key_profile(_responses(spark, data_dir))


def land_extract(responses: DataFrame, raw_batch_path: str, channel_log_path: str,
                 rejected_path: str | None = None) -> dict[str, DataFrame]:
    """Write the raw video batch (replacing the previous one) and append to the channel log.

    The batch is written in a fixed column order; the channel log grows by
    appended part files, each with its own header and no deduplication.
    Rejected responses are written beside them with their reasons. The
    responses are validated once and written under the shared checkpoint
    folder, so the parsers below read the bodies without re-validating them.
    """
    responses = materialize(r.mark_responses(responses), "marked-responses")
    # Each fetch date is one landed batch, so outlier fences stay per run.
    batch = r.extract_video_batch(responses).withColumn(
        "source_file", F.concat(F.lit(f"{raw_batch_path}/run_"),
                                F.date_format("extracted_at", "yyyyMMdd"), F.lit(".csv")))
    snapshots = r.extract_channel_snapshots(responses).withColumn(
        "extracted_at", F.date_format("extracted_at", "yyyy-MM-dd HH:mm:ss")).withColumn(
        "source_file", F.lit(channel_log_path))
    batch = batch.withColumn("extracted_at", F.date_format("extracted_at", "yyyy-MM-dd HH:mm:ss"))
    write_csv(batch.select(*r.RAW_BATCH_COLUMNS, "source_file"), raw_batch_path, mode="overwrite")
    write_csv(snapshots, channel_log_path, mode="append")
    rejected = r.mark_responses(responses).where(~F.col("usable")).select(
        "endpoint", "seed", "page_no", "fetched_at", "status", "attempts", "reason")
    # Channels without usable counters are left out of the log too, so they are reported here.
    uncounted = r.parse_channel_responses(responses).rejected.where("reason = 'bad_counters'")
    rejected = rejected.unionByName(uncounted.withColumn("endpoint", F.lit("channels")), allowMissingColumns=True)
    if rejected_path:
        write_csv(rejected, rejected_path, mode="append")
    return {"batch": batch, "snapshots": snapshots, "rejected": rejected}


def rejected_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The side output of the response split: every unusable landed response with its reason."""
    return r.split_responses(_responses(spark, data_dir)).rejected.select(
        "endpoint", "seed", "page_no", "fetched_at", "status", "attempts", "reason")


# ---- DuckDB SQL stating what the queries above return, used by the tests -------

_REASON = """CASE WHEN status IS NULL OR status <> 200 OR body IS NULL THEN 'http_error'
     WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN 'bad_json'
     WHEN coalesce(json_type(body, '$.items'), '') <> 'ARRAY' OR json_array_length(body, '$.items') = 0
          THEN 'no_items' END"""

MARKED_RESPONSES_SQL = f"""
SELECT endpoint, seed, page_no, fetched_at, status, ({_REASON}) IS NULL AS usable, {_REASON} AS reason
FROM api_responses
"""

_USABLE = f"""
SELECT * FROM (SELECT DISTINCT * FROM api_responses WHERE endpoint = '{{endpoint}}')
WHERE ({_REASON}) IS NULL"""

_INT = "CASE WHEN regexp_full_match({x}, '-?\\d+') THEN TRY_CAST({x} AS BIGINT) END"
_STAT = "json_extract_string(body, '$.items[0].statistics.{k}')"

CHANNEL_ROWS_SQL = f"""
WITH u AS ({_USABLE.format(endpoint='channels')}),
p AS (SELECT seed, fetched_at, json_extract_string(body, '$.items[0].snippet.title') AS channel_title,
             {_INT.format(x=_STAT.format(k='subscriberCount'))} AS subscriber_count,
             {_INT.format(x=_STAT.format(k='videoCount'))} AS video_count,
             {_INT.format(x=_STAT.format(k='viewCount'))} AS view_count,
             json_extract_string(body, '$.items[0].contentDetails.relatedPlaylists.uploads') AS uploads_playlist
      FROM u),
ok AS (SELECT *, row_number() OVER (PARTITION BY seed, fetched_at ORDER BY channel_title NULLS FIRST,
         subscriber_count NULLS FIRST, video_count NULLS FIRST, view_count NULLS FIRST,
         uploads_playlist NULLS FIRST) AS n
       FROM p WHERE subscriber_count IS NOT NULL AND video_count IS NOT NULL AND view_count IS NOT NULL)
SELECT seed, fetched_at AS extracted_at, channel_title, subscriber_count, video_count, view_count, uploads_playlist
FROM ok WHERE n = 1
"""

_ENTRIES = f"""
u AS ({_USABLE.format(endpoint='playlistItems')}),
e AS (SELECT seed AS playlist_id, CAST(fetched_at AS DATE) AS listing_date, page_no,
             unnest(range(CAST(json_array_length(body, '$.items') AS BIGINT))) AS pos,
             unnest(json_extract(body, '$.items[*]')) AS item
      FROM u)"""

PLAYLIST_ENTRIES_SQL = f"""
WITH {_ENTRIES}
SELECT playlist_id, listing_date, page_no, CAST(pos AS INTEGER) AS pos,
       CAST(row_number() OVER (PARTITION BY playlist_id, listing_date ORDER BY page_no, pos) AS INTEGER) AS entry_no,
       json_extract_string(item, '$.snippet.resourceId.videoId') AS video_id
FROM e
"""

KEPT_ENTRIES_SQL = f"""
WITH {_ENTRIES},
pages AS (SELECT DISTINCT * FROM api_responses WHERE endpoint = 'playlistItems'),
stops AS (SELECT seed AS playlist_id, CAST(fetched_at AS DATE) AS listing_date, min(page_no) AS stop
          FROM pages WHERE ({_REASON}) IS NOT NULL GROUP BY ALL),
kept AS (SELECT e.* FROM e LEFT JOIN stops s USING (playlist_id, listing_date)
         WHERE s.stop IS NULL OR e.page_no < s.stop),
numbered AS (
  SELECT playlist_id, listing_date, page_no, CAST(pos AS INTEGER) AS pos,
         CAST(row_number() OVER (PARTITION BY playlist_id, listing_date ORDER BY page_no, pos) AS INTEGER) AS entry_no,
         json_extract_string(item, '$.snippet.resourceId.videoId') AS video_id
  FROM kept)
SELECT * FROM numbered WHERE entry_no <= 400
"""

LOOKUP_BATCHES_SQL = f"""
WITH k AS ({KEPT_ENTRIES_SQL})
SELECT playlist_id, listing_date, CAST(floor((entry_no - 1) / 50) + 1 AS INTEGER) AS batch_no,
       coalesce(string_agg(video_id, ',' ORDER BY entry_no), '') AS ids, CAST(count(video_id) AS INTEGER) AS n_ids
FROM k GROUP BY ALL
"""

_COUNTER = "coalesce(CAST(floor(TRY_CAST(json_extract_string(item, '$.statistics.{k}') AS DECIMAL(38,9))) AS BIGINT), 0)"

VIDEO_RECORDS_SQL = f"""
WITH u AS ({_USABLE.format(endpoint='videos')}),
i AS (SELECT fetched_at, unnest(json_extract(body, '$.items[*]')) AS item FROM u)
SELECT fetched_at AS extracted_at, json_extract_string(item, '$.snippet.channelTitle') AS channel_title,
       json_extract_string(item, '$.id') AS video_id,
       json_extract_string(item, '$.snippet.publishedAt') AS published_at,
       json_extract_string(item, '$.snippet.title') AS title,
       {_COUNTER.format(k='viewCount')} AS view_count, {_COUNTER.format(k='likeCount')} AS like_count,
       {_COUNTER.format(k='commentCount')} AS comment_count,
       json_extract_string(item, '$.contentDetails.duration') AS duration
FROM i
"""

CHANNEL_RUN_SNAPSHOTS_SQL = f"""
WITH c AS ({CHANNEL_ROWS_SQL}),
runs AS (SELECT CAST(fetched_at AS DATE) AS d, min(fetched_at) AS extracted_at
         FROM api_responses WHERE endpoint = 'channels' GROUP BY ALL),
firsts AS (SELECT *, row_number() OVER (PARTITION BY CAST(extracted_at AS DATE), channel_title
                                        ORDER BY extracted_at, subscriber_count, video_count, view_count) AS n FROM c)
SELECT r.extracted_at, c.channel_title, c.subscriber_count, c.video_count, c.view_count
FROM firsts c JOIN runs r ON CAST(c.extracted_at AS DATE) = r.d WHERE c.n = 1
"""

_FIELDS = ("channel_title NULLS FIRST, published_at NULLS FIRST, title NULLS FIRST, view_count NULLS FIRST, "
           "like_count NULLS FIRST, comment_count NULLS FIRST, duration NULLS FIRST")

EXTRACTED_VIDEO_BATCH_SQL = f"""
WITH c AS ({CHANNEL_ROWS_SQL}),
k AS ({KEPT_ENTRIES_SQL}),
v AS ({VIDEO_RECORDS_SQL}),
wanted AS (SELECT c.extracted_at, k.listing_date, k.video_id FROM c
           JOIN k ON k.playlist_id = c.uploads_playlist AND k.listing_date = CAST(c.extracted_at AS DATE)),
rec AS (SELECT v.extracted_at AS fetched, CAST(v.extracted_at AS DATE) AS listing_date, v.* EXCLUDE (extracted_at)
        FROM v WHERE coalesce({DURATION_SECONDS_EXPR}, 0) >= 300),
j AS (SELECT w.extracted_at, r.* EXCLUDE (listing_date) FROM wanted w
      JOIN rec r ON r.video_id = w.video_id AND r.listing_date = w.listing_date),
firsts AS (SELECT *, row_number() OVER (PARTITION BY video_id, extracted_at ORDER BY fetched NULLS FIRST, {_FIELDS}) AS n
           FROM j)
SELECT extracted_at, channel_title, video_id, published_at, title, view_count, like_count, comment_count, duration
FROM firsts WHERE n = 1
"""

JSON_KEY_PROFILE_SQL = """
WITH o AS (SELECT endpoint, body FROM api_responses
           WHERE body IS NOT NULL AND coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'),
k AS (SELECT endpoint, j.key AS key, j.type AS t FROM o, json_each(o.body) AS j)
SELECT endpoint, key,
       CASE WHEN t = 'OBJECT' THEN 'object' WHEN t = 'ARRAY' THEN 'array' WHEN t = 'VARCHAR' THEN 'string'
            WHEN t = 'BOOLEAN' THEN 'boolean' WHEN t = 'NULL' THEN 'null' ELSE 'number' END AS value_type,
       count(*) AS bodies
FROM k GROUP BY ALL
"""

SENDABLE_REQUESTS_SQL = f"""
WITH m AS (SELECT DISTINCT *, CAST(fetched_at AS DATE) AS fetch_date, coalesce(({_REASON}) = 'no_items', true) AS answered FROM api_responses),
channels AS (SELECT fetch_date, 'channels' AS endpoint, seed AS target, 'contentDetails,statistics,snippet' AS part,
                    CAST(NULL AS INTEGER) AS max_results, CAST(NULL AS VARCHAR) AS page_token
             FROM m WHERE endpoint = 'channels' GROUP BY fetch_date, seed HAVING NOT bool_or(answered)),
c AS ({CHANNEL_ROWS_SQL}),
playlists AS (SELECT DISTINCT CAST(extracted_at AS DATE) AS fetch_date, uploads_playlist AS target FROM c WHERE uploads_playlist IS NOT NULL),
pages AS (SELECT fetch_date, seed AS target, page_no, arg_max(coalesce(json_extract_string(body, '$.nextPageToken'), ''), fetched_at) AS token,
                 arg_max(coalesce(json_array_length(body, '$.items'), 0), fetched_at) AS n
          FROM m WHERE endpoint = 'playlistItems' AND answered GROUP BY ALL),
gapless AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fetch_date, target ORDER BY page_no) AS nth FROM pages) WHERE nth = page_no),
before AS (SELECT fetch_date, target, sum(n) AS n, arg_max(token, page_no) AS token FROM gapless GROUP BY ALL),
listings AS (SELECT p.fetch_date, 'playlistItems', p.target, 'snippet', CAST(least(50, 400 - coalesce(b.n, 0)) AS INTEGER), b.token
             FROM playlists p LEFT JOIN before b USING (fetch_date, target) WHERE b.n IS NULL OR (b.token <> '' AND b.n < 400)),
asked AS (SELECT DISTINCT fetch_date, unnest(string_split(seed, ',')) AS video_id FROM m WHERE endpoint = 'videos' AND answered),
k AS ({KEPT_ENTRIES_SQL}),
missing AS (SELECT listing_date AS fetch_date, playlist_id, video_id, min(entry_no) AS entry_no FROM k
            WHERE video_id IS NOT NULL AND (listing_date, video_id) NOT IN (SELECT (fetch_date, video_id) FROM asked) GROUP BY ALL),
dealt AS (SELECT *, (row_number() OVER (PARTITION BY fetch_date, playlist_id ORDER BY entry_no) - 1) // 50 AS row_no FROM missing),
videos AS (SELECT fetch_date, 'videos', string_agg(video_id, ',' ORDER BY entry_no), 'contentDetails,snippet,statistics', NULL, NULL
           FROM dealt GROUP BY fetch_date, playlist_id, row_no)
SELECT * FROM channels UNION ALL SELECT * FROM listings UNION ALL SELECT * FROM videos
"""

REJECTED_RESPONSES_SQL = f"""
SELECT endpoint, seed, page_no, fetched_at, status, attempts, {_REASON} AS reason
FROM api_responses WHERE ({_REASON}) IS NOT NULL
"""
