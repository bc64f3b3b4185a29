"""Explicit schemas at every boundary of the pipeline."""

from pyspark.sql import types as T

# Raw weekly extract: every field is text, exactly as landed.
RAW_VIDEO_COLUMNS = ["extracted_at", "channel_title", "video_id", "published_at", "title",
                     "view_count", "like_count", "comment_count", "duration", "source_file"]
RAW_VIDEOS = T.StructType([T.StructField(c, T.StringType()) for c in RAW_VIDEO_COLUMNS])

# Raw channel log as landed: counters are already integers.
RAW_CHANNEL_LOG = T.StructType([
    T.StructField("extracted_at", T.StringType()),
    T.StructField("channel_title", T.StringType()),
    T.StructField("subscriber_count", T.LongType()),
    T.StructField("video_count", T.LongType()),
    T.StructField("view_count", T.LongType()),
    T.StructField("source_file", T.StringType()),
])

# Cleaned video rows, one per kept extract row.
CLEAN_VIDEOS = T.StructType([
    T.StructField("extracted_at", T.TimestampNTZType()),
    T.StructField("channel_title", T.StringType()),
    T.StructField("video_id", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("title", T.StringType()),
    T.StructField("view_count", T.LongType()),
    T.StructField("like_count", T.LongType()),
    T.StructField("comment_count", T.LongType()),
    T.StructField("duration_seconds", T.LongType()),
    T.StructField("publish_hour", T.IntegerType()),
    T.StructField("publish_weekday", T.IntegerType()),
    T.StructField("weekday_name", T.StringType()),
    T.StructField("engagement_rate", T.DoubleType()),
    T.StructField("performance_class", T.StringType()),
    T.StructField("source_file", T.StringType()),
])
CLEAN_VIDEO_COLUMNS = [f.name for f in CLEAN_VIDEOS.fields]

# Current-state videos table, keyed by video_id.
VIDEO_COLUMNS = ["video_id", "extracted_at", "channel_title", "published_at", "title",
                 "view_count", "like_count", "comment_count", "duration_seconds",
                 "publish_hour", "publish_weekday", "weekday_name", "engagement_rate",
                 "performance_class"]
VIDEOS = T.StructType([
    T.StructField("video_id", T.StringType()),
    T.StructField("extracted_at", T.TimestampNTZType()),
    T.StructField("channel_title", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("title", T.StringType()),
    T.StructField("view_count", T.LongType()),
    T.StructField("like_count", T.LongType()),
    T.StructField("comment_count", T.LongType()),
    T.StructField("duration_seconds", T.LongType()),
    T.StructField("publish_hour", T.IntegerType()),
    T.StructField("publish_weekday", T.IntegerType()),
    T.StructField("weekday_name", T.StringType()),
    T.StructField("engagement_rate", T.DoubleType()),
    T.StructField("performance_class", T.StringType()),
])
# Columns a known video refreshes on every batch; the rest keep first-seen values.
VIDEO_METRICS = ["view_count", "like_count", "comment_count", "engagement_rate", "performance_class"]
VIDEO_ATTRIBUTES = [c for c in VIDEO_COLUMNS if c != "video_id" and c not in VIDEO_METRICS]

# Cleaned channel snapshots.
CLEAN_CHANNEL_LOG = T.StructType([
    T.StructField("extracted_at", T.TimestampNTZType()),
    T.StructField("channel_title", T.StringType()),
    T.StructField("subscriber_count", T.LongType()),
    T.StructField("video_count", T.LongType()),
    T.StructField("view_count", T.LongType()),
    T.StructField("source_file", T.StringType()),
])

# Stored channel history, unique on (extracted_at, channel_title).
SNAPSHOT_COLUMNS = ["snapshot_id", "extracted_at", "channel_title",
                    "subscriber_count", "video_count", "view_count"]
SNAPSHOTS = T.StructType([
    T.StructField("snapshot_id", T.StringType()),
    T.StructField("extracted_at", T.TimestampNTZType()),
    T.StructField("channel_title", T.StringType()),
    T.StructField("subscriber_count", T.LongType()),
    T.StructField("video_count", T.LongType()),
    T.StructField("view_count", T.LongType()),
])

# The history as it is kept: with the landing file of each row, null for rows from before any batch.
STORED_SNAPSHOTS = T.StructType([*SNAPSHOTS.fields, T.StructField("source_file", T.StringType())])

# Landed API responses, one row per request.
RESPONSES = T.StructType([
    T.StructField("endpoint", T.StringType()),
    T.StructField("seed", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("body", T.StringType()),
])
RESPONSE_COLUMNS = [f.name for f in RESPONSES.fields]

# Payload schemas: only the fields the pipeline reads. Counters are read as
# text, because the source quotes numbers and a numeric schema would null them.
CHANNEL_PAYLOAD = ("items array<struct<snippet: struct<title: string>, "
                   "statistics: struct<subscriberCount: string, videoCount: string, "
                   "viewCount: string>, contentDetails: struct<relatedPlaylists: "
                   "struct<uploads: string>>>>")
PLAYLIST_PAYLOAD = ("nextPageToken string, items array<struct<snippet: struct<resourceId: "
                    "struct<videoId: string>>>>")
VIDEO_PAYLOAD = ("items array<struct<id: string, snippet: struct<channelTitle: string, "
                 "publishedAt: string, title: string>, statistics: struct<viewCount: string, "
                 "likeCount: string, commentCount: string>, contentDetails: "
                 "struct<duration: string>>>")
# A lineage tree node; children stay JSON text so no recursive type is needed.
TREE_NODE = "species struct<name: string>, evolves_to array<string>"
