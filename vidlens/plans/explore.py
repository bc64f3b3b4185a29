"""Exploration queries: lookups, search, paging, sampling and distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlens.operators import explore
from vidlens.session import read_table, use_utc


def rows_where_equals(spark: SparkSession, data_dir: str,
                      value: str = "Astrolabio Noticias 24/7") -> DataFrame:
    """Every stored video of one channel, matched exactly."""
    use_utc(spark)
    videos = read_table(spark, data_dir, "stored_videos")
    return (explore.where_equals(videos, "channel_title", value)
                   .select("video_id", "channel_title", "published_at", "view_count"))


def title_contains(spark: SparkSession, data_dir: str, text: str = "misterio") -> DataFrame:
    """Stored videos whose title contains ``text``, case-sensitively."""
    videos = read_table(spark, data_dir, "stored_videos")
    return explore.where_contains(videos, "title", text).select("video_id", "title")


def page_of_rows(spark: SparkSession, data_dir: str, limit: int = 50,
                 offset: int = 100) -> DataFrame:
    """Rows 101-150 of the stored videos by views (descending, nulls last), then id."""
    videos = read_table(spark, data_dir, "stored_videos").select("video_id", "view_count")
    order = [F.col("view_count").desc_nulls_last(), F.col("video_id").asc()]
    return explore.page(videos, order, limit, offset).select("row_no", "video_id", "view_count")


def sample_entities(spark: SparkSession, data_dir: str, n: int = 5, seed: int = 0) -> DataFrame:
    """Five creatures drawn reproducibly from seed 0."""
    creatures = read_table(spark, data_dir, "creatures").select("entity_id", "name")
    return explore.sample_entities(creatures, "entity_id", n, seed).select("draw", "entity_id", "name")


def approx_channel_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct channels of the raw extracts (HyperLogLog++), exact row count."""
    raw = read_table(spark, data_dir, "video_extracts")
    return raw.agg(F.approx_count_distinct("channel_title", 0.01).alias("channels"),
                   F.count(F.lit(1)).alias("rows"))


# ---- DuckDB SQL stating what the queries above return, used by the tests -------

ASTROLABIO_VIDEOS_SQL = """
SELECT video_id, channel_title, published_at, view_count FROM stored_videos
WHERE channel_title = 'Astrolabio Noticias 24/7'
"""

TITLES_WITH_MISTERIO_SQL = "SELECT video_id, title FROM stored_videos WHERE contains(title, 'misterio')"

THIRD_PAGE_BY_VIEWS_SQL = """
SELECT row_no, video_id, view_count FROM (
  SELECT CAST(row_number() OVER (ORDER BY view_count DESC NULLS LAST, video_id) AS BIGINT) AS row_no,
         video_id, view_count FROM stored_videos)
WHERE row_no > 100 AND row_no <= 150
"""

SEEDED_SAMPLE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY md5('0:' || CAST(entity_id AS VARCHAR)), entity_id) AS INTEGER) AS draw,
       entity_id, name
FROM creatures ORDER BY md5('0:' || CAST(entity_id AS VARCHAR)), entity_id LIMIT 5
"""
