"""Report queries over the stored warehouse tables: outliers, growth and dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlens.operators import growth, outliers, quantiles, reports
from vidlens.session import read_table, use_utc


def _videos(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "stored_videos")


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "stored_snapshots")


# ---- outliers -------------------------------------------------------------

def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact global view fences of the stored videos (null views count as 0)."""
    return outliers.global_view_fences(_videos(spark, data_dir))


def approx_view_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate global view fences, for tables too large for the exact pass."""
    views = _videos(spark, data_dir).select(F.coalesce("view_count", F.lit(0)).alias("view_count"))
    return quantiles.approx_iqr_fences(views, "view_count")


def classify_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored video relabelled against the global fences."""
    out = outliers.relabel_videos(_videos(spark, data_dir))
    return out.select("video_id", "channel_title", "view_count", "performance_class")


def outlier_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored videos that are viral under the global fences."""
    out = outliers.outlier_slice(_videos(spark, data_dir), "viral")
    return out.select("video_id", "channel_title", "view_count", "performance_class")


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored videos per performance class, as labelled when loaded."""
    return outliers.class_counts(_videos(spark, data_dir))


# ---- growth views ---------------------------------------------------------

def monthly_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's peak subscribers, videos and views per calendar month."""
    return growth.monthly_evolution(_snapshots(spark, data_dir))


def weekly_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's peak subscribers, videos and views per Monday-based week."""
    return growth.weekly_peaks(_snapshots(spark, data_dir))


def weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's previous observed weekly peaks and the change from them."""
    return growth.weekly_growth(_snapshots(spark, data_dir))


def weekly_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored uploads per channel and UTC publication week."""
    return growth.weekly_uploads(_videos(spark, data_dir))


def cadence_vs_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly uploads beside that week's peak subscribers and their change."""
    return growth.cadence_vs_growth(_videos(spark, data_dir), _snapshots(spark, data_dir))


def growth_since_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriber and view change of every snapshot since its channel's first one."""
    return growth.growth_since_start(_snapshots(spark, data_dir))


# ---- dashboard ------------------------------------------------------------

def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos published and their summed views per channel and UTC month."""
    return reports.monthly_activity(_videos(spark, data_dir))


def month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly uploads and views against the previous calendar month."""
    return reports.month_over_month(reports.monthly_activity(_videos(spark, data_dir)))


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly uploads and views against the same month a year earlier."""
    return reports.year_over_year(reports.monthly_activity(_videos(spark, data_dir)))


def annual_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly uploads and views against the year before."""
    return reports.annual_growth(reports.yearly_activity(_videos(spark, data_dir)))


def growth_indicators(spark: SparkSession, data_dir: str, year: int | None = 2025,
                      month: int | None = 3) -> DataFrame:
    """The growth card for March 2025 (both comparisons)."""
    return reports.growth_indicators(_videos(spark, data_dir), year, month)


def engagement_change_pp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean engagement per channel and month, and its change in percentage points."""
    return reports.engagement_change_pp(_videos(spark, data_dir))


def channel_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest subscribers and views, mean engagement and views per subscriber per channel."""
    return reports.channel_scorecard(_videos(spark, data_dir), _snapshots(spark, data_dir))


def overall_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary over all channels."""
    return reports.niche_kpis(_videos(spark, data_dir), _snapshots(spark, data_dir))


def channel_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct channels of the stored videos."""
    return reports.channel_dimension(_videos(spark, data_dir))


def calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per day over the whole years spanned by stored publication dates."""
    return reports.calendar_dimension(_videos(spark, data_dir))


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored video related to the calendar by its UTC publication date."""
    return reports.star_join(_videos(spark, data_dir))


def slice_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored videos published in the first half of 2025."""
    out = reports.slice_period(_videos(spark, data_dir), start="2025-01-01", end="2025-07-01")
    return out.select("video_id", "channel_title", "published_at", "view_count")


def content_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per video: views, likes, class and a bubble size from engagement."""
    return reports.content_performance(_videos(spark, data_dir), "engagement")


def publishing_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploads, mean views and mean engagement per channel, weekday and hour."""
    return reports.publishing_heatmap(_videos(spark, data_dir))


def best_publish_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's three best publishing slots by mean views."""
    return reports.best_slots(reports.publishing_heatmap(_videos(spark, data_dir)), "mean_views", 3)


# ---- DuckDB SQL stating what the queries above return, used by the tests -------
# Publication instants are compared on their UTC wall clock, whatever the session zone.

_UTC = "timezone('UTC', published_at)"
_WEEKDAYS = "['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo']"
_MONTHS = ("['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', "
           "'Septiembre', 'Octubre', 'Noviembre', 'Diciembre']")

_GLOBAL_FENCES = """
fences AS (
  SELECT count(*) AS rows,
         CAST(quantile_cont(coalesce(view_count, 0), 0.25) AS DOUBLE) AS q1,
         CAST(quantile_cont(coalesce(view_count, 0), 0.75) AS DOUBLE) AS q3
  FROM stored_videos)"""

GLOBAL_VIEW_FENCES_SQL = f"""
WITH {_GLOBAL_FENCES}
SELECT rows, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
FROM fences
"""

RELABELLED_VIDEOS_SQL = f"""
WITH {_GLOBAL_FENCES}
SELECT v.video_id, v.channel_title, v.view_count,
       CASE WHEN coalesce(v.view_count, 0) > f.q3 + 1.5 * (f.q3 - f.q1) THEN 'viral'
            WHEN coalesce(v.view_count, 0) < f.q1 - 1.5 * (f.q3 - f.q1) THEN 'bajo'
            ELSE 'normal' END AS performance_class
FROM stored_videos v CROSS JOIN fences f
"""

VIRAL_VIDEOS_SQL = f"SELECT * FROM ({RELABELLED_VIDEOS_SQL}) WHERE performance_class = 'viral'"

STORED_CLASS_COUNTS_SQL = """
SELECT performance_class, count(*) AS videos FROM stored_videos GROUP BY performance_class
"""

MONTHLY_PEAKS_SQL = """
SELECT CAST(date_trunc('month', extracted_at) AS DATE) AS month, channel_title,
       max(subscriber_count) AS subscribers, max(video_count) AS videos, max(view_count) AS views
FROM stored_snapshots GROUP BY ALL
"""

WEEKLY_PEAKS_SQL = """
SELECT CAST(date_trunc('week', extracted_at) AS DATE) AS week, channel_title,
       max(subscriber_count) AS subscribers, max(video_count) AS videos, max(view_count) AS views
FROM stored_snapshots GROUP BY ALL
"""

WEEKLY_GROWTH_SQL = f"""
WITH p AS ({WEEKLY_PEAKS_SQL})
SELECT week, channel_title,
  lag(subscribers) OVER w AS prev_subscribers, subscribers - lag(subscribers) OVER w AS subscriber_delta,
  lag(videos) OVER w AS prev_videos, videos - lag(videos) OVER w AS video_delta,
  lag(views) OVER w AS prev_views, views - lag(views) OVER w AS view_delta
FROM p WINDOW w AS (PARTITION BY channel_title ORDER BY week)
"""

WEEKLY_UPLOADS_SQL = f"""
SELECT channel_title, CAST(date_trunc('week', {_UTC}) AS DATE) AS week,
       count(published_at) AS uploads
FROM stored_videos WHERE published_at IS NOT NULL GROUP BY ALL
"""

CADENCE_VS_GROWTH_SQL = f"""
WITH u AS ({WEEKLY_UPLOADS_SQL}), p AS ({WEEKLY_PEAKS_SQL}),
j AS (SELECT u.channel_title, u.uploads, u.week, p.subscribers
      FROM u JOIN p ON u.channel_title = p.channel_title AND u.week = p.week)
SELECT channel_title, uploads, week, subscribers,
       lag(subscribers) OVER w AS prev_subscribers,
       subscribers - lag(subscribers) OVER w AS subscriber_delta
FROM j WINDOW w AS (PARTITION BY channel_title ORDER BY week)
"""

GROWTH_SINCE_START_SQL = """
WITH f AS (SELECT channel_title, min(extracted_at) AS t0 FROM stored_snapshots GROUP BY ALL),
first_row AS (SELECT s.channel_title, s.subscriber_count AS s0, s.view_count AS v0
              FROM stored_snapshots s JOIN f ON s.channel_title = f.channel_title AND s.extracted_at = f.t0)
SELECT s.extracted_at, s.channel_title, s.subscriber_count, s.subscriber_count - r.s0 AS subscriber_change,
       s.view_count, s.view_count - r.v0 AS view_change
FROM stored_snapshots s JOIN first_row r ON s.channel_title = r.channel_title
"""

MONTHLY_ACTIVITY_SQL = f"""
SELECT channel_title, CAST(date_trunc('month', {_UTC}) AS DATE) AS month, count(*) AS videos,
       CAST(sum(coalesce(view_count, 0)) AS BIGINT) AS total_views
FROM stored_videos WHERE published_at IS NOT NULL GROUP BY ALL
"""

_CHANGE = ("CASE WHEN p.{m} IS NULL OR p.{m} = 0 THEN NULL "
           "ELSE (CAST(a.{m} AS DOUBLE) - CAST(p.{m} AS DOUBLE)) / CAST(p.{m} AS DOUBLE) END")


def _period_change_sql(source: str, period: str, shift: str) -> str:
    return f"""
WITH a AS ({source})
SELECT a.*, {_CHANGE.format(m='videos')} AS videos_change,
       {_CHANGE.format(m='total_views')} AS views_change
FROM a LEFT JOIN a AS p ON a.channel_title = p.channel_title AND a.{period} = {shift}
"""


MONTH_OVER_MONTH_SQL = _period_change_sql(MONTHLY_ACTIVITY_SQL, "month",
                                          "CAST(p.month + INTERVAL 1 MONTH AS DATE)")
YEAR_OVER_YEAR_SQL = _period_change_sql(MONTHLY_ACTIVITY_SQL, "month",
                                        "CAST(p.month + INTERVAL 12 MONTH AS DATE)")
YEARLY_ACTIVITY_SQL = f"""
SELECT channel_title, CAST(year({_UTC}) AS INTEGER) AS year, count(*) AS videos,
       CAST(sum(coalesce(view_count, 0)) AS BIGINT) AS total_views
FROM stored_videos WHERE published_at IS NOT NULL GROUP BY ALL
"""
ANNUAL_GROWTH_SQL = _period_change_sql(YEARLY_ACTIVITY_SQL, "year", "p.year + 1")

MARCH_2025_GROWTH_SQL = f"""
SELECT channel_title, '2025-03' AS period, 'month_over_month' AS comparison, views_change,
       CAST(NULL AS VARCHAR) AS status
FROM ({MONTH_OVER_MONTH_SQL}) WHERE month = DATE '2025-03-01'
UNION ALL
SELECT channel_title, '2025-03', 'year_over_year', views_change, CAST(NULL AS VARCHAR)
FROM ({YEAR_OVER_YEAR_SQL}) WHERE month = DATE '2025-03-01'
"""

MONTHLY_ENGAGEMENT_CHANGE_SQL = f"""
WITH m AS (SELECT channel_title, CAST(date_trunc('month', {_UTC}) AS DATE) AS month,
                  avg(engagement_rate) AS mean_engagement
           FROM stored_videos WHERE published_at IS NOT NULL GROUP BY ALL)
SELECT a.channel_title, a.month, a.mean_engagement,
       (a.mean_engagement - p.mean_engagement) * 100 AS change_pp
FROM m a LEFT JOIN m p ON a.channel_title = p.channel_title
                      AND a.month = CAST(p.month + INTERVAL 1 MONTH AS DATE)
"""

_LATEST = """
latest AS (
  SELECT s.channel_title, s.subscriber_count AS subscribers, s.view_count AS views
  FROM stored_snapshots s
  JOIN (SELECT channel_title, max(extracted_at) AS t FROM stored_snapshots GROUP BY ALL) m
    ON s.channel_title = m.channel_title AND s.extracted_at = m.t)"""

CHANNEL_SCORECARD_SQL = f"""
WITH {_LATEST},
eng AS (SELECT channel_title, avg(engagement_rate) AS mean_engagement FROM stored_videos GROUP BY ALL)
SELECT coalesce(l.channel_title, e.channel_title) AS channel_title, l.subscribers, l.views,
       e.mean_engagement,
       CASE WHEN l.views IS NULL OR l.subscribers IS NULL THEN NULL
            WHEN l.subscribers = 0 THEN 0.0
            ELSE CAST(l.views AS DOUBLE) / CAST(l.subscribers AS DOUBLE) END AS views_per_subscriber
FROM latest l FULL OUTER JOIN eng e ON l.channel_title = e.channel_title
"""

NICHE_KPIS_SQL = f"""
WITH {_LATEST}
SELECT (SELECT count(DISTINCT channel_title) FROM stored_snapshots) AS channels,
       (SELECT CAST(sum(subscribers) AS BIGINT) FROM latest) AS total_subscribers,
       (SELECT CAST(sum(views) AS BIGINT) FROM latest) AS total_views,
       (SELECT count(*) FROM stored_videos) AS videos,
       (SELECT avg(engagement_rate) FROM stored_videos) AS mean_engagement
"""

CHANNEL_DIMENSION_SQL = "SELECT DISTINCT channel_title FROM stored_videos"

_CALENDAR = f"""
span AS (SELECT min(CAST({_UTC} AS DATE)) AS first, max(CAST({_UTC} AS DATE)) AS last FROM stored_videos),
days AS (SELECT CAST(unnest(generate_series(CAST(date_trunc('year', first) AS DATE),
                                            CAST(date_trunc('year', last) + INTERVAL 1 YEAR - INTERVAL 1 DAY AS DATE),
                                            INTERVAL 1 DAY)) AS DATE) AS date FROM span),
calendar AS (
  SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         CAST(day(date) AS INTEGER) AS day, list_extract({_MONTHS}, month(date)) AS month_name,
         CAST(isodow(date) - 1 AS INTEGER) AS weekday, list_extract({_WEEKDAYS}, isodow(date)) AS weekday_name
  FROM days)"""

CALENDAR_DIMENSION_SQL = f"WITH {_CALENDAR} SELECT * FROM calendar"

STAR_JOIN_SQL = f"""
WITH {_CALENDAR}
SELECT v.video_id, v.channel_title, v.published_at, CAST({_UTC} AS DATE) AS publish_date,
       c.year, c.month_name, c.weekday_name, v.view_count
FROM stored_videos v LEFT JOIN calendar c ON c.date = CAST(timezone('UTC', v.published_at) AS DATE)
"""

FIRST_HALF_2025_SQL = f"""
SELECT video_id, channel_title, published_at, view_count FROM stored_videos
WHERE CAST({_UTC} AS DATE) >= DATE '2025-01-01' AND CAST({_UTC} AS DATE) < DATE '2025-07-01'
"""

CONTENT_BY_ENGAGEMENT_SQL = """
SELECT video_id, channel_title, view_count, like_count, performance_class,
       CAST(engagement_rate AS DOUBLE) AS size
FROM stored_videos
"""

PUBLISHING_HEATMAP_SQL = f"""
SELECT channel_title, CAST(isodow({_UTC}) - 1 AS INTEGER) AS publish_weekday,
       CAST(hour({_UTC}) AS INTEGER) AS publish_hour, count(*) AS videos,
       avg(coalesce(view_count, 0)) AS mean_views, avg(engagement_rate) AS mean_engagement
FROM stored_videos WHERE published_at IS NOT NULL GROUP BY ALL
"""

BEST_THREE_SLOTS_BY_VIEWS_SQL = f"""
WITH h AS ({PUBLISHING_HEATMAP_SQL}),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY channel_title
                  ORDER BY mean_views DESC, publish_weekday, publish_hour) AS INTEGER) AS rank FROM h)
SELECT channel_title, rank, publish_weekday, publish_hour, videos, mean_views FROM r WHERE rank <= 3
"""


def channel_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who leads the niche at each run, and who climbed or fell since their previous snapshot."""
    return growth.rank_movement(_snapshots(spark, data_dir))


RUN_RANK_MOVEMENT_SQL = """
WITH r AS (SELECT extracted_at, channel_title, subscriber_count,
                  CAST(row_number() OVER (PARTITION BY extracted_at
                       ORDER BY subscriber_count DESC, channel_title) AS INTEGER) AS rank
           FROM stored_snapshots WHERE subscriber_count IS NOT NULL)
SELECT extracted_at, channel_title, subscriber_count, rank,
       lag(rank) OVER (PARTITION BY channel_title ORDER BY extracted_at) AS prev_rank,
       lag(rank) OVER (PARTITION BY channel_title ORDER BY extracted_at) - rank AS rank_change
FROM r
"""
