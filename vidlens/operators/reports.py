"""Dashboard datasets: dimensions, scorecards, period comparisons and heatmaps.

Each function is one visual's table. Video measures are summed by
publication period; snapshot counters are running totals and are read from
each channel's latest snapshot, never summed over time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidlens.functions import month_name, period_start, relative_change, safe_ratio, weekday_name


def channel_dimension(videos: DataFrame, key: str = "channel_title") -> DataFrame:
    """Distinct channels taken from the videos, compared exactly."""
    return videos.select(key).distinct()


def calendar_dimension(videos: DataFrame) -> DataFrame:
    """One row per day over the whole years spanned by the UTC publication dates.

    The span comes from one aggregate row and is expanded with ``sequence``,
    so the table is bounded by the number of days in the span.
    """
    span = videos.agg(F.min(F.to_date("published_at")).alias("first"),
                      F.max(F.to_date("published_at")).alias("last"))
    days = span.select(F.explode(F.sequence(F.trunc("first", "year"),
                                            F.date_add(F.add_months(F.trunc("last", "year"), 12), -1)))
                       .alias("date"))
    return days.select("date", F.year("date").alias("year"), F.month("date").alias("month"),
                       F.dayofmonth("date").alias("day"), month_name(F.month("date")).alias("month_name"),
                       F.weekday("date").alias("weekday"),
                       weekday_name(F.weekday("date")).alias("weekday_name"))


def with_publish_date(videos: DataFrame) -> DataFrame:
    """Add the UTC publication date, keeping the instant."""
    return videos.withColumn("publish_date", F.to_date("published_at"))


def star_join(videos: DataFrame, calendar: DataFrame | None = None,
              key: str = "channel_title") -> DataFrame:
    """Relate each video to the calendar by UTC publication date; every video stays once.

    The channel dimension is keyed by the title each video already carries,
    so relating to it needs no join. The calendar has one row per day of the
    publication span. Counting it up front would cost a scan of every
    publication time, so the join is left to adaptive execution, which
    broadcasts the calendar once its size is measured.
    """
    calendar = calendar if calendar is not None else calendar_dimension(videos)
    facts = with_publish_date(videos.select("video_id", key, "published_at", "view_count"))
    cal = calendar.select(F.col("date").alias("publish_date"), "year", "month_name", "weekday_name")
    # One row per day of the span; adaptive execution measures it and broadcasts it, so
    # a busy publication date never gathers its videos in one shuffle partition.
    out = facts.join(cal, on="publish_date", how="left")
    return out.select("video_id", key, "published_at", "publish_date", "year", "month_name",
                      "weekday_name", "view_count")


def slice_period(videos: DataFrame, year: int | None = None, month: int | None = None,
                 start: str | None = None, end: str | None = None) -> DataFrame:
    """Keep videos whose UTC publication date satisfies every given bound.

    ``start`` is inclusive and ``end`` exclusive. With no bound every row is kept.
    """
    day = F.to_date("published_at")
    cond = F.lit(True)
    if year is not None:
        cond = cond & (F.year(day) == year)
    if month is not None:
        cond = cond & (F.month(day) == month)
    if start is not None:
        cond = cond & (day >= F.to_date(F.lit(start)))
    if end is not None:
        cond = cond & (day < F.to_date(F.lit(end)))
    return videos.where(cond)


def latest_snapshot(snapshots: DataFrame, key: str = "channel_title") -> DataFrame:
    """Each channel's counters from its snapshot with the latest extraction time."""
    latest = snapshots.groupBy(key).agg(
        F.max_by(F.struct("subscriber_count", "view_count"), "extracted_at").alias("_l"))
    return latest.select(key, F.col("_l.subscriber_count").alias("subscribers"),
                         F.col("_l.view_count").alias("views"))


def channel_scorecard(videos: DataFrame, snapshots: DataFrame,
                      key: str = "channel_title") -> DataFrame:
    """Latest subscribers and views, mean engagement and views per subscriber per channel."""
    eng = videos.groupBy(key).agg(F.avg("engagement_rate").alias("mean_engagement"))
    card = latest_snapshot(snapshots, key).join(eng, on=key, how="full_outer")
    return card.select(key, "subscribers", "views", "mean_engagement",
                       safe_ratio("views", "subscribers").alias("views_per_subscriber"))


def niche_kpis(videos: DataFrame, snapshots: DataFrame, key: str = "channel_title") -> DataFrame:
    """One row: channels, summed latest counters, videos and mean engagement."""
    latest = latest_snapshot(snapshots, key).agg(
        F.count(F.lit(1)).alias("channels"),
        F.sum("subscribers").alias("total_subscribers"), F.sum("views").alias("total_views"))
    vids = videos.agg(F.count(F.lit(1)).alias("videos"),
                      F.avg("engagement_rate").alias("mean_engagement"))
    # One scalar subquery for both video measures, referenced through one column.
    v = vids.select(F.struct("videos", "mean_engagement")).scalar()
    return latest.withColumn("_v", v).select("channels", "total_subscribers", "total_views",
                                             F.col("_v.videos").alias("videos"),
                                             F.col("_v.mean_engagement").alias("mean_engagement"))


def monthly_activity(videos: DataFrame, key: str = "channel_title") -> DataFrame:
    """Videos published and their summed views (null as 0) per channel and UTC month."""
    month = period_start("published_at", "month").alias("month")
    return (videos.where(F.col("published_at").isNotNull())
                  .groupBy(F.col(key), month)
                  .agg(F.count(F.lit(1)).alias("videos"),
                       F.sum(F.coalesce("view_count", F.lit(0))).alias("total_views")))


def yearly_activity(videos: DataFrame, key: str = "channel_title") -> DataFrame:
    """Videos published and their summed views per channel and UTC year."""
    year = F.year("published_at").alias("year")
    return (videos.where(F.col("published_at").isNotNull())
                  .groupBy(F.col(key), year)
                  .agg(F.count(F.lit(1)).alias("videos"),
                       F.sum(F.coalesce("view_count", F.lit(0))).alias("total_views")))


def _compare(current: DataFrame, index: Column, shift: int, key: str,
             metrics: list[tuple[str, str]]) -> DataFrame:
    """Relative change against the same key exactly ``shift`` periods earlier.

    ``index`` numbers the periods consecutively (months as year * 12 + month,
    or years), so a range frame of ``[-shift, -shift]`` holds the earlier
    period's row if it exists and nothing otherwise: a missing period gives
    null, not the previous observed one. One window over the aggregated
    table replaces a self-join, so the aggregate is computed once.
    """
    w = (Window.partitionBy(key).orderBy(index).rangeBetween(-shift, -shift))
    return current.select(*current.columns,
                          *[relative_change(F.col(m), F.first(m).over(w)).alias(out)
                            for m, out in metrics])


def _month_index(month: str = "month") -> Column:
    return F.year(month) * 12 + F.month(month)


_ACTIVITY = [("videos", "videos_change"), ("total_views", "views_change")]


def month_over_month(monthly: DataFrame, key: str = "channel_title") -> DataFrame:
    """Relative change against the previous calendar month (not the previous observed one)."""
    return _compare(monthly, _month_index(), 1, key, _ACTIVITY)


def year_over_year(monthly: DataFrame, key: str = "channel_title") -> DataFrame:
    """Relative change against the same month a year earlier."""
    return _compare(monthly, _month_index(), 12, key, _ACTIVITY)


def annual_growth(yearly: DataFrame, key: str = "channel_title") -> DataFrame:
    """A year's uploads and views against the year before."""
    return _compare(yearly, F.col("year"), 1, key, _ACTIVITY)


GROWTH_GUIDANCE = "Select a year, or a year and a month, to see growth"


def growth_indicators(videos: DataFrame, year: int | None = None, month: int | None = None,
                      key: str = "channel_title") -> DataFrame:
    """The growth card: the comparison follows the selection.

    Year and month give month-over-month and year-over-year views growth;
    a year alone gives annual growth; no year gives one guidance row per
    channel. Comparisons run over all data and are filtered afterwards.
    """
    cols = [key, "period", "comparison", "views_change", "status"]
    if year is None:
        return channel_dimension(videos, key).select(
            key, F.lit(None).cast("string").alias("period"),
            F.lit(None).cast("string").alias("comparison"),
            F.lit(None).cast("double").alias("views_change"),
            F.lit(GROWTH_GUIDANCE).alias("status"))
    if month is None:
        yearly = annual_growth(yearly_activity(videos, key), key).where(F.col("year") == year)
        return yearly.select(key, F.lit(f"{year:04d}").alias("period"),
                             F.lit("annual").alias("comparison"), "views_change",
                             F.lit(None).cast("string").alias("status"))
    monthly = monthly_activity(videos, key)
    chosen = F.make_date(F.lit(year), F.lit(month), F.lit(1))
    parts = []
    for name, fn in [("month_over_month", month_over_month), ("year_over_year", year_over_year)]:
        parts.append(fn(monthly, key).where(F.col("month") == chosen).select(
            key, F.lit(f"{year:04d}-{month:02d}").alias("period"),
            F.lit(name).alias("comparison"), "views_change",
            F.lit(None).cast("string").alias("status")))
    return parts[0].unionByName(parts[1]).select(*cols)


def engagement_change_pp(videos: DataFrame, key: str = "channel_title") -> DataFrame:
    """Mean engagement per channel and UTC month and its change in percentage points."""
    month = period_start("published_at", "month").alias("month")
    monthly = (videos.where(F.col("published_at").isNotNull())
                     .groupBy(F.col(key), month)
                     .agg(F.avg("engagement_rate").alias("mean_engagement")))
    w = Window.partitionBy(key).orderBy(_month_index()).rangeBetween(-1, -1)
    previous = F.first("mean_engagement").over(w)
    return monthly.select(key, "month", "mean_engagement",
                          ((F.col("mean_engagement") - previous) * 100).alias("change_pp"))


SIZE_MEASURES = {"comments": "comment_count", "engagement": "engagement_rate",
                 "duration": "duration_seconds"}


def select_metric(name: str, choices: dict[str, str]) -> Column:
    """The column behind a measure name; an unknown name is an error."""
    if name not in choices:
        raise ValueError(f"unknown measure {name!r}; choose one of {sorted(choices)}")
    return F.col(choices[name])


def content_performance(videos: DataFrame, size_by: str = "engagement",
                        key: str = "channel_title") -> DataFrame:
    """Per video: views, likes, class and a bubble size chosen by name."""
    size = select_metric(size_by, SIZE_MEASURES).cast("double").alias("size")
    return videos.select("video_id", key, "view_count", "like_count", "performance_class", size)


def publishing_heatmap(videos: DataFrame, key: str = "channel_title") -> DataFrame:
    """Channel x UTC weekday x UTC hour: uploads, mean views and mean engagement."""
    slot = [F.weekday("published_at").alias("publish_weekday"),
            F.hour("published_at").alias("publish_hour")]
    return (videos.where(F.col("published_at").isNotNull())
                  .groupBy(F.col(key), *slot)
                  .agg(F.count(F.lit(1)).alias("videos"),
                       F.avg(F.coalesce("view_count", F.lit(0))).alias("mean_views"),
                       F.avg("engagement_rate").alias("mean_engagement")))


def best_slots(heatmap: DataFrame, metric: str = "mean_views", n: int = 3,
               key: str = "channel_title") -> DataFrame:
    """Each channel's top ``n`` slots by ``metric``; ties go to the earlier slot.

    The heatmap holds at most 168 slots per channel, so the window is small.
    """
    w = Window.partitionBy(key).orderBy(F.col(metric).desc(), "publish_weekday", "publish_hour")
    ranked = heatmap.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n).select(key, "rank", "publish_weekday",
                                                   "publish_hour", "videos", metric)



def heatmap_matrix(heatmap: DataFrame, metric: str = "videos", key: str = "channel_title") -> DataFrame:
    """The heatmap as a matrix: one row per channel and weekday, one column per hour 0-23.

    The hour values are listed explicitly, so the pivot needs no extra pass
    to discover them.
    """
    return (heatmap.groupBy(key, "publish_weekday")
                   .pivot("publish_hour", list(range(24)))
                   .agg(F.first(metric)))


GRAINS = ["hour", "day", "month", "year"]


def dashboard_totals(videos: DataFrame) -> DataFrame:
    """Sums and counts that add up: per channel and for all, by hour, day, month and year of publication, and altogether.

    Any figure of the dashboard for any selection of channels and times is a sum of rows of one grain, or a quotient of two
    sums. The videos are read once: hours are summed first, and everything coarser comes from those sums.
    ``channel_title`` is null for all channels together, ``period`` (UTC) for the grain ``all``.
    """
    count = lambda condition: F.count(F.when(condition, 1))
    measures = {"videos": F.count("*"), "viral_videos": count(F.col("performance_class") == "viral"), "views": F.sum("view_count"), "likes": F.sum("like_count"),
                "comments": F.sum("comment_count"), "seconds": F.sum("duration_seconds"), "engagement_videos": F.count("engagement_rate"),
                "engagement_sum": F.sum("engagement_rate")}
    hours = videos.groupBy("channel_title", F.date_trunc("hour", "published_at").alias("hour")).agg(*[m.alias(name) for name, m in measures.items()])
    periods = [F.date_trunc(grain, "hour").cast("timestamp_ntz").alias(grain) for grain in GRAINS]
    hours = hours.select("channel_title", *periods, *measures)
    channel, times = F.col("channel_title"), [F.col(grain) for grain in GRAINS]
    sets = [[*scope, *time] for scope in ([channel], []) for time in ([], *([t] for t in times))]
    grain = F.coalesce(*[F.when(F.grouping(g) == 0, F.lit(g)) for g in GRAINS], F.lit("all"))
    summed = hours.groupingSets(sets, channel, *times).agg(grain.alias("grain"), *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures])
    return summed.where("videos > 0").select("channel_title", "grain", F.coalesce(*times).alias("period"), *measures)
