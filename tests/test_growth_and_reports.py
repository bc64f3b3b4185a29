"""Growth views and dashboard comparisons on a hand-written channel."""

from __future__ import annotations

import datetime as dt

from vidlens.operators import growth, reports

D = dt.datetime
SNAPSHOTS = [(D(2024, 1, 1, 0, 0, 0), "c", 100, 10, 1000), (D(2024, 1, 7, 23, 59, 59), "c", 110, 12, 1100),
             (D(2024, 1, 8, 0, 0, 0), "c", 130, 12, 1300), (D(2024, 1, 29, 9, 0, 0), "c", 125, 11, 1700),
             (D(2024, 2, 5, 9, 0, 0), "c", 160, 13, 2000)]
SNAP_SCHEMA = "extracted_at timestamp_ntz, channel_title string, subscriber_count bigint, video_count bigint, view_count bigint"


def _videos(spark, rows):
    return spark.createDataFrame(rows, "video_id string, channel_title string, published_at timestamp, "
                                       "view_count bigint, engagement_rate double")


def test_monthly_peak_is_per_counter_maximum(spark):
    snaps = spark.createDataFrame(SNAPSHOTS, SNAP_SCHEMA)
    got = {r.month: (r.subscribers, r.videos, r.views) for r in growth.monthly_evolution(snaps).collect()}
    assert got == {dt.date(2024, 1, 1): (130, 12, 1700), dt.date(2024, 2, 1): (160, 13, 2000)}


def test_weekly_growth_uses_previous_observed_week(spark):
    snaps = spark.createDataFrame(SNAPSHOTS, SNAP_SCHEMA)
    got = {r.week: (r.subscriber_delta, r.video_delta, r.view_delta)
           for r in growth.weekly_growth(snaps).collect()}
    assert got == {dt.date(2024, 1, 1): (None, None, None), dt.date(2024, 1, 8): (20, 0, 200),
                   dt.date(2024, 1, 29): (-5, -1, 400), dt.date(2024, 2, 5): (35, 2, 300)}


def test_cadence_lags_after_the_join(spark):
    snaps = spark.createDataFrame(SNAPSHOTS, SNAP_SCHEMA)
    vids = _videos(spark, [(f"v{i}", "c", D(2024, 1, d, 12), 1, 0.1) for i, d in enumerate([2, 3, 17, 30])])
    got = {r.week: (r.uploads, r.subscribers, r.subscriber_delta)
           for r in growth.cadence_vs_growth(vids, snaps).collect()}
    assert got == {dt.date(2024, 1, 1): (2, 110, None), dt.date(2024, 1, 29): (1, 125, 15)}


def test_renamed_channel_is_a_new_series(spark):
    rows = SNAPSHOTS[:-1] + [(D(2024, 2, 5, 9), "c renamed", 160, 13, 2000)]
    got = {(r.week, r.channel_title): r.subscriber_delta
           for r in growth.weekly_growth(spark.createDataFrame(rows, SNAP_SCHEMA)).collect()}
    assert got[(dt.date(2024, 2, 5), "c renamed")] is None


def test_growth_since_start(spark):
    snaps = spark.createDataFrame(SNAPSHOTS, SNAP_SCHEMA)
    got = sorted((r.extracted_at, r.subscriber_change) for r in growth.growth_since_start(snaps).collect())
    assert [c for _, c in got] == [0, 10, 30, 25, 60]


def test_period_comparisons(spark):
    vids = _videos(spark, [("a", "c", D(2023, 3, 5), 100, 0.04), ("b", "c", D(2024, 1, 5), 200, 0.04),
                           ("d", "c", D(2024, 3, 5), 300, 0.05)])
    monthly = reports.monthly_activity(vids)
    mom = {r.month: r.views_change for r in reports.month_over_month(monthly).collect()}
    yoy = {r.month: r.views_change for r in reports.year_over_year(monthly).collect()}
    assert mom[dt.date(2024, 3, 1)] is None and yoy[dt.date(2024, 3, 1)] == 2.0
    yearly = {r.year: r.views_change for r in reports.annual_growth(reports.yearly_activity(vids)).collect()}
    assert yearly[2024] == 4.0 and yearly[2023] is None
    pp = {r.month: r.change_pp for r in reports.engagement_change_pp(vids).collect()}
    assert pp[dt.date(2024, 3, 1)] is None
    card = reports.growth_indicators(vids, 2024, 3).collect()
    assert {(r.comparison, r.views_change) for r in card} == {("month_over_month", None), ("year_over_year", 2.0)}
    assert reports.growth_indicators(vids).collect()[0].status


def test_engagement_change_in_points(spark):
    vids = _videos(spark, [("a", "c", D(2024, 1, 5), 1, 0.04), ("b", "c", D(2024, 2, 5), 1, 0.05)])
    pp = {r.month: r.change_pp for r in reports.engagement_change_pp(vids).collect()}
    assert abs(pp[dt.date(2024, 2, 1)] - 1.0) < 1e-9


def test_best_slots_ties_go_to_earlier_slot(spark):
    vids = _videos(spark, [("a", "c", D(2024, 1, 2, 10), 50, 0.1),   # Tuesday 10h
                           ("b", "c", D(2024, 1, 1, 9), 50, 0.1),    # Monday 9h
                           ("d", "c", D(2024, 1, 1, 8), 10, 0.1)])
    best = reports.best_slots(reports.publishing_heatmap(vids), n=2).collect()
    assert [(r.rank, r.publish_weekday, r.publish_hour) for r in sorted(best, key=lambda r: r.rank)] == [(1, 0, 9), (2, 1, 10)]


def test_calendar_covers_whole_years(spark):
    vids = _videos(spark, [("a", "c", D(2023, 6, 1), 1, 0.1), ("b", "c", D(2024, 2, 1), 1, 0.1)])
    cal = reports.calendar_dimension(vids)
    assert cal.count() == 365 + 366
    first = cal.orderBy("date").first()
    assert (first.date, first.month_name, first.weekday_name) == (dt.date(2023, 1, 1), "Enero", "Domingo")
