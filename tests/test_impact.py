"""Trends, takeoffs, early impact and publishing slots: against SQL, and on small rows invented for the tests."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from tests.conftest import data_root
from tests.support import assert_same, duck
from vidlens.plans import impact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", [
    (impact.channel_trend, impact.CHANNEL_TRENDS_SQL),
    (impact.takeoff_weeks, impact.TAKEOFF_WEEKS_SQL),
    (impact.first_month_impact, impact.FIRST_MONTH_IMPACT_SQL),
])
def test_same_as_sql(spark, folder, query, sql):
    data_dir = os.path.join(data_root(), folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    assert_same(query(spark, data_dir), duck(data_dir), sql)


def test_trends(spark):
    monday = lambda n: dt.date(2025, 1, 6) + dt.timedelta(weeks=n)
    rows = [("up", monday(n), 1000 + 5 * n) for n in (0, 1, 4)] + [("down", monday(n), 900 - 3 * n) for n in range(4)]
    rows += [("flat", monday(n), 50) for n in range(3)] + [("noisy", monday(n), s) for n, s in enumerate([10, 90, 5, 80])]
    rows += [("short", monday(n), 10 * n) for n in range(2)] + [("short", monday(2), None)]
    peaks = spark.createDataFrame(rows, "channel_title string, week date, subscribers long")
    got = {r.channel_title: (r.weeks, round(r.subscribers_per_week, 6), r.trend) for r in impact.quarterly_trend(peaks).collect()}
    assert got.pop("noisy")[2] == "estancado"
    assert got == {"up": (3, 5.0, "creciendo"), "down": (4, -3.0, "cayendo"), "flat": (3, 0.0, "estancado")}


def test_views_at_an_age_lie_between_extractions(spark):
    start = dt.datetime(2025, 1, 1)
    day = lambda n: start + dt.timedelta(days=n)
    gains = [("line", day(21), 100), ("line", day(35), 300), ("line", day(90), 999), ("exact", day(28), 7), ("early", day(27), 5),
             ("late", day(29), 5), ("before", day(-1), 1), ("before", day(30), 9)]
    gains = spark.createDataFrame(gains, "video_id string, extracted_at timestamp_ntz, view_count long")
    published = gains.select("video_id").distinct().selectExpr("video_id", "timestamp '2025-01-01 00:00:00' as published_at")
    assert {r.video_id: r.views_28d for r in impact.views_at_age(gains, published).collect()} == {"line": 200.0, "exact": 7.0}


def test_slot_effects_solve_the_whole_model(spark):
    """The same model with a column for every channel, solved at once."""
    rng = np.random.default_rng(3)
    rows = [(f"c{int(c)}", dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=int(h)), None if v < 50 else int(v))
            for c, h, v in zip(rng.integers(0, 9, 400) ** 2 // 9, rng.integers(0, 2000, 400), rng.integers(0, 5000, 400))]
    names = [("base",)] + sorted({k for c, at, _ in rows for k in [("c", c), ("m", at.year, at.month), ("s", at.weekday(), at.hour)]}, key=str)
    at_name = {k: i for i, k in enumerate(names)}
    x = np.zeros((len(rows), len(names)))
    for i, (c, at, _) in enumerate(rows):
        x[i, [0, at_name["c", c], at_name["m", at.year, at.month], at_name["s", at.weekday(), at.hour]]] = 1
    y = np.log1p([v or 0 for *_, v in rows])
    effects = np.linalg.solve(x.T @ x + np.diag([0] + [1] * (len(names) - 1)), x.T @ y)
    got = impact.slot_effects(spark.createDataFrame(rows, "channel_title string, published_at timestamp, view_count long").repartition(3)).collect()
    assert sum(r.videos for r in got) == 400 and len(got) == sum(k[0] == "s" for k in names)
    for r in got:
        assert r.factor == pytest.approx(np.exp(effects[at_name["s", r.publish_weekday, r.publish_hour]]), rel=1e-9)


def test_slot_effects_of_an_empty_table(spark):
    assert impact.slot_effects(spark.createDataFrame([], "channel_title string, published_at timestamp, view_count long")).isEmpty()
