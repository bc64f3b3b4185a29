"""Column functions on small hand-written rows, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vidlens.functions import (
    counter_from_text, duration_seconds, engagement_rate, parse_instant, parse_wall_clock,
    period_start, publish_hour, publish_weekday, relative_change, weekday_name,
)

DURATIONS = [
    ("PT4M59S", 299), ("PT5M", 300), ("PT300.9S", 300), ("PT1H2M3S", 3723), ("P1DT2H", 93600),
    ("P1W", 604800), ("P0D", 0), ("P1M", None), ("PT", None), ("junk", None), ("", None),
    (None, None), ("P", None), ("P1DT", None), ("pt5m", None), ("-PT5M", None), ("P1Y", None),
    ("PT 5M", None), ("PT99999999999999999999S", None), ("P2DT7H24M18S", 199458),
]


def test_duration_seconds(spark):
    df = spark.createDataFrame(DURATIONS, "d string, want bigint")
    got = df.select("d", "want", duration_seconds("d").alias("got")).collect()
    assert [(r.d, r.got) for r in got] == [(r.d, r.want) for r in got]


def test_instants_and_time_features(spark):
    rows = [("2024-01-07T23:30:00Z", 23, 6, "Domingo"), ("2024-01-07T22:30:00-05:00", 3, 0, "Lunes"),
            ("2024-01-10T00:00:00Z", 0, 2, "Miércoles"), ("2024-01-13T12:00:00.125Z", 12, 5, "Sábado"),
            ("2024-01-07T22:30:00-0500", 3, 0, "Lunes"), ("2024-01-08T04:30:00+05", 23, 6, "Domingo"),
            ("2024-02-30T10:00:00Z", None, None, None), ("2024-01-01T24:00:00Z", None, None, None),
            ("2024-01-01 10:00:00", None, None, None), (None, None, None, None)]
    df = spark.createDataFrame(rows, "t string, h int, wd int, name string")
    ts = parse_instant("t")
    got = df.select("h", "wd", "name", publish_hour(ts).alias("gh"), publish_weekday(ts).alias("gwd"),
                    weekday_name(publish_weekday(ts)).alias("gname")).collect()
    for r in got:
        assert (r.gh, r.gwd, r.gname) == (r.h, r.wd, r.name)


def test_wall_clock_parse_is_strict(spark):
    df = spark.createDataFrame([("2024-01-06 10:33:58",), ("2024-02-30 10:00:00",), ("junk",),
                                ("2024-01-06T10:33:58",), (None,)], "s string")
    got = [r.t for r in df.select(parse_wall_clock("s").alias("t")).collect()]
    assert got == [dt.datetime(2024, 1, 6, 10, 33, 58), None, None, None, None]


def test_counters_and_engagement(spark):
    rows = [("1000", "40", "10", 0.05), ("200", None, "4", 0.02), ("0", "5", "1", 0.0),
            ("2", "3", "1", 2.0), ("12.0", "", "junk", 0.0), (None, "1", "1", 0.0)]
    df = spark.createDataFrame(rows, "v string, l string, c string, want double")
    c = df.select(*[counter_from_text(x).alias(x) for x in "vlc"], "want")
    got = c.select("v", engagement_rate("l", "c", "v").alias("e"), "want").collect()
    assert [r.v for r in got] == [1000, 200, 0, 2, 12, 0]
    assert [r.e for r in got] == pytest.approx([r.want for r in got])


def test_relative_change_and_periods(spark):
    df = spark.createDataFrame([(300, 100), (5, 0), (5, None)], "cur long, prev long")
    assert [r.x for r in df.select(relative_change("cur", "prev").alias("x")).collect()] == [2.0, None, None]
    d = spark.createDataFrame([(dt.datetime(2024, 1, 7, 23, 59, 59),), (dt.datetime(2024, 1, 8),)], "t timestamp_ntz")
    weeks = [r.w for r in d.select(period_start("t", "week").alias("w")).collect()]
    assert weeks == [dt.date(2024, 1, 1), dt.date(2024, 1, 8)]
    months = [r.m for r in d.select(period_start(F.col("t"), "month").alias("m")).collect()]
    assert months == [dt.date(2024, 1, 1)] * 2


def test_text_parsers_reject_what_only_looks_valid(spark):
    from vidlens import functions as fn
    frame = spark.createDataFrame([("PT299.99999999999999S", "2024-01-06 10:30:60", "2024-01-06T10:30:00Z\n"),
                                   ("PT5M\n", "2024-01-06 10:30:00\n", "2024-01-06T10:30:60Z")], "d string, w string, i string")
    got = frame.select(fn.duration_seconds("d"), fn.parse_wall_clock("w"), fn.parse_instant("i")).collect()
    assert [tuple(x) for x in got] == [(299, None, None), (None, None, None)]
