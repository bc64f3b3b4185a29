"""Properties: a brute-force duration parser, partition independence, stage failures."""

from __future__ import annotations

import os
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.conftest import data_root
from vidlens.functions import duration_seconds
from vidlens.operators import cleaning
from vidlens.plans import weekly

UNITS = {"W": 604800, "D": 86400, "H": 3600, "M": 60, "S": 1}


def brute_duration(text):
    """Walk the text by hand: P, date units W then D, optional T and time units H, M, S."""
    if text is None or not text.startswith("P"):
        return None
    body, total, i = text[1:], 0, 0
    order = ["W", "D", "T", "H", "M", "S"]
    stage, seen_number_after_p, seen_t, number_after_t = 0, False, False, False
    while i < len(body):
        if body[i] == "T":
            if seen_t or stage > order.index("T"):
                return None
            seen_t, stage, i = True, order.index("T") + 1, i + 1
            continue
        m = re.match(r"(\d+)(\.\d+)?([WDHMS])", body[i:])
        if not m:
            return None
        unit, frac = m.group(3), m.group(2)
        allowed = ["W", "D"] if not seen_t else ["H", "M", "S"]
        if unit not in allowed or order.index(unit) < stage or (frac and unit != "S"):
            return None
        total += int(m.group(1)) * UNITS[unit]
        stage = order.index(unit) + 1
        seen_number_after_p = True
        number_after_t = number_after_t or seen_t
        i += m.end()
    if not seen_number_after_p or (seen_t and not number_after_t):
        return None
    return total if total < 2 ** 63 else None


pieces = st.lists(st.sampled_from(["P", "T", "1", "5", "10", "0", ".5", "W", "D", "H", "M", "S", "Y", "-", " "]),
                  max_size=8).map("".join)


@settings(max_examples=40, deadline=None)
@given(st.lists(pieces, min_size=1, max_size=40))
def test_duration_matches_brute_force(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r.s for r in df.select(duration_seconds("d").alias("s")).collect()]
    assert got == [brute_duration(t) for t in texts]


def test_clean_videos_does_not_depend_on_partitioning(spark):
    raw = spark.read.parquet(os.path.join(data_root(), "odd", "video_extracts.parquet"))
    a = cleaning.clean_videos(raw.repartition(1)).rows
    b = cleaning.clean_videos(raw.repartition(7, "video_id")).rows
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_weekly_run_stops_at_the_failed_stage(spark, scratch):
    def broken_fetch():
        raise ConnectionError("quota exhausted")

    with pytest.raises(weekly.StageError) as err:
        weekly.weekly_run(spark, broken_fetch, os.path.join(scratch, "landing"), os.path.join(scratch, "wh"))
    assert err.value.stage == "fetch"
    assert not os.path.exists(os.path.join(scratch, "landing"))


def test_weekly_deltas_sum_to_last_minus_first_peak(spark):
    from pyspark.sql import functions as F

    from vidlens.operators import growth
    snaps = spark.read.parquet(os.path.join(data_root(), "sf0.01", "stored_snapshots.parquet"))
    peaks = growth.weekly_peaks(snaps).where(F.col("subscribers").isNotNull())
    ends = peaks.groupBy("channel_title").agg(
        (F.max_by("subscribers", "week") - F.min_by("subscribers", "week")).alias("span"))
    deltas = growth.weekly_growth(snaps.where(F.col("subscriber_count").isNotNull())).groupBy(
        "channel_title").agg(F.coalesce(F.sum("subscriber_delta"), F.lit(0)).alias("total"))
    joined = ends.join(deltas, "channel_title").collect()
    assert joined and all(r.span == r.total for r in joined)
