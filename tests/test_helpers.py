"""Small helpers: views, renames, stamping, paths, sizes, pivots, JSON reads."""

from __future__ import annotations

import datetime as dt
import json
import os

from vidlens.operators import cleaning, growth, nested, reports
from vidlens.sources.files import CHANNEL_CSV_NAMES, canonical_names, read_json


def test_register_views_makes_reports_queryable(spark):
    snaps = spark.createDataFrame([(dt.datetime(2024, 1, 1), "c", 1, 1, 1), (dt.datetime(2024, 1, 8), "c", 3, 1, 1)],
                                  "extracted_at timestamp_ntz, channel_title string, subscriber_count bigint, "
                                  "video_count bigint, view_count bigint")
    vids = spark.createDataFrame([("v", "c", dt.datetime(2024, 1, 2), 5)],
                                 "video_id string, channel_title string, published_at timestamp, view_count bigint")
    growth.register_views(vids, snaps)
    got = spark.sql("SELECT subscriber_delta FROM weekly_growth ORDER BY week").collect()
    assert [r.subscriber_delta for r in got] == [None, 2]
    assert spark.sql("SELECT count(*) AS n FROM cadence_vs_growth").first().n == 1


def test_renames_stamps_and_unions(spark):
    df = spark.createDataFrame([("2026-04-02 10:00:00", "Canal", 1, 2, 3)],
                               "timestamp_canal string, title string, subscriberCount bigint, videoCount bigint, viewCount bigint")
    renamed = canonical_names(df, CHANNEL_CSV_NAMES)
    assert renamed.columns == ["extracted_at", "channel_title", "subscriber_count", "video_count", "view_count"]
    stamped = cleaning.stamp_batch(renamed.drop("extracted_at"), "2026-04-02 10:00:00")
    both = cleaning.combine_batches(renamed, stamped, renamed)
    assert both.count() == 3
    assert cleaning.drop_unpublished(spark.createDataFrame([(None,), ("x",)], "published_at string")).count() == 1


def test_paths_plucks_and_sizes(spark):
    df = spark.createDataFrame([([(1, ("fire",)), (2, ("air",))], '{"a": 1, "b": [1, 2]}'), (None, None)],
                               "types array<struct<slot:int, type:struct<name:string>>>, body string")
    got = nested.extract_paths(df, {"second": "types[1].type.name", "third": "types[2].type.name",
                                    "b1": "body:$.b[1]"}).collect()
    assert (got[0].second, got[0].third, got[0].b1) == ("air", None, "2")
    names = df.select(nested.pluck("types", "type.name").alias("n")).collect()
    assert names[0].n == ["fire", "air"] and names[1].n is None
    sizes = nested.collection_sizes(df, ["types", "body"]).collect()
    assert (sizes[0].n_types, sizes[0].n_body, sizes[1].n_types, sizes[1].n_body) == (2, 2, None, None)


def test_heatmap_matrix_has_every_hour(spark):
    vids = spark.createDataFrame([("v", "c", dt.datetime(2024, 1, 1, 9), 5, 0.1)],
                                 "video_id string, channel_title string, published_at timestamp, "
                                 "view_count bigint, engagement_rate double")
    m = reports.heatmap_matrix(reports.publishing_heatmap(vids))
    assert m.columns == ["channel_title", "publish_weekday"] + [str(h) for h in range(24)]
    assert m.first()["9"] == 1


def test_read_json_envelope_and_lines(spark, scratch):
    with open(os.path.join(scratch, "env.json"), "w") as fh:
        json.dump([{"userId": 1, "id": 1, "title": "t", "body": "b"}, {"userId": 2, "id": 2, "title": "u", "body": "c"}], fh)
    rows = read_json(spark, os.path.join(scratch, "env.json"), "userId bigint, id bigint, title string, body string",
                     multi_line=True).collect()
    assert [r.id for r in rows] == [1, 2]


def test_latest_per_channel_keeps_newest(spark):
    from vidlens.operators import explore
    rows = [(f"v{i}", "c", dt.datetime(2024, 1, 1) + dt.timedelta(days=i)) for i in range(10)]
    rows += [("w", "d", dt.datetime(2024, 1, 1))]
    vids = spark.createDataFrame(rows, "video_id string, channel_title string, published_at timestamp")
    got = explore.latest_per_channel(vids, n=3).collect()
    assert sorted(r.video_id for r in got if r.channel_title == "c") == ["v7", "v8", "v9"]
    assert [r.video_id for r in got if r.channel_title == "d"] == ["w"]


def test_approx_channel_count_within_five_percent(spark):
    from pyspark.sql import functions as F

    from tests.conftest import data_root
    from vidlens.plans import explore
    for folder in ("sf0.01", "odd"):
        d = os.path.join(data_root(), folder)
        got = explore.approx_channel_count(spark, d).first()
        raw = spark.read.parquet(os.path.join(d, "video_extracts.parquet"))
        exact = raw.agg(F.count_distinct("channel_title").alias("n"), F.count(F.lit(1)).alias("rows")).first()
        assert abs(got.channels - exact.n) <= 0.05 * exact.n and got.rows == exact.rows


def test_entity_json_export_round_trips(spark):
    from pyspark.sql import functions as F

    from tests.conftest import data_root
    from vidlens.plans import entities
    d = os.path.join(data_root(), "odd")
    creatures = spark.read.parquet(os.path.join(d, "creatures.parquet"))
    exported = entities.entity_json_export(spark, d)
    back = exported.select(F.from_json("json", creatures.schema).alias("r")).select("r.*")
    assert back.exceptAll(creatures).count() == 0 and creatures.exceptAll(back).count() == 0
    assert all('"height":null' in r.json for r in exported.where("json LIKE '%height%' AND NOT json RLIKE '\"height\":[0-9]'").collect())


def test_approx_view_fences_rank_bound_on_stored_videos(spark):
    from tests.conftest import data_root
    from vidlens.plans import reports as report_queries
    for folder in ("sf0.01", "odd"):
        d = os.path.join(data_root(), folder)
        got = report_queries.approx_view_fences(spark, d).first()
        views = [r.v or 0 for r in spark.read.parquet(os.path.join(d, "stored_videos.parquet"))
                 .selectExpr("view_count AS v").collect()]
        n = len(views)
        assert got.rows == n
        for p, q in ((0.25, got.q1), (0.75, got.q3)):
            assert sum(v < q for v in views) <= (p + 0.01) * n
            assert sum(v <= q for v in views) >= (p - 0.01) * n
        assert abs(got.lower - (got.q1 - 1.5 * (got.q3 - got.q1))) < 1e-9
