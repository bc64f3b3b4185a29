"""The command line, run in-process against the smallest tables."""

from __future__ import annotations

import os

from tests.conftest import data_root
from vidlens.__main__ import main
from vidlens.schemas import RAW_CHANNEL_LOG, RAW_VIDEOS
from vidlens.sources.files import write_csv
from vidlens.sources.warehouse import VersionedTable


def test_report_command_writes_parquet(spark, scratch):
    out = os.path.join(scratch, "weekly_growth")
    main(["report", "weekly_growth", "--data", os.path.join(data_root(), "sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() > 0


def test_transform_command_exports_csv(spark, scratch):
    d = os.path.join(data_root(), "sf0.001")
    raw = spark.read.parquet(os.path.join(d, "video_extracts.parquet"))
    log = spark.read.parquet(os.path.join(d, "channel_log.parquet"))
    vids, logs = os.path.join(scratch, "v"), os.path.join(scratch, "l")
    write_csv(raw.select([f.name for f in RAW_VIDEOS.fields]), vids)
    write_csv(log.select([f.name for f in RAW_CHANNEL_LOG.fields]), logs)
    main(["transform", "--videos", vids, "--channels", logs, "--out", os.path.join(scratch, "out")])
    assert os.path.isdir(os.path.join(scratch, "out", "clean_videos"))


def test_refresh_reads_files_under_the_api_names(spark, scratch):
    """Made up for the test: one video and one snapshot, headed as the API names its fields."""
    for name, lines in {"v.csv": ["timestamp,channelTitle,id,publishedAt,title,viewCount,likeCount,commentCount,duration",
                                  "2024-01-06 10:30:00,c,v1,2024-01-01T00:00:00Z,t,5,1,1,PT10M"],
                        "c.csv": ["timestamp_canal,title,subscriberCount,videoCount,viewCount", "2024-01-06 10:30:00,c,10,2,30"]}.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as file:
            file.write("\n".join(lines) + "\n")
    main(["refresh", "--videos", f"{scratch}/v.csv", "--channels", f"{scratch}/c.csv", "--warehouse", f"{scratch}/wh", "--format", "named-csv"])
    assert [r.video_id for r in VersionedTable(spark, f"{scratch}/wh/videos").read().collect()] == ["v1"]
