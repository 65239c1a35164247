"""Jobs that go on from their last run when new pages have landed."""

from __future__ import annotations

import os

from roadlake import jobs


def rows(df):
    return sorted(map(str, df.collect()))


def test_stream_takes_up_new_pages(spark, small_folder, scratch_dir):
    lanes = spark.read.parquet(os.path.join(small_folder, "lane_counts.parquet"))
    feed = os.path.join(scratch_dir, "lane_counts.parquet")
    lanes.where("month <= 6").write.parquet(feed)
    first = jobs.stream_hourly_traffic(spark, scratch_dir).count()
    root = jobs.ongoing_workspace(spark, scratch_dir, "stream_hourly_traffic")
    batches = len(os.listdir(os.path.join(root, "checkpoint", "commits")))
    lanes.where("month > 6 or month is null").write.mode("append").parquet(feed)
    after = jobs.stream_hourly_traffic(spark, scratch_dir)
    assert after.count() > first
    assert rows(after) == rows(jobs.stream_hourly_traffic(spark, small_folder))
    assert len(os.listdir(os.path.join(root, "checkpoint", "commits"))) > batches


def test_resumed_build_finishes_the_same_lake(spark, small_folder):
    built = rows(jobs.build_lake(spark, small_folder))
    assert rows(jobs.resume_lake_build(spark, small_folder)) == built
