"""Behaviour that SQL cannot state exactly: bounds of approximations, brute-force checks,
restarts of streams and lake builds, exports and partition refreshes."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlake import jobs
from roadlake.operators import incidents, models
from roadlake.oracle import compose
from roadlake.plans import lake as lk
from roadlake.schemas import COLLISIONS, LANE_COUNTS
from roadlake.streaming import incidents as sinc
from roadlake.streaming import traffic as stra
from tests.compare import assert_same_rows, duck, rows_of_spark


def test_approx_distinct_within_five_percent(spark, odd_folder):
    got = {r["date"]: r["approx_stations"] for r in jobs.approx_distinct_stations_per_day(spark, odd_folder).collect()}
    exact = dict(duck(odd_folder).execute(compose("approx_distinct_stations_per_day")).fetchall())
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n + 1e-9


def test_approx_quantiles_rank_within_one_percent(spark, odd_folder):
    got = jobs.approx_volume_quantiles(spark, odd_folder).collect()
    traffic = jobs.traffic(spark, odd_folder).where("hours IS NOT NULL AND veh_count IS NOT NULL")
    values = {}
    for r in traffic.select("hours", "veh_count").collect():
        values.setdefault(r["hours"], []).append(r["veh_count"])
    assert {r["hours"] for r in got} == set(values)
    for r in got:
        vs = sorted(values[r["hours"]])
        n = len(vs)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[col]
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks, f"{col} {v} is not a value of hour {r['hours']}"
            assert any(q - 0.01 - 1e-9 <= k / n <= q + 0.01 + 1e-9 for k in range(ranks[0] - 1, ranks[-1] + 1))


def test_heavy_hitters_bounds(spark, odd_folder):
    dens = {(r["cell_lat"], r["cell_lon"]): r["crashes"] for r in jobs.incident_density(spark, odd_folder).collect()}
    n = sum(dens.values())
    got = {(r["cell_lat"], r["cell_lon"]): r["approx_crashes"] for r in
           jobs.approx_hotspot_heavy_hitters(spark, odd_folder).collect()}
    for cell, c in dens.items():
        if c >= 0.01 * n:
            assert cell in got
        if c < 0.009 * n:
            assert cell not in got
    for cell, est in got.items():
        assert abs(est - dens[cell]) <= 0.001 * n


def test_rolling_window_edges(spark):
    # Made-up daily totals at the edges of the period.
    daily = spark.createDataFrame(
        [(dt.date(2020, 1, 1), 7), (dt.date(2020, 1, 3), 14), (dt.date(2020, 12, 31), 1)],
        "date date, total_incidents long",
    )
    rows = {r["date"]: r for r in incidents.rolling_incidents_7d(daily).collect()}
    assert len(rows) == 366
    assert rows[dt.date(2020, 1, 1)]["avg_7d"] == 7.0 and rows[dt.date(2020, 1, 1)]["days_in_window"] == 1
    assert rows[dt.date(2020, 1, 3)]["avg_7d"] == pytest.approx(21 / 3)
    assert rows[dt.date(2020, 1, 9)]["avg_7d"] == pytest.approx(14 / 7)
    assert rows[dt.date(2020, 1, 10)]["avg_7d"] == 0.0


def test_snow_regression_matches_numpy(spark, small_folder):
    fact = jobs.fact(spark, small_folder)
    got = {r["term"]: r["coefficient"] for r in models.snow_effect_regression(fact).collect()}
    rows = fact.where("date IS NOT NULL AND snowfall_sum IS NOT NULL").select("date", "snowfall_sum", "veh_count").collect()
    days = {}
    for r in rows:
        d = days.setdefault(r["date"], {"classes": set(), "y": 0})
        d["classes"].add(r["snowfall_sum"] > 0)
        d["y"] += r["veh_count"] or 0
    x, y = [], []
    for d, v in days.items():
        if len(v["classes"]) != 1:
            continue
        dow = (d.isoweekday() % 7) + 1
        x.append([1.0, float(next(iter(v["classes"])))] + [1.0 if dow == k else 0.0 for k in range(2, 8)])
        y.append(float(v["y"]))
    coef = np.linalg.lstsq(np.array(x), np.array(y), rcond=None)[0]
    for term, c in zip(models.REGRESSION_TERMS, coef):
        assert got[term] == pytest.approx(c, rel=1e-6, abs=1e-6)


def _mid_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_risk_model_beats_constant_on_holdout(spark):
    rows = jobs.incident_risk_model(spark, _mid_folder()).collect()
    assert len(rows) == 366
    train = [r for r in rows if r["split"] == "train"]
    hold = [r for r in rows if r["split"] == "holdout"]
    base = sum(r["crashes"] for r in train) / len(train)
    model_mae = sum(abs(r["crashes"] - r["predicted_crashes"]) for r in hold) / len(hold)
    const_mae = sum(abs(r["crashes"] - base) for r in hold) / len(hold)
    assert model_mae < const_mae


def test_forecast_beats_station_mean(spark):
    folder = _mid_folder()
    rows = jobs.forecast_accuracy(spark, folder).where("forecast_volume IS NOT NULL").collect()
    assert rows
    first = min(r["date"] for r in rows)
    daily = jobs.daily_station_volume(spark, folder).where("daily_volume IS NOT NULL")
    means = {r["station_id"]: r["m"] for r in
             daily.where(F.col("date") < F.lit(first)).groupBy("station_id").agg(F.avg("daily_volume").alias("m")).collect()}
    assert {r["station_id"] for r in rows} <= set(means)
    model = sum(abs(r["forecast_volume"] - r["actual_volume"]) for r in rows) / len(rows)
    naive = sum(abs(means[r["station_id"]] - r["actual_volume"]) for r in rows) / len(rows)
    assert model < naive


def _split_pages(spark, src: str, dst: str, n: int, schema):
    df = spark.read.schema(schema).parquet(src).withColumn("__page", F.monotonically_increasing_id() % n)
    pages = []
    for i in range(n):
        path = os.path.join(dst, f"page-{i:03d}.parquet")
        df.where(F.col("__page") == i).drop("__page").coalesce(1).write.parquet(path)
        pages.append(path)
    return pages


def test_broadcast_bound_counts_bytes(spark):
    from roadlake.operators import joins

    wide = spark.createDataFrame([("x" * 10,)], "s string")
    assert joins.fits_broadcast(wide, known_max_rows=1000)
    assert not joins.fits_broadcast(wide, known_max_rows=joins.MAX_BROADCAST_BYTES // 40)


def test_hourly_stream_restart_counts_each_row_once(spark, odd_folder, scratch_dir):
    pages_all = os.path.join(scratch_dir, "all")
    pages = _split_pages(spark, os.path.join(odd_folder, "lane_counts.parquet"), pages_all, 4, LANE_COUNTS)
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    out, cp = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    for p in pages[:2]:
        shutil.copytree(p, os.path.join(landing, os.path.basename(p)))
    stra.start_hourly_traffic_stream(spark, landing, out, cp).awaitTermination()
    assert stra.compact_hourly_traffic(spark, out) >= 0
    for p in pages[2:]:
        shutil.copytree(p, os.path.join(landing, os.path.basename(p)))
    stra.start_hourly_traffic_stream(spark, landing, out, cp).awaitTermination()
    stra.start_hourly_traffic_stream(spark, landing, out, cp).awaitTermination()
    expected = duck(odd_folder).execute(compose("clean_traffic")).fetchall()
    assert_same_rows(rows_of_spark(stra.current_hourly_traffic(spark, out)), expected)
    stra.compact_hourly_traffic(spark, out)
    assert_same_rows(rows_of_spark(stra.current_hourly_traffic(spark, out)), expected)


@pytest.mark.parametrize("dedup", ["state", "table"])
def test_incident_streams_restart_and_dedup_across_batches(spark, odd_folder, scratch_dir, dedup):
    pages = _split_pages(spark, os.path.join(odd_folder, "collisions.parquet"), os.path.join(scratch_dir, "all"), 3,
                         COLLISIONS)
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    paths = sinc.stream_paths(os.path.join(scratch_dir, "s"))
    for i, p in enumerate(pages):
        shutil.copytree(p, os.path.join(landing, os.path.basename(p)))
        sinc.start_incident_dedup_stream(spark, landing, paths["incidents"], paths["incidents_checkpoint"], dedup=dedup,
                                         daily_dir=paths["daily"] if dedup == "table" else None).awaitTermination()
        if dedup == "state":
            sinc.start_daily_incidents_stream(spark, paths["incidents"], paths["daily"],
                                              paths["daily_checkpoint"]).awaitTermination()
    con = duck(odd_folder)
    assert_same_rows(rows_of_spark(sinc.current_incidents(spark, paths["incidents"])),
                     con.execute(compose("clean_incidents")).fetchall())
    assert_same_rows(rows_of_spark(sinc.current_daily_incidents(spark, paths["daily"])),
                     con.execute(compose("daily_incidents")).fetchall())


@pytest.mark.parametrize("stop_at", [4, 6, 12])
def test_lake_resume_after_a_stop_equals_a_clean_run(spark, small_folder, scratch_dir, stop_at):
    clean_root = os.path.join(scratch_dir, "clean")
    clean = {r["dataset"]: tuple(r) for r in lk.build_lake(spark, small_folder, clean_root).collect()}
    assert list(clean) == list(lk.DATASET_ORDER)
    stopped_root = os.path.join(scratch_dir, "stopped")

    class Stop(Exception):
        pass

    original = lk.write_observed
    calls = {"n": 0}

    def failing(df, path, *args):
        calls["n"] += 1
        if calls["n"] == stop_at:
            # Half-write this dataset, then stop the run.
            df.limit(3).write.mode("overwrite").parquet(path)
            raise Stop()
        return original(df, path, *args)

    lk.write_observed = failing
    try:
        with pytest.raises(Stop):
            lk.build_lake(spark, small_folder, stopped_root)
    finally:
        lk.write_observed = original
    resumed = {r["dataset"]: tuple(r) for r in lk.build_lake(spark, small_folder, stopped_root, resume=True).collect()}
    assert resumed == clean
    for name in lk.DATASET_ORDER:
        a = spark.read.parquet(lk.Lake(spark, clean_root).path(name))
        b = spark.read.parquet(lk.Lake(spark, stopped_root).path(name))
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_fact_export_is_one_ordered_csv_file(spark, small_folder, scratch_dir):
    back = lk.export_fact_csv(jobs.fact(spark, small_folder), scratch_dir)
    path = lk.Lake(spark, scratch_dir).path("exports/fact_csv")
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(path, files[0])) as fh:
        header = fh.readline().strip().split(",")
        keys = []
        for line in fh:
            parts = line.rstrip("\n").split(",")
            keys.append(tuple((0, "") if parts[i] == "" else (1, parts[i]) for i in (1, 0, 10)))
    assert header == list(lk.FACT_SCHEMA.fieldNames())
    num = [(k[0], (k[0][0], int(k[0][1]) if k[0][1] else 0), k[1], (k[2][0], int(k[2][1]) if k[2][1] else 0)) for k in keys]
    ordered = [(n[1], n[2], n[3]) for n in num]
    assert ordered == sorted(ordered)
    fact = jobs.fact(spark, small_folder)
    assert back.exceptAll(fact).isEmpty() and fact.exceptAll(back).isEmpty()


def test_partition_refresh_replaces_only_touched_months(spark, small_folder, scratch_dir):
    path = os.path.join(scratch_dir, "by_month")
    lanes = spark.read.schema(LANE_COUNTS).parquet(os.path.join(small_folder, "lane_counts.parquet"))
    lk.refresh_traffic_partitions(lanes, path)
    march = lanes.where("month = 3").withColumn("veh_count", F.col("veh_count") * 2)
    back = lk.refresh_traffic_partitions(march, path)
    before = jobs.traffic(spark, small_folder)
    kept = back.where("NOT (month = 3 AND year = 2020)")
    expected_kept = before.where("NOT (month = 3 AND year = 2020)")
    assert kept.exceptAll(expected_kept).isEmpty() and expected_kept.exceptAll(kept).isEmpty()
    doubled = back.where("month = 3 AND year = 2020").agg(F.sum("veh_count")).first()[0]
    original = before.where("month = 3 AND year = 2020").agg(F.sum("veh_count")).first()[0]
    assert doubled == 2 * original


def test_profiles_observed_during_writes_equal_standalone_profiles(spark, odd_folder):
    from roadlake.operators import datasets as ds
    from roadlake.operators import quality
    from roadlake.sources.feeds import read_feed_table

    jobs.clean_traffic(spark, odd_folder)
    lake = jobs.lake_of(spark, odd_folder, "clean_traffic")
    narrowed = ds.narrow_lane_counts(read_feed_table(spark, odd_folder, "lane_counts"))
    got = lake.read("quality/null_profile")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, quality.null_profile(narrowed).collect()))
    got = lake.read("quality/integrity").first()
    want = quality.integrity_summary(narrowed).first()
    assert tuple(got) == pytest.approx(tuple(want))


def test_lake_build_twice_leaves_the_same_datasets(spark, small_folder, scratch_dir):
    root = os.path.join(scratch_dir, "twice")
    first = sorted(map(tuple, lk.build_lake(spark, small_folder, root).collect()))
    snapshot = {n: spark.read.parquet(lk.Lake(spark, root).path(n)).collect() for n in lk.DATASET_ORDER}
    second = sorted(map(tuple, lk.build_lake(spark, small_folder, root).collect()))
    assert first == second
    for name, rows in snapshot.items():
        again = spark.read.parquet(lk.Lake(spark, root).path(name)).collect()
        assert sorted(map(str, again)) == sorted(map(str, rows))


def test_published_datasets_stay_in_one_place(spark, small_folder, scratch_dir, monkeypatch):
    feeds = os.path.join(scratch_dir, "feeds")
    os.makedirs(feeds)
    for name in lk.FEED_NAMES:
        shutil.copyfile(os.path.join(small_folder, f"{name}.parquet"), os.path.join(feeds, f"{name}.parquet"))
    key = lk.build_key(feeds, spark, lk.LakeParams())
    first = jobs.clean_stations(spark, feeds)
    before = sorted(map(str, first.collect()))
    lake = jobs.lake_of(spark, feeds, "clean_stations")
    # A new page, then a run that fails: the last dataset stays.
    stations = spark.read.parquet(os.path.join(small_folder, "count_stations.parquet"))
    shutil.move(os.path.join(feeds, "count_stations.parquet"), os.path.join(scratch_dir, "old.parquet"))
    stations.union(stations.withColumn("latitude", F.lit(1.5))).write.parquet(os.path.join(feeds, "count_stations.parquet"))
    assert lk.build_key(feeds, spark, lk.LakeParams()) != key
    registry = jobs.ds.station_registry
    failing = F.assert_true(F.col("latitude") > 99, "made to fail").isNull()
    monkeypatch.setattr(jobs.ds, "station_registry", lambda raw: registry(raw).where(failing))
    with pytest.raises(Exception, match="made to fail"):
        jobs.clean_stations(spark, feeds)
    assert sorted(map(str, lake.read("processed/stations").collect())) == before
    monkeypatch.undo()
    assert jobs.clean_stations(spark, feeds).count() > len(before)
    assert lake.read("processed/stations").count() > len(before)
    # The rows that the first run returned can still be read.
    assert sorted(map(str, first.collect())) == before


def test_fact_without_broadcasts_equals_broadcast_plan(spark, odd_folder, monkeypatch):
    from roadlake.operators import joins
    from tests.test_plans import count_nodes, plan_of

    expected = sorted(map(str, jobs.fact(spark, odd_folder).collect()))
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = jobs.fact(spark, odd_folder)
        plan = plan_of(fact)
        assert count_nodes(plan, "SortMergeJoin") >= 2
        assert sorted(map(str, fact.collect())) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_segments_of_an_empty_fact_have_a_grand_total(spark, small_folder):
    from roadlake.operators import measures

    rows = measures.segment_measures(jobs.fact(spark, small_folder).limit(0)).collect()
    assert [tuple(r) for r in rows] == [(None, None, 3, None, 0, None, None, None)]


def test_salted_join_equals_plain_join_with_a_hot_key(spark, odd_folder, monkeypatch):
    from roadlake.operators import joins

    expected = sorted(map(str, jobs.fact(spark, odd_folder).collect()))
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    old = spark.conf.get("spark.sql.adaptive.skewJoin.enabled")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    try:
        traffic = jobs.traffic(spark, odd_folder)
        assert joins.hot_keys(traffic, "station_id"), "the feed has a hot station"
        assert sorted(map(str, jobs.fact(spark, odd_folder).collect())) == expected
    finally:
        spark.conf.set("spark.sql.adaptive.skewJoin.enabled", old)


def test_lake_fact_keeps_its_schema_and_prunes_months(spark, small_folder, scratch_dir):
    from tests.test_plans import plan_of

    root = os.path.join(scratch_dir, "lake")
    lk.build_lake(spark, small_folder, root)
    fact = lk.read_dataset(spark, root, "curated/traffic_weather_incidents")
    assert fact.schema == lk.FACT_SCHEMA.__class__(
        [f.__class__(f.name, f.dataType, True) for f in jobs.fact(spark, small_folder).schema.fields]
    )
    assert sorted(map(str, fact.collect())) == sorted(map(str, jobs.fact(spark, small_folder).collect()))
    march = fact.where("year = 2020 AND month = 3")
    assert "PartitionFilters: [isnotnull(year" in plan_of(march) or "PartitionFilters: [isnotnull(month" in plan_of(march)


def test_table_dedup_batch_replay_is_idempotent(spark, scratch_dir):
    import datetime as dt

    from roadlake.streaming.incidents import INCIDENT_SCHEMA, _append_unseen

    out = os.path.join(scratch_dir, "inc")
    write = _append_unseen(out)
    # Made-up crash points; the second batch repeats one of the first, NULL borough included.
    first = spark.createDataFrame(
        [("9:05", None, 40.7, -73.9, 1, 0, dt.date(2020, 1, 2)), ("9:05", "QUEENS", 40.7, -73.9, 1, 0, dt.date(2020, 1, 2))],
        INCIDENT_SCHEMA,
    )
    second = spark.createDataFrame(
        [("9:05", None, 40.7, -73.9, 1, 0, dt.date(2020, 1, 2)), ("10:00", None, 40.7, -73.9, None, 0, dt.date(2020, 1, 3))],
        INCIDENT_SCHEMA,
    )
    write(first, 0)
    write(second, 1)
    write(second, 1)
    write(first, 0)
    rows = sorted(map(str, sinc.current_incidents(spark, out).collect()))
    assert len(rows) == 3


def test_extract_jobs_report_their_feeds(spark, small_folder):
    landed = jobs.extract_traffic_feed(spark, small_folder)
    summary = jobs.lake_of(spark, small_folder, "extract_traffic_feed").read("quality/feed_summary").first()
    assert summary["row_count"] == landed.count() and summary["states"] == "36"
    jobs.extract_collision_feed(spark, small_folder)
    lake = jobs.lake_of(spark, small_folder, "extract_collision_feed")
    assert lake.read("quality/feed_summary").first()["years"] == "2020"


def test_failed_rewrite_leaves_the_last_version_readable(spark, scratch_dir):
    lake = lk.Lake(spark, scratch_dir, "first")
    lake.publish("processed/weather", spark.range(5))
    earlier = lake.read("processed/weather")
    failing = spark.range(5).select(F.assert_true(F.col("id") < 3, "made to fail").cast("string").alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        lk.Lake(spark, scratch_dir, "second").publish("processed/weather", failing)
    assert lake.read("processed/weather").count() == 5
    lk.Lake(spark, scratch_dir, "third").publish("processed/weather", spark.range(7))
    assert lake.read("processed/weather").count() == 7
    assert earlier.count() == 5


def test_copies_of_one_row_are_added_up_before_the_shuffle(spark):
    from roadlake.operators import quality

    rows = spark.range(0, 200_000, 1, 8).select(
        F.when(F.col("id") % 3 > 0, F.lit(None).cast("long")).otherwise(F.col("id")).alias("a"), F.lit("x").alias("b")
    )
    report = quality.duplicate_report(rows)
    assert [tuple(r) for r in report.collect()] == [(None, "x", 133_333)]
    nodes = report._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in nodes and "Join" not in nodes


def test_copies_in_a_large_table_are_counted_by_tasks_of_bounded_size(spark, monkeypatch):
    from roadlake.operators import quality

    monkeypatch.setattr(quality, "COUNTED_ROWS", 1_000, raising=False)
    # One file with all rows, half of them copies of one row.
    rows = spark.range(0, 40_000, 1, 1).select(F.when(F.col("id") % 2 == 0, F.col("id")).alias("a"), F.lit("x").alias("b"))
    report = quality.duplicate_report(rows)
    assert [tuple(r) for r in report.collect()] == [(None, "x", 20_000)]
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan and "Join" not in plan


def test_rows_of_a_large_table_are_dealt_to_tasks_once(spark, monkeypatch):
    from roadlake.operators import quality

    monkeypatch.setattr(quality, "COUNTED_ROWS", 1_000)
    # Row 0 has a third of the table's rows, as 0.0 and -0.0; ids from 30,000 come twice, NULLs among them.
    rows = spark.range(0, 45_000, 1, 3).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).when(F.col("id") < 30_000, F.col("id")).when(F.col("id") >= 30_006, F.col("id") - F.col("id") % 3).alias("a"),
        F.when(F.col("id") % 2 == 0, F.lit(-0.0)).otherwise(F.lit(0.0)).alias("b"),
    )
    expected = {(0, 0.0): 15_000, (None, 0.0): 4} | {(a, 0.0): 2 for a in range(30_006, 45_000, 3)}
    report = quality.duplicate_report(rows)
    assert {(r["a"], r["b"]): r["n_copies"] for r in report.collect()} == expected
    plan = report._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert plan.count("REPARTITION_BY_NUM") == 1
    by_key = quality.duplicate_report(rows, ["b"])
    assert [tuple(r) for r in by_key.collect()] == [(0.0, 45_000)]
    # With no row that stands out there is nothing to add up before.
    report = quality.duplicate_report(spark.range(40_000))
    assert report.count() == 0 and "Union" not in report._jdf.queryExecution().executedPlan().toString()


def test_cleaning_traffic_deals_the_raw_rows_to_tasks_once(spark, small_folder, monkeypatch):
    from roadlake.operators import quality
    from roadlake.sources.feeds import read_feed_table

    reports, report = [], quality.duplicate_report
    monkeypatch.setattr(quality, "COUNTED_ROWS", 1_000)
    monkeypatch.setattr(quality, "duplicate_report", lambda df: reports.append(report(df)) or reports[-1])
    jobs.clean_traffic(spark, small_folder)
    assert reports[0]._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_NUM") == 1
    published = jobs.lake_of(spark, small_folder, "clean_traffic").read("quality/repeated_rows")
    copies = quality.count_copies(read_feed_table(spark, small_folder, "lane_counts")).where("n_copies > 1")
    assert sorted(map(str, published.collect())) == sorted(map(str, copies.collect()))
