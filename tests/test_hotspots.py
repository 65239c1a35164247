"""Crash cells above chance, and error ranges of averages, against plain versions."""

from __future__ import annotations

import math
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlake import jobs
from roadlake.operators import hotspots, incidents, intervals, measures

DENSITY = "cell_lat long, cell_lon long, crashes long"


def plain_hotspots(cells: dict, share: float = 0.05) -> dict:
    """Cell to (local crashes, z, hotspot), ranked one by one."""
    n, mean, spread = len(cells), statistics.fmean(cells.values()), statistics.pstdev(cells.values())
    scores = {}
    for lat, lon in cells:
        near = [cells[a, b] for a in range(lat - 1, lat + 2) for b in range(lon - 1, lon + 2) if (a, b) in cells]
        k = len(near)
        divisor = spread * math.sqrt((n * k - k * k) / (n - 1)) if n > 1 else 0
        scores[lat, lon] = sum(near), (sum(near) - k * mean) / divisor if divisor else None
    chances = {cell: math.erfc(z / math.sqrt(2)) / 2 for cell, (_, z) in scores.items() if z is not None}
    fits = [p for p in chances.values() if p <= share * sum(q <= p for q in chances.values()) / n]
    return {cell: (*score, bool(fits) and chances.get(cell, 1) <= max(fits)) for cell, score in scores.items()}


def found_hotspots(spark, cells: dict) -> dict:
    rows = hotspots.significant_hotspots(spark.createDataFrame([(*cell, n) for cell, n in cells.items()], DENSITY))
    return {(r.cell_lat, r.cell_lon): (r.local_crashes, r.z, r.hotspot) for r in rows.collect()}


def assert_same_hotspots(found, expected):
    assert found.keys() == expected.keys()
    for cell, (local, z, hotspot) in expected.items():
        assert found[cell][0] == local and found[cell][2] == hotspot
        assert found[cell][1] == (None if z is None else pytest.approx(z, abs=1e-9))


def test_chance_above_equals_the_error_function(spark):
    points = [i / 8 for i in range(-80, 160)]
    rows = spark.createDataFrame([(z,) for z in points], "z double").select("z", hotspots.chance_above(F.col("z")).alias("p"))
    for z, p in rows.collect():
        assert p == pytest.approx(math.erfc(z / math.sqrt(2)) / 2, rel=1e-10)


def test_planted_hotspots_are_found_and_chance_is_not(spark):
    rng = random.Random(5)
    even = {(i, j): rng.choice((3, 4, 5)) for i in range(-10, 10) for j in range(-10, 10) if rng.random() < 0.8}
    planted = even | {(i, j): 30 for i in (3, 4) for j in (3, 4)}
    for cells in (even, planted):
        assert_same_hotspots(found_hotspots(spark, cells), plain_hotspots(cells))
    assert all(found_hotspots(spark, planted)[i, j][2] for i in (3, 4) for j in (3, 4))
    assert sum(hotspot for *_, hotspot in found_hotspots(spark, even).values()) <= 2


@pytest.mark.parametrize("cells", [{}, {(1, 1): 5}, {(1, 1): 5, (1, 2): 9}, {(i, 0): 4 for i in range(9)}])
def test_cells_without_spread_are_no_hotspots(spark, cells):
    found = found_hotspots(spark, cells)
    assert found.keys() == cells.keys()
    assert all(z is None and not hotspot for _, z, hotspot in found.values())


@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_hotspots_of_the_feeds(spark, request, which):
    density = incidents.incident_density(jobs.clean_incident_rows(spark, request.getfixturevalue(which)))
    cells = {(r.cell_lat, r.cell_lon): r.crashes for r in density.collect()}
    assert_same_hotspots(found_hotspots(spark, cells), plain_hotspots(cells))


def test_higher_limit_never_gives_more_squares(spark, small_folder):
    crashes = jobs.clean_incident_rows(spark, small_folder).cache()
    placed = incidents.without_zero_position(crashes).count()
    sizes = []
    for limit in (0, 3, 20, 10**6):
        squares = hotspots.adaptive_incident_grid(crashes, limit).collect()
        assert sum(s.crashes for s in squares) == placed
        assert all(s.crashes <= limit or s.side == hotspots.SMALLEST_SIDE for s in squares)
        sizes.append(len(squares))
    assert sizes == sorted(sizes, reverse=True)


def test_ranges_hold_the_middle_of_all_redraws(spark, small_folder):
    fact = jobs.fact(spark, small_folder).where("date is not null").cache()
    rows = {(r.snow_class, r.measure): r for r in intervals.measure_intervals(fact).collect()}
    again = intervals.measure_intervals(fact.repartition(5, "hours")).collect()
    assert {(r.snow_class, r.measure): r for r in again} == rows
    expected = {r.snow_class: r for r in measures.snow_comparison(fact).collect()}
    assert {name for name, _ in rows} == {*expected, "all"}
    for (name, measure), row in rows.items():
        if name != "all":
            assert row.days == expected[name].days and row.value == pytest.approx(expected[name][measure])

    days = fact.groupBy("date").agg(F.sum("veh_count"), F.count("veh_count"), F.max("total_incidents")).collect()
    table = np.array([[volume or 0, counted, crashes or 0] for _, volume, counted, crashes in days], dtype=float)
    picks = np.random.default_rng(1).integers(len(table), size=(20_000, len(table)))
    volume, counted, crashes = (table[:, i][picks].sum(axis=1) for i in range(3))
    for measure, values in (("avg_daily_volume", volume / len(table)), ("avg_hourly_volume", volume / counted),
                            ("avg_incidents_per_day", crashes / len(table))):
        row = rows["all", measure]
        assert (values < row.low).mean() <= 0.05 and (values <= row.low).mean() >= 0.01
        assert (values > row.high).mean() <= 0.05 and (values >= row.high).mean() >= 0.01


def test_no_days_give_no_ranges(spark, small_folder):
    assert intervals.measure_intervals(jobs.fact(spark, small_folder).where("false")).collect() == []
