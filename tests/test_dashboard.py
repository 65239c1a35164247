"""The dashboard's summary, steady periods and recovery after crashes, against slower plain versions."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from roadlake.functions.columns import  precipitation_intensity
from roadlake.operators import  trends


def test_steady_periods_cost_least():
    rng = np.random.default_rng(5)
    for case in range(60):
        n = int(rng.integers(1, 15))
        volumes = rng.integers(0, 4 if case % 2 else 50, n) + np.where(np.arange(n) > n // 2, 30 * (case % 3), 0)

        def spread(part):
            return float(((part - part.mean()) ** 2).sum())

        options = []
        for cuts in itertools.chain.from_iterable(itertools.combinations(range(3, n - 2), k) for k in range(4)):
            bounds = [0, *cuts, n]
            if len(cuts) == 0 or (n >= 6 and min(np.diff(bounds)) >= 3):
                cost = sum(spread(volumes[a:b]) for a, b in itertools.pairwise(bounds)) + len(cuts) * 3 * math.log(n) / n * spread(volumes)
                options.append((round(cost, 7), len(cuts), list(cuts)))
        assert trends.steady_periods(volumes, 3) == [0, *min(options)[2]]


def test_station_change_points(spark):
    # Made-up counts: a drop on 1 March, a day with missing hours, a station that counts nothing, a short series.
    day = dt.date(2020, 1, 1)
    rows = [(1, day + dt.timedelta(i), 1000 + i % 3 if i < 60 else 400 + i % 3, 24) for i in range(120)]
    rows += [(1, dt.date(2020, 7, 1), 5, 23), (1, dt.date(2019, 12, 31), 5, 24), (1, dt.date(2020, 7, 2), None, 24)]
    rows += [(2, day + dt.timedelta(i), 0, 24) for i in range(30)] + [(3, day, 7, 24)]
    table = spark.createDataFrame(rows, "station_id long, date date, daily_volume long, hours_reported long")
    found = sorted(map(tuple, trends.station_change_points(table).collect()))
    assert found == [
        (1, day, dt.date(2020, 2, 29), 60, 1001.0, None),
        (1, dt.date(2020, 3, 1), dt.date(2020, 4, 29), 60, 401.0, pytest.approx(100 * (401 / 1001 - 1))),
        (2, day, dt.date(2020, 1, 30), 30, 0.0, None), (3, day, day, 1, 7.0, None),
    ]
