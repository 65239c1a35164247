"""Long-run figures of single counters: yearly average traffic, trends, stuck lanes and daily patterns."""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from roadlake.functions.columns import date_from_parts, day_of_week, expand_year
from roadlake.operators.datasets import PERIOD_2020, filter_state_code, normalize_period

HOURS = 24


def annual_average_daily_traffic(daily_volume: DataFrame, period=PERIOD_2020) -> DataFrame:
    """Each station's average daily traffic, in which every month and weekday weighs the same.

    Only days with all 24 hours count.  Volumes are averaged per month and
    weekday, then over the months of each weekday, then over the weekdays, so
    a month with many counted days does not pull the figure.
    """
    start, end = normalize_period(period)
    full = daily_volume.where(
        F.col("date").between(start, end) & (F.col("hours_reported") == HOURS) & F.col("daily_volume").isNotNull()
    )
    by_month = full.groupBy(
        "station_id", F.trunc("date", "month").alias("month"), day_of_week("date").alias("dow")
    ).agg(F.avg("daily_volume").alias("volume"), F.count("*").alias("days"))
    by_weekday = by_month.groupBy("station_id", "dow").agg(
        F.avg("volume").alias("volume"), F.sum("days").alias("days"), F.count("*").alias("months")
    )
    return by_weekday.groupBy("station_id").agg(
        F.sum("days").alias("days"), F.sum("months").alias("month_weekdays"), F.avg("volume").alias("aadt")
    )


def steady_periods(volumes: np.ndarray, shortest: int = 7) -> list[int]:
    """Where the periods of a series begin that cost least: their spreads and a price for each cut.

    A spread is the sum of squared distances from the period's mean.  A cut
    costs ``3 ln(n) / n`` of the whole series' spread.  Of equally good
    choices the one with fewer, then with earlier cuts is taken.
    """
    n = len(volumes)
    if n < 2 * shortest:
        return [0]
    centred = volumes.astype(np.float64) - round(float(np.mean(volumes)))
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))

    def spreads(start: int, ends: np.ndarray) -> np.ndarray:
        return squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)

    whole = float(spreads(0, np.array([n]))[0])
    price, equal = 3 * math.log(n) / n * whole, 1e-12 * float(squares[n])
    # For each place the least cost of all that follows, its number of periods and where the next one begins.
    cost, periods, following = np.zeros(n + 1), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = -price
    for start in range(n - shortest, -1, -1):
        ends = np.arange(start + shortest, n + 1)
        ends = ends[(ends == n) | (ends <= n - shortest)]
        costs = spreads(start, ends) + price + cost[ends]
        best = ends[costs <= costs.min() + equal]
        end = best[np.argmin(periods[best])]
        cost[start], periods[start], following[start] = costs.min(), periods[end] + 1, end
    begins = [0]
    while following[begins[-1]] < n:
        begins.append(int(following[begins[-1]]))
    return begins


def station_change_points(daily_volume: DataFrame, shortest: int = 7, period=PERIOD_2020) -> DataFrame:
    """Each station's year cut into steady periods, with the change of the mean daily volume at each cut.

    Only days with all 24 hours count; a station has one row for each of them,
    so its whole series is small.
    """
    start, end = normalize_period(period)
    full = daily_volume.where(
        F.col("date").between(start, end) & (F.col("hours_reported") == HOURS) & F.col("daily_volume").isNotNull()
    )

    def cut(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("date")
        volumes = days["daily_volume"].to_numpy()
        begins = steady_periods(volumes, shortest)
        ends = [*begins[1:], len(days)]
        means = [float(volumes[a:b].sum()) / (b - a) for a, b in zip(begins, ends, strict=True)]
        changes = [100 * (after / before - 1) if before else None for before, after in zip(means[:-1], means[1:], strict=True)]
        return pd.DataFrame({
            "station_id": days["station_id"].iloc[0], "start_date": days["date"].iloc[begins].to_numpy(),
            "end_date": days["date"].iloc[[b - 1 for b in ends]].to_numpy(), "days": np.subtract(ends, begins),
            "mean_volume": means, "change_pct": pd.array([None, *changes], "Float64"),
        })

    # Executors need not have this module.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    schema = "station_id long, start_date date, end_date date, days long, mean_volume double, change_pct double"
    return full.select("station_id", "date", "daily_volume").groupBy("station_id").applyInPandas(cut, schema)


def station_volume_trend(daily_volume: DataFrame, period=PERIOD_2020) -> DataFrame:
    """Least-squares slope of each station's daily volume, in vehicles per calendar day."""
    start, end = normalize_period(period)
    days = daily_volume.where(F.col("date").between(start, end) & F.col("daily_volume").isNotNull())
    slope = F.regr_slope(F.col("daily_volume").cast("double"), F.datediff("date", F.lit(start)).cast("double"))
    return days.groupBy("station_id").agg(
        F.count("*").alias("days"), F.avg("daily_volume").alias("mean_volume"), slope.alias("slope")
    )


def stuck_counter_runs(lane_counts: DataFrame, min_hours: int = 4, state_cd: int = 36) -> DataFrame:
    """Runs of at least ``min_hours`` successive hours in which a lane reports the same count.

    Partial counts of a lane and hour are added first.  Among the hours with
    one count, the hour's number less its rank stays the same for as long as no
    hour is missing, which names the run without comparing neighbours.
    """
    lane = ["station_id", "direction", "lane"]
    hours = filter_state_code(lane_counts, state_cd).select(
        *lane, date_from_parts(expand_year("year"), "month", "day").alias("date"), "hours", "veh_count"
    ).where(F.col("hours").between(0, HOURS - 1)).na.drop(subset=[*lane, "date"])
    counts = hours.groupBy(*lane, "date", "hours").agg(F.sum("veh_count").alias("hourly_count"))
    same_count = Window.partitionBy(*lane, "hourly_count").orderBy("date", "hours")
    number = F.unix_date("date").cast("long") * HOURS + F.col("hours")
    runs = counts.where(F.col("hourly_count").isNotNull()).withColumn("run", number - F.row_number().over(same_count))
    return (
        runs.groupBy(*lane, "hourly_count", "run")
        .agg(F.min(F.struct("date", "hours")).alias("first"), F.count("*").alias("run_hours"))
        .where(F.col("run_hours") >= min_hours)
        .select(
            *lane, F.col("first.date").alias("start_date"), F.col("first.hours").alias("start_hour"),
            "run_hours", "hourly_count",
        )
    )


# --- stations with alike daily patterns ---------------------------------------------


def hourly_shares(traffic: DataFrame) -> DataFrame:
    """``station_id`` and ``shares``: how each station's volume spreads over the 24 hours of the day."""
    in_hour = [F.coalesce(F.sum(F.when(F.col("hours") == h, F.col("veh_count"))), F.lit(0)) for h in range(HOURS)]
    rows = traffic.where(F.col("station_id").isNotNull() & F.col("hours").between(0, HOURS - 1))
    sums = rows.groupBy("station_id").agg(F.sum("veh_count").alias("total"), F.array(*in_hour).alias("volumes"))
    return sums.where(F.col("total") > 0).select(
        "station_id", F.transform("volumes", lambda v: v / F.col("total")).alias("shares")
    )


def _distance(shares: Column, centre: list[float]) -> Column:
    squares = F.zip_with(shares, F.array(*map(F.lit, centre)), lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, square: total + square))


def _nearest(profiles: DataFrame, centres: list[list[float]]) -> DataFrame:
    """``profiles`` with ``near``: the distance and the number (from 1) of the nearest centre."""
    options = [F.struct(_distance(F.col("shares"), c).alias("distance"), F.lit(i).alias("group"))
               for i, c in enumerate(centres, 1)]
    return profiles.withColumn("near", F.array_min(F.array(*options)))


def _farthest(profiles: DataFrame, centres: list[list[float]]) -> Row | None:
    """The profile that lies farthest from its nearest centre."""
    return _nearest(profiles, centres).orderBy(F.desc("near.distance"), "station_id").first()


def station_pattern_groups(traffic: DataFrame, k: int = 4, settled: float = 1e-9) -> DataFrame:
    """Stations in ``k`` groups by how their traffic spreads over the day.

    The first centres are profiles that lie far apart; then each station joins
    its nearest centre and the centres move to their groups' means, until they
    stay.  Only the ``k`` centres of 24 numbers pass through the driver.  With
    fewer different profiles than ``k`` there are as many groups as profiles.
    """
    profiles = hourly_shares(traffic).checkpoint()
    first = profiles.orderBy("station_id").first()
    if first is None:
        return profiles.selectExpr("station_id", "1 AS group_id", "0L AS group_size", "0D AS distance")
    centres = [first["shares"]]
    while len(centres) < k and (far := _farthest(profiles, centres))["near"]["distance"] > settled:
        centres.append(far["shares"])

    means = F.array(*[F.avg(F.col("shares")[h]) for h in range(HOURS)])
    moved = True
    while moved:
        groups = _nearest(profiles, centres).groupBy("near.group").agg(means.alias("mean")).collect()
        found = {row["group"]: row["mean"] for row in groups}
        new = [found[i] for i in sorted(found)]
        while len(new) < len(centres):
            # A group that lost all its stations starts again at the station that fits its own group least.
            new.append(_farthest(profiles, new)["shares"])
        moved = any(abs(a - b) > settled for old, now in zip(centres, new) for a, b in zip(old, now))
        centres = new
    grouped = _nearest(profiles, centres).select("station_id", F.col("near.group").alias("group_id"), "near.distance")
    # At most k rows.
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return grouped.join(F.broadcast(sizes), "group_id").select("station_id", "group_id", "group_size", "distance")
