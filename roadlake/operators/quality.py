"""Data-quality profiles and checks.  Each profile scans its input once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from roadlake import schemas
from roadlake.functions.columns import (
    crash_day,
    crash_hour,
    date_from_parts,
    day_of_week,
    expand_year,
    integrity_pct,
    is_geolocated,
    DIGITS_ONLY,
)
from roadlake.operators.datasets import PERIOD_2020, hourly_traffic, normalize_period, stations_with_traffic
from roadlake.operators.joins import lookup_join


def _null_counts(df: DataFrame, rows_where=None) -> list:
    cond = (lambda c: F.col(f"`{c}`").isNull()) if rows_where is None else (
        lambda c: F.col(f"`{c}`").isNull() & rows_where
    )
    return [F.count_if(cond(c)).alias(c) for c in df.columns]


def null_profile(df: DataFrame) -> DataFrame:
    """NULL count per column, in schema order, from one aggregate.  NaN and '' are not NULL."""
    counts = df.agg(*_null_counts(df))
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("null_count")) for c in df.columns])
    )
    return counts.select(stacked.alias("p")).select("p.column_name", "p.null_count")


def integrity_summary(df: DataFrame) -> DataFrame:
    """Rows, NULL cells, the integrity score, the share of complete rows and whether NULLs need treatment.

    The integrity score divides NULL cells by rows, so it can be negative; both
    percentages are NULL for an empty table.
    """
    nulls = [F.col(f"`{c}`").isNull().cast("long") for c in df.columns]
    cells = sum(nulls[1:], nulls[0]) if nulls else F.lit(0)
    summary = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum(cells), F.lit(0)).cast("long").alias("null_cells"),
        F.count_if(cells == 0).alias("complete_rows"),
    )
    return summary.select(
        "row_count",
        "null_cells",
        integrity_pct("null_cells", "row_count").alias("integrity_pct"),
        (F.try_divide(F.col("complete_rows").cast("double") * 100.0, F.col("row_count").cast("double"))).alias(
            "complete_row_pct"
        ),
        (F.col("null_cells") > 0).alias("needs_treatment"),
    )


def profile_metrics(df: DataFrame) -> list:
    """Aggregates that give a table's NULL profile and integrity summary in one pass.

    Suited to ``DataFrame.observe``: attached to a dataset that is being
    written, they are computed while the rows stream to the sink.
    """
    nulls = [F.col(f"`{c}`").isNull().cast("long") for c in df.columns]
    cells = sum(nulls[1:], nulls[0]) if nulls else F.lit(0)
    return [
        F.count(F.lit(1)).alias("__rows"),
        F.count_if(cells == 0).alias("__complete_rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"__null_{i}") for i, c in enumerate(df.columns)],
    ]


def profiles_from_metrics(spark, columns: list[str], metrics: dict) -> tuple[DataFrame, DataFrame]:
    """The NULL profile and the integrity summary built from :func:`profile_metrics` values."""
    rows = int(metrics.get("__rows") or 0)
    counts = [int(metrics.get(f"__null_{i}") or 0) for i in range(len(columns))]
    nulls = spark.createDataFrame(list(zip(columns, counts)), "column_name string, null_count bigint")
    cells = sum(counts)
    integrity = None if rows == 0 else 100.0 - cells * 100.0 / rows
    complete = None if rows == 0 else int(metrics.get("__complete_rows") or 0) * 100.0 / rows
    summary = spark.createDataFrame(
        [(rows, cells, integrity, complete, cells > 0)],
        "row_count bigint, null_cells bigint, integrity_pct double, complete_row_pct double, needs_treatment boolean",
    )
    return nulls, summary


def count_copies(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The distinct rows (or ``keys``) with ``n_copies``; NULLs equal.

    Copies are added up in each task before the shuffle, so a row repeated
    without bound reaches its final task as one row per earlier task.
    """
    return df.groupBy(*(keys or df.columns)).agg(F.count(F.lit(1)).alias("n_copies"))


# Rows that one task counts at once, and rows looked at to find those with a great many copies.
COUNTED_ROWS, SAMPLED_ROWS = 1_000_000, 10_000


def duplicate_report(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Rows (or ``keys``) occurring more than once, with their number of copies; NULLs equal.

    A task keeps all distinct rows that it counts, and a well compressed file
    may hold tens of millions.  The rows of large tables are therefore dealt to
    more tasks first, all copies of a row to the same one.  Rows with so many
    copies that they would hold up their task are few: their copies are added
    up where they are read.  A sample tells which rows those may be; it decides
    where a row is counted, and every row is.
    """
    rows, columns = df.count(), keys or df.columns
    tasks = rows // COUNTED_ROWS
    if tasks <= 1:
        return count_copies(df, keys).where(F.col("n_copies") > 1)
    row_hash = F.xxhash64(*columns)
    sampled = df.where(F.rand(0) < SAMPLED_ROWS / rows).groupBy(row_hash.alias("row")).count()
    frequent = [row["row"] for row in sampled.where("count > 2").collect()]
    copies = count_copies(df.where(~row_hash.isin(frequent)).select(*columns).repartition(tasks, *columns), keys)
    if frequent:
        copies = copies.unionByName(count_copies(df.where(row_hash.isin(frequent)), keys))
    return copies.where(F.col("n_copies") > 1)


def volume_reconciliation(
    lane_counts: DataFrame, stations: DataFrame, weather: DataFrame, state_cd: int = 36
) -> DataFrame:
    """Counted vehicles from the raw feed to the fact, with what each step loses or counts again.

    A station registered at several positions and a repeated weather day
    repeat their rows in the joins, so the hourly traffic is added up by
    station and day and multiplied by the number of matches; no join is
    carried out row by row.  The daily crash totals have one row per date and
    neither lose nor repeat anything.
    """
    def volume(weight=F.lit(1)):
        return F.coalesce(F.sum(F.coalesce("veh_count", F.lit(0)) * weight), F.lit(0))

    def rows(weight):
        return F.coalesce(F.sum(F.col("rows") * weight), F.lit(0))

    none, unknown = F.lit(0).cast("long"), F.lit(None).cast("long")
    other_state = (~F.col("state_cd").eqNullSafe(F.lit(state_cd))).cast("long")
    raw = lane_counts.agg(F.count(F.lit(1)).alias("rows"), volume().alias("volume"), volume(other_state).alias("other"))
    places = stations.where(is_geolocated()).groupBy("station_id").agg(F.count(F.lit(1)).alias("places"))
    reports = weather.groupBy("date").agg(F.count(F.lit(1)).alias("reports"))
    days = hourly_traffic(lane_counts, state_cd).groupBy("station_id", "date").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("veh_count").alias("veh_count")
    )
    matched = lookup_join(lookup_join(days, places, "station_id"), reports, "date")
    p, w = F.coalesce("places", F.lit(0)), F.coalesce("reports", F.lit(1))
    traffic = matched.agg(
        rows(F.lit(1)).alias("rows"), volume().alias("volume"),
        rows(p).alias("located_rows"), volume(p).alias("located"),
        volume((p == 0).cast("long")).alias("unlocated"), volume(F.greatest(p - 1, F.lit(0))).alias("located_again"),
        rows(p * w).alias("fact_rows"), volume(p * w).alias("fact"), volume(p * (w - 1)).alias("weather_again"),
    )

    def steps(totals: DataFrame, *values) -> DataFrame:
        names = ("step", "dataset", "row_count", "volume", "lost_volume", "added_volume")
        structs = []
        for step, dataset, *figures in values:
            row = [F.lit(step), F.lit(dataset), *[F.col(f) if isinstance(f, str) else f for f in figures]]
            structs.append(F.struct(*[column.alias(name) for column, name in zip(row, names)]))
        return totals.select(F.inline(F.array(*structs)))

    found = steps(
        raw,
        (1, "lane_counts", "rows", "volume", unknown, unknown),
        (2, "clean_traffic", unknown, unknown, "other", none),
    ).unionByName(steps(
        traffic,
        (2, "clean_traffic", "rows", "volume", unknown, unknown),
        (3, "join_traffic_stations", "located_rows", "located", "unlocated", "located_again"),
        (4, "join_traffic_weather", "fact_rows", "fact", none, "weather_again"),
        (5, "build_mobility_fact", "fact_rows", "fact", none, none),
    ))
    # The second step's rows and its loss come from different totals.
    figures = ("row_count", "volume", "lost_volume", "added_volume")
    return found.groupBy("step", "dataset").agg(*[F.max(figure).alias(figure) for figure in figures])


def null_profile_before_after(rows: DataFrame, keep=None) -> DataFrame:
    """NULLs per column before and after a row filter (default: both coordinates present), one aggregate."""
    keep = is_geolocated() if keep is None else keep
    aggs = [F.count(F.lit(1)).alias("__rows_before"), F.count_if(keep).alias("__rows_after")]
    for c in rows.columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"b__{c}"))
        aggs.append(F.count_if(F.col(c).isNull() & keep).alias(f"a__{c}"))
    counts = rows.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"b__{c}").alias("nulls_before"),
                    F.col(f"a__{c}").alias("nulls_after"),
                )
                for c in rows.columns
            ]
        )
    )
    return counts.select(stacked.alias("p"), "__rows_before", "__rows_after").select(
        "p.column_name",
        "p.nulls_before",
        "p.nulls_after",
        F.col("__rows_before").alias("rows_before"),
        F.col("__rows_after").alias("rows_after"),
    )


def station_coverage(traffic: DataFrame, stations: DataFrame) -> DataFrame:
    """Distinct stations with traffic, those with coordinates, and the share the coordinate filter loses.

    A NULL station id counts as one station, as a distinct count of rows does.
    """
    joined = stations_with_traffic(traffic, stations)
    per_station = joined.groupBy("station_id").agg(F.max(is_geolocated().cast("int")).alias("geo"))
    counts = per_station.agg(
        F.count(F.lit(1)).alias("stations_with_traffic"),
        F.count_if(F.col("station_id").isNotNull() & (F.col("geo") == 1)).alias("stations_geolocated"),
    )
    return counts.select(
        "stations_with_traffic",
        "stations_geolocated",
        F.try_divide(
            (F.col("stations_with_traffic") - F.col("stations_geolocated")).cast("double") * 100.0,
            F.col("stations_with_traffic").cast("double"),
        ).alias("excluded_pct"),
    )


def feed_summary(lane_counts: DataFrame) -> DataFrame:
    """Row count and the distinct states and years of a landed traffic feed, as comma lists.

    Values are made distinct by a partial aggregate before being listed, so
    the lists hold one entry per state or year, never one per row.
    """
    keyed = lane_counts.groupBy("state_cd", "year").agg(F.count(F.lit(1)).alias("n"))
    return keyed.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("row_count"),
        F.array_join(
            F.transform(F.array_sort(F.collect_set("state_cd")), lambda x: x.cast("string")), ","
        ).alias("states"),
        F.array_join(F.transform(F.array_sort(F.collect_set("year")), lambda x: x.cast("string")), ",").alias(
            "years"
        ),
    )


def collision_feed_summary(collisions: DataFrame) -> DataFrame:
    """Row count and the distinct crash-day years of a landed collision feed, as a comma list."""
    keyed = collisions.groupBy(F.year(crash_day("crash_date")).alias("year")).agg(F.count(F.lit(1)).alias("n"))
    return keyed.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("row_count"),
        F.array_join(F.transform(F.array_sort(F.collect_set("year")), lambda x: x.cast("string")), ",").alias(
            "years"
        ),
    )


def preview(traffic: DataFrame, n: int = 5) -> DataFrame:
    """The first n processed traffic rows in chronological station order, with rank 1..n."""
    # The feed's weekday columns complete the key, so ranks never depend on task order.
    keys = ("station_id", "date", "hours", "rural_urban", "year", "month", "day", "day_of_week", "week_day")
    order = [F.col(c).asc_nulls_first() for c in keys]
    top = traffic.orderBy(*order).limit(n)
    # The window runs over at most n rows, after the limit.
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias("rank"), *schemas.TRAFFIC_COLUMNS)


def station_position_conflicts(stations: DataFrame) -> DataFrame:
    """Station ids listed in more than one registry row, with their rows and distinct positions."""
    per_pos = stations.where(F.col("station_id").isNotNull()).groupBy("station_id", "latitude", "longitude").agg(
        F.count(F.lit(1)).alias("n")
    )
    out = per_pos.groupBy("station_id").agg(
        F.sum("n").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_positions")
    )
    return out.where(F.col("n_rows") > 1)


def join_key_fanout(stations: DataFrame, weather: DataFrame, traffic: DataFrame) -> DataFrame:
    """Lookup keys that repeat and so multiply fact rows, with how many traffic rows carry them.

    Traffic is scanned once: its station-day counts are emitted once per side
    (the station id and the date as text) and summed per key, then matched to
    the repeated keys of both lookups.
    """
    st = (
        stations.where(is_geolocated() & F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(F.lit("stations").alias("side"), F.col("station_id").cast("string").alias("key_value"), "copies")
    )
    wx = (
        weather.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(F.lit("weather").alias("side"), F.date_format("date", "yyyy-MM-dd").alias("key_value"), "copies")
    )
    per_key = traffic.groupBy("station_id", "date").agg(F.count(F.lit(1)).alias("n"))
    sides = F.explode(
        F.array(
            F.struct(F.lit("stations").alias("side"), F.col("station_id").cast("string").alias("key_value")),
            F.struct(F.lit("weather").alias("side"), F.date_format("date", "yyyy-MM-dd").alias("key_value")),
        )
    )
    carried = (
        per_key.select(sides.alias("k"), "n")
        .where(F.col("k.key_value").isNotNull())
        .groupBy(F.col("k.side").alias("side"), F.col("k.key_value").alias("key_value"))
        .agg(F.sum("n").alias("affected_rows"))
    )
    return st.unionByName(wx).join(carried, ["side", "key_value"], "left").select(
        "side", "key_value", "copies", F.coalesce("affected_rows", F.lit(0)).cast("long").alias("affected_rows")
    )


def unmatched_traffic_stations(traffic: DataFrame, stations: DataFrame) -> DataFrame:
    """Stations with traffic but no geolocated registry row, with the reason and the volume lost."""
    per_station = (
        traffic.where(F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("station_hours"), F.sum("veh_count").alias("total_volume"))
    )
    registry = (
        stations.where(F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(F.max(is_geolocated().cast("int")).alias("geo"))
    )
    joined = per_station.join(registry, "station_id", "left")
    return joined.where(F.col("geo").isNull() | (F.col("geo") == 0)).select(
        "station_id",
        F.when(F.col("geo").isNull(), "not_registered").otherwise("no_coordinates").alias("reason"),
        "station_hours",
        "total_volume",
    )


def calendar(spark, period=PERIOD_2020) -> DataFrame:
    """One row per date of an inclusive period (derived from the parameters only)."""
    start, end = normalize_period(period)
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("date")
    )


def weather_gap_report(weather: DataFrame, period=PERIOD_2020) -> DataFrame:
    """Dates of the period whose weather is missing (copies 0) or repeated (copies > 1)."""
    counts = weather.groupBy("date").agg(F.count(F.lit(1)).alias("copies"))
    days = calendar(weather.sparkSession, period)
    joined = days.join(counts, "date", "left").select("date", F.coalesce("copies", F.lit(0)).alias("copies"))
    return joined.where(F.col("copies") != 1).select(
        "date", F.when(F.col("copies") == 0, "missing").otherwise("repeated").alias("status"), "copies"
    )


def station_day_completeness(traffic: DataFrame) -> DataFrame:
    """Station-days reporting fewer than 24 distinct valid hours, with the hours missing."""
    rows = traffic.where(F.col("station_id").isNotNull() & F.col("date").isNotNull())
    valid_hour = F.when(F.col("hours").between(0, 23), F.col("hours"))
    per_day = rows.groupBy("station_id", "date").agg(F.count_distinct(valid_hour).alias("hours_reported"))
    return per_day.where(F.col("hours_reported") < 24).withColumn(
        "missing_hours", F.lit(24) - F.col("hours_reported")
    )


def station_registry_summary(count_stations: DataFrame) -> DataFrame:
    """Per state as written: records, distinct station texts, geolocated ones and non-numeric ones."""
    per_id = count_stations.groupBy("state", "station_id").agg(
        F.count(F.lit(1)).alias("records"), F.max(is_geolocated().cast("int")).alias("geo")
    )
    numeric = F.col("station_id").rlike(DIGITS_ONLY)
    return per_id.groupBy("state").agg(
        F.sum("records").cast("long").alias("records"),
        F.count("station_id").alias("stations"),
        F.count_if(F.col("station_id").isNotNull() & (F.col("geo") == 1)).alias("geolocated"),
        F.count_if(F.col("station_id").isNotNull() & ~numeric).alias("non_numeric"),
    )


# --- rule checks with quarantine -------------------------------------------

LANE_COUNT_RULES = (
    "station_id_null",
    "hours_invalid",
    "date_invalid",
    "veh_count_invalid",
    "state_other",
    "weekday_mismatch",
)


def lane_count_rule_flags(lane_counts: DataFrame, state_cd: int = 36) -> dict:
    d = date_from_parts(expand_year("year"), "month", "day")
    return {
        "station_id_null": F.col("station_id").isNull(),
        "hours_invalid": F.col("hours").isNull() | ~F.col("hours").between(0, 23),
        "date_invalid": d.isNull(),
        "veh_count_invalid": F.col("veh_count").isNull() | (F.col("veh_count") < 0),
        "state_other": F.col("state_cd").isNull() | (F.col("state_cd") != state_cd),
        "weekday_mismatch": d.isNotNull() & (day_of_week(d) != F.col("day_of_week")),
    }


COLLISION_RULES = (
    "date_invalid",
    "date_outside_period",
    "time_invalid",
    "no_position",
    "zero_position",
    "casualties_invalid",
    "repeated_id",
)


def collision_rule_flags(collisions: DataFrame, period=PERIOD_2020) -> tuple[DataFrame, dict]:
    start, end = normalize_period(period)
    day = crash_day("crash_date")
    inj, kil = F.col("number_of_persons_injured"), F.col("number_of_persons_killed")
    repeated = count_copies(collisions, ["collision_id"]).where(F.col("n_copies") > 1)
    repeated = repeated.withColumnRenamed("n_copies", "__id_rows")
    with_copies = lookup_join(collisions, repeated, "collision_id").select(*collisions.columns, "__id_rows")
    flags = {
        "date_invalid": day.isNull(),
        "date_outside_period": day.isNotNull() & ~day.between(F.lit(start), F.lit(end)),
        "time_invalid": crash_hour("crash_time").isNull(),
        "no_position": F.col("latitude").isNull() | F.col("longitude").isNull(),
        "zero_position": (F.col("latitude") == 0) & (F.col("longitude") == 0),
        "casualties_invalid": inj.isNull() | (inj < 0) | kil.isNull() | (kil < 0),
        "repeated_id": F.col("__id_rows").isNotNull(),
    }
    return with_copies, flags


def with_rule_names(df: DataFrame, flags: dict) -> DataFrame:
    """Each row with the array of rule names it breaks (``failed_rules``)."""
    names = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in flags.items()]),
        lambda x: x.isNotNull(),
    )
    return df.withColumn("failed_rules", names)


def quarantine_rows(df: DataFrame, flags: dict) -> DataFrame:
    """Rows breaking at least one rule, with their rule names.

    Rows are kept by the OR of the rule conditions (plain generated code) and
    only the kept rows get their list of rule names.
    """
    conds = [F.coalesce(c, F.lit(False)) for c in flags.values()]
    any_failed = conds[0]
    for c in conds[1:]:
        any_failed = any_failed | c
    tagged = with_rule_names(df.where(any_failed), flags)
    return tagged.drop(*[c for c in tagged.columns if c.startswith("__")])


def counts_from_quarantine(quarantine: DataFrame, rules) -> DataFrame:
    """Rule counts read from a written quarantine: its rows are exactly the failing ones."""
    per_rule = quarantine.select(F.explode("failed_rules").alias("rule")).groupBy("rule").agg(
        F.count(F.lit(1)).alias("failing_rows")
    )
    names = F.explode(F.array(*[F.lit(r) for r in rules])).alias("rule")
    all_rules = quarantine.sparkSession.range(1).select(names)
    return all_rules.join(per_rule, "rule", "left").select(
        "rule", F.coalesce("failing_rows", F.lit(0)).cast("long").alias("failing_rows")
    )
