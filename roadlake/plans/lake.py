"""Building the layered lake: raw, processed and curated Parquet datasets, exports and a quality table.

Every dataset is written by its own Spark job, read back by the next step
(which also cuts the lineage), and measured while it is written with
``DataFrame.observe`` so the row and NULL-cell counts cost no extra scan.

Every write of a dataset makes a new version in a folder of its own.  Only
when it is complete does the dataset's marker name it, so a failed build
leaves the earlier version readable, and so do running queries on it.  The
marker also carries the build key of the feeds and parameters: a resumed build
redoes exactly the datasets without a version for the current key.  Versions
no longer named stay until the owner of the lake removes them.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake import schemas
from roadlake.functions.columns import crash_time_order
from roadlake.operators import datasets as ds
from roadlake.operators import quality as qa
from roadlake.sources.feeds import Feeds, bind_by_name
from roadlake.sources.sinks import dataset_path, export_csv, files_side_by_side, partitioned_writer, read_csv_export
from roadlake.sources.weather import location_weather

LAKE_ROOT_CONF = "spark.roadlake.lake.root"


def lake_root(spark: SparkSession, name: str = "lake") -> str:
    """The lake folder: the session setting ``spark.roadlake.lake.root``, else a folder under the
    cluster's shared checkpoint directory (``spark.checkpoint.dir``)."""
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    if root:
        return root
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError(f"set {LAKE_ROOT_CONF} or spark.checkpoint.dir to a shared folder for the lake")
    return os.path.join(base, "roadlake", name)


@dataclass
class LakeParams:
    """Region and period of a build."""

    state: str = "NY"
    state_cd: int = 36
    period: tuple = ds.PERIOD_2020
    weather_location_id: int = 1

    def as_dict(self) -> dict:
        start, end = ds.normalize_period(self.period)
        return {
            "state": self.state,
            "state_cd": self.state_cd,
            "period": [start.isoformat(), end.isoformat()],
            "weather_location_id": self.weather_location_id,
        }


def _filesystem(spark: SparkSession, path: str):
    """The Hadoop FileSystem of ``path`` as configured for the session (local, HDFS or object store).

    Markers are a few bytes each; writing them through the session's file
    system takes milliseconds, where a Spark write job takes a second.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Create or replace a small text file (a marker) in one call, without a Spark job."""
    fs, hpath = _filesystem(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_small_file(spark: SparkSession, path: str) -> str | None:
    """Text of a small file, or None when it does not exist."""
    fs, hpath = _filesystem(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the session's file system."""
    fs, hpath = _filesystem(spark, path)
    return bool(fs.exists(hpath))


def null_cells_expr(df: DataFrame):
    nulls = [F.col(f"`{c}`").isNull().cast("long") for c in df.columns]
    return sum(nulls[1:], nulls[0]) if nulls else F.lit(0)


def write_observed(df: DataFrame, path: str, partition_by: tuple = (), in_order: bool = False) -> dict:
    """Write ``df`` as Parquet and return its row and NULL-cell counts, measured during the write.

    With ``partition_by`` the dataset is laid out in folders by those columns;
    ``in_order`` says that rows of one folder already lie together, so that
    they need no shuffle before the write.
    """
    obs = Observation()
    measured = df.observe(obs, F.count(F.lit(1)).alias("row_count"), F.sum(null_cells_expr(df)).alias("null_cells"))
    if partition_by:
        writer = measured.write.partitionBy(*partition_by) if in_order else partitioned_writer(measured, list(partition_by))
        with files_side_by_side(df.sparkSession):
            writer.mode("overwrite").parquet(path)
    else:
        measured.write.mode("overwrite").parquet(path)
    # Spark leaves out the parts of a plan that give no rows, and with them what they would have observed.
    if df.sparkSession.read.schema(df.schema).parquet(path).isEmpty():
        return {"row_count": 0, "null_cells": 0}
    got = obs.get
    return {"row_count": int(got.get("row_count") or 0), "null_cells": int(got.get("null_cells") or 0)}


# Station-hour datasets are laid out by month, so time slicers read only the months they need.
PARTITIONED_BY = {
    "processed/traffic": ("year", "month"),
    "curated/traffic_enriched": ("year", "month"),
    "curated/traffic_weather_enriched": ("year", "month"),
    "curated/traffic_weather_incidents": ("year", "month"),
}
# Read from a dataset with the same layout and joined to small lookups only, their rows come month by month.
IN_ORDER = {"curated/traffic_enriched", "curated/traffic_weather_enriched", "curated/traffic_weather_incidents"}


@dataclass
class Lake:
    """A lake folder and the build key of the feeds and parameters that fill it."""

    spark: SparkSession
    root: str
    build_key: str = ""
    results: dict = field(default_factory=dict)

    def _record(self, name: str) -> dict:
        text = read_small_file(self.spark, self._marker(name))
        return json.loads(text) if text else {}

    def path(self, name: str) -> str:
        """The folder of a dataset's or export's last complete version."""
        return os.path.join(self.root, name, self._record(name)["version"])

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new version of any dataset, e.g. ``curated/x`` or ``quality/y``, and return it read back.

        Readers see the last version until this one is complete, and those
        that have begun to read that one go on.
        """
        version = uuid.uuid4().hex
        df.write.parquet(os.path.join(self.root, name, version))
        self._set_marker(name, "complete", {"version": version}, df.schema)
        return self.read(name)

    def replace_csv(self, name: str, df: DataFrame, order_by: list) -> str:
        """Write a new version of a single-file CSV export and return its folder."""
        version = uuid.uuid4().hex
        export_csv(df, os.path.join(self.root, name, version), order_by=order_by)
        self._set_marker(name, "complete", {"version": version})
        return self.path(name)

    def read(self, name: str) -> DataFrame:
        """A dataset with the column order and types it was written with.

        Partition columns come back last and as integers from the folder
        names, so the schema recorded in the dataset's marker is reapplied.
        """
        path = self.path(name)
        reader = self.spark.read.option("basePath", path)
        schema = T.StructType.fromJson(json.loads(self._record(name)["schema"]))
        # An empty partitioned dataset has no file that could tell its schema.
        return reader.schema(schema).parquet(path).select(*[F.col(f"`{name}`") for name in schema.names])

    def _marker(self, name: str) -> str:
        return os.path.join(self.root, "_state", name.replace("/", "__") + ".json")

    def marker(self, name: str) -> dict | None:
        """The completion record of a dataset, or None when missing or not of this build."""
        record = self._record(name)
        if record.get("status") != "complete" or record.get("build_key") != self.build_key:
            return None
        return record

    def _set_marker(self, name: str, status: str, stats: dict, schema: T.StructType | None = None) -> None:
        record = {"build_key": self.build_key, "status": status, **stats}
        if schema is not None:
            record["schema"] = schema.json()
        write_small_file(self.spark, self._marker(name), json.dumps(record))

    def publish(self, name: str, df: DataFrame, resume: bool = False) -> dict:
        """Write a new version of a dataset unless a resumed build finds it complete; return its counts."""
        if resume:
            done = self.marker(name)
            if done is not None:
                stats = {"row_count": done["row_count"], "null_cells": done["null_cells"]}
                self.results[name] = stats
                return stats
        version = uuid.uuid4().hex
        path = os.path.join(dataset_path(self.root, *name.split("/", 1)), version)
        stats = write_observed(df, path, PARTITIONED_BY.get(name, ()), name in IN_ORDER)
        self._set_marker(name, "complete", {**stats, "version": version}, df.schema)
        self.results[name] = stats
        return stats


def read_dataset(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A dataset of a built lake, e.g. ``curated/traffic_weather_incidents`` (the fact).

    Measures and analyses accept it in place of a fact derived from the raw
    feeds, so dashboards read the published table instead of rebuilding it.
    """
    return Lake(spark, root).read(name)


FEED_NAMES = ("lane_counts", "count_stations", "weather_days", "weather_payloads", "collisions")


def build_key(feeds_folder: str, spark: SparkSession, params: LakeParams) -> str:
    """Fingerprint of the landed feeds and the parameters of a build.

    A feed counts as changed when its number of files, its bytes or the time
    of its last change differ; the file system adds these up itself.
    """
    feeds = []
    for name in FEED_NAMES:
        fs, path = _filesystem(spark, os.path.join(feeds_folder, f"{name}.parquet"))
        if fs.exists(path):
            total = fs.getContentSummary(path)
            changed = int(fs.getFileStatus(path).getModificationTime())
            feeds.append((name, int(total.getFileCount()), int(total.getLength()), changed))
    blob = json.dumps({"feeds": feeds, "params": params.as_dict()}, sort_keys=True)
    return hashlib.sha256(blob.encode()).hexdigest()


# --- landing steps ------------------------------------------------------------


def extract_traffic_feed(lane_counts: DataFrame, state_cd: int = 36) -> DataFrame:
    """Raw traffic: the feed rows of one state, unchanged, repeats kept."""
    return bind_by_name(lane_counts, schemas.LANE_COUNTS).where(F.col("state_cd") == F.lit(state_cd))


def extract_collision_feed(collisions: DataFrame, period=ds.PERIOD_2020) -> DataFrame:
    """Raw incidents: collision rows whose crash day lies in the period, unchanged."""
    from roadlake.functions.columns import crash_date_text_range, crash_day

    start, end = ds.normalize_period(period)
    rows = bind_by_name(collisions, schemas.COLLISIONS)
    return rows.where(
        crash_date_text_range("crash_date", start, end) & crash_day("crash_date").between(F.lit(start), F.lit(end))
    )


def extract_weather_feed(payloads: DataFrame, location_id: int = 1) -> DataFrame:
    """Raw weather: one location's days unpacked from its payload."""
    return location_weather(payloads, location_id)


DATASET_ORDER = (
    "raw/traffic",
    "raw/incidents",
    "raw/weather",
    "processed/traffic",
    "processed/stations",
    "processed/weather",
    "processed/incidents",
    "processed/incidents_daily",
    "curated/incidents_geospatial",
    "curated/traffic_enriched",
    "curated/traffic_weather_enriched",
    "curated/traffic_weather_incidents",
)

QUALITY_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("null_cells", T.LongType()),
        T.StructField("integrity_pct", T.DoubleType()),
    ]
)


def run_build(
    spark: SparkSession,
    feeds: Feeds,
    root: str,
    params: LakeParams | None = None,
    key: str = "",
    resume: bool = False,
) -> DataFrame:
    """Raw feeds to every layered dataset, both CSV exports and the quality table.

    Each step reads its inputs back from the lake, so a later failure leaves
    the earlier datasets intact and a resumed build can start from them.
    """
    params = params or LakeParams()
    lake = Lake(spark, root, key)
    period = params.period

    lake.publish("raw/traffic", extract_traffic_feed(feeds.lane_counts, params.state_cd), resume)
    lake.publish("raw/incidents", extract_collision_feed(feeds.collisions, period), resume)
    lake.publish("raw/weather", extract_weather_feed(feeds.weather_payloads, params.weather_location_id), resume)

    raw_traffic = lake.read("raw/traffic")
    lake.publish("processed/traffic", ds.hourly_traffic(raw_traffic, params.state_cd), resume)
    lake.publish("processed/stations", ds.station_registry(feeds.count_stations, params.state), resume)
    lake.publish("processed/weather", ds.daily_weather(feeds.weather_days), resume)
    lake.publish("processed/incidents", ds.incident_points(lake.read("raw/incidents"), period), resume)
    incidents = lake.read("processed/incidents")
    lake.publish("processed/incidents_daily", ds.daily_incidents(incidents), resume)
    lake.publish("curated/incidents_geospatial", incidents, resume)

    traffic, stations = lake.read("processed/traffic"), lake.read("processed/stations")
    lake.publish("curated/traffic_enriched", ds.geolocated_traffic(traffic, stations), resume)
    weather = lake.read("processed/weather")
    lake.publish(
        "curated/traffic_weather_enriched",
        ds.traffic_with_weather(lake.read("curated/traffic_enriched"), weather),
        resume,
    )
    lake.publish(
        "curated/traffic_weather_incidents",
        ds.mobility_fact(lake.read("curated/traffic_weather_enriched"), lake.read("processed/incidents_daily"), period),
        resume,
    )

    return publish_summaries(lake, resume)


def publish_summaries(lake: Lake, resume: bool = False) -> DataFrame:
    """Both CSV exports, the repeated join keys and the quality table of a lake whose datasets are all written."""
    geo_order = [F.col("date").asc_nulls_first(), crash_time_order("crash_time").asc_nulls_first()]
    _export_once(lake, "exports/incidents_geospatial_csv", lake.read("curated/incidents_geospatial"), geo_order, resume)
    _export_once(lake, "exports/fact_csv", lake.read("curated/traffic_weather_incidents"), fact_csv_order(), resume)

    # Repeated join keys of the lookups, which multiply fact rows.
    stations, weather, traffic = (lake.read(f"processed/{name}") for name in ("stations", "weather", "traffic"))
    lake.replace("quality/join_key_fanout", qa.join_key_fanout(stations, weather, traffic))

    rows = []
    for name in DATASET_ORDER:
        st = lake.results[name]
        pct = None if st["row_count"] == 0 else 100.0 - st["null_cells"] * 100.0 / st["row_count"]
        rows.append((name, st["row_count"], st["null_cells"], pct))
    return lake.replace("quality/datasets", lake.spark.createDataFrame(rows, QUALITY_SCHEMA).coalesce(1))


def fact_csv_order() -> list:
    """Export order of the fact: station, date, hour ascending with NULLs first."""
    return [F.col(c).asc_nulls_first() for c in ("station_id", "date", "hours")]


def _export_once(lake: Lake, name: str, df: DataFrame, order: list, resume: bool) -> None:
    if not (resume and lake.marker(name)):
        lake.replace_csv(name, df, order)


def build_lake(spark: SparkSession, feeds_folder: str, root: str, params: LakeParams | None = None,
               resume: bool = False) -> DataFrame:
    """Build (or, with ``resume``, finish) the lake at ``root`` from the feeds landed in ``feeds_folder``."""
    from roadlake.sources.feeds import load_feeds

    params = params or LakeParams()
    key = build_key(feeds_folder, spark, params)
    return run_build(spark, load_feeds(spark, feeds_folder), root, params, key, resume)


# --- partitioned hourly traffic -------------------------------------------------


def refresh_traffic_partitions(batch_lane_counts: DataFrame, path: str, state_cd: int = 36) -> DataFrame:
    """Write the batch's hourly traffic partitioned by year and month, replacing only touched months.

    Rows with a NULL year or month form their own partition.  The dataset is
    read back with the processed traffic's declared column order and types.
    """
    from roadlake.sources.sinks import write_partitioned

    hourly = ds.hourly_traffic(batch_lane_counts, state_cd)
    write_partitioned(hourly, path, ["year", "month"])
    return read_partitioned_traffic(batch_lane_counts.sparkSession, path)


def read_partitioned_traffic(spark: SparkSession, path: str) -> DataFrame:
    """Partitioned hourly traffic with its declared types (partition columns come back last, as ints)."""
    types = {
        "station_id": "bigint", "rural_urban": "string", "date": "date", "year": "bigint", "month": "bigint",
        "day": "bigint", "day_of_week": "bigint", "week_day": "string", "hours": "bigint", "veh_count": "bigint",
    }
    schema = ", ".join(f"{column} {types[column]}" for column in schemas.TRAFFIC_COLUMNS)
    return spark.read.option("basePath", path).schema(schema).parquet(path).select(*schemas.TRAFFIC_COLUMNS)


# --- fact export ------------------------------------------------------------------

_FACT_TYPES = {
    "date": T.DateType(), "station_id": T.LongType(), "latitude": T.DoubleType(), "longitude": T.DoubleType(),
    "rural_urban": T.StringType(), "year": T.LongType(), "month": T.LongType(), "day": T.LongType(),
    "day_of_week": T.LongType(), "week_day": T.StringType(), "hours": T.LongType(), "veh_count": T.LongType(),
    "total_incidents": T.LongType(), "total_injured": T.LongType(), "total_killed": T.LongType(),
}
FACT_SCHEMA = T.StructType(
    [T.StructField(c, _FACT_TYPES.get(c, T.FloatType())) for c in schemas.FACT_COLUMNS]
)


def export_fact_csv(fact: DataFrame, root: str) -> DataFrame:
    """Write the fact as one CSV file with a header, ordered by station, date and hour, and read it back."""
    path = Lake(fact.sparkSession, root).replace_csv("exports/fact_csv", fact, fact_csv_order())
    return read_csv_export(fact.sparkSession, path, FACT_SCHEMA)
