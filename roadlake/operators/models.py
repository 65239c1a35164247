"""Statistical models: snow-effect regression, volume anomalies, crash-risk model, volume forecast."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake.functions.columns import day_of_week, precipitation_intensity, snow_class


# --- snow effect by ordinary least squares ----------------------------------

REGRESSION_TERMS = ("intercept", "snow", "dow_2", "dow_3", "dow_4", "dow_5", "dow_6", "dow_7")


def snow_effect_regression(fact: DataFrame) -> DataFrame:
    """OLS of citywide daily volume on a snow indicator and weekday dummies (Sunday is the base).

    Days are reduced to one row each; then one aggregate computes the normal
    equations X'X (8 x 8) and X'y over all days, and the 8 x 8 system is
    solved on the driver.  Only those 72 sums leave the executors.  A
    rank-deficient design gives NULL coefficients.
    """
    spark = fact.sparkSession
    rows = fact.where(F.col("date").isNotNull() & F.col("snowfall_sum").isNotNull())
    per_class = rows.withColumn("snow_class", snow_class("snowfall_sum")).groupBy("date", "snow_class").agg(
        F.sum("veh_count").alias("y_part")
    )
    days = per_class.groupBy("date").agg(
        F.count(F.lit(1)).alias("classes"),
        F.max(F.when(F.col("snow_class") == "snow", 1).otherwise(0)).alias("snow"),
        F.sum("y_part").alias("y"),
    ).where((F.col("classes") == 1) & F.col("y").isNotNull())
    dow = day_of_week("date")
    x = [F.lit(1.0), F.col("snow").cast("double")] + [(dow == d).cast("double") for d in range(2, 8)]
    y = F.col("y").cast("double")
    sums = []
    for i in range(8):
        for j in range(i, 8):
            sums.append(F.sum(x[i] * x[j]).alias(f"xx_{i}_{j}"))
        sums.append(F.sum(x[i] * y).alias(f"xy_{i}"))
    stats = days.agg(*sums).first()
    xtx = np.zeros((8, 8))
    xty = np.zeros(8)
    for i in range(8):
        for j in range(i, 8):
            v = stats[f"xx_{i}_{j}"] or 0.0
            xtx[i, j] = xtx[j, i] = v
        xty[i] = stats[f"xy_{i}"] or 0.0
    coef = [None] * 8
    if np.linalg.matrix_rank(xtx) == 8:
        coef = [float(c) for c in np.linalg.solve(xtx, xty)]
    schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("coefficient", T.DoubleType())])
    return spark.createDataFrame(list(zip(REGRESSION_TERMS, coef)), schema)


# --- anomalies --------------------------------------------------------------


def volume_anomalies(daily_station_volume: DataFrame, z_threshold: float = 3.0, min_days: int = 4) -> DataFrame:
    """Complete station-days whose volume departs more than ``z_threshold`` sample deviations
    from the same station's mean on that weekday (groups of at least ``min_days`` days).

    The statistics come from a window per (station, weekday), whose rows are
    that station's days of one weekday (about 53 a year), so no join back is
    needed and no partition grows with the number of stations.
    """
    from pyspark.sql import Window

    full = daily_station_volume.where(
        (F.col("hours_reported") == 24) & F.col("daily_volume").isNotNull()
    ).withColumn("dow", day_of_week("date"))
    w = Window.partitionBy("station_id", "dow")
    stats = full.select(
        "station_id",
        "date",
        "daily_volume",
        F.count(F.lit(1)).over(w).alias("n"),
        F.avg("daily_volume").over(w).alias("mean_volume"),
        F.stddev_samp("daily_volume").over(w).alias("sd_volume"),
    ).where((F.col("n") >= min_days) & (F.col("sd_volume") > 0))
    z = (F.col("daily_volume") - F.col("mean_volume")) / F.col("sd_volume")
    return stats.withColumn("z", z).where(F.abs(F.col("z")) > z_threshold).select(
        "station_id", "date", "daily_volume", "mean_volume", "sd_volume", "z"
    )


# --- crash risk model -------------------------------------------------------


def daily_crash_features(incidents_daily: DataFrame, weather: DataFrame, calendar_days: DataFrame) -> DataFrame:
    """One row per day of the period: crashes (0 when none), weather values and calendar features.

    Repeated weather dates are averaged into one row per day.
    """
    wx = weather.groupBy("date").agg(
        F.avg("temperature_2m_mean").alias("temperature"),
        F.avg("precipitation_sum").alias("precipitation"),
        F.avg("snowfall_sum").alias("snowfall"),
        F.avg("wind_speed_10m_mean").alias("wind"),
    )
    days = calendar_days.join(incidents_daily.select("date", "total_incidents"), "date", "left").join(wx, "date", "left")
    return days.select(
        "date",
        F.coalesce("total_incidents", F.lit(0)).cast("double").alias("crashes"),
        "temperature",
        "precipitation",
        "snowfall",
        "wind",
        day_of_week("date").alias("dow"),
        F.month("date").alias("month"),
        precipitation_intensity("precipitation").alias("intensity"),
    )


def incident_risk_model(features: DataFrame, holdout_from_day: int = 25, risk_ratio: float = 1.2) -> DataFrame:
    """Poisson regression of daily crashes on weather, weekday and month; flags days predicted risky.

    Validation is blocked in time: the days from ``holdout_from_day`` to the
    end of every month are held out and the model learns from the rest, so
    every month is seen in training and ``split`` tells which predictions are
    out of sample.  A day is risky when its predicted crashes exceed
    ``risk_ratio`` times the mean daily crashes of the training days.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import OneHotEncoder, VectorAssembler
    from pyspark.ml.regression import GeneralizedLinearRegression

    data = features.withColumn(
        "split", F.when(F.dayofmonth("date") >= holdout_from_day, "holdout").otherwise("train")
    )
    numeric = ["temperature", "precipitation", "snowfall", "wind"]
    is_train = F.col("split") == "train"
    # Days without a value take the mean of the training days; a value that no day has is 0.
    means = data.where(is_train).agg(*[F.avg(F.nanvl(c, F.lit(None))).alias(c) for c in numeric]).first()
    data = data.withColumns({c: F.coalesce(F.nanvl(c, F.lit(None)), F.lit(means[c] or 0.0)) for c in numeric})
    stages = [
        OneHotEncoder(inputCols=["dow", "month"], outputCols=["dow_v", "month_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=numeric + ["dow_v", "month_v"], outputCol="features"),
        GeneralizedLinearRegression(family="poisson", link="log", labelCol="crashes", regParam=0.01, maxIter=50),
    ]
    train = data.where(is_train)
    model = Pipeline(stages=stages).fit(train)
    base = train.agg(F.avg("crashes")).first()[0] or 0.0
    scored = model.transform(data)
    return scored.select(
        "date",
        F.col("crashes").cast("long").alias("crashes"),
        F.col("prediction").alias("predicted_crashes"),
        (F.col("prediction") > F.lit(base * risk_ratio)).alias("risky"),
        "split",
    )


# --- daily volume forecast --------------------------------------------------


# A station's weekday mean counts as much as this many days of its overall mean.
WEEKDAY_PRIOR_DAYS = 4
# Calendar days of some weather after which half of its measured effect is believed; the stations of one day
# share all else that is special about it, so they don't count apart.
WEATHER_PRIOR_DAYS = 365


def forecast_volumes(history: DataFrame, wanted: DataFrame, weather: DataFrame) -> DataFrame:
    """``wanted`` (with ``station_id`` and ``date``) with ``forecast_volume``, learnt from ``history`` alone.

    The forecast is the station's mean volume on that weekday, drawn towards
    its overall mean where few such days are known, times the factor by which
    volumes in like weather departed from it.  Unknown weather has a factor of
    its own or none; a station without history gets NULL.
    """
    by_weekday = history.groupBy("station_id", day_of_week("date").alias("dow")).agg(
        F.sum("daily_volume").alias("volume"), F.count("*").alias("days")
    )
    stations = by_weekday.groupBy("station_id").agg(
        (F.sum("volume") / F.sum("days")).alias("mean_volume"),
        F.map_from_entries(F.collect_list(F.struct("dow", F.struct("volume", "days")))).alias("weekdays"),
    )
    conditions = weather.groupBy("date").agg(
        F.avg("snowfall_sum").alias("snowfall"), F.avg("precipitation_sum").alias("precipitation")
    ).select("date", F.concat_ws(" ", snow_class("snowfall"), precipitation_intensity("precipitation")).alias("conditions"))

    def with_usual_volume(days: DataFrame) -> DataFrame:
        weekday = F.try_element_at("weekdays", day_of_week("date"))
        volume = F.coalesce(weekday["volume"], F.lit(0)) + WEEKDAY_PRIOR_DAYS * F.col("mean_volume")
        usual = volume / (F.coalesce(weekday["days"], F.lit(0)) + WEEKDAY_PRIOR_DAYS)
        return days.join(stations, "station_id", "left").join(conditions, "date", "left").select(
            *days.columns, usual.alias("usual_volume"), F.coalesce("conditions", F.lit("unknown")).alias("conditions")
        )

    effects = with_usual_volume(history).groupBy("conditions").agg(
        F.try_divide(F.sum("daily_volume"), F.sum("usual_volume")).alias("ratio"), F.count_distinct("date").alias("days")
    )
    factor = 1 + (F.col("ratio") - 1) * F.col("days") / (F.col("days") + WEATHER_PRIOR_DAYS)
    return with_usual_volume(wanted).join(effects, "conditions", "left").select(
        *wanted.columns, (F.col("usual_volume") * F.coalesce(factor, F.lit(1.0))).alias("forecast_volume")
    )


def _counted_days(daily_volume: DataFrame) -> tuple[DataFrame, Column]:
    """The station-days with a volume, and the last date among them (NULL without any)."""
    counted = daily_volume.where(F.col("daily_volume").isNotNull())
    return counted, F.lit(counted.agg(F.max("date")).first()[0]).cast("date")


def daily_volume_forecast(daily_volume: DataFrame, weather: DataFrame, horizon_days: int = 14) -> DataFrame:
    """Each station's volume on every one of the ``horizon_days`` days after the counts end."""
    counted, last = _counted_days(daily_volume)
    coming = F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon_days)))
    wanted = counted.select("station_id").distinct().select("station_id", coming.alias("date"))
    return forecast_volumes(counted, wanted, weather)


def forecast_accuracy(daily_volume: DataFrame, weather: DataFrame, test_days: int = 14) -> DataFrame:
    """Forecasts of the last ``test_days`` days from the days before them, beside what was then counted."""
    counted, last = _counted_days(daily_volume)
    tested = F.col("date") > F.date_sub(last, test_days)
    actual = counted.where(tested).select("station_id", "date", F.col("daily_volume").alias("actual_volume"))
    error = 100 * F.abs(F.col("forecast_volume") - F.col("actual_volume"))
    return forecast_volumes(counted.where(~tested), actual, weather).withColumn(
        "abs_pct_error", F.try_divide(error, F.col("actual_volume"))
    )
