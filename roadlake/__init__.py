"""roadlake: a Spark-native road-traffic analytics lake.

The library turns four raw feeds (hourly lane counts from roadside count
stations, the station registry, daily weather and police-reported road
collisions) into a layered Parquet lake (raw, processed, curated) and answers
the dashboard's questions about traffic by hour, weekday, place and weather,
snow-day effects and collision hotspots.

Every builder is a lazy ``DataFrame -> DataFrame`` function; region, period
and paths are arguments.  Only sinks and the lake build run Spark actions.
"""

__version__ = "0.3.0"
