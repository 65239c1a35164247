"""Scalar column expressions shared by the builders and measures."""

from roadlake.functions.columns import (
    area_class,
    crash_day,
    crash_hour,
    date_from_parts,
    day_of_week,
    day_of_week_name,
    expand_year,
    integrity_pct,
    is_geolocated,
    month_label,
    normalize_station_id,
    precipitation_intensity,
    snow_class,
    snow_day,
    weekday_name,
)
