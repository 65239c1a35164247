"""Column expressions: ids, calendar parts, weather classes and quality scores.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and give the same answer with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Whole text made of ASCII digits only (\z: no trailing newline allowed).
DIGITS_ONLY = r"\A[0-9]+\z"


def normalize_station_id(c: ColumnLike) -> Column:
    """Station id text to a number: digits only, leading zeros vanish, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DIGITS_ONLY), c.try_cast("long"))


def expand_year(c: ColumnLike, century: int = 2000) -> Column:
    """Two-digit years (below 100) gain the century; other years stay."""
    c = _col(c)
    return F.when(c < 100, c + F.lit(century)).otherwise(c)


def date_from_parts(year: ColumnLike, month: ColumnLike, day: ColumnLike) -> Column:
    """Calendar date from its parts; NULL when a part is NULL or the date does not exist."""
    y, m, d = (_col(c).try_cast("int") for c in (year, month, day))
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(y, m, d, zero, zero, zero).cast("date")


def crash_day(c: ColumnLike) -> Column:
    """The real calendar date written in the first ten characters (YYYY-MM-DD), else NULL."""
    head = F.substring(_col(c), 1, 10)
    return F.when(head.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(head, "yyyy-MM-dd"))


def crash_date_text_range(c: ColumnLike, start, end) -> Column:
    """A plain string range on the raw crash date text that every crash day in [start, end] satisfies.

    ISO date text sorts like the dates, so the range is implied by the exact
    crash-day test; as a simple comparison on a stored column it reaches the
    Parquet scan and skips row groups of other periods.
    """
    import datetime as dt

    c = _col(c)
    cond = c >= F.lit(start.isoformat())
    if end < dt.date.max:
        # Any text starting with the last day sorts before the next day's text, whatever follows.
        cond = cond & (c < F.lit((end + dt.timedelta(days=1)).isoformat()))
    return cond


def crash_hour(c: ColumnLike) -> Column:
    """Hour of an ``H:MM`` or ``HH:MM`` time text (hour 0..23, minute 0..59), else NULL."""
    c = _col(c)
    pattern = r"\A([0-9]{1,2}):([0-9]{2})\z"
    hour = F.regexp_extract(c, pattern, 1)
    minute = F.regexp_extract(c, pattern, 2)
    ok = c.rlike(pattern) & (hour.try_cast("int") <= 23) & (minute.try_cast("int") <= 59)
    return F.when(ok, hour.cast("int"))


def crash_time_order(c: ColumnLike) -> Column:
    """Sort key that puts unpadded times in clock order (``9:05`` before ``10:00``)."""
    return F.lpad(_col(c), 5, "0")


def day_of_week(c: ColumnLike) -> Column:
    """Weekday of a date, 1 = Sunday .. 7 = Saturday."""
    return F.dayofweek(_col(c))


# English weekday names, indexed by Spark's dayofweek (1 = Sunday).
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def day_of_week_name(c: ColumnLike) -> Column:
    """Full English weekday name of a date, independent of the JVM locale."""
    return weekday_name(F.dayofweek(_col(c)))


def weekday_name(dow: ColumnLike) -> Column:
    """English weekday name of a weekday number, 1 = Sunday."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.try_element_at(names, _col(dow).cast("int"))


def month_label(c: ColumnLike) -> Column:
    """A date's year and month as ``YYYY-MM``."""
    return F.date_format(_col(c), "yyyy-MM")


def snow_day(snowfall: ColumnLike, threshold: float = 0.0) -> Column:
    """True when snowfall exceeds the threshold (cm), NULL without a value."""
    return _col(snowfall) > F.lit(threshold)


def snow_class(snowfall: ColumnLike) -> Column:
    """``snow`` above 0 cm, ``no_snow`` at or below 0, ``unknown`` when NULL."""
    s = _col(snowfall)
    return F.when(s.isNull(), "unknown").when(s > 0, "snow").otherwise("no_snow")


# Upper bounds (mm, exclusive) of the light and moderate precipitation classes.
PRECIPITATION_BOUNDS = (2.5, 10.0)


def precipitation_intensity(precip: ColumnLike, bounds: tuple[float, float] = PRECIPITATION_BOUNDS) -> Column:
    """Daily precipitation class: none, light, moderate, heavy, or unknown when NULL.

    The value is rounded to two decimals as an exact decimal first, so a float
    such as 2.5 or 10.0 lands on the intended side of a bound.
    """
    raw = _col(precip)
    p = F.round(raw.cast("decimal(20,6)"), 2)
    light, moderate = (F.lit(b).cast("decimal(20,6)") for b in bounds)
    return (
        F.when(raw.isNull(), "unknown")
        .when(p <= 0, "none")
        .when(p < light, "light")
        .when(p < moderate, "moderate")
        .otherwise("heavy")
    )


def temperature_band(temp: ColumnLike, width: int = 5) -> Column:
    """Lower bound (°C) of the ``width``-degree band holding a mean temperature; NULL without a value.

    The value is taken as an exact decimal, so 5.0 opens the 5 band and -0.5 falls in -5.
    """
    t = _col(temp).cast("decimal(20,6)")
    return (F.floor(t / F.lit(width)) * F.lit(width)).cast("int")


def area_class(rural_urban: ColumnLike) -> Column:
    """``urban`` for code U, ``rural`` for R, ``unknown`` otherwise (exact match)."""
    c = _col(rural_urban)
    return F.when(c == "U", "urban").when(c == "R", "rural").otherwise("unknown")


def is_geolocated(lat: ColumnLike = "latitude", lon: ColumnLike = "longitude") -> Column:
    """Both coordinates present.  NaN counts as present; (0, 0) stays."""
    return _col(lat).isNotNull() & _col(lon).isNotNull()


def integrity_pct(null_cells: ColumnLike, rows: ColumnLike) -> Column:
    """100 - null_cells * 100 / rows; cells over rows, so it can be negative; NULL when empty."""
    return F.lit(100.0) - F.try_divide(_col(null_cells).cast("double") * 100.0, _col(rows).cast("double"))
