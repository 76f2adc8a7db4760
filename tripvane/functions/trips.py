"""Column expressions over trip records.

All are built-in Spark expressions, so they stay inside whole-stage code
generation. Timestamps are wall-clock ``timestamp_ntz`` values: hours, dates
and differences are taken without any time-zone shift.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the two distance classes and the class threshold in miles.
SHORT_TRIP = "Short Trip (<= 30 miles)"
LONG_TRIP = "Long Trip (> 30 miles)"
SHORT_TRIP_MAX_MILES = 30.0

# Columns checked by the validity rule, in the order reasons are reported.
VALIDITY_COLUMNS = ["trip_time", "base_passenger_fare", "trip_miles"]


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ntz_literal(value: dt.datetime) -> Column:
    """A wall-clock ``timestamp_ntz`` literal, independent of any time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def is_valid_trip(trip_time: str = "trip_time", fare: str = "base_passenger_fare",
                  miles: str = "trip_miles") -> Column:
    """True when time, fare and miles are all above zero.

    NULL fails (the comparison is NULL). NaN passes, since Spark orders NaN
    above every number.
    """
    return (_c(trip_time) > 0) & (_c(fare) > 0) & (_c(miles) > 0)


def failing_reasons() -> Column:
    """Names of the validity columns a row fails, in rule order."""
    checks = [F.when(~F.coalesce(F.col(c) > 0, F.lit(False)), F.lit(c)) for c in VALIDITY_COLUMNS]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds of a wall-clock timestamp, the fraction cut off."""
    return F.unix_timestamp(_c(ts))


def clock_seconds_between(start: str | Column, end: str | Column) -> Column:
    """Seconds from ``start`` to ``end``, each cut to whole seconds first."""
    return epoch_seconds(end) - epoch_seconds(start)


def duration_minutes(start: str | Column = "pickup_datetime",
                     end: str | Column = "dropoff_datetime", tz: str | None = None) -> Column:
    """Minutes between two wall-clock timestamps, rounded half up to 2 decimals.

    Each end is cut to whole seconds first; the result may be zero, negative,
    or NULL when either end is NULL. By default the plain wall-clock
    difference is taken. With ``tz`` (e.g. ``"America/New_York"``) both ends
    are read as local times of that zone and the elapsed time is returned, so
    a trip across a daylight-saving change gets its true length.
    """
    s, e = _c(start), _c(end)
    if tz:
        s = F.convert_timezone(F.lit(tz), F.lit("UTC"), s)
        e = F.convert_timezone(F.lit(tz), F.lit("UTC"), e)
    return F.round(clock_seconds_between(s, e) / F.lit(60.0), 2)


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Microseconds from ``start`` to ``end`` on the wall clock.

    Subtracting two ``timestamp_ntz`` values gives a day-time interval with
    no time zone involved; its fields are summed in whole microseconds.
    """
    iv = _c(end) - _c(start)
    whole = (F.extract(F.lit("DAY"), iv).cast("long") * 86400
             + F.extract(F.lit("HOUR"), iv).cast("long") * 3600
             + F.extract(F.lit("MINUTE"), iv).cast("long") * 60)
    return whole * 1_000_000 + (F.extract(F.lit("SECOND"), iv) * 1_000_000).cast("long")


def exact_seconds_between(start: str | Column, end: str | Column) -> Column:
    """Seconds from ``start`` to ``end`` with the fraction kept, on the wall clock."""
    return micros_between(start, end) / F.lit(1_000_000.0)


def clock_micros(ts: str | Column) -> Column:
    """Microseconds since the start of 1970 on the timestamp's own wall clock."""
    return micros_between(ntz_literal(dt.datetime(1970, 1, 1)), ts)


def flag_set(col: str | Column) -> Column:
    """A flag counts only when it equals ``'Y'`` exactly; NULL counts as unset."""
    return F.coalesce(_c(col) == F.lit("Y"), F.lit(False))


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` holds, 0 over no rows."""
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("long")


def finite(col: str | Column) -> Column:
    """True for a number that is neither NaN nor infinite; NULL stays NULL."""
    c = _c(col)
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def distance_bin(miles: str | Column = "trip_miles", width: int = 10) -> Column:
    """Lower edge of the ``width``-mile bin holding ``miles``; NULL unless finite."""
    c = _c(miles)
    return F.when(finite(c), (F.floor(c / F.lit(float(width))) * F.lit(width)).cast("int"))


def trip_class(miles: str | Column = "trip_miles", threshold: float = SHORT_TRIP_MAX_MILES) -> Column:
    """Short up to and including ``threshold`` miles, long otherwise (NaN and NULL too)."""
    return F.when(_c(miles) <= F.lit(threshold), F.lit(SHORT_TRIP)).otherwise(F.lit(LONG_TRIP))


def hour_of_day(ts: str | Column) -> Column:
    """Wall-clock hour 0 to 23."""
    return F.hour(_c(ts))


def calendar_date(ts: str | Column) -> Column:
    """Wall-clock date of a timestamp."""
    return F.to_date(_c(ts))


def month_start(ts: str | Column) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(_c(ts)), "month")


def week_start(ts: str | Column) -> Column:
    """The Monday on or before the timestamp's date (pure date arithmetic)."""
    d = calendar_date(ts)
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))


def hour_start(ts: str | Column) -> Column:
    """The timestamp cut to the start of its wall-clock hour, built from its fields.

    Field extraction on ``timestamp_ntz`` involves no time zone, so the
    result is the same in every session time zone (``date_trunc`` would
    round-trip through the session zone and shift hours on DST days).
    """
    c = _c(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def iso_weekday(ts: str | Column) -> Column:
    """ISO day of week, 1 = Monday to 7 = Sunday."""
    return ((F.dayofweek(_c(ts)) + F.lit(5)) % F.lit(7) + F.lit(1)).cast("int")


def base_number(col: str | Column = "dispatching_base_num") -> Column:
    """Base number with outer blanks removed and letters upper-cased."""
    return F.upper(F.trim(_c(col)))


def edge_label(value: str | Column) -> Column:
    """A bucket edge written with two decimals, for chart axes.

    The number's exact binary value is rounded and true halves go to the even digit, so 0.125 becomes
    0.12 and 2.675, which is stored slightly below, 2.67. Spark's own formatting rounds both up.
    """
    size = F.abs(_c(value))
    cents = F.floor(size * 100)
    # Half of the digits at a time, the number can be multiplied by 200 without an error.
    high = size.cast("float").cast("double")
    over_half = (high * 200 - (cents * 2 + 1)) + (size - high) * 200
    rounded = cents + F.when((over_half > 0) | ((over_half == 0) & (cents % 2 == 1)), 1).otherwise(0)
    sign = F.when(_c(value) < 0, "-").otherwise("")
    return F.concat(sign, F.floor(rounded / 100).cast("string"), F.lit("."), F.lpad((rounded % 100).cast("string"), 2, "0"))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when ``den`` is zero or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))
