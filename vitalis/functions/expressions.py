"""Column expressions with the platform's arithmetic and date rules.

Integer division and integer means truncate toward zero, decimal means keep
six decimals truncated, minute differences count minute boundaries crossed,
and labels compare without regard to case or trailing spaces.  All of them are
built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.datetime(2025, 12, 20, 12, 0, 0)

# Fixed origin for counting whole minutes; any origin at a whole minute gives the same differences.
MINUTE_ORIGIN = "1900-01-01 00:00:00"


def to_datetime(value: dt.datetime | dt.date | str | None) -> dt.datetime:
    """Normalise an ``as_of`` argument to a naive datetime."""
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def ts_lit(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_lit(value: dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def label(col: str | Column) -> Column:
    """A label for comparison: lower case, trailing spaces removed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c))


def int_div(a: str, b: str) -> Column:
    """Integer division truncated toward zero (SQL ``div``); null on a null input."""
    return F.expr(f"({a}) div ({b})")


def health_score_sql(steps: str = "avg_daily_steps", sleep: str = "avg_sleep_hours",
                     heart_rate: str = "avg_heart_rate") -> str:
    """SQL text of the health score.

    ``steps div 200 + sleep * 5 - heart_rate div 3`` with the sleep term exact,
    truncated toward zero to an integer and clamped to 0..100.  A null input
    gives null, which is not clamped.
    """
    raw = f"CAST(({steps} div 200) + {sleep} * 5 - ({heart_rate} div 3) AS INT)"
    return (f"CASE WHEN {raw} IS NULL THEN NULL WHEN {raw} < 0 THEN 0 "
            f"WHEN {raw} > 100 THEN 100 ELSE {raw} END")


def health_score(steps: str = "avg_daily_steps", sleep: str = "avg_sleep_hours",
                 heart_rate: str = "avg_heart_rate") -> Column:
    return F.expr(health_score_sql(steps, sleep, heart_rate))


def avg_int(col: str) -> Column:
    """Integer mean of the non-null values, truncated toward zero (an aggregate)."""
    return F.expr(f"CAST(sum({col}) div count({col}) AS INT)")


def mean_decimal6_sql(total: str, count: str) -> str:
    """SQL text of ``total / count`` truncated to six decimals."""
    return f"CAST(CAST(({total} * 1000000) div {count} AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(38,6))"


def avg_decimal6_sql(col: str) -> str:
    return mean_decimal6_sql(f"sum({col})", f"count({col})")


def avg_decimal6(col: str) -> Column:
    """Mean of the non-null values truncated to six decimals (an aggregate)."""
    return F.expr(avg_decimal6_sql(col))


def minutes_crossed(start: str, end: str) -> Column:
    """Minute boundaries crossed between two timestamps; negative if end < start."""
    origin = f"TIMESTAMP_NTZ'{MINUTE_ORIGIN}'"
    return F.expr(
        f"CAST(timestampdiff(MINUTE, {origin}, {end}) - timestampdiff(MINUTE, {origin}, {start}) AS INT)"
    )


# English weekday names in the order of dayofweek (1 = Sunday ... 7 = Saturday).
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def weekday_name(col: str | Column) -> Column:
    """Full English weekday name, such as 'Saturday', of a date or a
    TIMESTAMP_NTZ (taken from its calendar date, whatever the session zone)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.dayofweek(c))


def hour_start(col: str | Column) -> Column:
    """A TIMESTAMP_NTZ truncated to its hour, without passing through a time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def iso_text(col: str | Column) -> Column:
    """ISO 8601 text of a TIMESTAMP_NTZ: 'YYYY-MM-DDTHH:MM:SS', with
    '.ffffff' when there are microseconds (built from the zone-free cast to text)."""
    c = F.col(col) if isinstance(col, str) else col
    text = F.regexp_replace(c.cast("string"), " ", "T")
    whole = F.substring_index(text, ".", 1)
    fraction = F.rpad(F.substring_index(text, ".", -1), 6, "0")
    return F.when(F.instr(text, ".") > 0, F.concat(whole, F.lit("."), fraction)).otherwise(text)


def days_between(start: str | Column, end: str | Column) -> Column:
    """Calendar days from ``start`` to ``end`` (midnights crossed), as INT."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.datediff(e, s).cast("int")


def row_random(key: str | Column, seed: int) -> Column:
    """A repeatable pseudo-random non-negative BIGINT drawn from a key and a seed."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(k.cast("string"), F.lit(f":{seed}")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def add_years(value: dt.datetime, years: int) -> dt.datetime:
    """Calendar-year shift; 29 February falls back to the 28th."""
    try:
        return value.replace(year=value.year + years)
    except ValueError:
        return value.replace(year=value.year + years, day=28)


def add_months(value: dt.date, months: int) -> dt.date:
    """Calendar-month shift clamped to the month's last day."""
    month0 = value.month - 1 + months
    year, month = value.year + month0 // 12, month0 % 12 + 1
    for day in (value.day, 30, 29, 28):
        try:
            return dt.date(year, month, min(value.day, day))
        except ValueError:
            continue
    raise ValueError(value)


def first_date_at_or_after(ts: dt.datetime) -> dt.date:
    """The first date whose midnight is at or after ``ts``."""
    d = ts.date()
    return d if ts == dt.datetime(d.year, d.month, d.day) else d + dt.timedelta(days=1)


def last_date_before(ts: dt.datetime) -> dt.date:
    """The last date whose midnight lies strictly before ``ts``."""
    d = ts.date()
    return d - dt.timedelta(days=1) if ts == dt.datetime(d.year, d.month, d.day) else d
