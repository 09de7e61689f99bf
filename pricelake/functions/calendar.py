"""Calendar expressions: period starts and ends, boundary-crossing differences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: Column) -> Column:
    """``yyyyMMdd`` as an integer."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def week_start(d: Column) -> Column:
    """The Monday on or before the date."""
    return F.date_sub(d, F.weekday(d))


def sunday_week_start(d: Column) -> Column:
    """The Sunday on or before the date."""
    return F.date_sub(d, F.dayofweek(d) - 1)


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def month_end(d: Column) -> Column:
    return F.last_day(d)


def next_month_start(d: Column) -> Column:
    return F.add_months(F.trunc(d, "month"), 1)


def iso_dow(d: Column) -> Column:
    """ISO weekday, Monday 1 to Sunday 7."""
    return (F.weekday(d) + 1).cast("int")


def days_crossed(start: Column, end: Column) -> Column:
    """Day boundaries crossed from ``start`` to ``end`` (negative when reversed)."""
    return F.datediff(F.to_date(end), F.to_date(start)).cast("int")


def weeks_crossed(start: Column, end: Column) -> Column:
    """Week boundaries crossed, weeks starting on Sunday; antisymmetric."""
    return (
        F.datediff(sunday_week_start(F.to_date(end)), sunday_week_start(F.to_date(start))) / 7
    ).cast("int")


def months_crossed(start: Column, end: Column) -> Column:
    """Month boundaries crossed: difference of ``year * 12 + month``."""
    return (
        (F.year(end) * 12 + F.month(end)) - (F.year(start) * 12 + F.month(start))
    ).cast("int")


_PART_MICROS = {
    "hour": 3_600_000_000,
    "minute": 60_000_000,
    "second": 1_000_000,
    "millisecond": 1_000,
    "microsecond": 1,
}


def periods_crossed(start: Column, end: Column, part: str) -> Column:
    """Boundaries of ``part`` crossed from ``start`` to ``end``; antisymmetric.

    Both sides are truncated to the period first, so 2026-01-31 to
    2026-02-01 crosses one month. Weeks start on Sunday.
    """
    part = part.lower()
    if part == "year":
        return (F.year(end) - F.year(start)).cast("long")
    if part == "quarter":
        return ((F.year(end) * 4 + F.quarter(end)) - (F.year(start) * 4 + F.quarter(start))).cast("long")
    if part == "month":
        return months_crossed(start, end).cast("long")
    if part == "week":
        return weeks_crossed(start, end).cast("long")
    if part == "day":
        return days_crossed(start, end).cast("long")
    if part in _PART_MICROS:
        unit = _PART_MICROS[part]
        s = F.unix_micros(start.cast("timestamp"))
        e = F.unix_micros(end.cast("timestamp"))
        return (F.floor(e / unit) - F.floor(s / unit)).cast("long")
    raise ValueError(f"unknown date part {part}")


def add_periods(start: Column, n: Column, part: str) -> Column:
    """``start`` moved by ``n`` periods of ``part``."""
    part = part.lower()
    if part in _PART_MICROS:
        return F.timestamp_micros(F.unix_micros(start.cast("timestamp")) + n.cast("long") * _PART_MICROS[part])
    n = n.cast("int")
    if part == "year":
        return F.add_months(start, n * 12)
    if part == "quarter":
        return F.add_months(start, n * 3)
    if part == "month":
        return F.add_months(start, n)
    if part == "week":
        return F.date_add(start, n * 7)
    if part == "day":
        return F.date_add(start, n)
    raise ValueError(f"unknown date part {part}")
