"""Facts: daily prices and price changes, joined to the version in force."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.keys import surrogate_key
from pricelake.operators.changes import detect_changes
from pricelake.schemas import READING_MEASURES


def version_bounds(history: DataFrame, key: str = "product_id", carry=()) -> DataFrame:
    """Per version: key, product_key, day bounds and whether it is the key's first version.

    The first version (earliest ``valid_from_ts``, before bounds are cut to
    days, since days alone can tie) reaches back without limit.
    """
    w = Window.partitionBy(key).orderBy(F.col("valid_from_ts").asc(), F.col("scd_id").asc())
    return history.select(
        F.col(key).alias("__v_key"),
        surrogate_key(F.col("scd_id")).alias("product_key"),
        F.to_date("valid_from_ts").alias("__v_from"),
        F.to_date("valid_to_ts").alias("__v_to"),
        (F.row_number().over(w) == 1).alias("__v_first"),
        *[F.col(c).alias(f"version_{c}") for c in carry],
    )


def point_in_time_join(rows: DataFrame, versions: DataFrame, key: str = "product_id", day: str = "dt") -> DataFrame:
    """Attach the ``product_key`` of the version in force on each row's day.

    Half-open day bounds ``[from, to)``, an open end unbounded, and the first
    version also covering every earlier day. The key equality plans as a hash
    or sort-merge join with the range as a residual condition, never a nested
    loop; per key there are only a handful of versions.
    """
    cond = (
        (F.col(key) == F.col("__v_key"))
        & ((F.col("__v_from") <= F.col(day)) | F.col("__v_first"))
        & (F.col("__v_to").isNull() | (F.col(day) < F.col("__v_to")))
    )
    return rows.join(versions, cond, "inner").drop("__v_key", "__v_from", "__v_to", "__v_first")


def in_calendar(rows: DataFrame, dates: DataFrame, day: str = "dt") -> DataFrame:
    """Keep rows whose day is in the date dimension and add its ``date_key``.

    The calendar has a fixed size (one row per day of a bounded range), so
    it is broadcast.
    """
    cal = F.broadcast(dates.select(F.col("calendar_date").alias("__cal_day"), "date_key"))
    return rows.join(cal, F.col(day) == F.col("__cal_day"), "inner").drop("__cal_day")


def readings_in_force(readings: DataFrame, dates: DataFrame, history: DataFrame, carry=()) -> DataFrame:
    """Readings in the calendar with their date key and the version in force.

    ``carry`` names version columns to bring along as ``version_<name>``,
    which saves joining the fact back to the product dimension.
    """
    r = in_calendar(readings, dates)
    return point_in_time_join(r, version_bounds(history, carry=carry))


def fact_price_daily(readings: DataFrame, dates: DataFrame, history: DataFrame) -> DataFrame:
    """Every reading in the calendar with its date key, hour and version key."""
    r = readings_in_force(readings, dates, history)
    return r.select("date_key", "hour", "product_key", *READING_MEASURES)


def fact_price_change(readings: DataFrame, dates: DataFrame, history: DataFrame) -> DataFrame:
    """Every price change, keyed by the version in force at the new reading."""
    ch = detect_changes(readings)
    ch = in_calendar(ch, dates)
    ch = point_in_time_join(ch, version_bounds(history))
    return ch.select(
        "date_key",
        "product_key",
        F.col("crawled_at").alias("changed_at"),
        "old_price",
        F.col("price").alias("new_price"),
    )


