"""Data-quality checks: each reduces a relation to its offending rows or a failure count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows with a NULL value, per column, in one pass: column_name, nulls.

    A struct or array counts only when the value itself is NULL.
    """
    cols = list(columns or df.columns)
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)])
    items = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").cast("long").alias("nulls")) for i, c in enumerate(cols)])
    return agg.select(F.inline(items))


def duplicate_keys(df: DataFrame, keys: Sequence[str], non_null: Sequence[str] = ()) -> DataFrame:
    """Key values seen more than once, with their count (one row per value, not per row)."""
    d = df
    for c in non_null or keys:
        d = d.where(F.col(c).isNotNull())
    return d.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)


def unaccepted_values(df: DataFrame, column: str, accepted: Sequence[str]) -> DataFrame:
    """Values outside the accepted list, with counts; NULL passes."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(accepted)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-NULL child values with no parent, with the number of child rows carrying each."""
    p = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull())
    return (
        child.where(F.col(column).isNotNull())
        .join(p, column, "left_anti")
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def not_null_check(relation: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: relation, column_name, check_name 'not_null', failures."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(columns)])
    items = F.array(
        *[
            F.struct(
                F.lit(relation).alias("relation"),
                F.lit(c).alias("column_name"),
                F.lit("not_null").alias("check_name"),
                F.col(f"__n{i}").cast("long").alias("failures"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return agg.select(F.inline(items))


def column_counts(relation: str, df: DataFrame, not_null: Sequence[str], unique: Sequence[str]) -> DataFrame:
    """NULLs and repeated values of all named columns from one scan and one shuffle.

    Returns relation, column_name, ``nulls`` (rows) and ``repeated`` (distinct
    values seen more than once); columns of an empty relation have no row.
    Values are compared as text. Where only NULLs count, they are not looked at.
    """
    columns = list(dict.fromkeys([*not_null, *unique]))
    values = [F.col(c).cast("string") if c in unique else F.when(F.col(c).isNotNull(), "") for c in columns]
    cells = F.array(*(F.struct(F.lit(c).alias("column_name"), v.alias("value")) for c, v in zip(columns, values)))
    seen = df.select(F.inline(cells)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return seen.groupBy(F.lit(relation).alias("relation"), "column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count_if(F.col("value").isNotNull() & (F.col("n") > 1)).alias("repeated"),
    )


def failing_rows(df: DataFrame, check_name: str, column: str) -> DataFrame:
    """The rows behind a failed check, to be stored for inspection."""
    if check_name == "not_null":
        return df.where(F.col(column).isNull())
    dup = duplicate_keys(df.select(column), [column]).select(column)
    return df.join(dup, column, "left_semi")


def grade_checks(report: DataFrame, warn_over: int = 0, error_over: int = 0) -> DataFrame:
    """Add warn and error flags: a check warns above ``warn_over`` failures and errors above ``error_over``."""
    return report.withColumn("warn", F.col("failures") > warn_over).withColumn("error", F.col("failures") > error_over)


def filtered(df: DataFrame, where: str | None) -> DataFrame:
    """A check's rows after its optional row filter (SQL text)."""
    return df.where(where) if where else df


def failures_of(kind: str, df: DataFrame, column: str, against) -> tuple[DataFrame, DataFrame]:
    """All failing rows of one check, and one row with its number of ``failures``.

    ``kind`` is not_null, unique, accepted_values (``against``: the list) or
    relationships (``against``: a one-column table of known values). Rows are
    counted for not_null and relationships, distinct values for the others.
    Except in not_null, NULLs pass.
    """
    value, known = F.col(column), F.col(column).isNotNull()
    if kind == "not_null":
        rows = df.where(value.isNull())
    elif kind == "unique":
        rows = df.join(duplicate_keys(df.select(column), [column]).select(column), column, "left_semi")
    elif kind == "accepted_values":
        rows = df.where(known & ~value.isin(list(against)))
    elif kind == "relationships":
        parent = against.select(F.col(against.columns[0]).alias(column)).distinct()
        rows = df.where(known).join(parent, column, "left_anti")
    else:
        raise ValueError(f"unknown check {kind}")
    count = F.count_distinct(value) if kind in ("unique", "accepted_values") else F.count(F.lit(1))
    return rows, rows.agg(count.alias("failures"))
