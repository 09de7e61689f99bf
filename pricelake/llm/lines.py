"""Remove boilerplate lines: menus, notices and footers that many sites share.

A line's spread is the number of distinct sites it occurs on, estimated by one
HyperLogLog sketch per line that aggregation merges; lines whose estimate lies
near the threshold are counted exactly. Copies of one page on many sites would
make every line of that page look like boilerplate. So a line must also occur
in as many different pages, where documents with the same set of lines are one
page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.frames import stored


def _line_keys(text: Column) -> Column:
    """A hash per line of a text, without its outer white space; null for blank lines."""
    lines = F.split(text, "\n")
    return F.transform(
        lines, lambda x: F.when(F.length(F.btrim(x, F.lit(" \t\r"))) > 0, F.xxhash64(F.btrim(x, F.lit(" \t\r"))))
    )


def spread_lines(
    lines: DataFrame, least: int, over: str = "site", sketch_bits: int = 10, near: float = 0.25
) -> DataFrame:
    """``line`` keys that occur with at least ``least`` distinct values of the column ``over``.

    Estimates further than the share ``near`` from ``least`` decide at
    once (many times the sketch's error); the others are counted exactly.
    """
    lines = lines.select("line", over)
    sketched = lines.groupBy("line").agg(F.hll_sketch_agg(over, sketch_bits).alias("values"))
    spread = stored(
        sketched.select("line", F.hll_sketch_estimate("values").alias("values")).where(
            F.col("values") >= least * (1 - near)
        ),
        "lines",
    )
    sure = F.col("values") > least * (1 + near)
    # Each line and value meet once before the count, so a frequent line is not gathered in one place.
    exact = (
        lines.join(spread.where(~sure).select("line"), "line", "left_semi")
        .distinct()
        .groupBy("line")
        .agg(F.count(over).alias("values"))
        .where(F.col("values") >= least)
    )
    return spread.where(sure).select("line").unionByName(exact.select("line"))


def drop_boilerplate(docs: DataFrame, min_sites: int = 10, site: str = "source") -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``.

    Adds ``line_count`` and ``lines_removed`` (replacing columns of these
    names). A line is boilerplate if it occurs on at least ``min_sites`` sites
    and in at least as many documents with different sets of lines. Lines are compared without outer white space; blank lines
    and null texts stay as they are, and documents without a site count towards
    no site. Every row is returned, also rows with a repeated or null ``doc_id``.
    """
    keyed = docs.select("doc_id", F.col(site).alias("site"), _line_keys(F.col("text")).alias("lines"))
    distinct = F.array_distinct("lines")
    occurrences = keyed.select(
        "doc_id", "site", F.xxhash64(F.sort_array(distinct)).alias("page"), F.explode(distinct).alias("line")
    ).where(F.col("line").isNotNull())
    spread = spread_lines(occurrences.where(F.col("site").isNotNull()), min_sites)
    found = stored(occurrences.join(spread, "line", "left_semi"), "lines")
    boilerplate = spread_lines(found.where(F.col("site").isNotNull()), min_sites, over="page")
    # Names that no column of ``docs`` has.
    doc, found_lines, left = (_unused(name, docs.columns) for name in ("doc", "lines", "left"))
    remove = (
        found.join(boilerplate, "line", "left_semi")
        .groupBy(F.col("doc_id").alias(doc))
        .agg(F.collect_set("line").alias(found_lines))
        # These documents are a share of the corpus, so they are never few enough to broadcast.
        .hint("merge")
    )
    kept = F.filter(
        F.arrays_zip(F.split("text", "\n").alias("line"), _line_keys(F.col("text")).alias("key")),
        lambda x: x["key"].isNull() | ~F.array_contains(found_lines, x["key"]),
    )
    columns = [c for c in docs.columns if c not in ("line_count", "lines_removed", "text")]
    touched = F.col(found_lines).isNotNull()
    return (
        docs.select(*columns, "text")
        .join(remove, F.col("doc_id").eqNullSafe(F.col(doc)), "left")
        .withColumn("line_count", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)))
        .withColumn(left, F.when(touched, kept["line"]))
        .withColumn("lines_removed", F.when(touched, F.col("line_count") - F.size(left)).otherwise(0))
        .withColumn("text", F.when(touched, F.array_join(left, "\n")).otherwise(F.col("text")))
        .select(*docs.columns, *(c for c in ("line_count", "lines_removed") if c not in docs.columns))
    )


def _unused(name: str, columns: list[str]) -> str:
    taken = {c.lower() for c in columns}
    while name in taken:
        name += "_"
    return name
