"""Which fields landed JSON lines really carry."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.schemas import RAW_LISTING

PROFILE = "path string, type string, lines long, first_dt string, last_dt string"


def _no_number(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _kind(value: object) -> str:
    if value is None:
        return "null"
    if isinstance(value, float):
        return "integer" if value.is_integer() else "decimal"
    return {dict: "object", list: "array", str: "string", bool: "boolean", int: "integer"}[type(value)]


def fields_of(line: str | None) -> set[tuple[str, str]]:
    """Path and type of all fields of a line, or none if it is not one JSON object."""
    try:
        item = json.loads(line or "", parse_constant=_no_number)
    except (ValueError, RecursionError):
        return set()
    found, open_values = set(), [("", item)] if isinstance(item, dict) else []
    while open_values:
        path, value = open_values.pop()
        if isinstance(value, dict):
            inner = [(f"{path}.{key}" if path else key, v) for key, v in value.items()]
        else:
            inner = [(f"{path}[]", v) for v in value]
        found.update((p, _kind(v)) for p, v in inner)
        open_values += [(p, v) for p, v in inner if isinstance(v, (dict, list))]
    return found


def expected_fields(kind: T.DataType = RAW_LISTING, path: str = "") -> set[tuple[str, str]]:
    """Path and type of all fields that the cleaning of listings can read."""
    if isinstance(kind, T.StructType):
        own, inner = {"object"}, [(f"{path}.{f.name}" if path else f.name, f.dataType) for f in kind]
    elif isinstance(kind, T.ArrayType):
        own, inner = {"array"}, [(f"{path}[]", kind.elementType)]
    else:
        takes = {T.StringType: {"string"}, T.BooleanType: {"boolean"}, T.DoubleType: {"integer", "decimal"}}
        own, inner = takes.get(type(kind), {"integer"}), []
    found = {(path, t) for t in own | {"null"}} if path else set()
    return found.union(*(expected_fields(k, p) for p, k in inner))


def field_profile(landed: DataFrame) -> DataFrame:
    """In how many lines each field has each type, on which days, and whether cleaning can read it.

    Takes ``line`` and ``dt``. Each batch of lines is summed up before it is
    shuffled, so only one row per field and batch leaves a task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[str, str], list] = {}
            for line, day in zip(batch["line"], batch["dt"].to_pylist()):
                for field in fields_of(line.as_py()):
                    seen = found.setdefault(field, [0, day, day])
                    seen[0] += 1
                    seen[1:] = min(seen[1], day), max(seen[2], day)
            # Keys may hold half of a surrogate pair, which has no UTF-8 form.
            rows = [(p.encode("utf-8", "replace").decode(), t, *seen) for (p, t), seen in found.items()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=[c.split()[0] for c in PROFILE.split(", ")])

    counted = landed.select("line", "dt").mapInArrow(run, PROFILE).groupBy("path", "type").agg(
        F.sum("lines").alias("lines"), F.min("first_dt").alias("first_dt"), F.max("last_dt").alias("last_dt")
    )
    known = F.lit(False)
    for kind in sorted({t for _, t in expected_fields()}):
        paths = sorted(p for p, t in expected_fields() if t == kind)
        known = known | ((F.col("type") == kind) & F.col("path").isin(paths))
    return counted.withColumn("expected", known)
