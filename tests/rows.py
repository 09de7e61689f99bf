"""Raw listing rows for the tests (all values are made up)."""

from __future__ import annotations

from pricelake.schemas import RAW_LISTING_WITH_LABELS

FIELDS = [f.name for f in RAW_LISTING_WITH_LABELS.fields]

# The columns that every listing has; a test gives whatever else its rule needs.
ALWAYS = {
    "id": 501,
    "_category_id": 31,
    "_page": 4,
    "_crawled_at": "2026-09-03T11:00:00+00:00",
    "dt": "2026-09-03",
    "hour": "18",
    "category": "kettles",
}


def item(**given) -> dict:
    return {name: None for name in FIELDS} | ALWAYS | given


def raw_frame(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r[n] for n in FIELDS) for r in rows], RAW_LISTING_WITH_LABELS)
