"""Surrogate keys, version ids and change tests."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelake.config import VERSION_TS_FORMAT


def surrogate_key(value: Column) -> Column:
    """Stable 64-bit key of a value.

    MD5 of the value's text; its first 16 hex digits read as a signed 64-bit
    two's-complement integer (``conv`` to base -10), then made absolute.
    NULL gives NULL.
    """
    signed = F.conv(F.substring(F.md5(value.cast("string")), 1, 16), 16, -10).cast("long")
    return F.abs(signed)


def ts_text(ts: Column) -> Column:
    """Whole-second text of a timestamp, as used inside version ids."""
    return F.date_format(ts, VERSION_TS_FORMAT)


def version_id(*parts: Column) -> Column:
    """MD5 hex of the parts' text joined by ``|``; a NULL part counts as empty text."""
    return F.md5(F.concat_ws("|", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts]))


def differs_from_previous(columns: Iterable[str], window) -> Column:
    """True when any column differs NULL-safely from the previous row of ``window``."""
    out = F.lit(False)
    for c in columns:
        out = out | ~F.col(c).eqNullSafe(F.lag(c).over(window))
    return out
