"""Per-row derivations of one listing item."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelake.config import AUTHENTIC_BADGE, DEFAULT_BASE_URL


def product_url(url_key: Column, product_id: Column, base_url: str = DEFAULT_BASE_URL) -> Column:
    """``<base><url_key>-p<id>.html``; NULL when either part is NULL (``concat`` propagates NULL)."""
    return F.concat(F.lit(base_url), url_key, F.lit("-p"), product_id.cast("string"), F.lit(".html"))


def list_price_fallback(list_price: Column, original_price: Column) -> Column:
    """The list price unless NULL or 0, else the original price, else 0."""
    return F.coalesce(F.nullif(list_price, F.lit(0)), original_price, F.lit(0).cast("long"))


def has_badge(badges: Column, code: str = AUTHENTIC_BADGE) -> Column:
    """True when some badge carries exactly ``code``; never NULL.

    ``array_contains`` over the extracted codes stays in generated code,
    unlike a lambda.
    """
    return F.coalesce(F.array_contains(badges.getField("code"), F.lit(code)), F.lit(False))


def badge_count(badges: Column) -> Column:
    """Number of badges, 0 when the array is NULL."""
    return F.coalesce(F.size(badges), F.lit(0))


def crawl_time(text: Column) -> Column:
    """Zoneless run time from ``YYYY-MM-DDTHH:MM:SS+00:00``: the offset is dropped, not applied."""
    return F.substring(text, 1, 19).cast("timestamp_ntz")


def try_crawl_time(text: Column) -> Column:
    """As :func:`crawl_time`, but NULL for text that does not parse.

    Parsing and converting back to a zoneless value both use the session
    zone, so the wall-clock time is kept as written.
    """
    return F.try_to_timestamp(F.substring(text, 1, 19), F.lit("yyyy-MM-dd'T'HH:mm:ss")).cast(
        "timestamp_ntz"
    )


def utc_instant(text: str):
    """A fixed UTC instant from ``YYYY-MM-DD HH:MM:SS`` text, whatever the session time zone."""
    return F.lit(text.replace(" ", "T") + "Z").cast("timestamp")
