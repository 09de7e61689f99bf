"""Incremental updates of stored tables: append, delete+insert, merge, overwrite, schema drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.operators.changes import detect_changes


def append(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Every target row and every batch row, matched by column name; duplicates kept."""
    if target is None:
        return batch
    return target.unionByName(batch.select(*target.columns))


def delete_insert(target: DataFrame | None, batch: DataFrame, key: Sequence[str], predicate: Column | None = None) -> DataFrame:
    """Delete target rows whose key is in the batch (and meet ``predicate``), then insert the batch.

    Several batch rows of one key all survive; a NULL key never matches.
    """
    if target is None:
        return batch
    keys = batch.select(*key).distinct()
    for k in key:
        keys = keys.where(F.col(k).isNotNull())
    if predicate is None:
        kept = target.join(keys, list(key), "left_anti")
    else:
        hit = target.join(keys.withColumn("__hit", F.lit(True)), list(key), "left")
        kept = hit.where(~(F.col("__hit").isNotNull() & F.coalesce(predicate, F.lit(False)))).select(*target.columns)
    return kept.select(*target.columns).unionByName(batch.select(*target.columns))


class DuplicateKeys(ValueError):
    """A merge batch holds a key more than once."""


def assert_unique(batch: DataFrame, key: Sequence[str]) -> None:
    """Reject a batch with repeated keys (one small aggregate action)."""
    dups = batch.groupBy(*key).count().where(F.col("count") > 1)
    if not dups.isEmpty():
        raise DuplicateKeys(f"batch repeats keys {list(key)}")


def merge(
    target: DataFrame | None,
    batch: DataFrame,
    key: Sequence[str],
    update_columns: Sequence[str] | None = None,
    exclude_columns: Sequence[str] | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Upsert: known keys get the chosen batch columns (even NULL), new keys are inserted whole.

    Target-only rows are kept. Giving both column lists is an error, a batch
    with repeated keys is rejected, and no key means a plain append. With
    ``null_safe`` a NULL key matches a NULL key.
    """
    if update_columns is not None and exclude_columns is not None:
        raise ValueError("give update_columns or exclude_columns, not both")
    if target is None:
        return batch
    if not key:
        return append(target, batch)
    assert_unique(batch, key)
    cols = target.columns
    if update_columns is None:
        excl = set(exclude_columns or ()) | set(key)
        update_columns = [c for c in cols if c not in excl]
    t = target.select(F.lit(True).alias("__t"), *[F.col(c).alias(f"t__{c}") for c in cols])
    b = batch.select(F.lit(True).alias("__b"), *[F.col(c).alias(f"b__{c}") for c in cols])
    match = [F.col(f"t__{k}").eqNullSafe(F.col(f"b__{k}")) if null_safe else F.col(f"t__{k}") == F.col(f"b__{k}") for k in key]
    j = t.join(b, match, "full_outer")
    in_t, in_b = F.col("__t").isNotNull(), F.col("__b").isNotNull()
    out = []
    for c in cols:
        if c in key:
            out.append(F.when(in_t, F.col(f"t__{c}")).otherwise(F.col(f"b__{c}")).alias(c))
        elif c in update_columns:
            out.append(F.when(in_b, F.col(f"b__{c}")).otherwise(F.col(f"t__{c}")).alias(c))
        else:
            out.append(F.when(in_t, F.col(f"t__{c}")).otherwise(F.col(f"b__{c}")).alias(c))
    return j.select(*out)


def overwrite(target: DataFrame | None, batch: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Delete target rows meeting ``predicate`` (all rows when none), then insert the batch."""
    if target is None:
        return batch
    kept = target.where(~F.coalesce(predicate, F.lit(False))) if predicate is not None else target.limit(0)
    return kept.unionByName(batch.select(*target.columns))


def align_schema(target: DataFrame | None, batch: DataFrame, mode: str = "ignore") -> tuple[DataFrame | None, DataFrame]:
    """Align a drifted batch with the target before appending.

    ``ignore`` keeps the target's columns; ``fail`` raises on any difference;
    ``append_new_columns`` adds the batch's new columns after the target's;
    ``sync_all_columns`` takes the batch's columns, with the target's types
    for shared ones.
    """
    if target is None:
        return None, batch
    tcols, bcols = target.columns, batch.columns
    ttypes = dict(target.dtypes)
    btypes = dict(batch.dtypes)

    def col_or_null(df_types, c, typ):
        return F.col(c).cast(typ) if c in df_types else F.lit(None).cast(typ).alias(c)

    if mode == "fail":
        if tcols != bcols or any(ttypes[c] != btypes.get(c) for c in tcols):
            raise ValueError("batch schema differs from the target")
        return target, batch
    if mode == "ignore":
        return target, batch.select(*[col_or_null(btypes, c, ttypes[c]).alias(c) for c in tcols])
    if mode == "append_new_columns":
        cols = tcols + [c for c in bcols if c not in ttypes]
        types = {**btypes, **ttypes}
    elif mode == "sync_all_columns":
        cols = bcols
        types = {**btypes, **{c: t for c, t in ttypes.items() if c in btypes}}
    else:
        raise ValueError(f"unknown schema-change mode {mode}")
    t = target.select(*[col_or_null(ttypes, c, types[c]).alias(c) for c in cols])
    b = batch.select(*[col_or_null(btypes, c, types[c]).alias(c) for c in cols])
    return t, b


def last_reading(readings: DataFrame, key: str = "product_id") -> DataFrame:
    """Each key's last reading (largest day and hour): the state carried to the next batch.

    Reduced on the map side before the shuffle, so a long history costs one
    row per key and map task.
    """
    w = Window.partitionBy(key).orderBy(F.col("dt").desc(), F.col("hour").desc())
    return readings.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def changes_since(carried: DataFrame, batch: DataFrame) -> DataFrame:
    """Price changes inside a batch, the first reading of each key compared with its carried reading."""
    cols = batch.columns
    both = carried.select(*cols).withColumn("__carried", F.lit(True)).unionByName(batch.withColumn("__carried", F.lit(False)))
    ch = detect_changes(both).where(~F.col("__carried"))
    return ch.select(
        "product_id", "dt", "hour", F.col("crawled_at").alias("changed_at"), "old_price", F.col("price").alias("new_price")
    )
