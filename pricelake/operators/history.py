"""Type-2 history of product attributes.

Two ways to build it:

* :func:`apply_snapshot` applies one snapshot of current attributes to a
  stored history (one outer join of the open versions with the source, then
  an ``explode`` of the resulting actions);
* :func:`replay_history` builds, in one pass over all listings, the history
  that applying a snapshot at every recorded snapshot time would build.

Both partition by the history key only. Per key they handle at most one row
per category and snapshot, so a key's work is bounded by the number of
snapshots, not by how many raw rows the key has.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.config import HISTORY_META_COLUMNS, STATE_COLUMNS, TRACKED_COLUMNS
from pricelake.functions.keys import differs_from_previous, ts_text, version_id

VIS = "__visible_at"
# The time of a key's next change, as text, which file statistics can be compared with.
NEXT = "__next_change"


def snapshot_schedule(snapshot_runs: DataFrame, as_of: str = "as_of") -> DataFrame:
    """One row per snapshot day: ``snap_date`` and its first time ``snap_ts``.

    A second snapshot on the same day sees the same listings and opens nothing,
    so only the day's first time can open versions.
    """
    ts = F.col(as_of).cast("timestamp_ntz")
    return (
        snapshot_runs.where(F.col(as_of).isNotNull())
        .groupBy(F.to_date(ts).alias("snap_date"))
        .agg(F.min(ts).alias("snap_ts"))
    )


def visible_from(df: DataFrame, schedule: DataFrame, day_col: str = "dt", days: DataFrame | None = None) -> DataFrame:
    """Tag each row with the first snapshot time whose day is on or after the row's day.

    The lookup table is built from the distinct days of the rows (or the
    given ``days``, a superset, which can come from a cheaper column-pruned
    scan) and the snapshot days, so it is as small as the calendar. Rows
    after the last snapshot have no time and are dropped: no snapshot has
    seen them yet.
    """
    if days is None:
        days = df.select(day_col)
    days = days.select(F.col(days.columns[0]).alias("d")).distinct()
    cal = days.select("d", F.lit(0).alias("is_snap"), F.lit(None).cast("timestamp_ntz").alias("ts"))
    cal = cal.unionByName(
        schedule.select(F.col("snap_date").alias("d"), F.lit(1).alias("is_snap"), F.col("snap_ts").alias("ts"))
    )
    # The calendar is one row per day, so a window without partition is cheap here.
    w = Window.orderBy("d", "is_snap").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    mapping = (
        cal.withColumn(VIS, F.first("ts", ignorenulls=True).over(w))
        .where((F.col("is_snap") == 0) & F.col(VIS).isNotNull())
        .select(F.col("d").alias(day_col), VIS)
    )
    return df.join(mapping, day_col)


def latest_in_category(payload: Sequence[str]) -> Column:
    """Struct whose maximum is the latest row: crawled_at, then dt, then hour."""
    return F.struct(
        F.col("crawled_at").alias("o1"),
        F.col("dt").alias("o2"),
        F.col("hour").alias("o3"),
        F.struct(*[F.col(c) for c in payload]).alias("row"),
    )


def state_changes(
    typed: DataFrame,
    schedule: DataFrame,
    key: Sequence[str] = ("product_id",),
    payload: Sequence[str] = STATE_COLUMNS,
    days: DataFrame | None = None,
) -> DataFrame:
    """Per key, the snapshot times at which its state may have changed, with that state.

    The state of a key at snapshot time t is its row first by category, then
    latest, among listings visible at t. As the smallest category seen only
    falls, the state at t is the running latest row of the running smallest
    category, which two running windows over per-(key, category, snapshot)
    maxima give without revisiting raw rows. ``typed`` must hold one row per
    product, day, hour and category (cleaned listings).
    """
    key = list(key)
    payload = [c for c in payload if c not in key]
    # Placed by key once, the rows serve the grouping and all windows of the history without moving again.
    rows = visible_from(typed, schedule, days=days).repartition(*key)
    per_group = rows.groupBy(*key, "category_slug", VIS).agg(
        F.max(latest_in_category(payload)).alias("best")
    )
    by_key = Window.partitionBy(*key).orderBy(VIS).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    by_cat = (
        Window.partitionBy(*key, "category_slug")
        .orderBy(VIS)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    events = (
        per_group.withColumn("__min_cat", F.min("category_slug").over(by_key))
        .withColumn("__state", F.max("best").over(by_cat))
        .where(F.col("category_slug").eqNullSafe(F.col("__min_cat")))
    )
    return events.select(*key, VIS, *[F.col("__state.row").getField(c).alias(c) for c in payload])


def replay_history(
    typed: DataFrame,
    snapshot_runs: DataFrame,
    key: Sequence[str] = ("product_id",),
    columns: Sequence[str] = STATE_COLUMNS,
    tracked: Sequence[str] = TRACKED_COLUMNS,
    open_end: str | None = None,
    days: DataFrame | None = None,
) -> DataFrame:
    """The history a snapshot after each recorded snapshot time would build.

    A key opens a version at snapshot time t when it has no open version or a
    tracked column differs NULL-safely from the open one; the open version
    then closes at t. Untracked columns keep their values from the opening.
    ``open_end`` replaces NULL as the end of open versions when given.
    """
    key = list(key)
    for k in key:
        typed = typed.where(F.col(k).isNotNull())
    events = state_changes(typed, snapshot_schedule(snapshot_runs), key, columns, days)
    w = Window.partitionBy(*key).orderBy(VIS)
    kept = events.withColumn(
        "__keep", (F.row_number().over(w) == 1) | differs_from_previous(tracked, w)
    ).where(F.col("__keep"))
    end = F.lead(VIS).over(w)
    if open_end is not None:
        end = F.coalesce(end, F.lit(open_end).cast("timestamp_ntz"))
    out = kept.select(
        *[c for c in columns],
        version_id(*[F.col(k) for k in key], ts_text(F.col(VIS))).alias("scd_id"),
        F.col(VIS).alias("updated_at"),
        F.col(VIS).alias("valid_from_ts"),
        end.alias("valid_to_ts"),
    )
    return out


def _checked_key(source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Fail the job on a NULL key: it could never match its history."""
    out = source
    for k in key:
        out = out.withColumn(
            k, F.when(F.col(k).isNull(), F.raise_error(F.lit(f"snapshot source has a NULL {k}"))).otherwise(F.col(k))
        )
    return out


def latest_start(history: DataFrame):
    """Latest version start of a stored history (one summary row)."""
    return history.agg(F.max("valid_from_ts").alias("m")).first()["m"]


def _open_by_key(open_versions: DataFrame, key: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """A key's open versions as one array (one element in a sound history).

    Deciding per key rather than per open version keeps a corrupt history
    with several open versions from opening the same new version twice.
    """
    return open_versions.groupBy(*[F.col(k).alias(f"t__{k}") for k in key]).agg(
        F.collect_list(F.struct(*[F.col(c) for c in cols])).alias("__open")
    )


def _keyed_join(history: DataFrame, source: DataFrame, key: Sequence[str], cols, src_cols, is_open) -> tuple[DataFrame, DataFrame]:
    """Closed versions as they are, and each key's open versions outer-joined to its source row."""
    closed = history.where(~is_open).select(*cols)
    t = _open_by_key(history.where(is_open), key, cols)
    s = _checked_key(source, key).select(F.lit(True).alias("__s"), *[F.col(c).alias(f"s__{c}") for c in src_cols])
    j = t.join(s, [F.col(f"t__{k}") == F.col(f"s__{k}") for k in key], "full_outer")
    return closed, j


def _differs(o: Column, columns: Sequence[str]) -> Column:
    """True when a version differs NULL-safely from the source row in any of ``columns``."""
    out = F.lit(False)
    for c in columns:
        out = out | ~o[c].eqNullSafe(F.col(f"s__{c}"))
    return out


def _emit(j: DataFrame, kept: Column, new_row: Column) -> DataFrame:
    """The kept (possibly closed) open versions of each key, then its new version if any."""
    # An empty array of the version type, for keys without open versions.
    none = F.filter(F.array(new_row), lambda x: F.lit(False))
    actions = F.concat(F.coalesce(kept, none), F.filter(F.array(new_row), lambda x: x.isNotNull()))
    return j.select(F.explode(actions).alias("r")).select("r.*")


def apply_snapshot(
    history: DataFrame,
    source: DataFrame,
    as_of,
    key: Sequence[str] = ("product_id",),
    tracked: Sequence[str] = TRACKED_COLUMNS,
    hard_deletes: str = "ignore",
    open_end: str | None = None,
    check_as_of: bool = True,
) -> DataFrame:
    """Apply one snapshot ``source`` (one row per key) taken at ``as_of``.

    New keys open a version; keys whose tracked columns differ NULL-safely
    from their open version close it at ``as_of`` and open a new one; other
    keys keep their rows. With ``hard_deletes="invalidate"`` open versions of
    keys absent from the source are closed at ``as_of``. Closed rows never
    change. Applying the same snapshot twice changes nothing.
    """
    key = list(key)
    as_of_col = F.lit(as_of).cast("timestamp_ntz")
    if check_as_of:
        latest = latest_start(history)
        as_of_value = as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(str(as_of))
        if latest is not None and as_of_value < latest:
            raise ValueError(f"snapshot time {as_of} is earlier than the latest version start {latest}")

    hist_cols = history.columns
    src_cols = [c for c in source.columns if c in hist_cols or c not in HISTORY_META_COLUMNS]
    out_cols = hist_cols + [c for c in src_cols if c not in hist_cols]
    history = history.select(
        *hist_cols, *[F.lit(None).cast(source.schema[c].dataType).alias(c) for c in out_cols if c not in hist_cols]
    )
    if open_end is None:
        is_open = F.col("valid_to_ts").isNull()
        new_end = F.lit(None).cast("timestamp_ntz")
    else:
        is_open = F.col("valid_to_ts") == F.lit(open_end).cast("timestamp_ntz")
        new_end = F.lit(open_end).cast("timestamp_ntz")
    closed, j = _keyed_join(history, source, key, out_cols, src_cols, is_open)

    in_t = F.col("__open").isNotNull()
    in_s = F.col("__s").isNotNull()
    changed = F.exists("__open", lambda o: _differs(o, tracked))
    close_all = in_t & ((in_s & changed) | (~in_s & F.lit(hard_deletes == "invalidate")))
    open_new = in_s & (~in_t | changed)
    kept = F.transform("__open", lambda o: o.withField("valid_to_ts", F.when(close_all, as_of_col).otherwise(o["valid_to_ts"])))
    meta = {
        "scd_id": version_id(*[F.col(f"s__{k}") for k in key], ts_text(as_of_col)),
        "updated_at": as_of_col,
        "valid_from_ts": as_of_col,
        "valid_to_ts": new_end,
    }
    new_s = F.when(
        open_new,
        F.struct(
            *[
                (meta[c] if c in meta else (F.col(f"s__{c}") if c in src_cols else F.lit(None).cast(history.schema[c].dataType))).alias(c)
                for c in out_cols
            ]
        ),
    )
    return closed.unionByName(_emit(j, kept, new_s))


def timestamp_snapshot(
    history: DataFrame,
    source: DataFrame,
    key: Sequence[str] = ("product_id",),
    updated_at: str = "updated_at",
) -> DataFrame:
    """Timestamp strategy: a key changes when its ``updated_at`` is later than its open start.

    The open version closes at the source's ``updated_at`` and a new version
    opens at that time.
    """
    key = list(key)
    hist_cols = history.columns
    closed, j = _keyed_join(history, source, key, hist_cols, list(source.columns), F.col("valid_to_ts").isNull())
    in_t = F.col("__open").isNotNull()
    in_s = F.col("__s").isNotNull()
    upd = F.col(f"s__{updated_at}").cast("timestamp_ntz")
    newer = in_s & (~in_t | F.exists("__open", lambda o: upd > o["valid_from_ts"]))
    kept = F.transform("__open", lambda o: o.withField("valid_to_ts", F.when(newer, upd).otherwise(o["valid_to_ts"])))
    meta = {
        "scd_id": version_id(*[F.col(f"s__{k}") for k in key], ts_text(upd)),
        "updated_at": upd,
        "valid_from_ts": upd,
        "valid_to_ts": F.lit(None).cast("timestamp_ntz"),
    }
    new_s = F.when(newer, F.struct(*[(meta[c] if c in meta else F.col(f"s__{c}")).alias(c) for c in hist_cols]))
    return closed.unionByName(_emit(j, kept, new_s))


def attribute_changes(history: DataFrame, tracked: Sequence[str] = TRACKED_COLUMNS, key: str = "product_id") -> DataFrame:
    """One row per tracked attribute that differs from the key's previous version."""
    w = Window.partitionBy(key).orderBy("valid_from_ts")

    def text(c: Column) -> Column:
        return c.cast("string")

    items = F.array(
        *[
            F.struct(
                F.lit(c).alias("attribute"),
                text(F.lag(c).over(w)).alias("old_value"),
                text(F.col(c)).alias("new_value"),
                (~F.col(c).eqNullSafe(F.lag(c).over(w))).alias("__differs"),
            )
            for c in tracked
        ]
    )
    return (
        history.select(key, F.col("valid_from_ts").alias("changed_at"), F.row_number().over(w).alias("__n"), items.alias("__items"))
        .where(F.col("__n") > 1)
        .select(key, "changed_at", F.inline("__items"))
        .where(F.col("__differs"))
        .drop("__differs")
    )


def history_violations(history: DataFrame, key: str = "product_id") -> DataFrame:
    """Invariant violations of a stored history: rule, key, version id.

    ``many_open``: more than one open version of a key. ``overlap``: two
    versions of a key whose half-open intervals intersect, reported on the
    later-starting one. ``bad_interval``: an end not after its start.
    ``null_key``: a NULL key or start.
    """
    h = history.select(key, "scd_id", "valid_from_ts", "valid_to_ts")
    many_open = (
        h.where(F.col("valid_to_ts").isNull() & F.col(key).isNotNull())
        .groupBy(key)
        .count()
        .where(F.col("count") > 1)
        .select(F.lit("many_open").alias("rule"), key, F.lit(None).cast("string").alias("scd_id"))
    )
    bad = h.where(F.col("valid_to_ts").isNotNull() & (F.col("valid_to_ts") <= F.col("valid_from_ts"))).select(
        F.lit("bad_interval").alias("rule"), key, "scd_id"
    )
    null_key = h.where(F.col(key).isNull() | F.col("valid_from_ts").isNull()).select(
        F.lit("null_key").alias("rule"), key, "scd_id"
    )
    # Overlaps: sort each key's versions by start; a version overlaps an earlier
    # one only if the running latest end of the earlier ones passes its start.
    # Only keys with such a version are paired, so sound keys are never paired.
    valid = h.where(F.col(key).isNotNull() & F.col("valid_from_ts").isNotNull())
    order = Window.partitionBy(key).orderBy("valid_from_ts", F.col("scd_id").asc_nulls_last())
    far = F.lit("9999-12-31 23:59:59").cast("timestamp_ntz")
    end = F.coalesce(F.col("valid_to_ts"), far)
    flagged = (
        valid.withColumn("__end", end)
        .withColumn("__prev_end", F.max("__end").over(order.rowsBetween(Window.unboundedPreceding, -1)))
        .where(F.col("__prev_end") > F.col("valid_from_ts"))
        .select(key)
        .distinct()
    )
    cand = valid.join(flagged, key, "left_semi").withColumn("__end", end).withColumn("__pos", F.row_number().over(order))
    a = cand.select(key, F.col("__pos").alias("a_pos"), F.col("valid_from_ts").alias("a_from"), F.col("__end").alias("a_end"))
    b = cand.select(key, F.col("__pos").alias("b_pos"), F.col("valid_from_ts").alias("b_from"), F.col("__end").alias("b_end"), F.col("scd_id").alias("b_scd"))
    overlap = (
        a.join(b, key)
        .where(
            (F.col("a_pos") < F.col("b_pos"))
            & (F.greatest("a_from", "b_from") < F.least("a_end", "b_end"))
        )
        .select(F.lit("overlap").alias("rule"), key, F.col("b_scd").alias("scd_id"))
    )
    return many_open.unionByName(overlap).unionByName(bad).unionByName(null_key)


def time_text(at) -> Column:
    """A time as text that sorts like the times."""
    return F.lit(at).cast("timestamp_ntz").cast("string")


def changes_between(
    events: DataFrame,
    times: Sequence[dt.datetime],
    tracked: Sequence[str] = TRACKED_COLUMNS,
    key: Sequence[str] = ("product_id",),
) -> DataFrame:
    """The state changes that snapshots at ``times`` act on, each with the time of its key's ``NEXT`` one.

    A key's latest state up to the first time counts as a change at that time.
    Later states that equal the one before them in all ``tracked`` columns
    would leave every version as it is, so they are left out.
    """
    first, *later = [F.lit(t).cast("timestamp_ntz") for t in times]
    w = Window.partitionBy(*key).orderBy(VIS)
    after = F.lead(VIS).over(w)
    due = (
        events.where((F.col(VIS) <= first) | F.col(VIS).isin(later))
        .withColumn("__due", (F.col(VIS) > first) | after.isNull() | (after > first))
        .where("__due")
    )
    changed = due.withColumn("__changed", (F.row_number().over(w) == 1) | differs_from_previous(tracked, w)).where("__changed")
    return (
        changed.withColumn(NEXT, F.lead(VIS).over(w).cast("string"))
        .withColumn(VIS, F.greatest(VIS, first))
        .drop("__due", "__changed")
    )


def presence_changes(product_days: DataFrame, times: Sequence[dt.datetime], window_days: int) -> DataFrame:
    """Snapshot times at which a product comes into view or leaves it (``present``).

    A product is in view at a time if one of its days is among the
    ``window_days`` days that end on the time's day.
    """
    dates = [t.date() for t in times]

    def first_from(day: dt.date) -> dt.datetime | None:
        i = bisect_left(dates, day)
        return times[i] if i < len(times) else None

    # One row per calendar day.
    days = [r["dt"] for r in product_days.select("dt").distinct().collect()]
    seen = [(d, first_from(d), first_from(d + dt.timedelta(days=window_days))) for d in days if d is not None]
    views = product_days.sparkSession.createDataFrame(seen, "dt date, enters timestamp_ntz, leaves timestamp_ntz")
    # Between some days and their end no snapshot was taken.
    views = views.where(F.col("enters").isNotNull() & ~F.col("enters").eqNullSafe(F.col("leaves")))
    w = Window.partitionBy("product_id").orderBy("dt")
    previous, following = F.lag("leaves").over(w), F.lead("enters").over(w)
    enters = F.when(F.lag("enters").over(w).isNull() | (previous < F.col("enters")), F.struct(F.col("enters").alias(VIS), F.lit(True).alias("present")))
    leaves = F.when(
        F.col("leaves").isNotNull() & (following.isNull() | (following > F.col("leaves"))),
        F.struct(F.col("leaves").alias(VIS), F.lit(False).alias("present")),
    )
    return (
        product_days.join(views, "dt")
        .select("product_id", enters.alias("enters"), leaves.alias("leaves"))
        .select("product_id", F.explode(F.array("enters", "leaves")).alias("change"))
        .where(F.col("change").isNotNull())
        .select("product_id", "change.*")
    )


def with_presence(
    events: DataFrame, product_days: DataFrame, times: Sequence[dt.datetime], window_days: int
) -> DataFrame:
    """State changes, with ``present`` and with further rows where only that changes."""
    columns = [c for c in events.columns if c not in ("product_id", VIS)]
    changes = presence_changes(product_days, times, window_days)
    both = (
        events.select("product_id", VIS, F.struct(*columns).alias("state"))
        .unionByName(changes, allowMissingColumns=True)
        # Placed by product once, the rows serve the grouping and the windows.
        .repartition("product_id")
        .groupBy("product_id", VIS)
        .agg(F.max("state").alias("state"), F.max("present").alias("present"))
    )
    so_far = Window.partitionBy("product_id").orderBy(VIS)
    state = F.last("state", ignorenulls=True).over(so_far)
    present = F.coalesce(F.last("present", ignorenulls=True).over(so_far), F.lit(False))
    return both.select("product_id", VIS, state.alias("state"), present.alias("present")).select(
        "product_id", VIS, "state.*", "present"
    )


def apply_snapshot_tombstones(
    history: DataFrame,
    source: DataFrame,
    as_of,
    key: Sequence[str] = ("product_id",),
    tracked: Sequence[str] = TRACKED_COLUMNS,
) -> DataFrame:
    """Apply a snapshot that records departures as tombstone versions.

    ``history`` carries ``is_deleted``. A key with an open live version that
    is absent from ``source`` closes it at ``as_of`` and opens a tombstone
    with the same attributes; a key already tombstoned gets no second one. A
    tombstoned key that returns closes the tombstone and opens a live version
    even when its attributes did not change. Otherwise as
    :func:`apply_snapshot`.
    """
    key = list(key)
    as_of_col = F.lit(as_of).cast("timestamp_ntz")
    cols = history.columns
    closed, j = _keyed_join(history, source, key, cols, list(source.columns), F.col("valid_to_ts").isNull())
    in_t = F.col("__open").isNotNull()
    in_s = F.col("__s").isNotNull()
    live = F.filter("__open", lambda o: ~F.coalesce(o["is_deleted"], F.lit(False)))
    has_live = F.size(live) > 0
    changed = F.exists(live, lambda o: _differs(o, tracked))
    departs = in_t & ~in_s & has_live
    returns = in_t & in_s & ~has_live
    updates = in_t & in_s & has_live & changed
    close_all = departs | returns | updates
    open_live = in_s & (~in_t | returns | updates)
    kept = F.transform("__open", lambda o: o.withField("valid_to_ts", F.when(close_all, as_of_col).otherwise(o["valid_to_ts"])))
    last_live = F.array_max(F.transform(live, lambda o: F.struct(o["valid_from_ts"].alias("k"), o.alias("v"))))["v"]
    tomb = F.when(
        departs,
        last_live.withField("scd_id", version_id(*[F.col(f"t__{k}") for k in key], ts_text(as_of_col)))
        .withField("updated_at", as_of_col)
        .withField("valid_from_ts", as_of_col)
        .withField("valid_to_ts", F.lit(None).cast("timestamp_ntz"))
        .withField("is_deleted", F.lit(True)),
    )
    meta_live = {
        "scd_id": version_id(*[F.col(f"s__{k}") for k in key], ts_text(as_of_col)),
        "updated_at": as_of_col,
        "valid_from_ts": as_of_col,
        "valid_to_ts": F.lit(None).cast("timestamp_ntz"),
        "is_deleted": F.lit(False),
    }
    new_live = F.when(open_live, F.struct(*[(meta_live[c] if c in meta_live else F.col(f"s__{c}")).alias(c) for c in cols]))
    actions = F.concat(
        F.coalesce(kept, F.filter(F.array(new_live), lambda x: F.lit(False))),
        F.filter(F.array(tomb, new_live), lambda x: x.isNotNull()),
    )
    touched = j.select(F.explode(actions).alias("r")).select("r.*")
    return closed.unionByName(touched)


def product_state_source(typed: DataFrame) -> DataFrame:
    """The snapshot source: current attributes per product over the given listings."""
    from pricelake.operators.selection import product_state

    return product_state(typed)


def history_before(history: DataFrame, at) -> DataFrame:
    """The history as it stood before the snapshot at ``at`` and all later ones were applied."""
    end = F.col("valid_to_ts")
    at_col = F.lit(at).cast("timestamp_ntz")
    return history.where(F.col("valid_from_ts") < at_col).withColumn("valid_to_ts", F.when(end < at_col, end))


def rename_history_columns(history: DataFrame, names: dict[str, str]) -> DataFrame:
    """Give the history's bookkeeping columns other names, e.g. ``{"valid_to_ts": "valid_to"}``."""
    out = history
    for old, new in names.items():
        out = out.withColumnRenamed(old, new)
    return out


def initial_history(source: DataFrame, as_of, key: Sequence[str] = ("product_id",)) -> DataFrame:
    """First run: every source row opens a version at ``as_of`` with no end."""
    as_of_col = F.lit(as_of).cast("timestamp_ntz")
    return _checked_key(source, key).select(
        *source.columns,
        version_id(*[F.col(k) for k in key], ts_text(as_of_col)).alias("scd_id"),
        as_of_col.alias("updated_at"),
        as_of_col.alias("valid_from_ts"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to_ts"),
    )
