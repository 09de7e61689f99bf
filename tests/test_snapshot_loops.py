"""The snapshot loops (plain and with tombstones) against a plain pandas simulation of their rules."""

from __future__ import annotations

import datetime as dt
import hashlib
import tempfile

import pandas as pd
from datasets import data_dir

from pricelake.config import HISTORY_COLUMNS, STATE_COLUMNS, TRACKED_COLUMNS
from pricelake.plans import base, snapshots
from pricelake.sources import tables


def _same(a, b) -> bool:
    if a is None or (isinstance(a, float) and pd.isna(a)):
        return b is None or (isinstance(b, float) and pd.isna(b))
    return a == b


def _state(typed: pd.DataFrame) -> pd.DataFrame:
    """First category (binary order), then latest crawl, day and hour, then smallest page."""
    t = typed.copy()
    t["_cat"] = t["category_slug"].map(lambda s: s.encode())
    t = t.sort_values(
        ["product_id", "_cat", "crawled_at", "dt", "hour", "page"],
        ascending=[True, True, False, False, False, True],
    )
    return t.groupby("product_id", as_index=False).first()


def simulate(history: pd.DataFrame, typed: pd.DataFrame, times: list, tombstones: bool = True) -> list[tuple]:
    rows = [dict(r) for r in history.to_dict("records")]
    for r in rows:
        r["is_deleted"] = False
    for t in times:
        day = t.date()
        seen = typed[typed["dt"] <= day]
        state = {r["product_id"]: r for r in _state(seen).to_dict("records")} if len(seen) else {}
        if tombstones:
            recent = set(typed[(typed["dt"] <= day) & (typed["dt"] > day - dt.timedelta(days=7))]["product_id"])
        else:
            recent = set(state)
        by_key = {}
        for r in rows:
            if r["valid_to_ts"] is None or pd.isna(r["valid_to_ts"]):
                by_key.setdefault(r["product_id"], []).append(r)
        new_rows = []
        vid = lambda p: hashlib.md5(f"{p}|{t:%Y-%m-%d %H:%M:%S}".encode()).hexdigest()
        keys = set(by_key) | recent
        for p in keys:
            opened = by_key.get(p, [])
            live = [r for r in opened if not r["is_deleted"]]
            present = p in recent
            if tombstones and opened and not present and live:
                last = max(live, key=lambda r: r["valid_from_ts"])
                for r in opened:
                    r["valid_to_ts"] = t
                tomb = dict(last, scd_id=vid(p), updated_at=t, valid_from_ts=t, valid_to_ts=None, is_deleted=True)
                new_rows.append(tomb)
            elif present:
                s = state[p]
                changed = any(not all(_same(r[c], s[c]) for c in TRACKED_COLUMNS) for r in live)
                if not opened or not live or changed:
                    for r in opened:
                        r["valid_to_ts"] = t
                    fresh = {c: s[c] for c in STATE_COLUMNS}
                    fresh.update(scd_id=vid(p), updated_at=t, valid_from_ts=t, valid_to_ts=None, is_deleted=False)
                    new_rows.append(fresh)
        rows.extend(new_rows)
    return sorted((r["product_id"], r["scd_id"], str(r["valid_to_ts"]) if r["valid_to_ts"] is not None and not pd.isna(r["valid_to_ts"]) else None, bool(r["is_deleted"]), r["name"]) for r in rows)


def test_tombstone_loop_matches_simulation(spark):
    root = data_dir("sf0.001")
    typed = base.typed(spark, root).toPandas()
    history = tables.product_history(spark, root).select(*HISTORY_COLUMNS).toPandas()
    history = history.astype(object).where(history.notna(), None)
    times = snapshots.snapshot_times(tables.snapshot_runs(spark, root))
    expected = simulate(history, typed, times)
    got = snapshots.scd2_hard_deletes_new_record(spark, root, loop_dir=tempfile.mkdtemp(prefix="tomb-"))
    actual = sorted(
        (r["product_id"], r["scd_id"], str(r["valid_to_ts"]) if r["valid_to_ts"] is not None else None, bool(r["is_deleted"]), r["name"])
        for r in got.collect()
    )
    assert actual == expected


def test_snapshot_loop_matches_simulation(spark):
    root = data_dir("sf0.001")
    typed = base.typed(spark, root).toPandas()
    history = tables.product_history(spark, root).select(*HISTORY_COLUMNS).toPandas()
    history = history.astype(object).where(history.notna(), None)
    times = snapshots.snapshot_times(tables.snapshot_runs(spark, root))
    expected = simulate(history, typed, times, tombstones=False)
    got = snapshots.snapshot_loop(spark, root, loop_dir=tempfile.mkdtemp(prefix="loop-"))
    actual = sorted(
        (r["product_id"], r["scd_id"], str(r["valid_to_ts"]) if r["valid_to_ts"] is not None else None, False, r["name"])
        for r in got.collect()
    )
    assert actual == expected
