"""Property tests: change detection and top-1 per key against plain Python on random rows."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricelake.operators.changes import detect_changes
from pricelake.operators.dedupe import ascending, first_per_key

# Random readings: product, day, hour and a price that may be NULL or 0.
READINGS = st.lists(
    st.tuples(
        st.integers(1, 4),
        st.integers(1, 6),
        st.sampled_from([0, 6, 12, 18]),
        st.one_of(st.none(), st.integers(0, 3)),
    ),
    max_size=40,
    unique_by=lambda r: (r[0], r[1], r[2]),
)


def expected_changes(rows):
    out = set()
    by_product = {}
    for p, d, h, price in rows:
        by_product.setdefault(p, []).append((d, h, price))
    for p, seq in by_product.items():
        seq.sort()
        for (d0, h0, a), (d1, h1, b) in zip(seq, seq[1:]):
            if a is not None and b is not None and a != b:
                out.add((p, d1, h1, a, b))
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(READINGS)
def test_changes_match_a_plain_scan(spark, rows):
    df = spark.createDataFrame(rows, "product_id bigint, dt int, hour int, price bigint")
    got = {(r[0], r[1], r[2], r[3], r[4]) for r in detect_changes(df).select("product_id", "dt", "hour", "old_price", "price").collect()}
    assert got == expected_changes(rows)


ROWS = st.lists(
    st.tuples(st.integers(1, 3), st.one_of(st.none(), st.integers(1, 4)), st.one_of(st.none(), st.sampled_from(["a", "b", "ä"]))),
    max_size=30,
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ROWS)
def test_first_per_key_takes_the_smallest_with_nulls_last(spark, rows):
    df = spark.createDataFrame(rows, "k int, page int, name string")
    got = {(r["k"], r["page"], r["name"]) for r in first_per_key(df, ["k"], ascending(["page", "name"])).collect()}
    best = {}
    for k, page, name in rows:
        key = (page is None, page or 0, name is None, (name or "").encode())
        if k not in best or key < best[k][0]:
            best[k] = (key, (k, page, name))
    assert got == {v for _, v in best.values()}


# Random listings: product, day, hour, category, name and seller (values made up for the test).
LISTINGS = st.lists(
    st.tuples(
        st.integers(1, 3),
        st.integers(1, 5),
        st.sampled_from(["00", "06", "12"]),
        st.sampled_from(["a", "b", "c"]),
        st.sampled_from(["x", "y", None]),
        st.one_of(st.none(), st.integers(1, 2)),
        st.integers(0, 1),
    ),
    min_size=1,
    max_size=25,
)
SNAP_TIMES = st.lists(st.tuples(st.integers(1, 6), st.integers(0, 1)), min_size=1, max_size=6, unique=True)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(LISTINGS, SNAP_TIMES)
def test_replay_equals_snapshot_loop(spark, listings, snaps):
    import datetime as dt

    from rows import item, raw_frame

    from pricelake.operators.cleaning import clean_listings, typed_listings
    from pricelake.operators.history import apply_snapshot, replay_history
    from pricelake.operators.selection import product_state
    from pricelake.schemas import HISTORY

    raw = [
        item(
            id=p,
            dt=f"2026-08-0{d}",
            hour=h,
            category=c,
            name=n,
            seller_id=s,
            # A rerun lands two hours after its run.
            _crawled_at=f"2026-08-0{d}T{int(h) + 2 * late:02d}:00:00+00:00",
        )
        for p, d, h, c, n, s, late in listings
    ]
    typed = typed_listings(clean_listings(raw_frame(spark, raw))).cache()
    times = sorted(dt.datetime(2026, 8, d, 22 + extra, 0, 0) for d, extra in snaps)
    runs = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "snapshot_id bigint, as_of timestamp_ntz")
    history = spark.createDataFrame([], HISTORY)
    for t in times:
        source = product_state(typed.where(F.col("dt") <= F.lit(t.date())))
        history = apply_snapshot(history, source, t, check_as_of=False)
    replay = replay_history(typed, runs)
    assert sorted(map(repr, history.collect())) == sorted(map(repr, replay.collect()))
    typed.unpersist()
