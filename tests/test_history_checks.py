"""Each history invariant is reported on a deliberately corrupt history (made up for the test)."""

from __future__ import annotations

import datetime as dt

from pricelake.operators.history import history_violations

D = dt.datetime


def test_every_rule_fires(spark):
    rows = [
        # product 1: two open versions, overlapping
        (1, "a", D(2026, 8, 1), None),
        (1, "b", D(2026, 8, 5), None),
        # product 2: sound, back to back
        (2, "c", D(2026, 8, 1), D(2026, 8, 3)),
        (2, "d", D(2026, 8, 3), None),
        # product 3: an end before its start
        (3, "e", D(2026, 8, 4), D(2026, 8, 2)),
        # a NULL key and a NULL start
        (None, "f", D(2026, 8, 1), None),
        (4, "g", None, None),
    ]
    h = spark.createDataFrame(rows, "product_id bigint, scd_id string, valid_from_ts timestamp_ntz, valid_to_ts timestamp_ntz")
    got = sorted(((r["rule"], r["product_id"], r["scd_id"]) for r in history_violations(h).collect()), key=repr)
    assert got == sorted(
        [
            ("many_open", 1, None),
            ("overlap", 1, "b"),
            ("bad_interval", 3, "e"),
            ("null_key", None, "f"),
            ("null_key", 4, "g"),
        ],
        key=repr,
    ), got
