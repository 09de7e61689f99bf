"""The profile of landed fields."""

from __future__ import annotations

from pricelake.operators.profile import field_profile


def test_paths_types_days_and_expected_fields(spark):
    # Made-up lines, some of them broken.
    lines = [
        ('{"id": 1, "price": 4.0, "badges_new": [{"code": "a"}, {"code": null}, 3]}', "2026-09-02"),
        (' { "badges_new" : [ ] , "price":4.5, "new": {"x": true}, "id": 2 } ', "2026-09-01"),
        ('{"id": 3} {"id": 4}', "2026-08-01"),
        ("[1]", "2026-08-01"),
        ('{"id": NaN}', "2026-08-01"),
        ("", "2026-08-01"),
        (None, "2026-08-01"),
    ]
    found = {tuple(r) for r in field_profile(spark.createDataFrame(lines, "line string, dt string")).collect()}
    first, second = "2026-09-01", "2026-09-02"
    assert found == {
        ("id", "integer", 2, first, second, True),
        ("price", "integer", 1, second, second, True),
        ("price", "decimal", 1, first, first, False),
        ("badges_new", "array", 2, first, second, True),
        ("badges_new[]", "object", 1, second, second, True),
        ("badges_new[]", "integer", 1, second, second, False),
        ("badges_new[].code", "string", 1, second, second, True),
        ("badges_new[].code", "null", 1, second, second, True),
        ("new", "object", 1, first, first, False),
        ("new.x", "boolean", 1, first, first, False),
    }
