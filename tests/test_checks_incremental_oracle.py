"""Column checks and incremental jobs against DuckDB reference SQL."""

from __future__ import annotations

import pytest
from datasets import data_dir
from oracle import assert_same_rows, duck

from pricelake.plans import checks, checks_sql, incremental, incremental_sql

CASES = [
    ("check_not_null", checks.check_not_null, checks_sql.CHECK_NOT_NULL_SQL),
    ("check_unique", checks.check_unique, checks_sql.CHECK_UNIQUE_SQL),
    ("check_accepted_values", checks.check_accepted_values, checks_sql.CHECK_ACCEPTED_VALUES_SQL),
    ("check_relationships", checks.check_relationships, checks_sql.CHECK_RELATIONSHIPS_SQL),
    ("dedupe_audit", checks.dedupe_audit, checks_sql.DEDUPE_AUDIT_SQL),
    ("incremental_append", incremental.incremental_append, incremental_sql.INCREMENTAL_APPEND_SQL),
    ("incremental_overwrite", incremental.incremental_overwrite, incremental_sql.INCREMENTAL_OVERWRITE_SQL),
    ("incremental_price_changes", incremental.incremental_price_changes, incremental_sql.INCREMENTAL_PRICE_CHANGES_SQL),
    ("late_reading_repair", incremental.late_reading_repair, incremental_sql.LATE_READING_REPAIR_SQL),
    ("incremental_schema_change", incremental.incremental_schema_change, incremental_sql.INCREMENTAL_SCHEMA_CHANGE_SQL),
    ("incremental_delete_insert", incremental.incremental_delete_insert, incremental_sql.INCREMENTAL_DELETE_INSERT_SQL),
    ("incremental_merge", incremental.incremental_merge, incremental_sql.INCREMENTAL_MERGE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, job, query):
    root = data_dir(scale)
    assert_same_rows(job(spark, root), duck(root), query)
