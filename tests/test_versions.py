"""Publishing all tables of a checked build at once."""

from __future__ import annotations

import pytest

from pricelake.plans import checks
from pricelake.sources.versions import published_version, read_published


def test_a_build_with_errors_leaves_all_published_tables(spark, small, tmp_path, monkeypatch):
    target = str(tmp_path / "warehouse")

    def build(rows):
        def run(spark, root, out_dir):
            paths = {}
            for name, not_null, unique in checks.SUITE:
                paths[name] = f"{out_dir}/{name}"
                columns = [f"IF(id % 3 = 2, NULL, id) AS {c}" for c in dict.fromkeys([*not_null, *unique])]
                spark.range(rows).selectExpr(*columns).write.parquet(paths[name])
            return paths

        monkeypatch.setattr(checks, "build_warehouse", run)

    def publish():
        return [tuple(r)[3:] for r in checks.audited_publish(spark, small, target, error_over=1).collect()]

    with pytest.raises(FileNotFoundError):
        read_published(spark, target, "dim_brand")
    build(3)
    # One NULL in every column is a warning, which does not stop the build.
    assert sorted(set(publish())) == [(0, False, False, True), (1, True, False, True)]
    first = published_version(spark, target)
    build(6)
    assert sorted(set(publish())) == [(0, False, False, False), (2, True, True, False)]
    assert published_version(spark, target) == first and read_published(spark, target, "dim_brand").count() == 3

    def fails(spark, root, out_dir):
        spark.range(1).write.parquet(f"{out_dir}/dim_brand")
        spark.range(1).selectExpr("raise_error('the source broke off')").write.parquet(f"{out_dir}/dim_seller")

    monkeypatch.setattr(checks, "build_warehouse", fails)
    with pytest.raises(Exception, match="broke off"):
        publish()
    assert published_version(spark, target) == first
    build(1)
    publish()
    assert published_version(spark, target) != first and read_published(spark, target, "dim_seller").count() == 1
