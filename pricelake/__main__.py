"""Run one job from the command line.

    python -m pricelake <module>.<job> <data folder> [--set NAME=VALUE ...] [--out PATH] [--master URL] [--show N]

``<module>`` is a module of :mod:`pricelake.plans` (prices, warehouse,
analyses, ingestion, checks, cleaning, incremental, snapshots, streams,
daily, publishing) and ``<job>`` one of its jobs. The result is written as
Parquet to ``--out`` (replacing it), or its first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pricelake.session import build_session


def typed(text: str, default):
    """A parameter's value from its text, of the same type as its default."""
    if isinstance(default, bool):
        return text.lower() in ("1", "true", "yes")
    return type(default)(text) if isinstance(default, (int, float)) else text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m pricelake", description="Run one pricelake job.")
    parser.add_argument("job", help="<module>.<job>, for example warehouse.fact_price_change")
    parser.add_argument("root", help="folder holding the stored tables")
    parser.add_argument("--out", help="write the result as Parquet to this path (replacing it)")
    parser.add_argument("--master", help="Spark master URL; the cluster default when omitted")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no --out is given")
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job, for example day=2026-08-20 or min_rows=100 (repeatable)",
    )
    args = parser.parse_args(argv)

    module_name, _, job_name = args.job.rpartition(".")
    if not module_name:
        parser.error("give the job as <module>.<job>")
    job = getattr(importlib.import_module(f"pricelake.plans.{module_name}"), job_name)
    given = dict(pair.split("=", 1) for pair in args.set)
    parameters = inspect.signature(job).parameters
    if unknown := sorted(set(given) - set(parameters)):
        parser.error(f"{args.job} has no parameter {', '.join(unknown)}")
    spark = build_session(args.master)
    result = job(spark, args.root, **{name: typed(value, parameters[name].default) for name, value in given.items()})
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
