"""Run one job over a folder of bank tables and write its result.

    python -m ledgerlens list
    python -m ledgerlens JOB TABLES_FOLDER OUTPUT_FOLDER [--master local[8]] [--format parquet|csv]

TABLES_FOLDER holds customers.parquet, accounts.parquet, txns.parquet,
loans.parquet and csv_drops.parquet, and for what is learnt from known
anomalies planted_txns.parquet. The result is written into the new
folder OUTPUT_FOLDER (an existing folder is an error).
"""

from __future__ import annotations

import argparse
import sys

from ledgerlens.operators import (approx, clusters, fraud, fraud_cases, fraud_model, ledger, loads, model, quality, reports,
                                  restatements, segments, versions)
from ledgerlens.plans import facts, generate, jobs, nightly, streams, views

MODULES = (approx, clusters, fraud, fraud_cases, fraud_model, ledger, loads, model, quality, reports, restatements, segments,
           versions, facts, generate, jobs, nightly, streams, views)


def available_jobs() -> dict:
    """Every ``<name>_job(spark, folder)`` function of the library, by name."""
    found = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_job") and callable(getattr(module, attr)):
                found[attr[: -len("_job")]] = getattr(module, attr)
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ledgerlens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.job == "list":
        print("\n".join(registry))
        return 0
    if args.job not in registry or not args.tables or not args.output:
        parser.error(f"unknown job or missing folders; jobs: {', '.join(registry)}")
    from ledgerlens.session import build_session
    spark = build_session(args.master)
    result = registry[args.job](spark, args.tables)
    if args.format == "csv":
        from ledgerlens.sources.csv_files import write_csv
        write_csv(result, args.output)
    else:
        result.write.mode("error").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
