"""Command line: run one job over an export folder and show or write its result.

    python -m claimbook final_ledger /data/export
    python -m claimbook ar_aging_by_carrier /data/export --as-of 2024-12-31 --show 20
    python -m claimbook charge_ledger /data/export --out /data/tables/charge_ledger
    python -m claimbook update_ledger /data/export --earlier /data/last-export --as-of 2024-12-31
    python -m claimbook --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from claimbook import jobs
from claimbook.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]
        and inspect.signature(fn).return_annotation in ("DataFrame", DataFrame)
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="claimbook", description="Run a ledger job over an export folder.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("source_dir", nargs="?", help="folder holding <table>.parquet for the source tables")
    parser.add_argument("--as-of", help="aging date (YYYY-MM-DD), default today")
    parser.add_argument("--earlier", help="folder of the export that the stored ledger was built from, for update_ledger")
    parser.add_argument("--out", help="write the result as Parquet to this folder (replaced in full)")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--shuffle-partitions", type=int)
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)

    if args.list:
        print("\n".join(job_names()))
        return 0
    if not args.job or not args.source_dir:
        parser.error("job and source_dir are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job}; see --list")
    if args.job == "update_ledger" and not args.earlier:
        parser.error("update_ledger needs --earlier")

    existing = SparkSession.getActiveSession()
    spark = build_session(master=args.master, shuffle_partitions=args.shuffle_partitions)
    fn = getattr(jobs, args.job)
    kwargs = {"as_of": args.as_of} if args.as_of and "as_of" in inspect.signature(fn).parameters else {}
    if args.job == "update_ledger":
        kwargs["earlier_dir"] = args.earlier
    df = fn(spark, args.source_dir, **kwargs)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    if existing is None:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
