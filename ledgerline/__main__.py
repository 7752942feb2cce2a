"""Run one job from the command line and print its result.

    python -m ledgerline <job> <tables_dir> [--rows N]

``<tables_dir>`` holds the input tables as ``<name>.parquet``.
"""

from __future__ import annotations

import argparse

from ledgerline import jobs
from ledgerline.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="ledgerline")
    parser.add_argument("job", help="job name, e.g. revenue_by_plan")
    parser.add_argument("tables_dir", help="folder holding <name>.parquet input tables")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    args = parser.parse_args()
    job = getattr(jobs, args.job, None)
    if job is None or args.job.startswith("_"):
        parser.error(f"unknown job {args.job!r}")
    spark = build_session()
    job(spark, args.tables_dir).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
