"""Command line.

``python -m tripledger JOB DATA_DIR [--rows N]`` prints a job's result, ``--list`` names the jobs, and
``python -m tripledger load LANDING_DIR --table TABLE [--work WORK]`` loads new archives into a table.
"""

from __future__ import annotations

import argparse
import inspect

from tripledger import jobs
from tripledger.plans.ingest import load_landing_folder
from tripledger.session import build_session
from tripledger.sources.storage import new_scratch_dir


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "table_path"
    )


def main() -> None:
    parser = argparse.ArgumentParser(prog="tripledger", description=__doc__)
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--table", help="trips table that 'load' adds to")
    parser.add_argument("--work", help="folder for the work tables and report of 'load'")
    parser.add_argument("--list", action="store_true", help="list job names")
    args = parser.parse_args()
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job == "load":
        if not args.data_dir or not args.table:
            parser.error("load needs LANDING_DIR and --table")
        spark = build_session(args.master)
        work = args.work or new_scratch_dir(spark)
        load_landing_folder(spark, args.data_dir, args.table, work).report.show(args.rows, truncate=False)
        return
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}")
    if not args.data_dir:
        parser.error("DATA_DIR is required")
    spark = build_session(args.master)
    getattr(jobs, args.job)(spark, args.data_dir).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
