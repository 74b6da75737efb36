"""Command line: ``python -m stallwatch JOB TABLES_DIR [--rows N] [--out PATH]``.

Runs one job over the tables in TABLES_DIR and shows its first rows, or
writes the whole result as Parquet to PATH.  ``python -m stallwatch --list``
names every job.
"""

from __future__ import annotations

import argparse
import inspect

from stallwatch.jobs import analysis, audit, capture, causes, history, reports
from stallwatch.session import build_session


def available_jobs() -> dict:
    jobs = {}
    for module in (capture, reports, analysis, causes, history, audit):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "tables_dir"] and not name.startswith("_"):
                jobs[name] = fn
    return jobs


def main() -> None:
    parser = argparse.ArgumentParser(prog="stallwatch", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args()
    jobs = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(jobs.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    spark = build_session(args.master)
    df = jobs[args.job](spark, args.tables_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.rows, truncate=60)


if __name__ == "__main__":
    main()
