"""Command line: run one job over a folder of marketplace tables.

    python -m marketlens <job> <tables-folder> [--out <folder>] [--show N]

With ``--out`` the result is written as Parquet (replacing what is there);
otherwise the first rows are printed.  ``python -m marketlens --list`` names
every job.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from marketlens import jobs
from marketlens.session import local_session


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marketlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list or not args.job:
        for name in sorted(found):
            print(f"{name:30} {(found[name].__doc__ or '').strip().partition(chr(10))[0]}")
        return 0
    if args.job not in found or not args.root:
        parser.error(f"unknown job {args.job!r} or missing tables folder")
    spark = local_session()
    result = found[args.job](spark, args.root)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
