"""Run one job from the command line.

    python -m sendready <job> <data_folder> [--out FOLDER] [--show N]

``--out`` writes the result as Parquet; otherwise ``--show`` rows are printed.
``python -m sendready --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from sendready import jobs
from sendready.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_")
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="sendready", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_folder", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.data_folder:
        parser.error("give a job from --list and a data folder")
    spark = build_session()
    result = getattr(jobs, args.job)(spark, args.data_folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
