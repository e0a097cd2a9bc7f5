"""Run one job from the command line and write its result as parquet.

    python -m vitalis <job> <warehouse folder> <output folder> [--master local[8]]
    python -m vitalis --list
"""

from __future__ import annotations

import argparse
import inspect

from vitalis import jobs
from vitalis.session import build_session


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m vitalis", description="Run a vitalis job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("warehouse", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("output", nargs="?", help="folder to write the result to (must not exist)")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names() or not args.warehouse or not args.output:
        parser.error("give a known job, a warehouse folder and an output folder")
    spark = build_session(args.master)
    getattr(jobs, args.job)(spark, args.warehouse).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
