"""Run one named job from the command line.

    python -m topupflow daily_overview /data/topup --out /data/reports/daily_overview
    python -m topupflow --list

The job reads the stored tables in the data folder; its result is written as
Parquet to ``--out`` (or the first rows are shown with ``--show``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from topupflow.plans import io_jobs, jobs


def available_jobs() -> dict:
    """Every public ``(spark, data_dir)`` job of the batch and writing job modules."""
    found = {}
    for module in (jobs, io_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m topupflow", description="Run a recharge analytics job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the stored tables as <name>.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this new path")
    parser.add_argument("--show", type=int, default=0, help="show this many result rows")
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)

    found = available_jobs()
    if args.list:
        for name, fn in sorted(found.items()):
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if not args.job or not args.data_dir or args.job not in found:
        parser.error("give a known job name and a data folder (see --list)")

    from topupflow.session import build_session

    spark = build_session(args.master, app_name=f"topupflow-{args.job}")
    result = found[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
