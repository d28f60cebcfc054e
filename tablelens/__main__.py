"""Run one job from the command line.

    python -m tablelens <job> <data_dir> [--out PATH] [--show N] [--master local[*]]

``<job>`` is the name of a job function without its ``run_`` prefix, e.g. ``monthly_sales``
or ``passenger_eda_report``; ``python -m tablelens --list`` prints them all with what each does. With ``--out``
the result is written as Parquet, otherwise the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from tablelens.plans import commerce_jobs, credit_jobs, customer_jobs, io_jobs, market_jobs, passenger_jobs, stream_jobs

MODULES = (commerce_jobs, customer_jobs, market_jobs, passenger_jobs, credit_jobs, io_jobs, stream_jobs)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.startswith("run_"):
                found[attr[len("run_") :]] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tablelens", description="Run one tablelens job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", help="Spark master; left as submitted if not given")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; use --list")
    from tablelens.session import build_session

    spark = build_session(master=args.master)
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
