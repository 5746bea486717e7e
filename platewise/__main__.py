"""Run a platewise job from the command line.

    python -m platewise JOB DATA_FOLDER [--output PATH] [--show N] [--master URL]

JOB is any function of ``platewise.jobs`` taking (spark, data_folder), for
example ``refresh_warehouse`` or ``kpi_panel``.  The result is written as
Parquet to ``--output`` or, by default, its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from platewise import jobs
from platewise.session import build_session


def available_jobs() -> dict:
    found = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m platewise", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("data", help="folder with the landed tables as Parquet")
    parser.add_argument("--output", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = known[args.job](spark, args.data)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
