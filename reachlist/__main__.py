"""Command line: run one job over a data folder and show or write its result.

    python -m reachlist match_standard /data/tables --show 20
    python -m reachlist assign_targets /data/tables --out /shared/out/targets
    python -m reachlist --list
"""

from __future__ import annotations

import argparse
import sys

from reachlist.plans import addons, jobs, landing, lists, matching, targeting
from reachlist.session import build_session

JOB_MODULES = (matching, addons, landing, lists, targeting, jobs)


def find_job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
            return fn
    return None


def job_names() -> list[str]:
    import inspect
    names = []
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "data_dir"] and not name.startswith("_"):
                names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reachlist", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, e.g. match_standard")
    parser.add_argument("data_dir", nargs="?", help="folder holding one Parquet dataset per table")
    parser.add_argument("--out", help="write the result as Parquet to this path instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not args.job or not args.data_dir:
        parser.error("job and data_dir are required")
    fn = find_job(args.job)
    if fn is None:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = build_session(master=args.master)
    result = fn(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
