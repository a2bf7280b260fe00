"""Run one job from the command line.

    python -m lodestar JOB TABLES_DIR [--set NAME=VALUE ...] [--out DIR] [--show N]
        [--master URL]

JOB is the name of a job function in ``lodestar.plans`` (for example
``corpus_report``, ``top_products`` or ``kcenter_report``); ``--list``
prints them.  ``--set`` gives one of the job's parameters, such as ``k=20`` or
``country=Germany``, and can be repeated.  With ``--out`` the result is written there as Parquet,
otherwise up to ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from lodestar.plans import cluster_jobs, retail_jobs, text_jobs


def jobs() -> dict:
    found = {}
    for module in (text_jobs, retail_jobs, cluster_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "tables_dir"]):
                found[name] = fn
    return found


def parameters(job, settings: list[str]) -> dict:
    """``NAME=VALUE`` settings as arguments of ``job``, typed like its defaults."""
    known = inspect.signature(job).parameters
    given = {}
    for setting in settings:
        name, _, value = setting.partition("=")
        if name not in list(known)[2:]:
            raise ValueError(f"{job.__name__} has no parameter {name!r}")
        default = known[name].default
        given[name] = type(default)(value) if isinstance(default, (int, float)) else value
    return given


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m lodestar", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", help="local[N] to run without a cluster")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables folder")
    try:
        given = parameters(available[args.job], args.set)
    except ValueError as wrong:
        parser.error(str(wrong))
    from pyspark.sql import SparkSession

    if args.master and args.master.startswith("local"):
        from lodestar.session import local_session
        spark = local_session(args.master[len("local["):-1] or "*")
    else:
        builder = SparkSession.builder.appName(f"lodestar-{args.job}")
        spark = (builder.master(args.master) if args.master else builder).getOrCreate()
    result = available[args.job](spark, args.tables_dir, **given)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
