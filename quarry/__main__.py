"""Runs one job from the command line and writes or shows its result.

    python -m quarry transit.route_centroids /data/tables --out /data/out/centroids
    python -m quarry metrics.cpu_utilization /data/tables --show 20

A job is `<module>.<function>` from `quarry.plans` or `quarry.streaming`; it is
called with the session and the table folder. The session comes from
`build_session` unless one is already active (as under `spark-submit`).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from quarry.session import build_session


def resolve(job: str):
    module, _, name = job.rpartition(".")
    if not module or not name:
        raise SystemExit(f"a job is <module>.<function>, got {job!r}")
    for package in ("quarry.plans", "quarry.streaming"):
        try:
            mod = importlib.import_module(f"{package}.{module}")
        except ModuleNotFoundError:
            continue
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"no job {job!r} in quarry.plans or quarry.streaming")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m quarry", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function>, e.g. transit.route_centroids")
    parser.add_argument("tables", help="folder holding the job's input tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--mode", default="errorifexists", help="save mode for --out")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", default="local[*]", help="master when no session is active")
    args = parser.parse_args(argv)

    fn = resolve(args.job)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    result = fn(spark, args.tables)
    if args.out:
        result.write.mode(args.mode).parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
