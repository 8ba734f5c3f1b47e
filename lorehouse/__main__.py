"""Command line: list the jobs, or run one over a folder of raw tables.

    python -m lorehouse list
    python -m lorehouse run starship_classes /data/raw --show 20
    python -m lorehouse run fact_starships /data/raw --out /data/marts/fact_starships --format parquet

``--master`` (or ``LOREHOUSE_MASTER``) picks the Spark master when no session
exists yet; on a cluster submit with ``spark-submit -m lorehouse`` settings.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys

from .plans import jobs
from .session import build_session


def job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lorehouse")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("root", help="folder holding the raw tables as <name>.parquet")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--out", help="write the result here")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--master", default=os.environ.get("LOREHOUSE_MASTER"))
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()[0:1]
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0

    if args.job not in job_names():
        print(f"unknown job {args.job!r}; see 'python -m lorehouse list'", file=sys.stderr)
        return 2
    spark = build_session(master=args.master)
    df = getattr(jobs, args.job)(spark, args.root)
    if args.out:
        writer = df.write.format(args.format)
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.save(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    if not args.out and not args.show:
        df.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
