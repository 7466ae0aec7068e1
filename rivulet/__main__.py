"""Run one job and write its result.

    python -m rivulet <job> <tables folder> <output path> [--format parquet]
    python -m rivulet --list
"""

from __future__ import annotations

import argparse
import sys

from rivulet.plans import JOBS
from rivulet.session import builder


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="rivulet", description="Run a rivulet job over a folder of tables.")
    p.add_argument("job", nargs="?", help="job name (see --list)")
    p.add_argument("tables", nargs="?", help="folder holding <table>.parquet inputs")
    p.add_argument("output", nargs="?", help="where to write the result")
    p.add_argument("--format", default="parquet", help="output format (parquet, orc, json, ...)")
    p.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = p.parse_args(argv)
    if args.list:
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()[0]
            print(f"{name}: {doc}")
        return 0
    if not (args.job and args.tables and args.output):
        p.error("job, tables and output are required")
    if args.job not in JOBS:
        p.error(f"unknown job {args.job!r}; see --list")
    spark = builder(f"rivulet-{args.job}").getOrCreate()
    try:
        JOBS[args.job](spark, args.tables).write.mode("overwrite").format(args.format).save(args.output)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
