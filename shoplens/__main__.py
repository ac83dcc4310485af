"""Run one job over a lake folder: ``python -m shoplens <job> <folder> [--out PATH]``.

Without ``--out`` the result is printed (for aggregated reports); with it the
result is written as Parquet (or CSV with ``--format csv``), replacing PATH.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from shoplens.plans.catalog import all_jobs
from shoplens.session import build_session
from shoplens.sources.lake import write_csv, write_parquet


def main(argv: list[str] | None = None) -> int:
    registry = all_jobs()
    parser = argparse.ArgumentParser(prog="python -m shoplens", description=__doc__)
    parser.add_argument("job", choices=sorted(registry), metavar="job", help="job name, see --list")
    parser.add_argument("folder", help="lake folder holding <table>.parquet per table")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--root", help="folder for what the job itself writes, such as a published lake or a stream's progress")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--rows", type=int, default=50, help="rows to print without --out")
    if argv is None:
        argv = sys.argv[1:]
    if argv and argv[0] == "--list":
        print("\n".join(sorted(registry)))
        return 0
    args = parser.parse_args(argv)
    spark = build_session()
    job = registry[args.job]
    if args.root and "root" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} writes nothing that --root could place")
    result = job(spark, args.folder, root=args.root) if args.root else job(spark, args.folder)
    if args.out:
        (write_csv if args.format == "csv" else write_parquet)(result, args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
