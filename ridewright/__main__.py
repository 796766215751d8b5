"""Run one ride job over a dataset folder.

    python -m ridewright <job> <folder> [--out PATH] [--format parquet] [--show N]

Without ``--out`` the first rows are shown; with it the whole result is written.
"""

from __future__ import annotations

import argparse
import inspect

from ridewright import jobs
from ridewright.session import build_session


def available_jobs() -> dict[str, object]:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
    }


def main(argv: list[str] | None = None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="ridewright", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("folder", help="folder holding the ride datasets as Parquet")
    parser.add_argument("--out", help="write the whole result here instead of showing rows")
    parser.add_argument("--format", default="parquet", help="output format for --out")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    result = known[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
