"""Command line: run one job over a folder of input tables and show or save its rows.

    python -m rental_close monthly_close /data/rental --param month=2025-11
    python -m rental_close negative_margin_last_month /data/rental --out /data/answers/flagship
"""

from __future__ import annotations

import argparse
import sys

from rental_close.jobs import JOBS
from rental_close.session import build_session


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m rental_close", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("root", help="folder holding the input tables")
    parser.add_argument("--param", action="append", default=[],
                        help="job parameter as name=value (repeatable)")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.root, **params)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
