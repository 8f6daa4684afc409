"""Command line: ``python -m hirelens <job> <source_dir> [--show N] [--master URL]``.

Runs one job over the tables in ``source_dir`` and prints its first rows; the
job's files land under ``spark.hirelens.outputDir`` (or the checkpoint folder).
"""

from __future__ import annotations

import argparse

from hirelens.jobs import JOBS
from hirelens.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="hirelens")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("source_dir")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default=None)
    args = parser.parse_args()
    spark = build_session(f"hirelens-{args.job}", args.master)
    JOBS[args.job](spark, args.source_dir).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
