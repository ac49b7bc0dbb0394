"""Run one job from the command line.

    python -m carbontally JOB TABLES_DIR [--out PATH] [--show N] [--local CORES]

Without ``--out`` the first rows are shown; with it the whole result is
written to PATH as Parquet (the path must not exist yet). ``--local`` starts
a local session; otherwise the session comes from ``spark-submit``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from carbontally.config import RECOMMENDED, local_session
from carbontally.jobs import JOBS


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="carbontally", description="Run a carbontally job.")
    p.add_argument("job", choices=sorted(JOBS))
    p.add_argument("tables_dir", help="folder holding one Parquet dataset per table")
    p.add_argument("--out", help="write the result here as Parquet")
    p.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    p.add_argument("--local", type=int, metavar="CORES", help="run on a local session with this many cores")
    a = p.parse_args(argv)
    if a.local:
        spark = local_session(cores=a.local, shuffle_partitions=a.local)
    else:
        builder = SparkSession.builder.appName(f"carbontally-{a.job}")
        for k, v in RECOMMENDED.items():
            builder = builder.config(k, v)
        spark = builder.getOrCreate()
    result = JOBS[a.job](spark, a.tables_dir)
    if a.out:
        result.write.mode("errorifexists").parquet(a.out)
    else:
        result.show(a.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
