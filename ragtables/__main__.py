"""Run one job: ``python -m ragtables JOB DATA_DIR [OUT_DIR]``.

The job reads the service tables under DATA_DIR; with OUT_DIR its result is written there
as Parquet, otherwise its row count is printed.  Spark settings come from the environment
(``spark-submit`` options or ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv=None) -> int:
    from ragtables.plans.registry import JOBS

    parser = argparse.ArgumentParser(prog="python -m ragtables", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("out_dir", nargs="?")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"ragtables-{args.job}").getOrCreate()
    df = JOBS[args.job](spark, args.data_dir)
    if args.out_dir:
        df.write.mode("overwrite").parquet(args.out_dir)
    else:
        print(df.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
