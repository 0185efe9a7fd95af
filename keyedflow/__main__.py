"""Command line: run one named job and write its result as Parquet.

    python -m keyedflow <job> <input folder> <output path>
    python -m keyedflow --list
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from keyedflow.plans.catalog import JOBS
from keyedflow.session import apply_recommended_conf


def main(argv: list[str]) -> int:
    if argv[:1] == ["--list"]:
        print("\n".join(sorted(JOBS)))
        return 0
    if len(argv) != 3 or argv[0] not in JOBS:
        print(__doc__.strip(), file=sys.stderr)
        return 2
    job, folder, output = argv
    spark = SparkSession.builder.appName(f"keyedflow-{job}").getOrCreate()
    apply_recommended_conf(spark)
    JOBS[job](spark, folder).write.mode("errorifexists").parquet(output)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
