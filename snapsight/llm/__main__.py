"""Run a corpus job on a folder of Parquet tables, or convert ARC files to WARC."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from snapsight.llm.archives import convert_arc_to_warc
from snapsight.llm.jobs import JOBS

_CONVERT_COMMAND = "arc_to_warc"


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Cluster settings come from ``spark-submit`` or ``spark-defaults.conf``."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(prog="snapsight.llm", description=__doc__)
    parser.add_argument("job", choices=[*jobs, _CONVERT_COMMAND])
    parser.add_argument(
        "data_dir", help="folder with one <table>.parquet per table, or ARC files"
    )
    parser.add_argument("out", help="new folder for the result: Parquet, or WARC files")
    arguments = parser.parse_args(argv)
    spark = SparkSession.builder.appName("snapsight").getOrCreate()
    if arguments.job == _CONVERT_COMMAND:
        convert_arc_to_warc(spark, arguments.data_dir, arguments.out)
    else:
        jobs[arguments.job](spark, arguments.data_dir).write.parquet(arguments.out)


if __name__ == "__main__":
    main()
