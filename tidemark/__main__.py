"""Run one job and write its result: ``python -m tidemark <module>.<job> <data_dir> <output>``.

``<module>`` is a module of ``tidemark.plans`` (for example ``web.url_funnel_conversion`` or
``activity.users_cumulated_daily``). Under ``spark-submit`` the cluster's session settings
apply; run directly, a local session with the library defaults is used.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from tidemark.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tidemark", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<job>, e.g. web.url_funnel_conversion")
    parser.add_argument("data_dir", help="folder holding the raw <table>.parquet files")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--mode", default="errorifexists", help="save mode (default errorifexists)")
    args = parser.parse_args(argv)

    module_name, _, job_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"tidemark.plans.{module_name}"), job_name)
    spark = SparkSession.getActiveSession() or build_session()
    job(spark, args.data_dir).write.format(args.format).mode(args.mode).save(args.output)


if __name__ == "__main__":
    main()
