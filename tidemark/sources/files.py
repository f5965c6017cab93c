"""Table writes and reads used by the jobs: snapshots, partitions, buckets and file statistics.

All writes go to folders under the shared root (see ``tidemark.session``). A job that must
re-read its own output (the next day's step, a downstream report) reads the written files,
which also cuts the logical plan so long daily folds stay cheap to plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tidemark.functions.columns import utc_date
from tidemark.session import new_location


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None) -> None:
    """Write Parquet; with ``partition_by`` an overwrite replaces only the partitions written."""
    writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: str | T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_partition(df: DataFrame, table: str, column: str, value) -> None:
    """Replace exactly one partition ``column=value`` of a table, leaving the others."""
    df.drop(column).write.mode("overwrite").parquet(f"{table}/{column}={_render(value)}")


def read_partition(spark: SparkSession, table: str, column: str, value,
                   schema: str | T.StructType) -> DataFrame | None:
    """Read one partition with its partition column, or None when it does not exist."""
    try:
        return (spark.read.schema(schema).option("basePath", table)
                .parquet(f"{table}/{column}={_render(value)}"))
    except AnalysisException:
        return None


def read_table_or_none(spark: SparkSession, path: str, schema: str | T.StructType | None = None):
    try:
        return read_parquet(spark, path, schema)
    except AnalysisException:
        return None


def empty(spark: SparkSession, schema: str | T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def _render(value) -> str:
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat()
    return str(value)


def stage_by_day(df: DataFrame, path: str, time_col: str, day_col: str = "event_date") -> str:
    """Write rows partitioned by the UTC date of ``time_col`` so a daily step reads one day.

    This is how a production fact table is laid out; each daily load then prunes to one
    partition instead of scanning the whole history. No repartition: each task writes the
    days it holds, so one busy day never lands in a single task.
    """
    write_parquet(df.withColumn(day_col, utc_date(time_col)), path, partition_by=[day_col])
    return path


def days_between(start: dt.date, end: dt.date) -> list[dt.date]:
    """Inclusive list of days; the driver only handles the calendar, never the rows."""
    n = (end - start).days
    return [start + dt.timedelta(days=i) for i in range(n + 1)]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()).exists(location)


def stored(df: DataFrame, label: str) -> DataFrame:
    """The same rows read back from a table in the shared folder. A later join then sees a plain
    scan, which lets adaptive execution split a hot key; an aggregate in its place would not."""
    path = new_location(df.sparkSession, label)
    write_parquet(df, path)
    return read_parquet(df.sparkSession, path, df.schema)


def table_file_stats(spark: SparkSession, path: str, pattern: str = "*.parquet") -> DataFrame:
    """Data-file count and total bytes under ``path`` (partition folders included).

    A distributed ``binaryFile`` listing that selects only path and length, so no file
    content is read.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", pattern).load(path).select("path", "length"))
    return files.agg(F.count(F.lit(1)).alias("num_files"),
                     F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("total_bytes"))
