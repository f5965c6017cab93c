"""Period-by-period loads: each period reads only the stored state of the previous period and
that period's facts, writes its own partition, and can be re-run or resumed.

The driver-side loop only walks the calendar; every step is a distributed Spark job whose
input is the written previous partition, so lineage never grows with the number of periods.

With ``bucket_key`` and a bucket count (see ``state_buckets``) each period's partition is also
registered as a table hash-bucketed on the key. The next step's full join then reads the (large)
stored state bucket by bucket and only the (small) new facts are shuffled to match; the joined rows are already grouped by
bucket, so writing them bucketed needs no shuffle either. The state is never reshuffled
from one period to the next.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.files import (_render, empty, path_exists, read_partition, read_table_or_none, write_parquet,
                                    write_partition)

BUCKETS_SETTING = "spark.tidemark.stateBuckets"


def state_buckets(spark: SparkSession) -> int | None:
    """Buckets for the stored state of period loads, from the session setting
    ``spark.tidemark.stateBuckets``; unset or 0 writes plain partitions.

    A bucketed state is joined without a shuffle when it has at least as many buckets as
    ``spark.sql.shuffle.partitions``, so a cluster sets both to the same number. The choice is
    the deployment's and never depends on the data.
    """
    return int(spark.conf.get(BUCKETS_SETTING, "0")) or None


def period_before(period):
    """The day or year before ``period``."""
    return period - dt.timedelta(days=1) if isinstance(period, dt.date) else period - 1


class PeriodTable:
    """A table of one partition per period, optionally bucketed on a key."""

    def __init__(self, spark: SparkSession, path: str, column: str, schema: str | T.StructType,
                 bucket_key: str | list[str] | None = None, buckets: int | None = None):
        """Bucketed on ``bucket_key`` into ``buckets`` when both are given, else plain."""
        self.spark, self.path, self.column, self.schema = spark, path, column, schema
        self.bucket_key = [bucket_key] if isinstance(bucket_key, str) else bucket_key
        if not buckets:
            self.bucket_key = None
        self.buckets = buckets
        self._prefix = f"period_{uuid.uuid4().hex[:10]}"

    def _name(self, period) -> str:
        return f"{self._prefix}_{re.sub(r'[^0-9A-Za-z]', '_', _render(period))}"

    def exists(self, period) -> bool:
        """Whether the period was written to the end: a stopped write leaves no success marker."""
        return path_exists(self.spark, f"{self.path}/{self.column}={_render(period)}/_SUCCESS")

    def has_earlier(self, period) -> bool:
        """Whether the table holds any period before ``period``."""
        stored = read_table_or_none(self.spark, self.path, self.schema)
        return stored is not None and not stored.where(F.col(self.column) < F.lit(period)).isEmpty()

    def read(self, period) -> DataFrame | None:
        name = self._name(period)
        if self.bucket_key and self.spark.catalog.tableExists(name):
            return self.spark.table(name).withColumn(self.column, F.lit(period))
        return read_partition(self.spark, self.path, self.column, period, self.schema)

    def write(self, df: DataFrame, period) -> None:
        if not self.bucket_key:
            write_partition(df, self.path, self.column, period)
            return
        location = f"{self.path}/{self.column}={_render(period)}"
        (df.drop(self.column).write.mode("overwrite").format("parquet")
         .bucketBy(self.buckets, *self.bucket_key).option("path", location).saveAsTable(self._name(period)))


def fold_periods(spark: SparkSession, periods: Iterable, table: str, column: str,
                 schema: str | T.StructType, step: Callable[[DataFrame, object], DataFrame],
                 initial: DataFrame | None = None, resume: bool = False,
                 bucket_key: str | list[str] | None = None, buckets: int | None = None,
                 before: Callable = period_before) -> list:
    """Run ``step(previous_state, period)`` for each period in order, writing partition
    ``column=period`` of ``table``. ``schema`` includes the partition column, and ``before`` gives
    the period that precedes another.

    The first period starts from the stored period before it, so one new day can be loaded onto
    a table by itself; only a table's very first period starts from ``initial`` or empty. It is
    an error if earlier periods are stored but the one just before is missing. With ``resume``
    a period that was written to the end is skipped, so a stopped load restarts after its last
    completed period. Without it every period is rewritten, which replaces earlier output.
    """
    store = PeriodTable(spark, table, column, schema, bucket_key, buckets)
    done = []
    for period in periods:
        if not (resume and store.exists(period)):
            last = done[-1] if done else before(period)
            if done or store.exists(last):
                previous = store.read(last)
            elif store.has_earlier(period):
                raise ValueError(f"{column}={_render(last)} is missing from {table}; load it first")
            else:
                previous = initial if initial is not None else empty(spark, schema)
            store.write(step(previous, period), period)
        done.append(period)
    return done


class PeriodFacts:
    """Facts written once, partitioned by period, so each step of a fold reads only its own
    period instead of re-filtering (and re-aggregating) the whole input every time."""

    def __init__(self, df: DataFrame, path: str, column: str):
        self.spark, self.path, self.column = df.sparkSession, path, column
        self.schema = df.schema
        write_parquet(df, path, partition_by=[column])

    def period(self, value) -> DataFrame:
        part = read_partition(self.spark, self.path, self.column, value, self.schema)
        return part if part is not None else empty(self.spark, self.schema)
