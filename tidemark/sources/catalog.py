"""Catalog tables, CSV and JDBC sources, keyed upserts and cached reuse.

These are the table-level building blocks the jobs are assembled from: typed creation,
writes by column name, partitioning by a derived year, keyed upserts written as a new
snapshot (Parquet has no MERGE), and computing one intermediate once for several consumers.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_csv(spark: SparkSession, path: str, schema: str | None = None, infer: bool = False) -> DataFrame:
    """CSV with a header: a declared schema, inference (opt-in), or every column as text."""
    reader = spark.read.option("header", "true")
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", str(bool(infer)).lower()).csv(path)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a DataFrame to SQL under ``name`` (session-scoped)."""
    df.createOrReplaceTempView(name)
    return df


def create_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a database if it does not exist (idempotent)."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{where}")


def drop_database(spark: SparkSession, name: str) -> None:
    """Drop a database and its tables if it exists."""
    spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")


def create_table(spark: SparkSession, name: str, schema: str, location: str,
                 partition_by: Sequence[str] = ()) -> None:
    """Create a typed Parquet table if it does not exist (idempotent)."""
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet{parts} LOCATION '{location}'")


def drop_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_table(df: DataFrame, name: str, mode: str = "overwrite", path: str | None = None) -> None:
    """Write a catalog table. Appending to an existing table inserts by column *name*
    (``insertInto`` is positional, so columns are first put in the table's order)."""
    spark = df.sparkSession
    if mode == "append" and spark.catalog.tableExists(name):
        columns = spark.table(name).columns
        df.select(*columns).write.insertInto(name)
        return
    writer = df.write.mode(mode).format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def write_partitioned_by_year(df: DataFrame, path: str, date_col: str, year_col: str = "year") -> None:
    """Partition by the year of a date column (a derived column, since Parquet tables take no
    transform partitioning); an overwrite replaces only the years present."""
    (df.withColumn(year_col, F.year(date_col)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(year_col).parquet(path))


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str], update_cols: Sequence[str]) -> DataFrame:
    """The new snapshot after inserting unseen keys and replacing ``update_cols`` of existing
    keys; other columns keep the target's values. One full join on the keys."""
    tcols = [c for c in target.columns if c not in keys]
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in tcols], F.lit(True).alias("_in_t"))
    u = updates.select(*keys, *[F.col(c).alias(f"_u_{c}") for c in updates.columns if c not in keys],
                       F.lit(True).alias("_in_u"))
    j = t.join(u, list(keys), "full")
    out = []
    for c in tcols:
        if c in update_cols:
            out.append(F.when(F.col("_in_u").isNotNull(), F.col(f"_u_{c}")).otherwise(F.col(f"_t_{c}")).alias(c))
        elif c in updates.columns:
            out.append(F.when(F.col("_in_t").isNotNull(), F.col(f"_t_{c}")).otherwise(F.col(f"_u_{c}")).alias(c))
        else:
            out.append(F.col(f"_t_{c}").alias(c))
    return j.select(*keys, *out).select(*target.columns)


def reuse_cached(df: DataFrame, consumers: Sequence[Callable[[DataFrame], None]],
                 level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> None:
    """Compute ``df`` once, feed every consumer from the cached copy, then release it. Lost
    cached blocks are recomputed from lineage, so an executor loss costs time, not results."""
    df.persist(level)
    try:
        for consume in consumers:
            consume(df)
    finally:
        df.unpersist()


def parameterized_sql(spark: SparkSession, text: str, args: dict | None = None, **frames: DataFrame) -> DataFrame:
    """Run SQL with bound parameters (``:name``) and DataFrames as ``{name}`` references,
    never by pasting values into the text."""
    return spark.sql(text, args=args or {}, **frames)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """Read a database table, split into ``num_partitions`` range reads on ``column`` when
    bounds are given. Needs the database's JDBC driver on the classpath."""
    if column is not None:
        return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                               numPartitions=num_partitions, properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


def jdbc_batch_sink(url: str, table: str, properties: dict[str, str]):
    """A ``foreachBatch`` function appending each micro-batch to a database table. Errors
    propagate (the query fails and restarts from its checkpoint); options are never logged."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").jdbc(url, table, properties=properties)
    return write
