"""Table layout jobs: write the same rows under several sort and partition layouts and
compare their footprint, and report the files of a written table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import interleave_bits, utc_date
from tidemark.session import new_location
from tidemark.sources.files import table_file_stats as file_stats
from tidemark.sources.files import read_parquet, write_parquet
from tidemark.sources.tables import load

# Layouts compared: name, partition columns, range-partition keys, sort keys within files.
LAYOUTS = (
    ("arrival_order", (), (), ()),
    ("sorted_by_date_host", (), ("event_date", "host", "event_time"), ("event_date", "host", "url")),
    ("sorted_by_host_url", (), ("host", "url", "event_time"), ("host", "url", "event_time")),
    ("partitioned_by_date", ("event_date",), (), ("host", "url")),
)


def write_layout(df: DataFrame, path: str, partition_by=(), range_keys=(), sort_keys=(),
                 num_partitions: int | None = None) -> None:
    """Write rows in one layout. Range partitioning cannot split equal keys, so range keys
    end in a column with many values; a busy host or playlist then spreads over several tasks.
    Rows are sorted by the partition columns first, or the write would sort them again."""
    out = df
    if range_keys:
        n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        out = out.repartitionByRange(n, *range_keys)
    if sort_keys:
        out = out.sortWithinPartitions(*partition_by, *sort_keys)
    write_parquet(out, path, partition_by=list(partition_by) or None)


def compare_sort_layouts(df: DataFrame, root: str, layouts=LAYOUTS,
                         num_partitions: int | None = None) -> DataFrame:
    """Bytes and files of the same rows under each layout; one row per layout."""
    spark = df.sparkSession
    reports = []
    for name, partition_by, range_keys, sort_keys in layouts:
        path = f"{root}/{name}"
        write_layout(df, path, partition_by, range_keys, sort_keys, num_partitions)
        reports.append(file_stats(spark, path).select(
            F.lit(name).alias("layout"), F.lit(",".join(partition_by)).alias("partition_by"),
            F.lit(",".join(sort_keys)).alias("sort_keys"), "num_files", "total_bytes"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def sort_layout_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web events written under several layouts, with bytes and files per layout."""
    events = load(spark, data_dir, "web_events").withColumn("event_date", utc_date("event_time"))
    return compare_sort_layouts(events, new_location(spark, "layouts"))


def table_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write web events as a table partitioned by day and report its files and bytes."""
    path = new_location(spark, "web_events_table")
    events = load(spark, data_dir, "web_events").withColumn("event_date", utc_date("event_time"))
    write_parquet(events, path, partition_by=["event_date"])
    return file_stats(spark, path).select(F.lit("web_events").alias("table_name"), "num_files", "total_bytes")


# Layouts of player-match rows: unsorted, and sorted within files by playlist, by map, or both.
MATCH_LAYOUTS = (
    ("arrival_order", (), (), ()),
    ("sorted_by_playlist", (), ("playlist_id", "match_id"), ("playlist_id",)),
    ("sorted_by_map", (), ("mapid", "match_id"), ("mapid",)),
    ("sorted_by_playlist_map", (), ("playlist_id", "mapid", "match_id"), ("playlist_id", "mapid")),
)


def match_layout_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player-match rows (details joined to their match) written under sort layouts on the
    low-cardinality playlist and map columns, with bytes and files per layout."""
    details = load(spark, data_dir, "match_details")
    matches = load(spark, data_dir, "matches").select("match_id", "playlist_id", "mapid", "completion_date")
    rows = details.join(matches, "match_id")
    return compare_sort_layouts(rows, new_location(spark, "match_layouts"), MATCH_LAYOUTS)


# Each filter column is cut into 2^ZONE_BITS zones with about equally many rows.
ZONE_BITS = 5
# A task sorts the rows of one file, so more rows make more files and not larger sorts.
FILE_ROWS = 1_000_000


def _sort_number(column: str, kind: str) -> Column:
    """A number that sorts like the column; of a text, its first seven bytes."""
    if kind == "string":
        return F.conv(F.rpad(F.hex(F.encode(column, "utf-8").substr(1, 7)), 14, "0"), 16, 10).cast("long")
    return F.unix_date(column) if kind == "date" else F.col(column)


def _zone(number: Column, borders: list, below: int = 0) -> Column:
    """How many of the sorted borders a number has reached, found by halving; NULL is in the first zone."""
    if not borders:
        return F.lit(below)
    half = len(borders) // 2
    return (F.when(number >= F.lit(borders[half]), _zone(number, borders[half + 1:], below + half + 1))
            .otherwise(_zone(number, borders[:half], below)))


def write_z_ordered(df: DataFrame, path: str, columns: list[str], num_partitions: int | None = None) -> None:
    """Write rows along the Z-order curve of ``columns``, so each file covers a small part of every one
    and a filter on any of them alone skips files. Zone borders are the only values brought together."""
    numbers = {c: _sort_number(c, df.schema[c].dataType.simpleString()) for c in columns}
    cuts = [i / (1 << ZONE_BITS) for i in range(1, 1 << ZONE_BITS)]
    borders = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.approx_percentile(n, F.lit(cuts), F.lit(10_000)).alias(c)
                                                         for c, n in numbers.items()]).first()
    # Numbers and zones are columns of their own, so that each is worked out once for a row.
    zoned = df.withColumns({f"_n_{c}": n for c, n in numbers.items()}).withColumns(
        {f"_zone_{c}": _zone(F.col(f"_n_{c}"), borders[c] or []) for c in columns})
    n = num_partitions or max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-borders["_rows"] // FILE_ROWS))
    # The numbers themselves split a zone that many rows share.
    rows = zoned.select(*df.columns, interleave_bits([F.col(f"_zone_{c}") for c in columns], ZONE_BITS).alias("_z"))
    write_parquet(rows.repartitionByRange(n, "_z", *columns).sortWithinPartitions("_z", *columns).drop("_z"), path)


def files_needed(table: DataFrame, filters: dict[str, Column]) -> DataFrame:
    """Per filter column: rows that equal its value, files in all, and files whose smallest and largest
    value leave room for it.

    A file leaves room if it has a value up to the filter's and one from there on. Two flags say so in
    a fixed space per file, where the smallest text of a file would have its rows sorted first."""
    spans = table.groupBy(F.col("_metadata.file_path").alias("_file")).agg(
        *[F.bool_or(reached).alias(f"{name}_{c}") for c, value in filters.items()
          for name, reached in (("low", F.col(c) <= value), ("high", F.col(c) >= value))],
        *[F.count_if(F.col(c) == value).alias(f"rows_{c}") for c, value in filters.items()])
    report = [F.struct(F.lit(c).alias("filter_column"), F.col(f"rows_{c}").alias("rows"),
                       F.coalesce(F.col(f"low_{c}") & F.col(f"high_{c}"), F.lit(False)).alias("needed"))
              for c in filters]
    return spans.select(F.inline(F.array(*report))).groupBy("filter_column").agg(
        F.sum("rows").alias("matching_rows"), F.count(F.lit(1)).alias("files_total"), F.count_if("needed").alias("files_needed"))


def event_filter_layout(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Store web events so that a filter on day, host or user alone skips files, and report how many
    files a day, a host and the newest user need."""
    path = path or new_location(spark, "events_by_zone")
    events = load(spark, data_dir, "web_events").withColumn("event_date", utc_date("event_time"))
    write_z_ordered(events, path, ["event_date", "host", "user_id"])
    newest = events.agg(F.max("user_id")).first()[0]
    return files_needed(read_parquet(spark, path, events.schema), {
        "event_date": F.lit(dt.date(2023, 2, 14)), "host": F.lit("docs.marlowkit.dev"), "user_id": F.lit(newest).cast("bigint")})
