"""Helpers shared by the operators: written intermediate tables, hot-group tiles, components."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import new_location


def written(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """The same rows read back from a table in the shared folder.

    Cuts the lineage, so a lost executor costs a re-read and not a recomputation, and gives
    later joins a plain scan whose skewed partitions adaptive execution can split.
    """
    path = new_location(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A table of driver-side rows built inside the JVM (no Python worker involved)."""
    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1).select(F.inline(parsed))


def numbered(spark: SparkSession, rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add ``name``: the gapless place of each row, from 0, when all are sorted by ``order``.

    Rows are sorted into ranges and stored, and a range's places start after the rows of the ranges
    before it. Only one count for each range is brought together.
    """
    if name in rows.columns:
        raise ValueError(f"{name} is a column already")
    ranges = written(spark, rows.repartitionByRange(*order).sortWithinPartitions(*order)
                     .withColumn("_at", F.monotonically_increasing_id()), "sorted")
    part, within = F.shiftright("_at", 33), F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    # One row for each task that wrote rows.
    counts = (ranges.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_before", F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")))
    return (ranges.join(F.broadcast(counts), part == F.col("_part"))
            .withColumn(name, within + F.col("_before")).select(*rows.columns, name))


def tiled(members: DataFrame, sizes: DataFrame, key: list[str], item: str, tile_rows: int) -> DataFrame:
    """Split groups into tiles so that every pair of a group's rows meets in exactly one task.

    ``sizes`` has the row count ``n`` of each ``key``. A group of at most ``tile_rows`` rows is
    one tile (0, 0). A larger one is dealt by a hash of ``item`` into ``c`` chunks, and each row
    goes to the ``c`` tiles (i, j), i <= j, that its chunk takes part in. Adds ``tile_i``,
    ``tile_j`` and ``chunk``; no pair is lost and no task holds more than about two chunks.
    """
    chunks = F.ceil(F.col("n") / F.lit(tile_rows)).cast("int")
    dealt = (members.join(sizes.select(*key, "n"), key)
             .withColumn("chunks", chunks)
             .withColumn("chunk", F.pmod(F.xxhash64(item), F.col("chunks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))))
    return (dealt.withColumn("tile_i", F.least("chunk", "other"))
            .withColumn("tile_j", F.greatest("chunk", "other"))
            .drop("n", "chunks", "other"))


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of a partition that is sorted by ``keys``, one frame each, across batch borders."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        changed = (batch[keys] != batch[keys].shift()).any(axis=1).to_numpy()
        changed[0] = bool(rest) and (rest[-1][keys].iloc[-1] != batch[keys].iloc[0]).any()
        starts = [0, *(i for i in changed.nonzero()[0] if i), len(batch)]
        if changed[0]:
            yield pd.concat(rest, ignore_index=True)
            rest = []
        for lo, hi in zip(starts, starts[1:]):
            if lo:
                yield pd.concat(rest, ignore_index=True)
                rest = []
            rest.append(batch.iloc[lo:hi])
    if rest:
        yield pd.concat(rest, ignore_index=True)


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``edges`` (a, b): columns ``node``, ``component``.

    Every round maps each node to its smallest neighbour and contracts the graph to those
    labels, so the edges shrink geometrically and no component is ever gathered in one place.
    The per-round maps are written and composed from the last to the first.
    """
    edges = written(spark, edges.filter("a <> b").select("a", "b").distinct(), "edges")
    maps = []
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        label = written(spark, both.groupBy(F.col("a").alias("node"))
                        .agg(F.min("b").alias("low"))
                        .select("node", F.least("node", "low").alias("label")), "labels")
        maps.append(label)
        edges = written(spark, edges
                        .join(label.select(F.col("node").alias("a"), F.col("label").alias("la")), "a")
                        .join(label.select(F.col("node").alias("b"), F.col("label").alias("lb")), "b")
                        .filter("la <> lb")
                        .select(F.least("la", "lb").alias("a"), F.greatest("la", "lb").alias("b"))
                        .distinct(), "edges")
    if not maps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = maps[-1].select("node", F.col("label").alias("component"))
    for label in reversed(maps[:-1]):
        later = found.select(F.col("node").alias("label"), "component")
        found = label.join(later, "label", "left").select("node", F.coalesce("component", "label").alias("component"))
    return found
