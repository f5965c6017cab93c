"""Deal rows into shards of near-equal bytes by a histogram sort.

Rows are ordered by a 62-bit key: 40 bits from the group (equal texts lie side by side), then
22 bits from the row. Shard boundaries are found by counting the exact bytes and rows below
candidate keys, refining only the intervals that a boundary falls into, until each boundary is
within tolerance. Then the rows are exchanged once. A group stays in one shard unless it is too
large for the tolerance; such a group is cut between its rows, so a very common text is spread.

Everything runs on built-in functions; the planning side only ever sees histogram rows, whose
number depends on the shard count and not on the data.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import small_table

KEY_BITS, ROW_BITS, FIRST_BITS = 62, 22, 12
REFINED_BINS = 1024


@dataclass(frozen=True)
class Cut:
    """A boundary: rows with a smaller key lie before it."""
    key: int
    bytes_before: int
    rows_before: int


def _sort_key(group: str, row: str):
    high = F.shiftrightunsigned(F.xxhash64(F.col(group)), 64 - (KEY_BITS - ROW_BITS))
    low = F.shiftrightunsigned(F.xxhash64(F.col(row), F.lit(1)), 64 - ROW_BITS)
    return F.shiftleft(high, ROW_BITS).bitwiseOR(low)


def _first_bin(key):
    return F.shiftright(key, KEY_BITS - FIRST_BITS).cast("int")


def _histogram(rows: DataFrame, *bins) -> list:
    return (rows.groupBy(*bins)
            .agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("rows"),
                 F.min("key").alias("lo"), F.max("key").alias("hi"))
            .orderBy("lo").collect())


def _settle(bins: list, before: tuple[int, int], target: float, tolerance: float) -> Cut | tuple:
    """The edge of ``bins`` next to ``target`` bytes, or the bin that has to be refined."""
    size, rows = before
    for b in bins:
        if size + b["bytes"] >= target or b is bins[-1]:
            below, above = Cut(b["lo"], size, rows), Cut(b["hi"] + 1, size + b["bytes"], rows + b["rows"])
            best = min(below, above, key=lambda c: abs(c.bytes_before - target))
            if b["lo"] == b["hi"] or abs(best.bytes_before - target) <= tolerance:
                return best
            return b["lo"], b["hi"], size, rows
        size, rows = size + b["bytes"], rows + b["rows"]
    raise ValueError("no bins")


def find_cuts(spark: SparkSession, keyed: DataFrame, shards: int, pieces: int,
              tolerance: float) -> tuple[list[Cut], int]:
    """``shards * pieces - 1`` ascending cuts of ``keyed`` (key, bytes), and its row count.

    Every ``pieces``-th cut is a shard boundary and meets ``tolerance`` (a share of the mean
    shard); the cuts in between only spread a shard over tasks and may be off by a quarter piece.
    """
    first = _histogram(keyed, _first_bin(F.col("key")))
    total, count = sum(b["bytes"] for b in first), sum(b["rows"] for b in first)
    if not count:
        return [], 0
    parts = shards * pieces
    goals = {i: (total * i / parts, tolerance * total / shards if i % pieces == 0 else total / parts / 4)
             for i in range(1, parts)}
    cuts: dict[int, Cut] = {}
    open_at = {}
    for i, (target, slack) in goals.items():
        found = _settle(first, (0, 0), target, slack)
        if isinstance(found, Cut):
            cuts[i] = found
        else:
            open_at[i] = found
    while open_at:
        spans = [{"bin": lo >> (KEY_BITS - FIRST_BITS), "from": lo, "to": hi,
                  "width": -(-(hi - lo + 1) // REFINED_BINS)} for lo, hi, *_ in set(open_at.values())]
        probes = F.broadcast(small_table(spark, spans, "bin int, from long, to long, width long"))
        inside = (keyed.withColumn("bin", _first_bin(F.col("key"))).join(probes, "bin")
                  .filter(F.col("key").between(F.col("from"), F.col("to"))))
        refined: dict[int, list] = {}
        for b in _histogram(inside, "from", F.expr("(key - from) div width")):
            refined.setdefault(b["from"], []).append(b)
        still = {}
        for i, (lo, _, size, rows) in open_at.items():
            found = _settle(refined[lo], (size, rows), *goals[i])
            if isinstance(found, Cut):
                cuts[i] = found
            else:
                still[i] = found
        open_at = still
    for i in range(1, parts):  # a loose inner cut never passes a shard boundary or an earlier cut
        if i % pieces:
            end = cuts.get((i // pieces + 1) * pieces)
            cuts[i] = max((c for c in (cuts[i], cuts.get(i - 1)) if c), key=lambda c: c.key)
            cuts[i] = min((c for c in (cuts[i], end) if c), key=lambda c: c.key)
    return [cuts[i] for i in range(1, parts)], count


def shard_by_bytes(df: DataFrame, shards: int, size: str, group: str, row: str,
                   tolerance: float = 0.002) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard) to ``df``.

    ``size`` is a column of bytes (null counts as 0), ``group`` the column whose equal values
    belong together, ``row`` the column that tells a group's rows apart. Shard sizes differ from
    the mean by ``tolerance`` or by the row at the boundary. Null groups count as one group.
    Rows equal in ``group`` and ``row`` share a key and a shard. An empty table stays empty.
    Columns of ``df`` that are already called ``shard`` or ``slot`` are replaced.
    """
    spark = df.sparkSession
    keyed = df.select(_sort_key(group, row).alias("key"),
                      F.coalesce(F.col(size).cast("long"), F.lit(0)).alias("bytes"))
    workers = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = max(1, -(-workers // shards))
    cuts, count = find_cuts(spark, keyed, shards, pieces, tolerance)
    keys = [c.key for c in cuts]
    shift = KEY_BITS - FIRST_BITS
    lookup = []
    for b in range(1 << FIRST_BITS if count else 0):
        base = bisect_right(keys, b << shift)
        inner = keys[base:bisect_right(keys, ((b + 1) << shift) - 1)]
        lookup.append({"_bin": b, "_base": base, "_cuts": inner})
    offsets = []
    for piece in range(len(cuts) + 1 if count else 0):
        start = 0 if piece < pieces else cuts[piece // pieces * pieces - 1].rows_before
        offsets.append({"_piece": piece, "_shard": piece // pieces,
                        "_offset": (cuts[piece - 1].rows_before if piece else 0) - start})
    # Both tables are bounded by the shard and partition counts.
    bins = F.broadcast(small_table(spark, lookup, "_bin int, _base int, _cuts array<long>"))
    starts = F.broadcast(small_table(spark, offsets, "_piece int, _shard int, _offset long"))
    placed = (df.withColumn("_key", _sort_key(group, row))
              .withColumn("_bin", _first_bin(F.col("_key"))).join(bins, "_bin")
              .withColumn("_piece", F.col("_base") + F.size(F.filter("_cuts", lambda c: c <= F.col("_key")))))
    dealt = placed.repartitionById(max(1, shards * pieces), F.col("_piece"))
    position = F.row_number().over(Window.partitionBy("_piece").orderBy("_key", row))
    return (dealt.withColumn("_position", position).join(starts, "_piece")
            .select(*[df[c] for c in df.columns if c not in ("shard", "slot")], F.col("_shard").alias("shard"),
                    (F.col("_offset") + F.col("_position") - 1).cast("long").alias("slot")))
