"""How far behind the stream's running maximum event time each record arrives.

The running maximum is over *all* earlier records in offset order, a prefix scan across the
whole topic. It is computed without funnelling rows through one task: records are cut into
offset blocks, each block's maximum is found in parallel, a prefix over the (few) block
maxima gives each block its starting value, and a window within each block finishes the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def max_before(df: DataFrame, order_col: str, value_col: str, out: str = "prior_max",
               block_size: int = 1_000_000) -> DataFrame:
    """Add ``out`` = max of ``value_col`` over rows with a smaller ``order_col`` (NULL for the
    first). ``order_col`` must be unique; a block holds at most ``block_size`` rows.

    Both windows share one shuffle on the block, and the block maxima are read from that
    same windowed output, so the input (often an expensive decode) is computed once.
    """
    blocked = df.withColumn("_blk", F.floor(F.col(order_col) / block_size))
    per_block = Window.partitionBy("_blk")
    scanned = blocked.select(
        "*",
        F.max(value_col).over(per_block.orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1))
        .alias("_within"),
        F.max(value_col).over(per_block).alias("_bmax"))
    prefix = (scanned.groupBy("_blk").agg(F.max("_bmax").alias("_bmax"))
              .select("_blk", F.max("_bmax").over(Window.orderBy("_blk")
                                                  .rowsBetween(Window.unboundedPreceding, -1)).alias("_before_blk")))
    return (scanned.join(prefix, "_blk", "left")
            .withColumn(out, F.greatest(F.col("_within"), F.col("_before_blk")))
            .drop("_blk", "_before_blk", "_within", "_bmax"))


def lateness_audit(good: DataFrame, delay_seconds: float = 15.0, group: str = "kafka_partition") -> DataFrame:
    """Per group: good rows, rows at least ``delay`` behind the running maximum (which a
    watermark of that delay drops), and the largest lag in seconds (0 if never behind)."""
    scanned = max_before(good, "kafka_offset", "event_timestamp")
    lag = (F.unix_micros(F.col("prior_max")) - F.unix_micros(F.col("event_timestamp"))) / 1e6
    return (scanned.withColumn("_lag", lag).groupBy(group).agg(
        F.count(F.lit(1)).alias("good_rows"),
        F.count_if(F.col("_lag") >= delay_seconds).alias("late_rows"),
        F.coalesce(F.max(F.greatest(F.col("_lag"), F.lit(0.0))), F.lit(0.0)).alias("max_lateness_seconds")))
