"""Audiences over any range of days: daily summaries that can be merged, stored once and read many times.

Distinct counts and quantiles cannot be added up day by day. Each stored day holds something that
can be merged instead: a bitmap of its visitors, or a sketch of its values. A range is answered from
the stored days alone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import utc_date
from tidemark.sources.files import write_parquet

Range = tuple[dt.date, dt.date]
# Sketch size: its quantiles are off by about 0.2 % of the ranks, whatever the number of values.
SKETCH_SIZE = 2000
HOUR_MICROS = 3_600_000_000


def store_days(summaries: DataFrame, path: str, start: dt.date, end: dt.date, day: str = "event_date") -> None:
    """Replace the days from ``start`` to ``end`` of a table with one partition per day. A day without
    summaries is replaced as well, by a row of NULLs."""
    calendar = summaries.sparkSession.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias(day))
    write_parquet(summaries.unionByName(calendar, allowMissingColumns=True), path, partition_by=[day])


def in_ranges(days: DataFrame, ranges: Sequence[Range], day: str = "event_date") -> DataFrame:
    """Stored days once for each range (``first_day``, ``last_day``) that they lie in."""
    every = F.array(*[F.struct(F.lit(a).alias("first_day"), F.lit(b).alias("last_day")) for a, b in ranges])
    inside = F.filter(every, lambda r: F.col(day).between(r["first_day"], r["last_day"]))
    kept = days.where(F.col(day).between(min(a for a, _ in ranges), max(b for _, b in ranges)))
    return kept.select("*", F.inline(inside))


def daily_visitors(events: DataFrame, group: str = "host", visitor: str = "user_id", ts: str = "event_time") -> DataFrame:
    """Per day and group: hits, and the visitors as bitmaps. Each bitmap covers 32,768 neighbouring ids
    (``bucket``), so it has a fixed size; hits without a visitor are in the NULL bucket."""
    return events.groupBy(group, utc_date(ts).alias("event_date"), F.bitmap_bucket_number(visitor).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(visitor)).alias("visitors"), F.count(F.lit(1)).alias("hits"))


def visitors_by_range(days: DataFrame, ranges: Sequence[Range], group: str = "host") -> DataFrame:
    """Exact distinct visitors and hits per range and group from ``daily_visitors``."""
    key = ["first_day", "last_day", group]
    merged = (in_ranges(days.where(F.col(group).isNotNull()), ranges).groupBy(*key, "bucket")
              .agg(F.bitmap_or_agg("visitors").alias("visitors"), F.sum("hits").alias("hits")))
    known = F.when(F.col("bucket").isNotNull(), F.bitmap_count("visitors"))
    return merged.groupBy(*key).agg(F.coalesce(F.sum(known), F.lit(0)).alias("visitors"), F.sum("hits").alias("hits"))


def return_gaps(events: DataFrame, visitor: str = "user_id", ts: str = "event_time") -> DataFrame:
    """Seconds between each visitor's successive moments, with the day of the later one.

    Gaps within an hour and gaps between hours are found apart, so the hits of a very busy visitor
    spread over as many tasks as there are hours.
    """
    moments = events.where(F.col(visitor).isNotNull()).select(
        F.col(visitor).alias("_v"), F.unix_micros(ts).alias("_t"), F.col(ts).alias("_at")).distinct()
    moments = moments.withColumn("_hour", F.floor(F.col("_t") / HOUR_MICROS))

    def gaps(rows: DataFrame, since: Column, until: str, at: str) -> DataFrame:
        return rows.select(utc_date(at).alias("event_date"), ((F.col(until) - since) / 1_000_000).alias("seconds")).dropna()

    within = gaps(moments, F.lag("_t").over(Window.partitionBy("_v", "_hour").orderBy("_t")), "_t", "_at")
    hours = moments.groupBy("_v", "_hour").agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"), F.min("_at").alias("_at"))
    return within.unionByName(gaps(hours, F.lag("_last").over(Window.partitionBy("_v").orderBy("_hour")), "_first", "_at"))


def daily_gaps(gaps: DataFrame) -> DataFrame:
    """Per day: the number of gaps, and a sketch of their lengths."""
    return gaps.groupBy("event_date").agg(F.count(F.lit(1)).alias("gaps"),
                                          F.kll_sketch_agg_double("seconds", SKETCH_SIZE).alias("sketch"))


def gaps_by_range(days: DataFrame, ranges: Sequence[Range]) -> DataFrame:
    """Number of gaps per range (exact), their median and 95th percentile (approximate)."""
    merged = in_ranges(days.where(F.col("gaps") > 0), ranges).groupBy("first_day", "last_day").agg(
        F.sum("gaps").alias("gaps"), F.kll_merge_agg_double("sketch").alias("_s"))
    return merged.select("first_day", "last_day", "gaps",
                         F.kll_sketch_get_quantile_double("_s", F.lit(0.5)).alias("median_seconds"),
                         F.kll_sketch_get_quantile_double("_s", F.lit(0.95)).alias("p95_seconds"))


def audience_overlap(events: DataFrame, channel: Column, channels: Sequence[str], visitor: str = "user_id") -> DataFrame:
    """For every two of the ``channels`` that occur: visitors in both audiences, and in only one.

    Each visitor becomes one number with a bit per channel; the rest works on the counts of those numbers.
    """
    order = sorted(channels)
    bit = F.create_map(*[x for i, name in enumerate(order) for x in (F.lit(name), F.lit(1 << i))])
    reached = (events.where(F.col(visitor).isNotNull()).groupBy(visitor).agg(F.bit_or(F.try_element_at(bit, channel)).alias("mask"))
               .groupBy("mask").agg(F.count(F.lit(1)).alias("_n")))
    pairs = F.array(*[F.struct(F.lit(a).alias("channel_a"), F.lit(b).alias("channel_b"), F.lit(1 << i).alias("a"), F.lit(1 << j).alias("b"))
                      for i, a in enumerate(order) for j, b in enumerate(order) if i < j])
    in_a, in_b = F.col("mask").bitwiseAND(F.col("a")) != 0, F.col("mask").bitwiseAND(F.col("b")) != 0

    def users(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("_n")).otherwise(0))

    return (reached.select("mask", "_n", F.inline(pairs)).groupBy("channel_a", "channel_b")
            .agg(users(in_a & in_b).alias("shared_users"), users(in_a & ~in_b).alias("only_a_users"),
                 users(in_b & ~in_a).alias("only_b_users"))
            .where("shared_users + only_a_users > 0 AND shared_users + only_b_users > 0"))
