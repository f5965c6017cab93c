"""Audience jobs over ``web_events``: visitors and return times for any range of days, and the
users that referrer channels share."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import REFERRER_CHANNELS, normalize_referrer, utc_days
from tidemark.operators import audience
from tidemark.session import new_location
from tidemark.sources.files import read_parquet
from tidemark.sources.tables import load

# Ranges that the reports show, first and last day included: both months, a week across them, a day, all.
RANGES = tuple((dt.date(2023, *a), dt.date(2023, *b)) for a, b in (
    ((1, 1), (1, 31)), ((2, 1), (2, 28)), ((1, 28), (2, 3)), ((2, 14), (2, 14)), ((1, 1), (2, 28))))
NAMED_CHANNELS = tuple(sorted({channel for _, channel in REFERRER_CHANNELS}))

VISITORS_SCHEMA = "host string, bucket bigint, visitors binary, hits bigint, event_date date"
GAPS_SCHEMA = "gaps bigint, sketch binary, event_date date"


def _span(ranges: Sequence[audience.Range]) -> audience.Range:
    return min(a for a, _ in ranges), max(b for _, b in ranges)


def load_host_visitors(spark: SparkSession, data_dir: str, table: str, start: dt.date, as_of: dt.date) -> str:
    """Store the visitors per host of each day from ``start`` to ``as_of``, replacing those days."""
    events = load(spark, data_dir, "web_events").where(utc_days("event_time", start, as_of))
    audience.store_days(audience.daily_visitors(events), table, start, as_of)
    return table


def host_visitors_by_range(spark: SparkSession, data_dir: str, ranges: Sequence[audience.Range] = RANGES,
                           table: str | None = None) -> DataFrame:
    """Exact distinct visitors per host for each range of days. Given a ``table`` that
    ``load_host_visitors`` has filled, no event is read."""
    if table is None:
        table = load_host_visitors(spark, data_dir, new_location(spark, "host_visitors"), *_span(ranges))
    return audience.visitors_by_range(read_parquet(spark, table, VISITORS_SCHEMA), ranges)


def load_return_times(spark: SparkSession, data_dir: str, table: str, start: dt.date, as_of: dt.date) -> str:
    """Store a summary of the gaps that end on each day from ``start`` to ``as_of``, replacing those
    days. Earlier events are read too, since a gap can begin on any earlier day."""
    gaps = audience.return_gaps(load(spark, data_dir, "web_events").where(utc_days("event_time", end=as_of)))
    audience.store_days(audience.daily_gaps(gaps.where(F.col("event_date") >= start)), table, start, as_of)
    return table


def user_return_times(spark: SparkSession, data_dir: str, ranges: Sequence[audience.Range] = RANGES,
                      table: str | None = None) -> DataFrame:
    """Median and 95th percentile of the time between a user's hits for each range of days. Given a
    ``table`` that ``load_return_times`` has filled, no event is read."""
    if table is None:
        table = load_return_times(spark, data_dir, new_location(spark, "return_times"), *_span(ranges))
    return audience.gaps_by_range(read_parquet(spark, table, GAPS_SCHEMA), ranges)


def channel_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users that every two referrer channels share, and those that only one of them reaches."""
    named = normalize_referrer("referrer")
    channel = (F.when(F.coalesce("referrer", F.lit("")) == "", "Direct")
               .when(named.isin(*NAMED_CHANNELS), named).otherwise("Other"))
    return audience.audience_overlap(load(spark, data_dir, "web_events"), channel, [*NAMED_CHANNELS, "Direct", "Other"])


# ------------------------------------------------------------------ reference SQL (DuckDB)

_RANGES = "ranges AS (SELECT unnest([" + ", ".join(f"{{a: DATE '{a}', b: DATE '{b}'}}" for a, b in RANGES) + "], recursive := true))"

HOST_VISITORS_BY_RANGE_SQL = f"""
WITH {_RANGES}
SELECT a AS first_day, b AS last_day, host, count(DISTINCT user_id) AS visitors, count(*) AS hits
FROM web_events JOIN ranges ON CAST(event_time AS DATE) BETWEEN a AND b GROUP BY ALL
"""

CHANNEL_AUDIENCE_OVERLAP_SQL = """
WITH c AS (SELECT DISTINCT user_id,
             CASE WHEN coalesce(referrer, '') = '' THEN 'Direct' WHEN referrer LIKE '%linkedin%' THEN 'Linkedin'
                  WHEN referrer LIKE '%t.co%' THEN 'Twitter' WHEN referrer LIKE '%google%' THEN 'Google'
                  WHEN referrer LIKE '%lnkd%' THEN 'Linkedin'
                  WHEN referrer LIKE '%quillfeather%' OR referrer LIKE '%tidepoolhq%' THEN 'On Site' ELSE 'Other' END AS channel
           FROM web_events WHERE user_id IS NOT NULL),
n AS (SELECT channel, count(*) AS users FROM c GROUP BY channel),
s AS (SELECT a.channel AS a, b.channel AS b, count(*) AS shared FROM c a JOIN c b USING (user_id) GROUP BY ALL)
SELECT x.channel AS channel_a, y.channel AS channel_b, coalesce(shared, 0) AS shared_users,
       x.users - coalesce(shared, 0) AS only_a_users, y.users - coalesce(shared, 0) AS only_b_users
FROM n x JOIN n y ON x.channel < y.channel LEFT JOIN s ON s.a = x.channel AND s.b = y.channel
"""
