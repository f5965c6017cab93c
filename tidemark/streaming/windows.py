"""Event-time aggregations over decoded events, for batch or streaming input.

With a watermark, append mode emits each window or session exactly once, when the
watermark passes its end; rows behind the watermark are dropped and counted by Spark in
``numRowsDroppedByWatermark``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import normalize_referrer

ONE_MICROSECOND = "1 microsecond"


def watermark_late_events(stream: DataFrame, ts: str = "event_timestamp", delay: str = "15 seconds") -> DataFrame:
    """Bound the disorder the job waits for; later rows for closed windows are dropped."""
    return stream.withWatermark(ts, delay)


def tumbling_counts(events: DataFrame, keys: Sequence[str], size: str = "5 minutes",
                    ts: str = "event_timestamp", counted: str = "host") -> DataFrame:
    """Per epoch-aligned window and key: ``count(counted)``, so a NULL host counts 0."""
    return (events.groupBy(F.window(ts, size).alias("_w"), *keys)
            .agg(F.count(counted).alias("num_hits"))
            .select(F.col("_w.start").alias("window_start"), *keys, "num_hits"))


def open_tumbling_counts(state: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Windows of ``tumbling_counts`` that a running query has not closed yet, from its state."""
    return state.select(F.col("key.window.start").alias("window_start"), *[F.col(f"key.{k}").alias(k) for k in keys],
                        F.col("value.count").alias("num_hits"))


def sessionize(events: DataFrame, keys: Sequence[str], gap_seconds: int = 300,
               ts: str = "event_timestamp", measures: Sequence[Column] = ()) -> DataFrame:
    """Sessions per key: a row joins the session when it is strictly less than ``gap``
    after the previous row. Spark's session windows merge rows exactly one gap apart, so
    the window gap is one microsecond shorter (timestamps are microsecond-precise) and the
    reported end adds it back: end = last event + gap. ``measures`` are further aggregates."""
    gap = f"{gap_seconds * 1_000_000 - 1} microseconds"
    return (events.groupBy(F.session_window(ts, gap).alias("_s"), *keys)
            .agg(F.count(F.lit(1)).alias("num_events"), *measures)
            .select("*", F.col("_s.start").alias("session_start"), _session_end("_s.end").alias("session_end"))
            .drop("_s"))


def _session_end(end: str) -> Column:
    return F.col(end) + F.expr(f"INTERVAL {ONE_MICROSECOND}")


def open_sessions(state: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sessions of ``sessionize`` that a running query has not closed yet, from its state."""
    return state.select(*[F.col(f"value.{k}").alias(k) for k in keys],
                        F.col("value.session_window.start").alias("session_start"),
                        _session_end("value.session_window.end").alias("session_end"),
                        F.col("value.count").alias("num_events"))


def channel_sessions(events: DataFrame, keys: Sequence[str], gap_seconds: int = 300,
                     ts: str = "event_timestamp") -> DataFrame:
    """Per referrer channel of a session's first event (smallest offset on ties): sessions, mean
    events, and mean seconds from the first to the last event."""
    first = F.min_by("referrer", F.struct(ts, "kafka_offset")).alias("referrer")
    sessions = sessionize(events, keys, gap_seconds, ts, [first])
    seconds = (F.unix_micros("session_end") - F.unix_micros("session_start")) / 1_000_000 - gap_seconds
    return sessions.groupBy(normalize_referrer("referrer").alias("referrer_channel")).agg(
        F.count(F.lit(1)).alias("sessions"), F.avg("num_events").alias("avg_events"),
        F.avg(seconds).alias("avg_duration_seconds"))


def avg_session_events(sessions: DataFrame, host_suffix: str) -> DataFrame:
    """Mean events per session over hosts ending in ``host_suffix`` (case-sensitive)."""
    return sessions.where(F.col("host").endswith(host_suffix)).agg(
        F.avg("num_events").alias("avg_events_per_session"))


def avg_session_events_by_host(sessions: DataFrame, hosts: Sequence[str]) -> DataFrame:
    """Mean events per session for each listed host that has sessions."""
    return (sessions.where(F.col("host").isin(*hosts)).groupBy("host")
            .agg(F.avg("num_events").alias("avg_events_per_session")))
