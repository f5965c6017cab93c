"""Decoding raw topic records (JSON payloads) into typed web events.

Works on batch and streaming DataFrames alike. A record is good when its value is a JSON
object and its ``event_time`` is an ISO-8601 UTC instant with milliseconds; every other
record is kept aside with its offset and raw value, never dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAYLOAD_FIELDS = ("url", "referrer", "user_agent", "host", "ip", "headers", "event_time")
PAYLOAD_SCHEMA = ", ".join(f"{f} string" for f in PAYLOAD_FIELDS) + ", _corrupt_record string"
# Event-time text: yyyy-MM-ddTHH:mm:ss.SSSZ (UTC, exactly three fraction digits).
EVENT_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$"
EVENT_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSX"
DECODED_COLUMNS = ("kafka_offset", *PAYLOAD_FIELDS, "event_timestamp")


def parse_event_time(text) -> F.Column:
    """The instant of a well-formed event-time text, else NULL (no exception). The zone
    designator is parsed, so the result does not depend on the session time zone."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(EVENT_TIME_SHAPE), F.try_to_timestamp(text, F.lit(EVENT_TIME_PATTERN)))


def decode_payloads(raw: DataFrame, value_col: str = "value") -> DataFrame:
    """Raw records plus the payload fields, ``event_timestamp`` and a ``good`` flag."""
    parsed = F.from_json(F.col(value_col), PAYLOAD_SCHEMA,
                         {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"})
    decoded = raw.withColumn("_j", parsed).select(
        "*", *[F.col(f"_j.{f}").alias(f) for f in PAYLOAD_FIELDS],
        F.col("_j._corrupt_record").alias("_corrupt"))
    ts = parse_event_time("event_time")
    good = F.col("_j").isNotNull() & F.col("_corrupt").isNull() & ts.isNotNull()
    return decoded.withColumn("event_timestamp", ts).withColumn("good", good).drop("_j", "_corrupt")


def good_events(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("good")).select(*DECODED_COLUMNS)


def quarantined(decoded: DataFrame, value_col: str = "value") -> DataFrame:
    return decoded.where(~F.col("good")).select("kafka_offset", value_col)
