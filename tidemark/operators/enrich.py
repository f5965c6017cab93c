"""Joining web events to the devices dimension, and the per-user / per-device rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import utc_date
from tidemark.sources.files import stored

DEVICE_ATTRS = ("browser_type", "device_type", "os_type")


def unique_devices(devices: DataFrame, cols=DEVICE_ATTRS) -> DataFrame:
    """One row per device_id. Repeated device rows are exact copies, so any one is kept.

    The rows are stored and read back, so the join that follows has a plain scan on either side
    and adaptive execution can split a hot device. Whether the dimension is broadcast is left to
    the planner, which then knows its size.
    """
    return stored(devices.select("device_id", *cols).dropDuplicates(["device_id"]), "unique_devices")


def enrich_events_left(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Every event, with its UTC day and the device's browser/OS families (NULL when unknown)."""
    dims = unique_devices(devices)
    return (events.join(dims, "device_id", "left")
            .select("url", "referrer", "user_id", "device_id", "host", "event_time",
                    utc_date("event_time").alias("event_date"),
                    F.col("browser_type").alias("browser_family"), "device_type",
                    F.col("os_type").alias("os_family")))


def enrich_events_inner(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Events that carry a user and a device, joined to the device's attributes."""
    dims = unique_devices(devices)
    kept = events.where(F.col("user_id").isNotNull() & F.col("device_id").isNotNull())
    return (kept.join(dims, "device_id", "inner")
            .select("user_id", "device_id", "browser_type", "os_type", "device_type",
                    "referrer", "host", "url", "event_time"))


def enrich_events_typed(enriched: DataFrame, default_referrer: str = "unknown") -> DataFrame:
    """A default for a missing referrer and upper-cased browser names."""
    return (enriched.withColumn("referrer", F.coalesce(F.col("referrer"), F.lit(default_referrer)))
            .withColumn("browser_type", F.upper("browser_type")))


def user_device_aggregate(events: DataFrame) -> DataFrame:
    """Per (user, device): rows and the sorted distinct hosts. Partial aggregation runs
    map-side, so a hot user/device pair is combined before the shuffle."""
    return (events.where(F.col("user_id").isNotNull())
            .groupBy("user_id", "device_id")
            .agg(F.count(F.lit(1)).alias("event_count"),
                 F.array_sort(F.collect_set("host")).alias("hosts")))


def user_device_rollup(aggregate: DataFrame) -> DataFrame:
    """Per user: the largest per-device count and the user's distinct devices."""
    return aggregate.groupBy("user_id").agg(
        F.max("event_count").alias("max_device_hits"),
        F.array_sort(F.collect_set("device_id")).alias("devices"))


def device_user_rollup(aggregate: DataFrame, devices: DataFrame) -> DataFrame:
    """Per (device, device type): the distinct users seen on it."""
    dims = unique_devices(devices, ("device_type",))
    return (aggregate.where(F.col("device_id").isNotNull()).join(dims, "device_id", "inner")
            .groupBy("device_id", "device_type")
            .agg(F.array_sort(F.collect_set("user_id")).alias("users")))


def device_activity_datelist(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Distinct active UTC dates per (user, browser type), ascending. Events are reduced to
    distinct (user, device, day) before the join, so the join sees at most one row per user,
    device and day however many hits there were."""
    dims = unique_devices(devices, ("browser_type",))
    days = (events.where(F.col("user_id").isNotNull())
            .select("user_id", "device_id", utc_date("event_time").alias("_d")).distinct())
    return (days.join(dims, "device_id", "inner")
            .groupBy("user_id", "browser_type")
            .agg(F.array_sort(F.collect_set("_d")).alias("device_activity_datelist")))


def datelist_to_ints(df: DataFrame, dates_col: str, out: str = "datelist_int") -> DataFrame:
    """Each date as days since 1970-01-01, keeping the order of the list."""
    return df.withColumn(out, F.transform(dates_col, lambda d: F.unix_date(d))).drop(dates_col)
