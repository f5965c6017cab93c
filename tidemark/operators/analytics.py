"""Analytical patterns over web events: grouping-set dashboards, rolling windows, funnels,
host summaries and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import normalize_referrer, utc_date, utc_days
from tidemark.operators.enrich import unique_devices
from tidemark.sources.files import stored


def top_k(df: DataFrame, order: list, k: int = 1) -> DataFrame:
    """The first k rows under a total order (callers break ties on their key columns);
    planned as a distributed take-ordered (each task keeps its k best), not a global sort."""
    return df.orderBy(*order).limit(k)


DASHBOARD_LEVELS = (
    (("os_type", "device_type", "browser_type"), "os_type__device_type__browser"),
    (("browser_type",), "browser_type"),
    (("device_type",), "device_type"),
    (("os_type",), "os_type"),
)


def device_hits_dashboard(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Hits at four device grains. Real NULLs read 'unknown'; columns rolled up by a grain
    read '(overall)'.

    Events are first counted per device (partially aggregated map-side), so the join to the
    devices dimension and the four-way grouping-set expansion see one row per device instead
    of one per event, and a device holding a large share of the events is just one row.
    """
    per_device = (events.where(F.col("device_id").isNotNull()).groupBy("device_id")
                  .agg(F.count(F.lit(1)).alias("_hits")))
    dims = unique_devices(devices)
    joined = per_device.join(dims, "device_id", "inner").select(
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in ("os_type", "device_type", "browser_type")],
        "_hits")
    cols = ["os_type", "device_type", "browser_type"]
    agg = joined.groupingSets([list(g) for g, _ in DASHBOARD_LEVELS], *cols).agg(
        F.sum("_hits").alias("number_of_hits"),
        *[F.grouping(c).alias(f"_g_{c}") for c in cols])
    level = None
    for group, label in DASHBOARD_LEVELS:
        cond = None
        for c in cols:
            term = F.col(f"_g_{c}") == (0 if c in group else 1)
            cond = term if cond is None else cond & term
        level = F.when(cond, label) if level is None else level.when(cond, label)
    return agg.select(level.alias("aggregation_level"),
                      *[F.when(F.col(f"_g_{c}") == 1, F.lit("(overall)")).otherwise(F.col(c)).alias(c)
                        for c in cols],
                      "number_of_hits")


def rolling_traffic_metrics(events: DataFrame, devices: DataFrame, min_total: int = 500,
                            week_rows: int = 7, previous_week: tuple[int, int] = (-13, -6)) -> DataFrame:
    """Daily hits per (channel, url) with rolling, running and share metrics.

    Only events of known devices count; a semi join keeps each event once however often a
    device is listed, so the device list needs no dedup. Events are first counted per
    (device, channel, url, day), so the semi join sees those counts rather than raw events,
    then per (channel, url, day); windows only ever see a series of one row per day.
    """
    known = devices.select("device_id")
    per_device = (events.where(F.col("device_id").isNotNull())
                  .select("device_id", normalize_referrer("referrer").alias("referrer"), "url",
                          utc_date("event_time").alias("event_date"))
                  .where(F.col("referrer").isNotNull())
                  .groupBy("device_id", "referrer", "url", "event_date").agg(F.count(F.lit(1)).alias("_n")))
    daily = (per_device.join(known, "device_id", "left_semi")
             .groupBy("referrer", "url", "event_date").agg(F.sum("_n").alias("count")))
    series = Window.partitionBy("referrer", "url")
    ordered = series.orderBy("event_date")
    month = Window.partitionBy("referrer", "url", F.trunc("event_date", "month"))
    out = daily.select(
        "referrer", "url", "event_date", "count",
        F.sum("count").over(ordered.rowsBetween(-(week_rows - 1), 0)).alias("weekly_rolling_count"),
        F.sum("count").over(ordered.rowsBetween(*previous_week)).alias("previous_weekly_rolling_count"),
        F.sum("count").over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias("running_total"),
        (F.col("count") / F.sum("count").over(month)).alias("pct_of_month"),
        (F.col("count") / F.sum("count").over(series)).alias("pct_of_total"),
        F.sum("count").over(series).alias("_total"))
    return out.where(F.col("_total") > min_total).drop("_total")


def funnel_conversion(events: DataFrame, goal: str, min_hits: int = 100,
                      include_terminal: bool = False) -> DataFrame:
    """Share of a url's hits after which the same user reaches ``goal`` later that day.

    A hit counts only when the user has a later hit that day (``include_terminal`` also
    counts each user's last hit of the day, which can never convert), and converts when a
    later hit is the goal. Both tests reduce to comparing the hit's time with two
    per-(user, day) maxima, computed by a partially aggregated groupBy, stored and joined
    back (a busy user's day can then be split over tasks), instead of a self-join whose size is quadratic in a busy user's daily hits.
    """
    hits = (events.where(F.col("user_id").isNotNull())
            .select("user_id", "event_time", "url").distinct()
            .withColumn("day", utc_date("event_time")))
    daily = stored(hits.groupBy("user_id", "day").agg(
        F.max("event_time").alias("_last"),
        F.max(F.when(F.col("url") == goal, F.col("event_time"))).alias("_last_goal")), "daily_maxima")
    scored = hits.join(daily, ["user_id", "day"], "inner")
    if not include_terminal:
        scored = scored.where(F.col("event_time") < F.col("_last"))
    per_url = scored.groupBy("url").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("event_time") < F.col("_last_goal")).alias("_converted"))
    return (per_url.select("url", "hits", (F.col("_converted") / F.col("hits")).alias("conversion_rate"))
            .where((F.col("conversion_rate") > 0) & (F.col("hits") > min_hits)))


def host_monthly_summary(events: DataFrame) -> DataFrame:
    """Per (month, host): rows and sorted distinct non-NULL visitors."""
    return (events.groupBy(F.trunc(utc_date("event_time"), "month").alias("month_start"), "host")
            .agg(F.count(F.lit(1)).alias("hit_count"),
                 F.array_sort(F.collect_set("user_id")).alias("unique_visitors")))


def approx_daily_visitors(events: DataFrame, key: str = "host", lg_config_k: int = 14) -> DataFrame:
    """Per (key, day): approximate distinct visitors and the exact row count.

    Uses a DataSketches HLL sketch with 2^14 buckets (about 0.8% relative standard error,
    so 5% is about six standard errors). Small groups stay in the sketch's exact list mode,
    where a plain HyperLogLog would already be off by one visitor in ten on a collision.
    Sketches are fixed-size and merge map-side, so a hot host never holds its visitor set.
    """
    return (events.groupBy(key, utc_date("event_time").alias("event_date"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("visitors"),
                 F.count(F.lit(1)).alias("hits")))


def retention_curve(states: DataFrame) -> DataFrame:
    """By days since first activity (cohorts pooled): rows and the share active that day."""
    active = F.col("daily_active_state").isin("New", "Retained", "Resurrected")
    return (states.groupBy(F.datediff("date", "first_active_date").cast("int").alias("days_since_first_active"))
            .agg((F.count_if(active) / F.count(F.lit(1))).alias("pct_active"),
                 F.count(F.lit(1)).alias("n_rows")))


def weekly_retention_cohorts(events: DataFrame, start, end) -> DataFrame:
    """Share of each weekly cohort (users whose first active day falls in that Monday-started
    week) active in each later week. Per user, the distinct active weeks are collected (at
    most one per week of history) and exploded against the user's first week, so no join
    between users and a calendar is needed; cohort sizes come from week 0 over a window on
    the small per-cohort table."""
    weeks = (events.where(F.col("user_id").isNotNull() & utc_days("event_time", start, end))
             .select("user_id", F.trunc(utc_date("event_time"), "week").alias("_w")).distinct())
    per_user = weeks.groupBy("user_id").agg(F.min("_w").alias("cohort_week"), F.collect_list("_w").alias("_ws"))
    active = (per_user.select("cohort_week", F.explode("_ws").alias("_w"))
              .select("cohort_week", (F.datediff("_w", "cohort_week") / 7).cast("int").alias("weeks_since_first"))
              .groupBy("cohort_week", "weeks_since_first").agg(F.count(F.lit(1)).alias("active_users")))
    cohort = Window.partitionBy("cohort_week")
    size = F.max(F.when(F.col("weeks_since_first") == 0, F.col("active_users"))).over(cohort)
    return active.select("cohort_week", "weeks_since_first", size.alias("cohort_users"), "active_users",
                         (F.col("active_users") / size).alias("retention"))


def signup_attribution(events: DataFrame, signup_url: str = "/signup") -> DataFrame:
    """Per referrer channel: sign-ups whose first, and whose last, outside touch it was.

    A user signs up once, at the first hit on ``signup_url``. Touches are the user's hits up to then
    from outside the site; at equal times the smaller channel counts, and without any it is
    'Direct'. Sign-ups are one stored row per user, so a user with very many hits can be split.
    """
    known = events.where(F.col("user_id").isNotNull())
    signups = stored(known.where(F.col("url") == signup_url).groupBy("user_id")
                     .agg(F.min("event_time").alias("_signed_at")), "signups")
    touches = (known.select("user_id", "event_time", normalize_referrer("referrer").alias("channel"))
               .where(~F.col("channel").isin("", "On Site")))
    time = F.unix_micros("event_time")
    touched = (touches.join(signups, "user_id").where(F.col("event_time") <= F.col("_signed_at")).groupBy("user_id")
               .agg(F.min(F.struct(time.alias("_t"), "channel")).alias("_first"),
                    F.min(F.struct((-time).alias("_t"), "channel")).alias("_last")))

    def touch(name, first, last):
        return F.struct(F.coalesce(F.col(f"{name}.channel"), F.lit("Direct")).alias("channel"),
                        F.lit(first).alias("_f"), F.lit(last).alias("_l"))

    both = signups.join(touched, "user_id", "left").select(F.inline(F.array(touch("_first", 1, 0), touch("_last", 0, 1))))
    return both.groupBy("channel").agg(F.sum("_f").alias("first_touch_signups"), F.sum("_l").alias("last_touch_signups"))
