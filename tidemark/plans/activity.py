"""Daily activity loads over ``web_events``: user and host date lists, 32-day bitmaps,
reduced monthly arrays, growth accounting and the reports read from them.

Loads run one day at a time over events staged by UTC day (so a day reads one partition),
writing one partition per day. Reports that only need the final state compute it with the
closed forms in ``tidemark.operators.activity`` instead of replaying the loop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import last_day, utc_date, utc_days
from tidemark.operators import activity as act
from tidemark.operators import analytics
from tidemark.operators.enrich import device_activity_datelist, unique_devices
from tidemark.operators.loads import PeriodFacts, PeriodTable, fold_periods, period_before, state_buckets
from tidemark.session import new_location
from tidemark.sources.catalog import parameterized_sql
from tidemark.sources.files import (days_between, empty, read_parquet, read_partition,
                                    read_table_or_none, stage_by_day, write_parquet)
from tidemark.sources.tables import load

START = dt.date(2023, 1, 1)
AS_OF = dt.date(2023, 2, 28)

STAGED_SCHEMA = "user_id bigint, device_id bigint, host string, event_time timestamp, event_date date"
DATELIST_SCHEMA = "user_id bigint, dates_active array<date>, date date"
BITS_SCHEMA = "user_id bigint, datelist_int bigint, date date"
GROWTH_SCHEMA = ("user_id bigint, first_active_date date, last_active_date date, daily_active_state string, "
                 "weekly_active_state string, dates_active array<date>, date date")
WEEKS_SCHEMA = "user_id bigint, first_week date, last_week date, week_before date, week_start date"
DEVICE_MAP_SCHEMA = "user_id bigint, device_activity_datelist map<string,array<date>>, date date"
HOSTS_SCHEMA = "host string, host_activity_datelist array<date>, run_date date"
SITE_HITS_SCHEMA = ("user_id bigint, hit_array array<bigint>, month_start date, first_found_date date, "
                    "date_partition date")
ARRAY_METRICS_SCHEMA = ("user_id bigint, month_start date, metric_name string, metric_array array<float>, "
                        "load_date date")
HOST_REDUCED_SCHEMA = ("month_start date, host string, hit_array array<bigint>, "
                       "unique_visitors_array array<bigint>, load_date date")


class StagedEvents:
    """Web events laid out by UTC day, so each daily step reads only its own partition."""

    def __init__(self, spark: SparkSession, data_dir: str | None = None, path: str | None = None,
                 days: tuple = (None, None)):
        """Stage the raw events of ``data_dir`` in the range ``days`` once, or use ``path``, a table already
        partitioned by ``event_date`` (as a production fact table would be)."""
        self.spark = spark
        if path is not None:
            self.path = path
            return
        self.path = new_location(spark, "web_events_by_day")
        events = (load(spark, data_dir, "web_events").where(utc_days("event_time", *days))
                  .select("user_id", "device_id", "host", "event_time"))
        stage_by_day(events, self.path, "event_time")

    def day(self, day: dt.date) -> DataFrame:
        part = read_partition(self.spark, self.path, "event_date", day, STAGED_SCHEMA)
        return part if part is not None else empty(self.spark, STAGED_SCHEMA)

    def between(self, lo: dt.date, hi: dt.date) -> DataFrame:
        return (read_parquet(self.spark, self.path, STAGED_SCHEMA)
                .where(F.col("event_date").between(F.lit(lo), F.lit(hi))))


def _month_prev(prev: DataFrame, day: dt.date) -> DataFrame:
    """Yesterday's monthly state, or nothing on the first day of a month."""
    return prev.limit(0) if day.day == 1 else prev


# ------------------------------------------------------------------ date lists and bits

def load_users_cumulated(spark: SparkSession, staged: StagedEvents, table: str,
                         start: dt.date = START, as_of: dt.date = AS_OF, resume: bool = False) -> str:
    fold_periods(spark, days_between(start, as_of), table, "date", DATELIST_SCHEMA,
                 lambda prev, d: act.cumulate_activity_dates(prev, act.active_users(staged.day(d)), d),
                 bucket_key="user_id", buckets=state_buckets(spark), resume=resume)
    return table


def users_cumulated_daily(spark: SparkSession, data_dir: str, start: dt.date = START,
                          as_of: dt.date = AS_OF, table: str | None = None,
                          resume: bool = False) -> DataFrame:
    """Daily cumulative date lists, one snapshot partition per day. Days that an
    existing ``table`` holds are replaced, or with ``resume`` kept, so a stopped load goes on."""
    table = load_users_cumulated(spark, StagedEvents(spark, data_dir, days=(start, as_of)), table or new_location(spark, "users_cumulated"),
                                 start, as_of, resume=resume)
    return read_parquet(spark, table, DATELIST_SCHEMA)


def user_datelist_bits(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The as-of snapshot packed into 32-bit activity values, written to the bits table."""
    snapshot = act.activity_dates_as_of(load(spark, data_dir, "web_events"), as_of)
    target = new_location(spark, "user_datelist_int")
    write_parquet(act.encode_activity_bits(snapshot, as_of), target)
    return read_parquet(spark, target, BITS_SCHEMA)


def activity_bit_metrics(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Monthly and weekly activity counts and flags from the bits."""
    snapshot = act.activity_dates_as_of(load(spark, data_dir, "web_events"), as_of)
    return act.activity_bit_metrics(act.encode_activity_bits(snapshot, as_of))


def daily_active_counts(spark: SparkSession, data_dir: str, start: dt.date | None = None,
                        as_of: dt.date | None = None) -> DataFrame:
    """Daily, weekly (7-day) and monthly (30-day) active users for every day of the events, or
    of the range given."""
    events = load(spark, data_dir, "web_events")
    return act.active_user_counts(events, start, as_of or last_day(events))


def device_activity_bits(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """32-day activity bits per (user, browser type) from the per-browser date lists."""
    datelists = device_activity_datelist(load(spark, data_dir, "web_events"), load(spark, data_dir, "devices"))
    return act.encode_activity_bits(datelists, as_of, "device_activity_datelist", key=["user_id", "browser_type"])


# ------------------------------------------------------------------ per-browser map and hosts

def user_devices_cumulated(spark: SparkSession, data_dir: str, start: dt.date = START,
                           as_of: dt.date = AS_OF, table: str | None = None,
                           resume: bool = False) -> DataFrame:
    """Cumulative browser -> active dates map per user, one state partition per day.

    The devices are joined once, before the days are loaded, and not again for every day.
    """
    browsers = unique_devices(load(spark, data_dir, "devices"), ("browser_type",)).select(
        "device_id", F.coalesce("browser_type", F.lit("unknown")).alias("browser_type"))
    seen = (load(spark, data_dir, "web_events").where(utc_days("event_time", start, as_of) & F.col("user_id").isNotNull())
            .select("user_id", "device_id", utc_date("event_time").alias("event_date")).distinct())
    pairs = seen.join(browsers, "device_id", "inner").select("user_id", "browser_type", "event_date")
    # Rows of a day are brought together, or each task would write a small file for every day.
    facts = PeriodFacts(pairs.hint("rebalance", "event_date"), new_location(spark, "user_browsers_by_day"), "event_date")
    table = table or new_location(spark, "user_devices_cumulated")

    def step(prev, d):
        return act.cumulate_device_map(prev, facts.period(d).select("user_id", "browser_type").distinct(), d)

    fold_periods(spark, days_between(start, as_of), table, "date", DEVICE_MAP_SCHEMA, step, bucket_key="user_id",
                 buckets=state_buckets(spark), resume=resume)
    return read_partition(spark, table, "date", as_of, DEVICE_MAP_SCHEMA)


def hosts_cumulated(spark: SparkSession, data_dir: str, start: dt.date = START,
                    as_of: dt.date = AS_OF, lookback: int = 1, table: str | None = None,
                    resume: bool = False) -> DataFrame:
    """Run the incremental host load for each day; each run merges the host dates of
    [run - lookback, run] into one row per host."""
    staged = StagedEvents(spark, data_dir, days=(start - dt.timedelta(days=lookback), as_of))
    table = table or new_location(spark, "hosts_cumulated")
    fold_periods(spark, days_between(start, as_of), table, "run_date", HOSTS_SCHEMA,
                 lambda prev, d: act.merge_host_dates(
                     prev, staged.between(d - dt.timedelta(days=lookback), d)), resume=resume)
    return read_partition(spark, table, "run_date", as_of, HOSTS_SCHEMA).drop("run_date")


# ------------------------------------------------------------------ reduced monthly arrays

def load_monthly_site_hits(spark: SparkSession, staged: StagedEvents, table: str,
                           start: dt.date = START, as_of: dt.date = AS_OF, resume: bool = False) -> str:
    fold_periods(spark, days_between(start, as_of), table, "date_partition", SITE_HITS_SCHEMA,
                 lambda prev, d: act.monthly_hit_array_step(_month_prev(prev, d), staged.day(d), d),
                 bucket_key="user_id", buckets=state_buckets(spark), resume=resume)
    return table


def _month_ends(start: dt.date, as_of: dt.date) -> list[dt.date]:
    days = days_between(start, as_of)
    return [d for d in days if (d + dt.timedelta(days=1)).month != d.month or d == as_of]


def monthly_user_site_hits(spark: SparkSession, data_dir: str, start: dt.date = START,
                           as_of: dt.date = AS_OF, table: str | None = None,
                           resume: bool = False) -> DataFrame:
    """Daily-loaded monthly hit arrays; returns each month's last snapshot. Days that an
    existing ``table`` holds are replaced, or with ``resume`` kept, so a stopped load goes on."""
    table = load_monthly_site_hits(spark, StagedEvents(spark, data_dir, days=(start, as_of)), table or new_location(spark, "site_hits"),
                                   start, as_of, resume=resume)
    return (read_parquet(spark, table, SITE_HITS_SCHEMA)
            .where(F.col("date_partition").isin(_month_ends(start, as_of))))


def site_hits_snapshots(spark: SparkSession, data_dir: str, start: dt.date = START,
                        as_of: dt.date = AS_OF) -> DataFrame:
    """Each month's last snapshot in closed form, for reports that only read it."""
    return act.monthly_hit_arrays(load(spark, data_dir, "web_events"), start, as_of)


def site_hits_slot_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot, total hits in the first and second slot (NULL slots skipped)."""
    snaps = site_hits_snapshots(spark, data_dir)
    return snaps.groupBy("month_start", "date_partition").agg(
        F.sum(F.try_element_at("hit_array", F.lit(1))).alias("day1_hits"),
        F.sum(F.try_element_at("hit_array", F.lit(2))).alias("day2_hits"))


SITE_HITS_JOB_TEXT = """
SELECT month_start, CAST(:ds AS DATE) AS ds,
       CAST(sum(coalesce(get(hit_array, 0), 0)) AS BIGINT) AS num_hits_first_day,
       CAST(sum(coalesce(get(hit_array, 1), 0)) AS BIGINT) AS num_hits_second_day,
       CAST(sum(coalesce(get(hit_array, 2), 0)) AS BIGINT) AS num_hits_third_day
FROM {snapshots}
WHERE date_partition = CAST(:ds AS DATE)
GROUP BY month_start
"""


def monthly_site_hits_for(snapshots_table: DataFrame, ds: dt.date) -> DataFrame:
    """The monthly site hits job for one date partition: first three slots summed, a NULL
    or missing slot counting 0. ``ds`` is a bound parameter, and its filter prunes the
    read to one partition."""
    return parameterized_sql(snapshots_table.sparkSession, SITE_HITS_JOB_TEXT, {"ds": ds.isoformat()},
                             snapshots=snapshots_table)


def monthly_site_hits_job(spark: SparkSession, data_dir: str, start: dt.date = START,
                          as_of: dt.date = AS_OF) -> DataFrame:
    """Run the job for each month-end partition and write the result table."""
    snapshots = new_location(spark, "site_hits_snapshots")
    write_parquet(site_hits_snapshots(spark, data_dir, start, as_of), snapshots, partition_by=["date_partition"])
    table = read_parquet(spark, snapshots, SITE_HITS_SCHEMA)
    target = new_location(spark, "monthly_site_hits")
    for ds in _month_ends(start, as_of):
        write_parquet(monthly_site_hits_for(table, ds), target, mode="append")
    return read_parquet(spark, target)


def hit_array_length_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per hit-array length in each snapshot; more than one length flags a bad load."""
    snaps = site_hits_snapshots(spark, data_dir)
    return (snaps.groupBy("month_start", "date_partition", F.size("hit_array").alias("array_length"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


def _daily_site_hits(staged_day: DataFrame, day: dt.date) -> DataFrame:
    return (staged_day.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("_v"))
            .select("user_id", F.lit(day.replace(day=1)).alias("month_start"),
                    F.lit("site_hits").alias("metric_name"), "_v"))


def array_metrics_upsert(spark: SparkSession, data_dir: str, start: dt.date = START,
                         as_of: dt.date = AS_OF, table: str | None = None,
                         resume: bool = False) -> DataFrame:
    """Upsert each day's site hits into zero-filled monthly arrays keyed by
    (user, month, metric); returns the state after the last day."""
    staged = StagedEvents(spark, data_dir, days=(start, as_of))
    table = table or new_location(spark, "array_metrics")
    key = ["user_id", "month_start", "metric_name"]
    fold_periods(spark, days_between(start, as_of), table, "load_date", ARRAY_METRICS_SCHEMA,
                 lambda prev, d: act.metric_array_step(_month_prev(prev, d), _daily_site_hits(staged.day(d), d),
                                                      d, key, {"metric_array": "_v"}, "float"),
                 bucket_key="user_id", buckets=state_buckets(spark), resume=resume)
    return (read_parquet(spark, table, ARRAY_METRICS_SCHEMA)
            .where(F.col("load_date").isin(_month_ends(start, as_of))).drop("load_date"))


def array_metrics_daily_totals(spark: SparkSession, data_dir: str, n_days: int = 3,
                               start: dt.date = START, as_of: dt.date = AS_OF) -> DataFrame:
    """Daily totals of the first ``n_days`` slots of the metric arrays."""
    events = load(spark, data_dir, "web_events")
    daily = (events.where(F.col("user_id").isNotNull() & utc_days("event_time", start, as_of))
             .select("user_id", utc_date("event_time").alias("_d"))
             .groupBy("user_id", "_d").agg(F.count(F.lit(1)).alias("_v"))
             .withColumn("metric_name", F.lit("site_hits")))
    state = act.metric_arrays(daily, ["user_id", "metric_name"], "_d", {"metric_array": "_v"}, "float", as_of)
    return act.slot_totals(state, "metric_array", ["metric_name"], n_days)


def host_activity_reduced(spark: SparkSession, data_dir: str, start: dt.date = START,
                          as_of: dt.date = AS_OF, table: str | None = None,
                          resume: bool = False) -> DataFrame:
    """Upsert each day's hits and distinct visitors per host into monthly arrays."""
    staged = StagedEvents(spark, data_dir, days=(start, as_of))
    table = table or new_location(spark, "host_activity_reduced")

    def step(prev, d):
        today = (staged.day(d).groupBy("host")
                 .agg(F.count(F.lit(1)).alias("_hits"), F.count_distinct("user_id").alias("_visitors"))
                 .withColumn("month_start", F.lit(d.replace(day=1))))
        return act.metric_array_step(_month_prev(prev, d), today, d, ["month_start", "host"],
                                     {"hit_array": "_hits", "unique_visitors_array": "_visitors"}, "bigint")

    fold_periods(spark, days_between(start, as_of), table, "load_date", HOST_REDUCED_SCHEMA, step, resume=resume)
    return (read_parquet(spark, table, HOST_REDUCED_SCHEMA)
            .where(F.col("load_date").isin(_month_ends(start, as_of))).drop("load_date"))


# ------------------------------------------------------------------ growth accounting

def users_growth_accounting(spark: SparkSession, data_dir: str, start: dt.date = START,
                            as_of: dt.date = AS_OF, table: str | None = None,
                            resume: bool = False) -> DataFrame:
    """Daily lifecycle states, one partition per day, each built from the previous day's."""
    staged = StagedEvents(spark, data_dir, days=(start, as_of))
    table = table or new_location(spark, "users_growth_accounting")
    fold_periods(spark, days_between(start, as_of), table, "date", GROWTH_SCHEMA,
                 lambda prev, d: act.growth_accounting_step(prev, act.active_users(staged.day(d)), d),
                 bucket_key="user_id", buckets=state_buckets(spark), resume=resume)
    return read_parquet(spark, table, GROWTH_SCHEMA).select(
        "user_id", "first_active_date", "last_active_date", "daily_active_state", "weekly_active_state",
        "dates_active", "date")


def weekly_growth_report(spark: SparkSession, data_dir: str, start: dt.date | None = None,
                         as_of: dt.date | None = None, table: str | None = None) -> DataFrame:
    """Users active, new, retained, resurrected and churned per week (Monday to Sunday, UTC).

    ``start`` and ``as_of`` are Mondays, by default of the first and the last week with an active
    user. With a ``table`` of earlier weeks and ``start`` at the newest, only that week is read and
    loaded; loading a week again replaces it. Without events there are no rows.
    """
    events = load(spark, data_dir, "web_events").where(F.col("user_id").isNotNull())
    week = F.trunc(utc_date("event_time"), "week")
    if start is None or as_of is None:
        first, last = events.select(F.min(week), F.max(week)).first()
        start, as_of = start or first, as_of or last
    table = table or new_location(spark, "weekly_activity")
    if start is not None:
        in_range = utc_days("event_time", start, as_of + dt.timedelta(days=6))
        active = PeriodFacts(events.where(in_range).select("user_id", week.alias("week_start")).distinct(),
                             new_location(spark, "active_weeks"), "week_start")
        fold_periods(spark, days_between(start, as_of)[::7], table, "week_start", WEEKS_SCHEMA,
                     lambda prev, w: act.weekly_activity_step(prev, active.period(w), w), bucket_key="user_id",
                     buckets=state_buckets(spark), before=lambda w: w - dt.timedelta(days=7))
    states = read_table_or_none(spark, table, WEEKS_SCHEMA)
    return act.weekly_growth(empty(spark, WEEKS_SCHEMA) if states is None else states)


def retention_curve(spark: SparkSession, data_dir: str, start: dt.date = START,
                    as_of: dt.date = AS_OF) -> DataFrame:
    """Share of users active by days since their first activity, cohorts pooled."""
    return analytics.retention_curve(act.growth_states(load(spark, data_dir, "web_events"), start, as_of))


def daily_user_activity_load(spark: SparkSession, data_dir: str, start: dt.date = START,
                             as_of: dt.date = AS_OF, root: str | None = None, resume: bool = False) -> DataFrame:
    """One daily run per day: update the date lists, pack the bits, record growth states.

    Each day reads only the previous day's partitions (bucketed on user_id, so the stored
    state is not reshuffled). The growth partition is written last, so it marks a completed
    day. Days that an existing ``root`` holds are replaced, or with ``resume`` kept, so a stopped
    load goes on after its last completed day.
    """
    root = root or new_location(spark, "daily_user_activity")
    staged = StagedEvents(spark, data_dir, days=(start, as_of))
    n = state_buckets(spark)
    lists = PeriodTable(spark, f"{root}/users_cumulated", "date", DATELIST_SCHEMA, "user_id", n)
    bits = PeriodTable(spark, f"{root}/user_datelist_int", "date", BITS_SCHEMA, "user_id", n)
    growth = PeriodTable(spark, f"{root}/users_growth_accounting", "date", GROWTH_SCHEMA, "user_id", n)
    previous = period_before(start) if growth.exists(period_before(start)) else None
    if previous is None and growth.has_earlier(start):
        raise ValueError(f"the day before {start} is missing from {root}; load it first")
    for d in days_between(start, as_of):
        if resume and growth.exists(d):
            previous = d
            continue
        today = act.active_users(staged.day(d))
        prev_list = lists.read(previous) if previous else empty(spark, DATELIST_SCHEMA)
        lists.write(act.cumulate_activity_dates(prev_list, today, d), d)
        bits.write(act.encode_activity_bits(lists.read(d), d), d)
        prev_growth = growth.read(previous) if previous else empty(spark, GROWTH_SCHEMA)
        growth.write(act.growth_accounting_step(prev_growth, today, d), d)
        previous = d
    return daily_activity_report(spark, root, as_of, (lists, bits, growth))


def daily_activity_report(spark: SparkSession, root: str, as_of: dt.date,
                          tables: tuple[PeriodTable, PeriodTable, PeriodTable] | None = None) -> DataFrame:
    """The as-of view joining the day's date lists, bits and growth states on user_id. With
    the run's bucketed tables the three-way join reads bucket by bucket, without a shuffle."""
    if tables is None:
        tables = (PeriodTable(spark, f"{root}/users_cumulated", "date", DATELIST_SCHEMA),
                  PeriodTable(spark, f"{root}/user_datelist_int", "date", BITS_SCHEMA),
                  PeriodTable(spark, f"{root}/users_growth_accounting", "date", GROWTH_SCHEMA))
    lists, bits, growth = (t.read(as_of) for t in tables)
    metrics = act.activity_bit_metrics(bits)
    return (lists.join(metrics, "user_id").join(growth.select("user_id", "daily_active_state", "weekly_active_state"),
                                                "user_id")
            .select("user_id", "dates_active", "datelist_int", "l32", "l7", "daily_active_state",
                    "weekly_active_state", lists["date"]))


# ------------------------------------------------------------------ reference SQL (DuckDB)

_DAY = "CAST(timezone('UTC', event_time) AS DATE)"
_RANGE = "BETWEEN DATE '2023-01-01' AND DATE '2023-02-28'"
_USER_DAYS = f"""
ud AS (SELECT DISTINCT user_id, {_DAY} AS day FROM web_events
       WHERE user_id IS NOT NULL AND {_DAY} {_RANGE})"""
_ALL_DAYS = """
days AS (SELECT CAST(range AS DATE) AS d FROM range(DATE '2023-01-01', DATE '2023-03-01', INTERVAL 1 DAY))"""

USERS_CUMULATED_DAILY_SQL = f"""
WITH {_USER_DAYS}, {_ALL_DAYS}
SELECT ud.user_id, list_sort(list(ud.day)) AS dates_active, days.d AS date
FROM ud JOIN days ON ud.day <= days.d GROUP BY ud.user_id, days.d
"""

_BITS = f"""
bits AS (SELECT user_id,
                CAST(coalesce(sum(CASE WHEN DATE '2023-02-28' - day BETWEEN 1 AND 31
                                       THEN CAST(pow(2, 32 - (DATE '2023-02-28' - day)) AS BIGINT) END), 0) AS BIGINT)
                  AS datelist_int,
                DATE '2023-02-28' AS date
         FROM ud GROUP BY user_id)"""

USER_DATELIST_BITS_SQL = f"WITH {_USER_DAYS}, {_BITS} SELECT * FROM bits"

_METRICS = """
metrics AS (SELECT user_id, datelist_int, CAST(bit_count(datelist_int) AS INTEGER) AS l32,
                   CAST(bit_count(datelist_int & 4261412864) AS INTEGER) AS l7
            FROM bits)"""

ACTIVITY_BIT_METRICS_SQL = f"""
WITH {_USER_DAYS}, {_BITS}, {_METRICS}
SELECT user_id, datelist_int, l32, l7, l32 > 0 AS monthly_active, l7 > 0 AS weekly_active,
       (datelist_int & 33292288) > 0 AS weekly_active_previous_week
FROM metrics
"""

USER_DEVICES_CUMULATED_SQL = f"""
WITH d AS (SELECT DISTINCT device_id, coalesce(browser_type, 'unknown') AS browser_type FROM devices),
p AS (SELECT DISTINCT e.user_id, d.browser_type, CAST(timezone('UTC', e.event_time) AS DATE) AS day
      FROM web_events e JOIN d ON e.device_id = d.device_id
      WHERE e.user_id IS NOT NULL AND CAST(timezone('UTC', e.event_time) AS DATE) {_RANGE}),
b AS (SELECT user_id, browser_type, list_sort(list(day)) AS dates FROM p GROUP BY user_id, browser_type)
SELECT user_id, map_from_entries(list({{'k': browser_type, 'v': dates}})) AS device_activity_datelist,
       DATE '2023-02-28' AS date
FROM b GROUP BY user_id
"""

HOSTS_CUMULATED_SQL = f"""
SELECT host, list_sort(list(DISTINCT {_DAY})) AS host_activity_datelist FROM web_events
WHERE {_DAY} BETWEEN DATE '2022-12-31' AND DATE '2023-02-28' GROUP BY host
"""

_MONTH_SPINE = """
spine AS (SELECT m.*, CAST(unnest(range(m.month_start,
                 least(last_day(m.month_start), DATE '2023-02-28') + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day
          FROM m)"""

_SITE_HITS = f"""
daily AS (SELECT user_id, {_DAY} AS day, count(*) AS hits FROM web_events
          WHERE user_id IS NOT NULL AND {_DAY} {_RANGE} GROUP BY ALL),
m AS (SELECT user_id, CAST(date_trunc('month', day) AS DATE) AS month_start, min(day) AS first_found_date
      FROM daily GROUP BY ALL),
{_MONTH_SPINE},
snaps AS (SELECT s.user_id, list(d.hits ORDER BY s.day) AS hit_array, s.month_start, s.first_found_date,
                 max(s.day) AS date_partition
          FROM spine s LEFT JOIN daily d ON d.user_id = s.user_id AND d.day = s.day
          GROUP BY s.user_id, s.month_start, s.first_found_date)"""

MONTHLY_USER_SITE_HITS_SQL = f"WITH {_SITE_HITS} SELECT * FROM snaps"

SITE_HITS_SLOT_SUMS_SQL = f"""
WITH {_SITE_HITS}
SELECT month_start, date_partition, CAST(sum(hit_array[1]) AS BIGINT) AS day1_hits,
       CAST(sum(hit_array[2]) AS BIGINT) AS day2_hits
FROM snaps GROUP BY month_start, date_partition
"""

MONTHLY_SITE_HITS_JOB_SQL = f"""
WITH {_SITE_HITS}
SELECT month_start, date_partition AS ds, CAST(sum(coalesce(hit_array[1], 0)) AS BIGINT) AS num_hits_first_day,
       CAST(sum(coalesce(hit_array[2], 0)) AS BIGINT) AS num_hits_second_day,
       CAST(sum(coalesce(hit_array[3], 0)) AS BIGINT) AS num_hits_third_day
FROM snaps GROUP BY month_start, date_partition
"""

HIT_ARRAY_LENGTH_AUDIT_SQL = f"""
WITH {_SITE_HITS}
SELECT month_start, date_partition, CAST(len(hit_array) AS INTEGER) AS array_length, count(*) AS n_rows
FROM snaps GROUP BY ALL
"""

ARRAY_METRICS_UPSERT_SQL = f"""
WITH {_SITE_HITS}
SELECT s.user_id, s.month_start, 'site_hits' AS metric_name,
       list(CAST(coalesce(d.hits, 0) AS FLOAT) ORDER BY s.day) AS metric_array
FROM spine s LEFT JOIN daily d ON d.user_id = s.user_id AND d.day = s.day
GROUP BY s.user_id, s.month_start
"""

ARRAY_METRICS_DAILY_TOTALS_SQL = f"""
WITH {_SITE_HITS}
SELECT 'site_hits' AS metric_name, s.day AS date, CAST(sum(coalesce(d.hits, 0)) AS DOUBLE) AS total
FROM spine s LEFT JOIN daily d ON d.user_id = s.user_id AND d.day = s.day
WHERE s.day - s.month_start < 3 GROUP BY s.day
"""

HOST_ACTIVITY_REDUCED_SQL = f"""
WITH daily AS (SELECT host, {_DAY} AS day, count(*) AS hits, count(DISTINCT user_id) AS visitors
               FROM web_events WHERE {_DAY} {_RANGE} GROUP BY ALL),
m AS (SELECT DISTINCT host, CAST(date_trunc('month', day) AS DATE) AS month_start FROM daily),
{_MONTH_SPINE}
SELECT s.month_start, s.host, list(coalesce(d.hits, 0) ORDER BY s.day) AS hit_array,
       list(coalesce(d.visitors, 0) ORDER BY s.day) AS unique_visitors_array
FROM spine s LEFT JOIN daily d ON d.host = s.host AND d.day = s.day
GROUP BY s.month_start, s.host
"""

_GROWTH = f"""
f AS (SELECT user_id, min(day) AS first_active_date FROM ud GROUP BY user_id),
sp AS (SELECT f.user_id, f.first_active_date,
              CAST(unnest(range(f.first_active_date, DATE '2023-03-01', INTERVAL 1 DAY)) AS DATE) AS date FROM f),
j AS (SELECT sp.user_id, sp.first_active_date, sp.date,
             max(ud.day) FILTER (WHERE ud.day < sp.date) AS prev_active,
             bool_or(ud.day = sp.date) AS active,
             max(ud.day) AS last_active_date,
             list_sort(list(ud.day)) AS dates_active
      FROM sp JOIN ud ON ud.user_id = sp.user_id AND ud.day <= sp.date
      GROUP BY sp.user_id, sp.first_active_date, sp.date),
growth AS (
  SELECT user_id, first_active_date, last_active_date,
         CASE WHEN date = first_active_date THEN 'New'
              WHEN active AND date - prev_active = 1 THEN 'Retained' WHEN active THEN 'Resurrected'
              WHEN date - prev_active = 1 THEN 'Churned' ELSE 'Stale' END AS daily_active_state,
         CASE WHEN date = first_active_date THEN 'New'
              WHEN active AND date - prev_active <= 7 THEN 'Retained' WHEN active THEN 'Resurrected'
              WHEN date - prev_active <= 7 THEN 'Retained' WHEN date - prev_active = 8 THEN 'Churned'
              ELSE 'Stale' END AS weekly_active_state,
         dates_active, date
  FROM j)"""

USERS_GROWTH_ACCOUNTING_SQL = f"WITH {_USER_DAYS}, {_GROWTH} SELECT * FROM growth"

WEEKLY_GROWTH_REPORT_SQL = f"""
WITH u AS (SELECT DISTINCT user_id, CAST(date_trunc('week', {_DAY}) AS DATE) AS week FROM web_events
           WHERE user_id IS NOT NULL),
w AS (SELECT CAST(unnest(range(min(week), max(week) + 1, INTERVAL 7 DAY)) AS DATE) AS week_start FROM u),
p AS (SELECT *, lag(week) OVER (PARTITION BY user_id ORDER BY week) AS before,
             lead(week) OVER (PARTITION BY user_id ORDER BY week) AS after FROM u),
c AS (SELECT week + 7 AS week_start, count(*) AS churned FROM p
      WHERE after IS NULL OR after > week + 7 GROUP BY 1)
SELECT w.week_start, count(p.user_id) AS active_users, count(p.user_id) FILTER (WHERE before IS NULL) AS new_users,
       count(*) FILTER (WHERE before = week - 7) AS retained_users,
       count(*) FILTER (WHERE before < week - 7) AS resurrected_users, coalesce(max(c.churned), 0) AS churned_users
FROM w LEFT JOIN p ON p.week = w.week_start LEFT JOIN c USING (week_start) GROUP BY w.week_start
"""

RETENTION_CURVE_SQL = f"""
WITH {_USER_DAYS}, {_GROWTH}
SELECT CAST(date - first_active_date AS INTEGER) AS days_since_first_active,
       count(*) FILTER (WHERE daily_active_state IN ('New', 'Retained', 'Resurrected')) / count(*) AS pct_active,
       count(*) AS n_rows
FROM growth GROUP BY 1
"""

DAILY_USER_ACTIVITY_LOAD_SQL = f"""
WITH {_USER_DAYS}, {_BITS}, {_METRICS}, {_GROWTH}
SELECT g.user_id, g.dates_active, m.datelist_int, m.l32, m.l7, g.daily_active_state, g.weekly_active_state,
       g.date
FROM growth g JOIN metrics m ON m.user_id = g.user_id WHERE g.date = DATE '2023-02-28'
"""

DAILY_ACTIVE_COUNTS_SQL = f"""
WITH {_USER_DAYS}, {_ALL_DAYS}
SELECT days.d AS date,
       count(DISTINCT ud.user_id) FILTER (WHERE ud.day = days.d) AS daily_active_users,
       count(DISTINCT ud.user_id) FILTER (WHERE ud.day > days.d - 7) AS weekly_active_users,
       count(DISTINCT ud.user_id) AS monthly_active_users
FROM days JOIN ud ON ud.day <= days.d AND ud.day > days.d - 30
GROUP BY days.d
"""

DEVICE_ACTIVITY_BITS_SQL = f"""
WITH d AS (SELECT DISTINCT device_id, browser_type FROM devices),
p AS (SELECT DISTINCT e.user_id, d.browser_type, CAST(timezone('UTC', e.event_time) AS DATE) AS day
      FROM web_events e JOIN d ON e.device_id = d.device_id WHERE e.user_id IS NOT NULL)
SELECT user_id, browser_type,
       CAST(coalesce(sum(CASE WHEN DATE '2023-02-28' - day BETWEEN 1 AND 31
                              THEN CAST(pow(2, 32 - (DATE '2023-02-28' - day)) AS BIGINT) END), 0) AS BIGINT)
         AS datelist_int,
       DATE '2023-02-28' AS date
FROM p GROUP BY user_id, browser_type
"""

MAP_COLUMNS = {"user_devices_cumulated": ("device_activity_datelist",)}
