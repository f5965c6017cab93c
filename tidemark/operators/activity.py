"""Activity tables keyed by user, host or (user, browser): date lists, 32-day bitmaps,
reduced monthly arrays and growth-accounting states.

Each table comes as a daily *step* (yesterday's state plus today's facts through one full
join on the key) and, where useful, as a *closed form* computed straight from the events
with one aggregation; tests check that folding the step equals the closed form.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import utc_date, utc_days

DATE_ARRAY = "array<date>"
# Masks over the 32-day bitmap (top bit = yesterday): days 1-7 back, and days 8-14 back.
LAST_WEEK_MASK = 0xFE000000
PREVIOUS_WEEK_MASK = 0x01FC0000


def _lit_date(day) -> Column:
    return F.lit(day).cast("date")


def active_users(day_events: DataFrame, key: str = "user_id") -> DataFrame:
    return day_events.where(F.col(key).isNotNull()).select(key).distinct()


# ------------------------------------------------------------------ date lists

def cumulate_activity_dates(prev: DataFrame, today: DataFrame, day, key: str = "user_id",
                            list_col: str = "dates_active", day_col: str = "date") -> DataFrame:
    """Yesterday's list with ``day`` appended (newest last) for keys active today; idle keys
    carry over with the date advanced. ``array_union`` makes a re-run a no-op."""
    j = prev.select(key, list_col).join(today.select(key, F.lit(True).alias("_active")), key, "full")
    held = F.coalesce(F.col(list_col), F.array().cast(DATE_ARRAY))
    dates = F.when(F.col("_active"), F.array_union(held, F.array(_lit_date(day)))).otherwise(F.col(list_col))
    return j.select(key, dates.alias(list_col), _lit_date(day).alias(day_col))


def activity_dates_as_of(events: DataFrame, as_of, key: str = "user_id",
                         time_col: str = "event_time") -> DataFrame:
    """Closed form of the date-list snapshot of ``as_of``: distinct active dates per key."""
    days = (events.where(F.col(key).isNotNull() & utc_days(time_col, end=as_of))
            .select(key, utc_date(time_col).alias("_d")).distinct())
    return days.groupBy(key).agg(F.array_sort(F.collect_list("_d")).alias("dates_active")).withColumn(
        "date", _lit_date(as_of))


def encode_activity_bits(snapshot: DataFrame, as_of, dates_col: str = "dates_active",
                         include_as_of: bool = False, key="user_id") -> DataFrame:
    """Pack the last 32 days into a 32-bit value held in a long: a day n days before
    ``as_of`` (n in 1..31) weighs 2^(32 - n), so the top bit is yesterday and bit 0 is never
    set. With ``include_as_of`` the window shifts to n in 0..31 with weight 2^(31 - n).
    A per-row fold over the list, so no join and no shuffle."""
    shift = 31 if include_as_of else 32
    lo, hi = (0, 31) if include_as_of else (1, 31)
    ref = _lit_date(as_of)
    in_range = F.filter(dates_col, lambda d: F.datediff(ref, d).between(lo, hi))
    bits = F.aggregate(in_range, F.lit(0).cast("bigint"),
                       lambda acc, d: acc + F.pow(F.lit(2.0), shift - F.datediff(ref, d)).cast("bigint"))
    keys = [key] if isinstance(key, str) else list(key)
    return snapshot.select(*keys, bits.alias("datelist_int"), ref.alias("date"))


def activity_bit_metrics(bits: DataFrame, key: str = "user_id") -> DataFrame:
    """Monthly and weekly activity counts and flags from the 32-bit value."""
    x = F.col("datelist_int")
    l32 = F.bit_count(x).cast("int")
    l7 = F.bit_count(x.bitwiseAND(F.lit(LAST_WEEK_MASK).cast("bigint"))).cast("int")
    return bits.select(key, "datelist_int", l32.alias("l32"), l7.alias("l7"),
                       (l32 > 0).alias("monthly_active"), (l7 > 0).alias("weekly_active"),
                       (x.bitwiseAND(F.lit(PREVIOUS_WEEK_MASK).cast("bigint")) > 0)
                       .alias("weekly_active_previous_week"))


def cumulate_device_map(prev: DataFrame, today_pairs: DataFrame, day) -> DataFrame:
    """Merge today's (user, browser) activity into ``map<browser, array<date>>`` per user.
    ``map_zip_with`` merges the two maps key by key inside one row after one full join."""
    day_lit = _lit_date(day)
    today = today_pairs.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("browser_type"), F.array(day_lit)))).alias("_today"))
    j = prev.select("user_id", "device_activity_datelist").join(today, "user_id", "full")
    empty = F.array().cast(DATE_ARRAY)
    merged = F.map_zip_with("device_activity_datelist", "_today",
                            lambda k, v1, v2: F.array_union(F.coalesce(v1, empty), F.coalesce(v2, empty)))
    state = (F.when(F.col("_today").isNull(), F.col("device_activity_datelist"))
             .when(F.col("device_activity_datelist").isNull(), F.col("_today"))
             .otherwise(merged))
    return j.select("user_id", state.alias("device_activity_datelist"), day_lit.alias("date"))


def merge_host_dates(prev: DataFrame, window_events: DataFrame) -> DataFrame:
    """Union a run's distinct (host, date) pairs into the stored sorted list, one row per host."""
    new = (window_events.select("host", utc_date("event_time").alias("_d")).distinct()
           .groupBy("host").agg(F.collect_list("_d").alias("_new")))
    j = prev.join(new, "host", "full")
    empty = F.array().cast(DATE_ARRAY)
    return j.select("host", F.array_sort(F.array_union(F.coalesce("host_activity_datelist", empty),
                                                       F.coalesce("_new", empty))).alias("host_activity_datelist"))


# ------------------------------------------------------------------ reduced monthly arrays

def _slot_array(length: Column, today_slot: Column, today_value: Column, held: Column,
                fill: Column | None) -> Column:
    """Array of ``length`` slots: slot ``today_slot`` takes today's value, the others keep the
    stored value (or ``fill`` where missing). Writing by slot index makes a re-run idempotent."""
    def pick(j):
        stored = F.try_element_at(held, j + 1)
        if fill is not None:
            stored = F.coalesce(stored, fill)
        return F.when(j == today_slot, today_value if fill is None else F.coalesce(today_value, fill)).otherwise(stored)
    return F.transform(F.sequence(F.lit(0), length - 1), pick)


def monthly_hit_array_step(prev: DataFrame, day_events: DataFrame, day: dt.date) -> DataFrame:
    """Append today's hit count per user to the month's array (NULL for idle days, new users
    left-padded with NULLs), tracking the first date with a hit. ``prev`` holds yesterday's
    snapshot of the same month, or nothing on the first of the month."""
    month_start = day.replace(day=1)
    slot = (day - month_start).days
    today = (day_events.where(F.col("user_id").isNotNull()).groupBy("user_id")
             .agg(F.count(F.lit(1)).alias("_hits")))
    j = prev.select("user_id", "hit_array", "first_found_date").join(today, "user_id", "full")
    arr = _slot_array(F.lit(slot + 1), F.lit(slot), F.col("_hits"), F.col("hit_array"), None)
    first = F.least(F.col("first_found_date"), F.when(F.col("_hits").isNotNull(), _lit_date(day)))
    return j.select("user_id", arr.alias("hit_array"), _lit_date(month_start).alias("month_start"),
                    first.alias("first_found_date"), _lit_date(day).alias("date_partition"))


def _last_loaded_day(month_start: Column, as_of) -> Column:
    return F.least(F.last_day(month_start), _lit_date(as_of))


def monthly_hit_arrays(events: DataFrame, start, as_of) -> DataFrame:
    """Closed form of the end-of-month snapshots: per (user, month) one slot per day from the
    month start to the month's last loaded day, NULL on idle days."""
    daily = (events.where(F.col("user_id").isNotNull() & utc_days("event_time", start, as_of))
             .select("user_id", utc_date("event_time").alias("_d"))
             .groupBy("user_id", "_d").agg(F.count(F.lit(1)).alias("_hits")))
    per = daily.groupBy("user_id", F.trunc("_d", "month").alias("month_start")).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("_d"), F.col("_hits")))).alias("_m"),
        F.min("_d").alias("first_found_date"))
    end = _last_loaded_day(F.col("month_start"), as_of)
    arr = F.transform(F.sequence(F.col("month_start"), end),
                      lambda d: F.try_element_at(F.col("_m"), d))
    return per.select("user_id", arr.alias("hit_array"), "month_start", "first_found_date",
                      end.alias("date_partition"))


def metric_array_step(prev: DataFrame, day_values: DataFrame, day: dt.date, key: list[str],
                      value_cols: dict[str, str], element_type: str) -> DataFrame:
    """Upsert today's values into zero-filled monthly arrays on the whole key. ``value_cols``
    maps each stored array column to today's value column of ``day_values``."""
    month_start = day.replace(day=1)
    slot = (day - month_start).days
    j = prev.select(*key, *value_cols).join(day_values, key, "full")
    zero = F.lit(0).cast(element_type)
    arrays = [_slot_array(F.lit(slot + 1), F.lit(slot), F.col(v).cast(element_type), F.col(a), zero).alias(a)
              for a, v in value_cols.items()]
    return j.select(*key, *arrays)


def metric_arrays(daily: DataFrame, key: list[str], day_col: str, value_cols: dict[str, str],
                  element_type: str, as_of) -> DataFrame:
    """Closed form of the monthly arrays: per (key, month) one zero-filled slot per day up to
    the month's last loaded day."""
    per = daily.groupBy(*key, F.trunc(day_col, "month").alias("month_start")).agg(
        *[F.map_from_entries(F.collect_list(F.struct(F.col(day_col), F.col(v)))).alias(f"_m_{a}")
          for a, v in value_cols.items()])
    end = _last_loaded_day(F.col("month_start"), as_of)
    zero = F.lit(0).cast(element_type)

    def filled(name):
        lookup = F.col(f"_m_{name}")
        return F.transform(F.sequence(F.col("month_start"), end),
                           lambda d: F.coalesce(F.try_element_at(lookup, d).cast(element_type), zero)).alias(name)
    return per.select(*key, "month_start", *[filled(a) for a in value_cols])


def slot_totals(state: DataFrame, array_col: str, group: list[str], n_days: int) -> DataFrame:
    """Sum the first ``n_days`` slots across rows, one dated row per (group, slot)."""
    first = state.select(*group, "month_start", F.posexplode(F.slice(array_col, 1, n_days)).alias("_slot", "_v"))
    return (first.groupBy(*group, "month_start", "_slot").agg(F.sum("_v").cast("double").alias("total"))
            .select(*group, F.date_add("month_start", F.col("_slot")).alias("date"), "total"))


# ------------------------------------------------------------------ growth accounting

def _daily_state(active: Column, g: Column, is_new: Column) -> Column:
    return (F.when(is_new, "New").when(active & (g == 1), "Retained").when(active, "Resurrected")
            .when(g == 1, "Churned").otherwise("Stale"))


def _weekly_state(active: Column, g: Column, is_new: Column) -> Column:
    return (F.when(is_new, "New").when(active & (g <= 7), "Retained").when(active, "Resurrected")
            .when(g <= 7, "Retained").when(g == 8, "Churned").otherwise("Stale"))


def growth_accounting_step(prev: DataFrame, today: DataFrame, day) -> DataFrame:
    """Today's lifecycle state per user from yesterday's state and today's active users."""
    d = _lit_date(day)
    j = (prev.select("user_id", "first_active_date", "last_active_date", "dates_active")
         .join(today.select("user_id", F.lit(True).alias("_active")), "user_id", "full"))
    active = F.col("_active").isNotNull()
    is_new = F.col("first_active_date").isNull()
    g = F.datediff(d, F.col("last_active_date"))
    held = F.coalesce(F.col("dates_active"), F.array().cast(DATE_ARRAY))
    return j.select(
        "user_id",
        F.coalesce(F.col("first_active_date"), d).alias("first_active_date"),
        F.when(active, d).otherwise(F.col("last_active_date")).alias("last_active_date"),
        _daily_state(active, g, is_new).alias("daily_active_state"),
        _weekly_state(active, g, is_new).alias("weekly_active_state"),
        F.when(active, F.array_union(held, F.array(d))).otherwise(F.col("dates_active")).alias("dates_active"),
        d.alias("date"))


def weekly_activity_step(prev: DataFrame, active: DataFrame, week: dt.date) -> DataFrame:
    """Each user's first and latest active week, and the active week before the latest, from last
    week's state and this week's active users."""
    this = _lit_date(week)
    j = prev.drop("week_start").join(active.select("user_id", F.lit(True).alias("_active")), "user_id", "full")
    here = F.col("_active").isNotNull()
    return j.select("user_id", F.coalesce("first_week", this).alias("first_week"),
                    F.when(here, this).otherwise(F.col("last_week")).alias("last_week"),
                    F.when(here, F.col("last_week")).otherwise(F.col("week_before")).alias("week_before"),
                    this.alias("week_start"))


def weekly_growth(states: DataFrame) -> DataFrame:
    """Per week: users active, new, retained, back after a gap, and gone since the week before."""
    week, last, gap = F.col("week_start"), F.col("last_week"), F.datediff("last_week", "week_before")
    here = last == week
    return states.groupBy("week_start").agg(
        F.count_if(here).alias("active_users"), F.count_if(here & (F.col("first_week") == week)).alias("new_users"),
        F.count_if(here & (gap == 7)).alias("retained_users"), F.count_if(here & (gap > 7)).alias("resurrected_users"),
        F.count_if(F.datediff(week, last) == 7).alias("churned_users"))


def growth_states(events: DataFrame, start, end, with_dates: bool = False) -> DataFrame:
    """Closed form of every day's growth state: per user the sorted active days, then one
    row per day from the first active day to ``end`` (an ``explode`` of the spine)."""
    days = (events.where(F.col("user_id").isNotNull() & utc_days("event_time", start, end))
            .select("user_id", utc_date("event_time").alias("_d")).distinct()
            .groupBy("user_id").agg(F.array_sort(F.collect_list("_d")).alias("_days")))
    spined = days.select("user_id", "_days", F.element_at("_days", 1).alias("first_active_date"),
                         F.explode(F.sequence(F.element_at("_days", 1), _lit_date(end))).alias("date"))
    before = F.element_at(F.filter("_days", lambda x: x < F.col("date")), -1)
    active = F.array_contains("_days", F.col("date"))
    is_new = F.col("date") == F.col("first_active_date")
    g = F.datediff(F.col("date"), before)
    cols = [F.col("user_id"), F.col("first_active_date"),
            F.element_at(F.filter("_days", lambda x: x <= F.col("date")), -1).alias("last_active_date"),
            _daily_state(active, g, is_new).alias("daily_active_state"),
            _weekly_state(active, g, is_new).alias("weekly_active_state")]
    if with_dates:
        cols.append(F.filter("_days", lambda x: x <= F.col("date")).alias("dates_active"))
    cols.append(F.col("date"))
    return spined.select(*cols)


def active_user_counts(events: DataFrame, start, end, windows=(1, 7, 30)) -> DataFrame:
    """Per day: users active that day and in the trailing 7 and 30 days (inclusive).

    An active day counts its user from that day until the window has passed or the user's next
    active day takes over. Each adds one to its first day's total and takes one from the day after
    its last, so only one row per day leaves a task; a running sum over the days gives the counts.
    """
    names = {1: "daily_active_users", 7: "weekly_active_users", 30: "monthly_active_users"}
    cols = [names.get(w, f"active_users_{w}d") for w in windows]
    days = (events.where(F.col("user_id").isNotNull() & utc_days("event_time", start, end))
            .select("user_id", utc_date("event_time").alias("_d")).distinct()
            .withColumn("_next", F.lead("_d").over(Window.partitionBy("user_id").orderBy("_d"))))

    def change(day: Column, window: int, by: int) -> Column:
        return F.struct(day.alias("date"), *[F.lit(by if w == window else 0).alias(c) for w, c in zip(windows, cols)])

    changes = [x for w in windows for x in (change(F.col("_d"), w, 1),
                                            change(F.least("_next", F.date_add("_d", w)), w, -1))]
    daily = days.select(F.inline(F.array(*changes))).groupBy("date").agg(*[F.sum(c).alias(c) for c in cols])
    calendar = Window.partitionBy(F.lit(1)).orderBy("date")  # one row per day
    last = F.least(F.date_sub(F.lead("date").over(calendar), 1), _lit_date(end))
    totals = daily.select("date", last.alias("_last"), *[F.sum(c).over(calendar).alias(c) for c in cols])
    return (totals.where((F.col(cols[-1]) > 0) & (F.col("date") <= F.col("_last")))
            .select(F.explode(F.sequence("date", "_last")).alias("date"), *cols))
