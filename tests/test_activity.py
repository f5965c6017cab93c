"""Activity tables: bit boundaries, growth states, idempotent and resumable daily loads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.functions.columns import bits_text
from tidemark.operators import activity as act
from tidemark.operators.loads import PeriodTable, fold_periods
from tidemark.plans import activity as jobs
from tidemark.sources.files import read_parquet
from tidemark.sources.tables import WEB_EVENTS

AS_OF = dt.date(2023, 2, 28)


def _days_ago(*ns):
    return [AS_OF - dt.timedelta(days=n) for n in ns]


def test_bit_boundaries(spark):
    snap = spark.createDataFrame(
        [(1, _days_ago(0, 1, 7, 8, 14, 15, 31, 32)), (2, []), (3, _days_ago(1)), (4, _days_ago(31))],
        "user_id bigint, dates_active array<date>")
    bits = {r.user_id: r for r in act.activity_bit_metrics(act.encode_activity_bits(snap, AS_OF)).collect()}
    expected = sum(2 ** (32 - n) for n in (1, 7, 8, 14, 15, 31))
    assert bits[1].datelist_int == expected
    assert (bits[1].l32, bits[1].l7, bits[1].weekly_active_previous_week) == (6, 2, True)
    assert (bits[2].datelist_int, bits[2].l32, bits[2].monthly_active) == (0, 0, False)
    assert bits[3].datelist_int == 2 ** 31 and bits[3].weekly_active
    assert bits[4].datelist_int == 2 and not bits[4].weekly_active
    text = act.encode_activity_bits(snap, AS_OF).select(bits_text("datelist_int").alias("t")).where("t LIKE '1%'")
    # Leftmost digit is yesterday: days 1, 7, 8, 14, 15 and 31 back set digits 1, 7, 8, 14, 15, 31.
    expected = "".join("1" if i in (1, 7, 8, 14, 15, 31) else "0" for i in range(1, 33))
    assert sorted(r.t for r in text.collect()) == sorted([expected, "1" + "0" * 31])
    with_today = act.encode_activity_bits(snap, AS_OF, include_as_of=True).where("user_id = 1").first()
    assert with_today.datelist_int == sum(2 ** (31 - n) for n in (0, 1, 7, 8, 14, 15, 31))


def test_growth_states_for_every_gap(spark):
    # Made-up activity: user 1 active on days 1, 2, 4, 11, 20 of January.
    days = [dt.date(2023, 1, d) for d in (1, 2, 4, 11, 20)]
    events = spark.createDataFrame([(1, dt.datetime(d.year, d.month, d.day, 12)) for d in days],
                                   "user_id bigint, event_time timestamp")
    states = {r.date.day: (r.daily_active_state, r.weekly_active_state)
              for r in act.growth_states(events, dt.date(2023, 1, 1), dt.date(2023, 1, 31)).collect()}
    assert states[1] == ("New", "New")
    assert states[2] == ("Retained", "Retained")
    assert states[3] == ("Churned", "Retained")
    assert states[4] == ("Resurrected", "Retained")
    assert states[11] == ("Resurrected", "Retained")
    assert states[12] == ("Churned", "Retained")
    assert states[18] == ("Stale", "Retained")
    assert states[19] == ("Stale", "Churned")
    assert states[20] == ("Resurrected", "Resurrected")
    assert states[29] == ("Stale", "Stale")


def test_growth_step_fold_equals_closed_form(spark, sf0001):
    events = spark.read.parquet(f"{sf0001}/web_events.parquet")
    start, end = dt.date(2023, 1, 1), dt.date(2023, 1, 20)
    state = spark.createDataFrame([], jobs.GROWTH_SCHEMA)
    folded = []
    for d in [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]:
        today = act.active_users(events.where(F.to_date("event_time") == F.lit(d)))
        state = spark.createDataFrame(act.growth_accounting_step(state, today, d).collect(), jobs.GROWTH_SCHEMA)
        folded += [tuple(r) for r in state.collect()]
    closed = act.growth_states(events, start, end, with_dates=True).select(
        "user_id", "first_active_date", "last_active_date", "daily_active_state", "weekly_active_state",
        "dates_active", "date")
    assert sorted(folded, key=repr) == sorted((tuple(r) for r in closed.collect()), key=repr)


def test_daily_load_resumes_and_reruns_without_change(spark, sf0001, tmp_path):
    root = str(tmp_path / "daily")
    partial = jobs.daily_user_activity_load(spark, sf0001, as_of=dt.date(2023, 1, 15), root=root)
    assert partial.count() > 0
    resumed = jobs.daily_user_activity_load(spark, sf0001, root=root, resume=True)
    fresh = jobs.daily_user_activity_load(spark, sf0001, root=str(tmp_path / "fresh"))
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, fresh.collect()))
    before = sorted(map(tuple, read_parquet(spark, f"{root}/users_growth_accounting").collect()), key=repr)
    # Re-running one day in the middle rewrites its partitions with the same rows.
    staged = jobs.StagedEvents(spark, sf0001)
    d, prev = dt.date(2023, 2, 10), dt.date(2023, 2, 9)
    prev_growth = spark.read.schema(jobs.GROWTH_SCHEMA).option("basePath", f"{root}/users_growth_accounting") \
        .parquet(f"{root}/users_growth_accounting/date={prev}")
    rerun = act.growth_accounting_step(prev_growth, act.active_users(staged.day(d)), d).collect()
    stored = read_parquet(spark, f"{root}/users_growth_accounting").where(F.col("date") == F.lit(d)).collect()
    assert sorted(map(tuple, rerun), key=repr) == sorted(map(tuple, stored), key=repr)
    after = sorted(map(tuple, read_parquet(spark, f"{root}/users_growth_accounting").collect()), key=repr)
    assert before == after


def test_metric_array_rerun_is_idempotent(spark):
    day = dt.date(2023, 1, 3)
    key = ["user_id", "month_start", "metric_name"]
    state = spark.createDataFrame([(1, dt.date(2023, 1, 1), "m", [1.0, 0.0])],
                                  "user_id bigint, month_start date, metric_name string, metric_array array<float>")
    today = spark.createDataFrame([(1, dt.date(2023, 1, 1), "m", 5), (2, dt.date(2023, 1, 1), "m", 7)],
                                  "user_id bigint, month_start date, metric_name string, _v bigint")
    once = act.metric_array_step(state, today, day, key, {"metric_array": "_v"}, "float")
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = act.metric_array_step(once, today, day, key, {"metric_array": "_v"}, "float")
    got = {r.user_id: r.metric_array for r in twice.collect()}
    assert got == {1: [1.0, 0.0, 5.0], 2: [0.0, 0.0, 7.0]}


def test_monthly_site_hits_reads_one_load_and_short_arrays(spark):
    # Made-up arrays: a month with one short array, one with NULL days, one from another load.
    load_date, month = dt.date(2024, 6, 9), dt.date(2024, 6, 1)
    rows = [(month, [7], load_date), (month, [5, 0, 2, 8], load_date), (month, [100], dt.date(2024, 6, 8)),
            (dt.date(2024, 5, 1), [None, 6], load_date)]
    table = spark.createDataFrame(rows, "month_start date, hit_array array<bigint>, date_partition date")
    got = {r.month_start: (r.num_hits_first_day, r.num_hits_second_day, r.num_hits_third_day)
           for r in jobs.monthly_site_hits_for(table, load_date).collect()}
    assert got == {month: (12, 0, 2), dt.date(2024, 5, 1): (0, 6, 0)}


def test_one_day_is_loaded_onto_a_stored_table(spark, sf0001, tmp_path):
    one, two = str(tmp_path / "one"), str(tmp_path / "two")
    day = lambda n: dt.date(2023, 1, n)
    jobs.users_cumulated_daily(spark, sf0001, as_of=day(3), table=one)
    whole = jobs.users_cumulated_daily(spark, sf0001, as_of=day(4), table=two)
    added = jobs.users_cumulated_daily(spark, sf0001, start=day(4), as_of=day(4), table=one)
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    assert rows(added) == rows(whole)
    # A half-written day does not count as stored, and a gap is an error.
    (tmp_path / "one" / "date=2023-01-04" / "_SUCCESS").unlink()
    with pytest.raises(ValueError, match="missing"):
        jobs.users_cumulated_daily(spark, sf0001, start=day(5), as_of=day(5), table=one)
    again = jobs.users_cumulated_daily(spark, sf0001, start=day(4), as_of=day(4), table=one)
    assert rows(again) == rows(whole)


def test_a_stored_day_is_replaced_unless_the_load_resumes(spark, tmp_path):
    day = lambda n: dt.datetime(2023, 1, n, 12, tzinfo=dt.timezone.utc)
    data, table = str(tmp_path), str(tmp_path / "users")

    def load(visits, start, as_of, **how):
        rows = [(None, None, user, None, "h", day(n)) for n, users in visits.items() for user in users]
        spark.createDataFrame(rows, WEB_EVENTS).write.mode("overwrite").parquet(f"{data}/web_events.parquet")
        out = jobs.users_cumulated_daily(spark, data, day(start).date(), day(as_of).date(), table, **how)
        return {(r.date.day, r.user_id): [d.day for d in r.dates_active] for r in out.collect()}

    first = {(1, 1): [1], (2, 1): [1], (2, 2): [2]}
    assert load({1: [1], 2: [2]}, 1, 2) == first
    assert load({1: [7], 2: [2]}, 1, 2, resume=True) == first
    assert load({1: [7], 2: [2]}, 1, 1) == {(1, 7): [1], (2, 1): [1], (2, 2): [2]}
    assert load({1: [7], 2: [8]}, 2, 2) == {(1, 7): [1], (2, 7): [1], (2, 8): [2]}


def test_host_dates_merge_golden_case(spark):
    # Made-up host activity; each run merges [as_of - 1, as_of] into one row per host.
    prev = spark.createDataFrame([("host1", [dt.date(2023, 10, 1)])], "host string, host_activity_datelist array<date>")
    window = spark.createDataFrame([("host1", dt.datetime(2023, 10, 2, 5)), ("host1", dt.datetime(2023, 10, 1, 5)),
                                    ("host3", dt.datetime(2023, 10, 3, 1))], "host string, event_time timestamp")
    got = {r.host: r.host_activity_datelist for r in act.merge_host_dates(prev, window).collect()}
    assert got == {"host1": [dt.date(2023, 10, 1), dt.date(2023, 10, 2)], "host3": [dt.date(2023, 10, 3)]}


def test_bucketed_fold_matches_plain_fold_and_skips_the_state_shuffle(spark, sf0001, tmp_path):
    staged = jobs.StagedEvents(spark, sf0001)
    days = [dt.date(2023, 1, 1) + dt.timedelta(days=i) for i in range(6)]
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def step(prev, d):
        return act.cumulate_activity_dates(prev, act.active_users(staged.day(d)), d)

    plain, bucketed = str(tmp_path / "plain"), str(tmp_path / "bucketed")
    fold_periods(spark, days, plain, "date", jobs.DATELIST_SCHEMA, step)
    fold_periods(spark, days, bucketed, "date", jobs.DATELIST_SCHEMA, step, bucket_key="user_id", buckets=buckets)

    def rows(path):
        return sorted(map(tuple, read_parquet(spark, path, jobs.DATELIST_SCHEMA).collect()), key=repr)
    assert rows(plain) == rows(bucketed)

    store = PeriodTable(spark, str(tmp_path / "probe"), "date", jobs.DATELIST_SCHEMA, "user_id", buckets)
    store.write(step(spark.createDataFrame([], jobs.DATELIST_SCHEMA), days[0]), days[0])
    plan = step(store.read(days[0]), days[1])._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_daily_table_load_resumes_after_a_stop(spark, sf0001, tmp_path):
    table = str(tmp_path / "users_cumulated")
    jobs.users_cumulated_daily(spark, sf0001, as_of=dt.date(2023, 1, 20), table=table)
    resumed = jobs.users_cumulated_daily(spark, sf0001, table=table, resume=True)
    fresh = jobs.users_cumulated_daily(spark, sf0001)
    assert sorted(map(tuple, resumed.collect()), key=repr) == sorted(map(tuple, fresh.collect()), key=repr)


def test_device_maps_join_the_devices_once(spark, sf0001, monkeypatch):
    merge, plans = act.cumulate_device_map, []

    def watched(prev, pairs, day):
        plans.append(pairs._jdf.queryExecution().optimizedPlan().toString())
        return merge(prev, pairs, day)

    monkeypatch.setattr(act, "cumulate_device_map", watched)
    jobs.user_devices_cumulated(spark, sf0001, as_of=jobs.START + dt.timedelta(days=1))
    assert len(plans) == 2 and not any("Join" in plan for plan in plans)
