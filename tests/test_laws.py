"""Laws that hold between jobs, and small hand-computed cases for the reports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators import analytics
from tidemark.operators.experiments import experiment_lift
from tidemark.plans import activity, actors, basketball, matches, players, web
from tidemark.sources.tables import SCHEMAS


def _rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*(cols or df.columns)).collect()), key=repr)


@pytest.fixture()
def tables(spark, tmp_path):
    """Writes made-up raw tables from the columns that matter; all others are NULL."""
    def write(**rows):
        for name, lines in rows.items():
            spark.createDataFrame(lines, SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)
    return write


def test_histories_agree(spark, sf0001):
    assert _rows(players.players_scd_incremental(spark, sf0001)) == _rows(players.players_scd_backfill(spark, sf0001))
    assert _rows(actors.actors_scd_incremental(spark, sf0001)) == _rows(actors.actors_scd_backfill(spark, sf0001))


def test_left_enrichment_keeps_every_event(spark, sf0001):
    events = spark.read.parquet(f"{sf0001}/web_events.parquet")
    enriched = web.events_enriched_left(spark, sf0001)
    assert _rows(enriched, "user_id", "device_id", "event_time") == _rows(events, "user_id", "device_id", "event_time")


def test_newest_week_is_loaded_alone_and_replaces_itself(spark, sf0001, tmp_path):
    table, last = str(tmp_path / "weeks"), dt.date(2023, 1, 23)
    whole = activity.weekly_growth_report(spark, sf0001, as_of=last)
    activity.weekly_growth_report(spark, sf0001, as_of=last - dt.timedelta(days=7), table=table)
    for _ in range(2):
        added = activity.weekly_growth_report(spark, sf0001, start=last, as_of=last, table=table)
        assert _rows(added) == _rows(whole)
    weeks = sorted(whole.collect(), key=lambda r: r.week_start)
    for before, r in zip(weeks, weeks[1:]):
        assert r.active_users == r.new_users + r.retained_users + r.resurrected_users
        assert before.active_users == r.retained_users + r.churned_users


def test_growth_report_without_events_is_empty(spark, tables):
    assert activity.weekly_growth_report(spark, tables(web_events=[])).isEmpty()


def test_one_day_of_performance_reads_one_partition(spark, sf0001):
    matches.store_matches_by_day(spark, sf0001, "matches_for_one_day")
    every = matches.player_daily_performance(spark, sf0001, table="matches_for_one_day")
    day = every.agg(F.min("match_date")).first()[0]
    one = matches.player_daily_performance(spark, sf0001, day=day, table="matches_for_one_day")
    assert _rows(one) == _rows(every.where(F.col("match_date") == F.lit(day)))
    assert "PartitionFilters: [isnotnull(match_date" in one._jdf.queryExecution().toString()


def test_touches_up_to_the_signup_count(spark):
    t = lambda minute: dt.datetime(2023, 1, 1, 10, minute)
    rows = [(1, t(0), "https://google.com", "/"), (1, t(5), "https://t.co/x", "/signup"), (1, t(6), "late", "/signup"),
            (2, t(1), None, "/signup"), (3, t(0), "b", "/a"), (3, t(0), "a", "/a"), (3, t(1), "quillfeather", "/signup"),
            (4, t(0), "never", "/"), (None, t(0), "nobody", "/signup")]
    events = spark.createDataFrame(rows, "user_id long, event_time timestamp, referrer string, url string")
    assert _rows(analytics.signup_attribution(events)) == [("Direct", 1, 1), ("Google", 1, 0), ("Twitter", 0, 1), ("a", 1, 1)]


def test_separation_follows_chains_and_leaves_others_out(spark, tables):
    # Made-up rosters: 1-2-3-4-5 is a chain, 1 also plays with 6 and 7, 8 and 9 are apart, 10 is alone.
    games = [(1, 2), (2, 3), (3, 4), (4, 5), (1, 6, 7), (8, 9), (10,)]
    rows = [{"game_id": g, "player_id": p, "team_abbreviation": "T"} for g, team in enumerate(games) for p in team]
    got = basketball.teammate_separation(spark, tables(game_details=rows))
    assert sorted(map(tuple, got.collect())) == [
        (1, 3, 0), (2, 2, 1), (3, 2, 2), (4, 2, 3), (5, 1, 4), (6, 2, 1), (7, 2, 1), (8, 1, None), (9, 1, None), (10, 0, None)]


def test_dashboard_counts_each_grain(spark):
    events = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "device_id long")
    devices = spark.createDataFrame([(1, "Chrome", "Phone", "iOS"), (1, "Chrome", "Phone", "iOS"), (2, None, "Phone", "Linux")],
                                    "device_id long, browser_type string, device_type string, os_type string")
    everything = "(overall)"
    assert _rows(analytics.device_hits_dashboard(events, devices)) == sorted([
        ("os_type__device_type__browser", "iOS", "Phone", "Chrome", 2),
        ("os_type__device_type__browser", "Linux", "Phone", "unknown", 1),
        ("browser_type", everything, everything, "Chrome", 2), ("browser_type", everything, everything, "unknown", 1),
        ("device_type", everything, "Phone", everything, 3),
        ("os_type", "iOS", everything, everything, 2), ("os_type", "Linux", everything, everything, 1)], key=repr)


def test_rolling_metrics_of_one_series(spark):
    # Day n of a made-up month has n hits; the windows count rows, the share starts anew each month.
    rows = [(1, "r", "/u", dt.datetime(2023, 1, 20) + dt.timedelta(days=n, seconds=i)) for n in range(1, 16) for i in range(n)]
    events = spark.createDataFrame(rows, "device_id long, referrer string, url string, event_time timestamp")
    devices = spark.createDataFrame([(1,), (1,)], "device_id long")
    got = sorted(analytics.rolling_traffic_metrics(events, devices, 100).collect(), key=lambda r: r.event_date)
    assert [r["count"] for r in got] == list(range(1, 16))
    last = got[-1]
    assert (last.weekly_rolling_count, last.previous_weekly_rolling_count, last.running_total) == (sum(range(9, 16)), sum(range(2, 10)), 120)
    assert last.pct_of_total == 15 / 120 and last.pct_of_month == 15 / sum(range(12, 16))
    assert analytics.rolling_traffic_metrics(events, devices, 120).isEmpty()


def test_grain_totals_of_two_games(spark, tables):
    games = [{"game_id": g, "season": s, "home_team_id": 1, "visitor_team_id": 2, "home_team_wins": w}
             for g, s, w in ((1, 2020, 1), (2, 2021, 0), (3, 2021, None))]
    box = [{"game_id": 1, "team_id": 1, "player_id": 7, "pts": 10.0}, {"game_id": 1, "team_id": 1, "player_id": 7, "pts": 10.0},
           {"game_id": 2, "team_id": 2, "player_id": 7, "pts": 4.0}, {"game_id": 3, "team_id": 1, "player_id": 7, "pts": None}]
    got = basketball.multi_grain_totals(spark, tables(games=games, game_details=box))
    assert _rows(got, "player_id", "team_id", "season", "total_points", "total_wins") == sorted([
        (7, 1, None, 10.0, 1), (7, 2, None, 4.0, 1), (7, None, 2020, 10.0, 1), (7, None, 2021, 4.0, 1),
        (None, 1, None, 10.0, 1), (None, 2, None, 4.0, 1)], key=repr)


def test_match_statistics_weigh_rows_by_medals(spark, tables):
    data = tables(
        matches=[{"match_id": "a", "mapid": "m", "playlist_id": "p"}, {"match_id": "b", "playlist_id": "p"}],
        match_details=[{"match_id": "a", "player_gamertag": "x", "player_total_kills": 4},
                       {"match_id": "b", "player_gamertag": "x", "player_total_kills": 10}],
        medals_matches_players=[{"match_id": "a", "player_gamertag": "y", "medal_id": m, "count": 1} for m in (1, 1)]
        + [{"match_id": "b", "player_gamertag": "x", "medal_id": 2, "count": 5}])
    assert _rows(matches.player_match_stats(spark, data)) == [("x", 6.0, 3, 2, 2)]


def test_lift_against_the_control(spark):
    # Control: 1 of 4 signed up, 2 events each. Red: 2 of 4, with 2, 4, 4 and 6 events.
    rows = [("Blue", i < 1, 2) for i in range(4)] + [("Red", i < 2, n) for i, n in enumerate((2, 4, 4, 6))]
    got = {r.metric: r for r in experiment_lift(spark.createDataFrame(rows, "cell string, signed_up boolean, events long"), "Blue").collect()}
    rate, events = got["signup_rate"], got["events_per_unit"]
    assert (rate.control_value, rate.treatment_value, rate.lift) == (0.25, 0.5, 1.0)
    assert rate.statistic == pytest.approx(0.25 / (0.375 * 0.625 / 2) ** 0.5)
    assert (events.diff, events.lift) == (2.0, 1.0) and events.statistic == pytest.approx(2 / (8 / 3 / 4) ** 0.5)
