"""Cumulative dimensions and type-2 histories on small hand-built inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.functions.columns import POINT_TIERS, classify_tier
from tidemark.operators import dimensions as dim
from tidemark.operators.scd import scd2_backfill, scd2_incremental, scd2_integrity
from tidemark.plans import actors, players
from tidemark.sources.files import empty
from tidemark.plans.players import PLAYERS_SNAPSHOT_SCHEMA
from tidemark.sources.tables import PLAYER_SEASONS


def test_scd_runs_over_several_columns(spark):
    # Made-up states: a run ends when either column changes, and keys do not touch each other.
    rows = [("p7", 4, "gold", True), ("p7", 5, "gold", True), ("p7", 6, "gold", False), ("p7", 7, "tin", False),
            ("p9", 5, "gold", True)]
    df = spark.createDataFrame(rows, "key string, period int, tier string, active boolean")
    out = scd2_backfill(df, ["key"], "period", ["tier", "active"])
    got = sorted((r.key, r.start_date, r.end_date, r.tier, r.active) for r in out.collect())
    assert got == [("p7", 4, 5, "gold", True), ("p7", 6, 6, "gold", False), ("p7", 7, 7, "tin", False),
                   ("p9", 5, 5, "gold", True)]


def test_actors_incremental_equals_backfill(spark, sf001):
    advanced = actors.actors_scd_incremental(spark, sf001)
    rebuilt = actors.actors_scd_backfill(spark, sf001)
    assert advanced.exceptAll(rebuilt).isEmpty() and rebuilt.exceptAll(advanced).isEmpty()


def test_integrity_check_reads_the_stored_history(spark, tmp_path):
    # Made-up history whose second run starts before the first one ends.
    rows = [("P", "star", True, 2018, 2020, 2022), ("P", "good", True, 2020, 2022, 2022), ("Q", "bad", True, 2021, 2022, 2022)]
    spark.createDataFrame(rows, players.PLAYERS_SCD_SCHEMA).write.parquet(str(tmp_path / "history"))
    found = players.players_scd_integrity_check(spark, "unused", history=str(tmp_path / "history")).collect()
    assert {r.player_name for r in found} == {"P"}


def test_scd_a_b_a_and_null_runs(spark):
    rows = [("k", 1, "A"), ("k", 2, "B"), ("k", 3, "A"), ("n", 1, None), ("n", 2, None), ("n", 3, "A")]
    df = spark.createDataFrame(rows, "key string, period int, v string")
    out = scd2_backfill(df, ["key"], "period", ["v"])
    got = sorted((r.key, r.v or "-", r.start_date, r.end_date) for r in out.collect())
    assert got == [("k", "A", 1, 1), ("k", "A", 3, 3), ("k", "B", 2, 2), ("n", "-", 1, 2), ("n", "A", 3, 3)]


def test_scd_incremental_cases(spark):
    history = spark.createDataFrame(
        [("closed", "x", True, 1, 3), ("closed", "y", True, 4, 5), ("same", "x", True, 1, 5),
         ("changed", "x", True, 2, 5), ("gone", "x", False, 1, 5), ("nullsafe", None, True, 3, 5)],
        "key string, c string, a boolean, s int, e int")
    snapshot = spark.createDataFrame(
        [("closed", "y", True), ("same", "x", True), ("changed", "z", True), ("new", "x", True),
         ("nullsafe", None, True)], "key string, c string, a boolean")
    out = scd2_incremental(history, snapshot, ["key"], ["c", "a"], 6, "s", "e", "stamp")
    got = sorted((r.key, r.c or "-", r.s, r.e, r.stamp) for r in out.collect())
    assert got == [("changed", "x", 2, 5, 6), ("changed", "z", 6, 6, 6), ("closed", "x", 1, 3, 6),
                   ("closed", "y", 4, 6, 6), ("gone", "x", 1, 5, 6), ("new", "x", 6, 6, 6),
                   ("nullsafe", "-", 3, 6, 6), ("same", "x", 1, 6, 6)]


def test_tier_thresholds_are_strict(spark):
    df = spark.createDataFrame([(20.0,), (20.5,), (15.0,), (10.0,), (10.1,), (None,)], "pts double")
    got = [r[0] for r in df.select(classify_tier("pts", POINT_TIERS)).collect()]
    assert got == ["good", "star", "average", "bad", "average", "bad"]


def _season_rows(spark):
    # Made-up season lines: a gap year, a return, a tie on 20 points, a one-season player.
    rows = [("A", 2000, 25.0, "6-6", "X"), ("A", 2002, 20.0, "6-6", "X"), ("A", 2003, 5.0, "6-6", "X"),
            ("B", 2001, 12.0, "6-1", None), ("C", 2003, 0.0, "7-0", "Y")]
    df = spark.createDataFrame(rows, "player_name string, season int, pts float, height string, college string")
    return df.select("player_name", "season", "pts", F.lit(1.0).cast("float").alias("ast"),
                     F.lit(2.0).cast("float").alias("reb"), F.lit(200).alias("weight"), "height", "college",
                     F.lit("USA").alias("country"), F.lit("2000").alias("draft_year"),
                     F.lit("1").alias("draft_round"), F.lit("3").alias("draft_number"))


def test_season_fold_equals_backfill(spark):
    rows = _season_rows(spark)
    state = empty(spark, PLAYERS_SNAPSHOT_SCHEMA)
    folded = []
    for season in range(2000, 2005):
        state = spark.createDataFrame(dim.cumulate_players(state, rows, season).collect(), PLAYERS_SNAPSHOT_SCHEMA)
        folded += state.collect()
    backfill = dim.player_snapshots(dim.player_histories(rows), 2004).collect()

    def key(r):
        return r.player_name, r.current_season
    assert sorted(map(tuple, folded), key=lambda t: (t[0], t[10])) == \
        sorted(map(tuple, backfill), key=lambda t: (t[0], t[10]))
    a2001 = [r for r in backfill if key(r) == ("A", 2001)][0]
    assert (a2001.is_active, a2001.years_since_last_active, a2001.scoring_class) == (False, 1, "star")
    a2002 = [r for r in backfill if key(r) == ("A", 2002)][0]
    assert (a2002.is_active, a2002.scoring_class, len(a2002.seasons)) == (True, "good", 2)


def test_improvement_ratio_zero_first_season(spark):
    snap = spark.createDataFrame([("z", [(2000, 0.0), (2001, 8.0)]), ("r", [(2000, 4.0), (2001, 6.0)])],
                                 "player_name string, seasons array<struct<season:int,pts:float>>")
    got = dict(dim.latest_to_first_ratio(snap, "seasons", "pts").collect())
    assert got == {"z": 8.0, "r": 1.5}


def test_integrity_check_finds_each_problem(spark):
    rows = [("ok", 1, 2), ("ok", 3, 5), ("gap", 1, 2), ("gap", 4, 5), ("lap", 1, 3), ("lap", 3, 5),
            ("inv", 3, 2), ("old", 1, 4)]
    history = spark.createDataFrame(rows, "k string, s int, e int")
    got = sorted((r.k, r.s, r.problem) for r in scd2_integrity(history, ["k"], "s", "e", as_of=5).collect())
    assert got == sorted([("gap", 4, "gap"), ("inv", 3, "inverted"), ("old", 1, "not_current"), ("lap", 3, "overlap")])


def test_built_histories_have_no_gaps_or_overlaps(spark, sf001):
    assert scd2_integrity(players.players_scd_backfill(spark, sf001), ["player_name"], "start_season",
                          "end_season", as_of=2022).count() == 0
    assert scd2_integrity(actors.actors_scd_backfill(spark, sf001), ["actor_id"], "start_date", "end_date",
                          as_of=2021).count() == 0
    assert scd2_integrity(players.players_scd_incremental(spark, sf001), ["player_name"], "start_season",
                          "end_season", as_of=2022).count() == 0
    assert players.players_scd_integrity_check(spark, sf001).count() == 0


def test_a_stored_season_is_replaced_by_a_later_load(spark, tmp_path):
    # Made-up season lines of one player, of which the middle one is corrected later.
    fields = [f.split(" ")[0] for f in PLAYER_SEASONS.split(", ")]

    def load(points, **how):
        rows = [tuple({"player_name": "Ann", "season": s, "pts": float(p)}.get(f) for f in fields) for s, p in points.items()]
        spark.createDataFrame(rows, PLAYER_SEASONS).write.mode("overwrite").parquet(f"{tmp_path}/player_seasons.parquet")
        out = players.players_cumulative_snapshot(spark, str(tmp_path), end=2003, table=str(tmp_path / "players"), **how)
        return {r.current_season: r.scoring_class for r in out.collect()}

    assert load({2001: 5, 2002: 12, 2003: 21}) == {2001: "bad", 2002: "average", 2003: "star"}
    assert load({2001: 5, 2002: 17, 2003: 21}, resume=True)[2002] == "average"
    assert load({2001: 5, 2002: 17, 2003: 21}, start=2002) == {2001: "bad", 2002: "good", 2003: "star"}
    assert load({2001: 25, 2002: 17, 2003: 21})[2001] == "star"
