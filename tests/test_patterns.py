"""Checks, graph edges, funnels, experiments, approximate counts, layouts and plan shapes,
each against a brute-force answer on small inputs."""

from __future__ import annotations

import bisect
import datetime as dt
import itertools
import os

from pyspark.sql import functions as F

from tidemark.functions.columns import interleave_bits
from tidemark.operators import analytics, enrich, experiments, facts, graph
from tidemark.operators.scd import scd2_backfill
from tidemark.plans import activity, basketball, checks, layout, matches, web
from tidemark.plans import experiments as exp
from tidemark.plans import streams
from tidemark.sources.files import table_file_stats
from tidemark.sources.tables import PLAYER_SEASONS
from tidemark.streaming.geo import geo_lookup_join


def test_key_checks(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, "d"), (None, "e"), (None, "e")]
    df = spark.createDataFrame(rows, "device_id bigint, browser_type string")
    got = {r.device_id: (r.n_rows, r.identical) for r in facts.key_copies_check(df, "device_id").collect()}
    assert got == {1: (2, True), 2: (2, False), None: (2, True)}
    dups = sorted((tuple(r) for r in facts.find_duplicates(df, ["device_id"]).collect()), key=repr)
    assert dups == sorted([(None, 2), (1, 2), (2, 2)], key=repr)
    pk = {r.device_id: r.n_rows for r in facts.check_primary_key(df, ["device_id"]).collect()}
    assert pk == {1: 2, 2: 2, None: 2}


def test_schema_rules_on_odd_rows(spark, odd):
    out = checks.player_seasons_schema_check(spark, odd)
    rules = {r.rule for r in out.collect()}
    assert rules <= {"not_null", "draft_year", "draft_round", "draft_number", "height", "duplicate_key"}
    assert out.count() == out.distinct().count()


def test_team_vertices_keep_one_row_per_team(spark, tmp_path):
    # Made-up teams: one is listed twice under two nicknames, one has no arena.
    rows = [(70, "HRB", "Herons", "Marsh End", "Reed Hall", 1988), (70, "HRB", "Harriers", "Marsh End", "Reed Hall", 1988),
            (71, "OTT", "Otters", "Weir", None, 2001)]
    source = spark.createDataFrame(rows, "team_id long, abbreviation string, nickname string, city string, "
                                         "arena string, yearfounded long")
    got = {r.identifier: r for r in basketball.team_vertex_job(spark, source, str(tmp_path / "vertices")).collect()}
    assert set(got) == {70, 71} and got[70].type == "team"
    assert got[70].properties["nickname"] in ("Herons", "Harriers")
    assert got[71].properties["year_founded"] == "2001" and got[71].properties["arena"] is None


def test_schema_check_reports_values_of_a_wrong_type(spark, sf0001, tmp_path):
    lines = spark.read.parquet(f"{sf0001}/player_seasons.parquet").limit(3)
    lines.selectExpr("*", "'abc' AS text").withColumn("gp", F.col("text")).drop("text").write.parquet(
        str(tmp_path / "player_seasons.parquet"))
    assert {r.rule for r in checks.player_seasons_schema_check(spark, str(tmp_path)).collect()} == {"not_null"}


def test_partitioned_layout_is_sorted(spark, tmp_path):
    df = spark.range(3000).selectExpr("id % 3 AS day", "cast(hash(id) % 50 AS string) AS host")
    layout.write_layout(df.repartition(2), str(tmp_path / "t"), ("day",), (), ("host",))
    for part in (tmp_path / "t").rglob("part-*.parquet"):
        hosts = [r.host for r in spark.read.parquet(str(part)).collect()]
        assert hosts == sorted(hosts)


def test_missing_devices_are_registered_once(spark, sf0001, tmp_path):
    first = web.device_dimension_refresh(spark, sf0001, target=str(tmp_path / "one"))
    known = {r.device_id for r in spark.read.parquet(f"{sf0001}/devices.parquet").collect()}
    hits = [r.device_id for r in spark.read.parquet(f"{sf0001}/web_events.parquet").select("device_id").collect()]
    assert {r.device_id: r.hits for r in first.collect()} == {
        d: hits.count(d) for d in set(hits) if d is not None and d not in known}
    again = web.device_dimension_refresh(spark, sf0001, dimension=str(tmp_path / "one"), target=str(tmp_path / "two"))
    assert again.isEmpty()
    assert spark.read.parquet(str(tmp_path / "two")).count() == spark.read.parquet(str(tmp_path / "one")).count()


def test_hot_device_is_split(spark, sf0001):
    keys = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1"}
    before = {k: spark.conf.get(k, None) for k in keys}
    events = spark.range(0, 40000, 1, 8).selectExpr(
        "id AS user_id", "IF(id % 2 = 0, 1L, id % 50) AS device_id", "'r' AS referrer", "'h' AS host",
        "concat('u', hash(id)) AS url", "timestamp_seconds(1672531200 + id) AS event_time")
    devices = spark.range(50).selectExpr("id AS device_id", "'b' AS browser_type", "'d' AS device_type", "'o' AS os_type")
    try:
        for k, v in keys.items():
            spark.conf.set(k, v)
        joined = enrich.enrich_events_inner(events, devices)
        assert len(joined.collect()) == 40000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)


def _add(a, b):
    """SQL sum semantics: NULLs skipped, NULL when nothing was added."""
    if a is None:
        return b
    return a if b is None else a + b


def test_cooccurrence_edges_brute_force(spark):
    # Made-up rosters: a shared name, a NULL team, a pair seen on both sides of two games.
    rows = [(1, 10, "A", 5.0, "Sam"), (1, 11, "A", None, "Sam"), (1, 12, "B", 7.0, "Lee"), (1, 13, None, 1.0, "X"),
            (2, 10, "B", 3.0, "Sam"), (2, 12, "B", 4.0, "Lee"), (3, 11, "C", 2.0, "Sam")]
    df = spark.createDataFrame(rows, "game_id long, player_id long, team_abbreviation string, pts double, "
                                     "player_name string")
    names = df.groupBy("player_id").agg(F.max("player_name").alias("player_name"))
    out = graph.cooccurrence_edges(df, "player_id", "game_id", "team_abbreviation", "pts", names=names)
    got = {(r.subject_player_id, r.object_player_id, r.edge_type): (r.num_games, r.left_points, r.right_points)
           for r in out.collect()}
    expected = {}
    for (g1, p1, t1, s1, _), (g2, p2, t2, s2, _) in itertools.product(rows, rows):
        if g1 != g2 or p1 <= p2:
            continue
        kind = "shares_team" if t1 is not None and t1 == t2 else "plays_against"
        n, lp, rp = expected.get((p1, p2, kind), (0, None, None))
        expected[(p1, p2, kind)] = (n + 1, _add(lp, s1), _add(rp, s2))
    assert got == expected


def test_cooccurrence_edges_take_names_after_the_sums(spark):
    # Made-up rosters: nobody knows the name of player 12, and a row without a player id meets no one.
    df = spark.createDataFrame([(1, 10, "A", 5.0), (1, 11, "A", 2.0), (1, 12, None, None), (1, None, "A", 1.0),
                                (2, 10, "A", 1.0), (2, 11, "B", 4.0)],
                               "game_id long, player_id long, team_abbreviation string, pts double"
                               ).withColumn("player_name", F.lit("as printed"))
    names = spark.createDataFrame([(10, "Sam"), (11, "Lee"), (None, "X")], "player_id long, player_name string")
    out = graph.cooccurrence_edges(df, "player_id", "game_id", "team_abbreviation", "pts", names=names)
    got = {(r.subject_player_name, r.object_player_name, r.edge_type, r.num_games, r.left_points, r.right_points)
           for r in out.collect()}
    assert got == {("Lee", "Sam", "shares_team", 1, 2.0, 5.0), ("Lee", "Sam", "plays_against", 1, 4.0, 1.0),
                   (None, "Sam", "plays_against", 1, None, 5.0), (None, "Lee", "plays_against", 1, None, 2.0)}
    # Texts among the sums would be shuffled with every pair of every game, and sorted.
    assert "SortAggregate" not in out._jdf.queryExecution().executedPlan().toString()


def _funnel_brute_force(rows, goal, include_terminal):
    hits = {(u, tm, url) for u, tm, url, _ in rows}
    expected = {}
    for u, tm, url in hits:
        later = [x for x in hits if x[0] == u and x[1].date() == tm.date() and x[1] > tm]
        if not later and not include_terminal:
            continue
        n, c = expected.get(url, (0, 0))
        expected[url] = (n + 1, c + any(x[2] == goal for x in later))
    return {k: (n, c / n) for k, (n, c) in expected.items() if c > 0}


def test_funnel_edges(spark):
    t = dt.datetime(2023, 1, 1, 10)
    # Made-up hits: goal at the same instant, goal after midnight, a lone hit, a repeated hit on two hosts.
    rows = [(1, t, "/a", "h"), (1, t, "/goal", "h"), (1, t + dt.timedelta(minutes=1), "/b", "h"),
            (1, t + dt.timedelta(minutes=2), "/goal", "h"),
            (2, dt.datetime(2023, 1, 1, 23, 59), "/a", "h"), (2, dt.datetime(2023, 1, 2, 0, 1), "/goal", "h"),
            (3, t, "/a", "h"), (4, t, "/a", "h"), (4, t, "/a", "h2"), (4, t + dt.timedelta(hours=1), "/c", "h")]
    events = spark.createDataFrame(rows, "user_id bigint, event_time timestamp, url string, host string")
    for include_terminal in (False, True):
        out = analytics.funnel_conversion(events, "/goal", 0, include_terminal=include_terminal)
        got = {r.url: (r.hits, r.conversion_rate) for r in out.collect()}
        assert got == _funnel_brute_force(rows, "/goal", include_terminal)


def test_assignment_is_stable_and_balanced(spark):
    cells = (("Blue", 0.25), ("Green", 0.25), ("Red", 0.25), ("Orange", 0.25))
    units = spark.range(0, 20000).withColumnRenamed("id", "user_id")
    a = experiments.assign_variants(units.repartition(7), "user_id", "exp", cells, {c: {"color": c} for c, _ in cells})
    b = experiments.assign_variants(units.repartition(3), "user_id", "exp", cells, {c: {"color": c} for c, _ in cells})
    assert a.exceptAll(b).count() == 0
    shares = {r.cell: r["count"] / 20000 for r in a.groupBy("cell").count().collect()}
    assert all(abs(s - 0.25) < 0.02 for s in shares.values())
    assert a.where(F.col("cell") != F.col("color")).count() == 0


def test_approx_visitors_within_five_percent(spark, sf001):
    approx = web.approx_host_daily_visitors(spark, sf001)
    events = spark.read.parquet(f"{sf001}/web_events.parquet")
    exact = events.groupBy("host", F.to_date("event_time").alias("event_date")).agg(
        F.count_distinct("user_id").alias("exact"), F.count(F.lit(1)).alias("rows"))
    joined = approx.join(exact, ["host", "event_date"], "full").collect()
    assert len(joined) == approx.count() == exact.count()
    for r in joined:
        assert r.hits == r.rows
        assert abs(r.visitors - r.exact) <= 0.05 * r.exact


def test_layout_comparison_keeps_rows(spark, sf0001, tmp_path):
    events = spark.read.parquet(f"{sf0001}/web_events.parquet").withColumn("event_date", F.to_date("event_time"))
    report = {r.layout: r for r in layout.compare_sort_layouts(events, str(tmp_path / "layouts")).collect()}
    assert set(report) == {name for name, *_ in layout.LAYOUTS}
    for name in report:
        assert report[name].num_files >= 1 and report[name].total_bytes > 0
        assert spark.read.parquet(str(tmp_path / "layouts" / name)).count() == events.count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_star_join_reads_buckets_without_exchange(spark, sf0001):
    plan = _plan(matches.match_star_join(spark, sf0001))
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_bits_need_no_join(spark, sf0001):
    plan = _plan(activity.user_datelist_bits(spark, sf0001))
    assert "Join" not in plan


def test_no_python_udfs_in_batch_jobs(spark, sf0001):
    for job in (web.rolling_traffic_metrics, web.url_funnel_conversion, activity.activity_bit_metrics,
                basketball.player_player_edges, checks.devices_key_check):
        plan = _plan(job(spark, sf0001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scd_runs_use_one_shuffle(spark, sf0001):
    snaps = spark.read.parquet(f"{sf0001}/player_seasons.parquet").select(
        "player_name", F.col("season").alias("current_season"), F.col("age").alias("v"))
    plan = _plan(scd2_backfill(snaps, ["player_name"], "current_season", ["v"]))
    assert plan.count("Exchange hashpartitioning") == 1


def test_range_table_is_broadcast_even_with_auto_broadcast_off(spark, sf0001):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ips = spark.createDataFrame([("10.0.0.1",)], "ip string")
        ranges = spark.read.parquet(f"{sf0001}/ip_locations.parquet")
        plan = _plan(geo_lookup_join(ips, "ip", ranges))
        assert "BroadcastHashJoin" in plan and "BroadcastNestedLoopJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_unbucketed_join_shuffles_both_sides(spark, sf0001):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        details = spark.read.parquet(f"{sf0001}/match_details.parquet")
        medals = spark.read.parquet(f"{sf0001}/medals_matches_players.parquet").select("match_id", "medal_id")
        plan = _plan(details.hint("merge").join(medals, "match_id"))
        assert plan.count("Exchange hashpartitioning") == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_schema_rules_each_fire(spark, tmp_path):
    # Made-up season lines, each breaking one rule (and one clean line, and NULL drafts that pass).
    base = dict(player_name="P", age=25, height="6-5", weight=200, college=None, country="USA",
                draft_year="2001", draft_round="1", draft_number="3", gp=10.0, pts=12.0, reb=1.0, ast=1.0,
                netrtg=0.0, oreb_pct=0.0, dreb_pct=0.0, usg_pct=0.0, ts_pct=0.0, ast_pct=0.0, season=2000)
    names = [f.strip().split(" ")[0] for f in PLAYER_SEASONS.split(",")]

    def row(**over):
        values = dict(base, **over)
        return tuple(values[n] for n in names)
    rows = [row(player_name="clean"), row(player_name="nulls", draft_year=None, draft_number=None),
            row(player_name="nopts", pts=None), row(player_name="year", draft_year="abc"),
            row(player_name="round", draft_round="1.5"), row(player_name="number", draft_number="#3"),
            row(player_name="undrafted", draft_year="Undrafted", draft_round="Undrafted", draft_number="Undrafted"),
            row(player_name="tall", height="6 ft"), row(player_name="twice"), row(player_name="twice")]
    spark.createDataFrame(rows, PLAYER_SEASONS).write.parquet(str(tmp_path / "player_seasons.parquet"))
    got = sorted((r.player_name, r.rule) for r in checks.player_seasons_schema_check(spark, str(tmp_path)).collect())
    assert got == [("nopts", "not_null"), ("number", "draft_number"), ("round", "draft_round"),
                   ("tall", "height"), ("twice", "duplicate_key"), ("year", "draft_year")]


def test_file_stats_match_a_listing(spark, sf0001, tmp_path):
    events = spark.read.parquet(f"{sf0001}/web_events.parquet").withColumn("d", F.to_date("event_time"))
    path = tmp_path / "table"
    events.write.partitionBy("d").parquet(str(path))
    files = [os.path.join(root, f) for root, _, names in os.walk(path) for f in names if f.endswith(".parquet")]
    got = table_file_stats(spark, str(path)).first()
    assert (got.num_files, got.total_bytes) == (len(files), sum(os.path.getsize(f) for f in files))


def test_content_filter_is_complete_and_respects_parity(spark, sf0001):
    out = exp.variant_content_filter(spark, sf0001).collect()
    cells = {r.user_id: r.cell for r in exp.assign_variants(spark, sf0001).collect()}
    seen = {(r.user_id, r.url) for r in spark.read.parquet(f"{sf0001}/web_events.parquet")
            .where("user_id IS NOT NULL").select("user_id", "url").distinct().collect()}
    ids = {r.url: r.item_id for r in spark.createDataFrame([(u,) for u in {u for _, u in seen}], "url string")
           .select("url", F.xxhash64("url").bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).alias("item_id")).collect()}
    expected = {(u, url) for u, url in seen
                if (ids[url] % 2 == 0) == (cells[u] in exp.EVEN_ITEM_CELLS)}
    assert {(r.user_id, r.url) for r in out} == expected
    assert all(r.cell == cells[r.user_id] for r in out)


def test_match_layouts_keep_rows(spark, sf0001):
    report = {r.layout: r for r in layout.match_layout_comparison(spark, sf0001).collect()}
    assert set(report) == {name for name, *_ in layout.MATCH_LAYOUTS}
    assert all(r.num_files >= 1 and r.total_bytes > 0 for r in report.values())


def test_dedup_plus_duplicates_is_the_input(spark, odd):
    total = spark.read.parquet(f"{odd}/game_details.parquet").count()
    kept = basketball.game_details_dedup(spark, odd).count()
    surplus = basketball.game_details_duplicates(spark, odd).count()
    assert kept + surplus == total and surplus > 0


def test_sessions_add_up_to_the_good_events(spark, sf0001):
    sessions = streams.sessionize_ip_host(spark, sf0001)
    good = streams.decode_event_payloads(spark, sf0001)
    assert sessions.agg(F.sum("num_events")).first()[0] == good.count()


def test_z_order_of_a_small_grid(spark):
    cells = spark.range(16).selectExpr("id div 4 AS a", "id % 4 AS b")
    placed = cells.withColumn("z", interleave_bits([F.col("a"), F.col("b")], 2)).orderBy("z").collect()
    assert [(r.a, r.b) for r in placed] == [(0, 0), (0, 1), (1, 0), (1, 1), (0, 2), (0, 3), (1, 2), (1, 3),
                                            (2, 0), (2, 1), (3, 0), (3, 1), (2, 2), (2, 3), (3, 2), (3, 3)]
    assert [r.z for r in placed] == list(range(16))


def test_zones_are_found_by_plain_comparisons(spark):
    borders = [3, 3, 5, 8, 13]
    zones = spark.range(15).union(spark.sql("SELECT NULL")).select("id", layout._zone(F.col("id"), borders).alias("zone"))
    assert all(r.zone == (0 if r.id is None else bisect.bisect_right(borders, r.id)) for r in zones.collect())
    # A function that walks through the borders is interpreted for every row.
    assert "lambda" not in zones._jdf.queryExecution().analyzed().toString()


def test_z_ordered_files_skip_for_each_column(spark, tmp_path):
    rows = spark.range(4096).selectExpr("id % 64 AS day", "concat('host ', char(97 + id div 64 % 16)) AS host",
                                        "IF(id % 50 = 0, null, hash(id)) AS user")
    layout.write_z_ordered(rows, str(tmp_path / "z"), ["day", "host", "user"], num_partitions=64)
    table = spark.read.schema(rows.schema).parquet(str(tmp_path / "z"))
    assert table.exceptAll(rows).isEmpty() and table.count() == 4096
    user = rows.agg(F.max("user")).first()[0]
    values = {"day": 7, "host": "host c", "user": user}
    report = {r.filter_column: r for r in layout.files_needed(table, {c: F.lit(v) for c, v in values.items()}).collect()}
    for column, value in values.items():
        found = report[column]
        assert found.matching_rows == rows.where(F.col(column) == value).count() > 0
        assert 0 < found.files_needed < 0.6 * found.files_total


def test_files_needed_keeps_no_texts_and_sorts_no_rows(spark, tmp_path):
    files = [["a", "c"], ["c", "d"], ["b", None], [None, None], ["b", "b"]]
    for texts in files:
        spark.createDataFrame([(t,) for t in texts], "host string").coalesce(1).write.mode("append").parquet(str(tmp_path / "t"))
    table = spark.read.schema("host string").parquet(str(tmp_path / "t"))
    for value, needed, rows in (("b", 3, 3), ("c", 2, 2), ("z", 0, 0), (None, 0, 0)):
        report = layout.files_needed(table, {"host": F.lit(value).cast("string")})
        assert [tuple(r) for r in report.collect()] == [("host", rows, len(files), needed)]
    # Sorting the rows by file held every row of a task in memory.
    assert "Sort" not in report._jdf.queryExecution().executedPlan().toString()


def test_z_ordered_files_grow_in_number_with_the_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layout, "FILE_ROWS", 100)
    rows = spark.range(3000).selectExpr("id % 50 AS day", "id AS user")
    layout.write_z_ordered(rows, str(tmp_path / "z"), ["day", "user"])
    assert table_file_stats(spark, str(tmp_path / "z")).first().num_files > 20


def test_reconcile_lists_every_kind_of_difference(spark):
    schema = "k long, v double"
    left = spark.createDataFrame([(1, 5.0), (2, 5.0), (3, None), (4, None), (5, 1.0)], schema)
    right = spark.createDataFrame([(1, 5.0), (2, 7.0), (3, None), (4, 2.0), (6, 3.0), (7, None)], schema)
    got = {tuple(r) for r in facts.reconcile(left, right, ["k"], "v", ("a", "b")).collect()}
    assert got == {(2, 5.0, 7.0, -2.0), (4, None, 2.0, None), (5, 1.0, None, None), (6, None, 3.0, None)}
