"""As-of lookups, audiences of day ranges, channel overlap and teammate rank against brute force on made-up rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from tidemark.operators import audience, graph
from tidemark.operators.history import as_of_join
from tidemark.plans import audience as jobs
from tidemark.plans import basketball

UTC = dt.timezone.utc


def test_as_of_join_takes_the_last_earlier_version(spark):
    history = spark.createDataFrame([(1, 5, "a"), (1, 8, "b"), (2, 5, None), (None, 1, "x")], "k long, since int, class string")
    facts = spark.createDataFrame([(1, 5), (1, 6), (1, 6), (1, 8), (1, 9), (2, 9), (3, 9), (1, None), (None, 9)], "k long, t int")
    for at_once, want in ((False, [None, "a", "a", "a", "b"]), (True, ["a", "a", "a", "b", "b"])):
        got = as_of_join(facts, history, ["k"], "t", "since", ["class", "since"], at_once)
        assert got.columns == ["k", "t", "class", "since"]
        rows = sorted(map(tuple, got.collect()), key=repr)
        assert [r[2] for r in rows if r[0] == 1 and r[1]] == want
        assert [r[2:] for r in rows if r[0] != 1 or not r[1]].count((None, None)) == 3 and (2, 9, None, 5) in rows


def test_past_class_never_looks_ahead(spark):
    # Seasons of one player: good, no points, good, star, bad; another player has no earlier season.
    points = {2001: [16, 18, None], 2002: [None], 2003: [19], 2004: [30], 2006: [2]}
    rows = [(7, s, None if p is None else float(p)) for s, ps in points.items() for p in ps] + [(8, 2003, 25.0)]
    df = spark.createDataFrame(rows, "player_id long, season int, pts float")
    history = basketball.player_class_history(df)
    assert sorted(map(tuple, history.where("player_id = 7").collect()), key=lambda r: r[2]) == [
        (7, "good", 2001, 2003), (7, "star", 2004, 2004), (7, "bad", 2006, 2006)]
    got = {(r.player_id, r.season): (r.scoring_class, r.start_season) for r in as_of_join(
        df, history, ["player_id"], "season", "start_season", ["scoring_class", "start_season"]).collect()}
    assert got == {(7, 2001): (None, None), (7, 2002): ("good", 2001), (7, 2003): ("good", 2001), (7, 2004): ("good", 2001),
                   (7, 2006): ("star", 2004), (8, 2003): (None, None)}


def _events(spark, path, rows):
    (spark.createDataFrame([(None, r, u, None, h, t) for r, u, h, t in rows],
                           "url string, referrer string, user_id long, device_id long, host string, event_time timestamp")
     .write.mode("overwrite").parquet(f"{path}/web_events.parquet"))
    return str(path)


def _at(day, hour=0, second=0):
    return dt.datetime(2023, 1, day, hour, 0, second, tzinfo=UTC)


def test_visitors_of_a_range_are_exact_for_any_ids(spark, tmp_path):
    ids = [0, 1, -1, 32768, 32769, -32768, (1 << 63) - 1, -(1 << 63), None]
    rows = [(None, ids[(i * d) % 9], "ab"[i % 2], _at(d)) for d in (1, 2, 3, 5) for i in range(12)] + [(None, None, "c", _at(2))]
    data = _events(spark, tmp_path, rows)
    ranges = [(dt.date(2023, 1, a), dt.date(2023, 1, b)) for a, b in ((1, 5), (2, 2), (4, 4), (3, 5), (2, 2))][:4]

    def answer(rows):
        held = {}
        for first, last in ranges:
            for _, user, host, at in rows:
                if first <= at.date() <= last:
                    users, hits = held.setdefault((first, last, host), (set(), []))
                    users.update({user} - {None})
                    hits.append(1)
        return {k: (len(u), len(h)) for k, (u, h) in held.items()}

    def found():
        return {tuple(r[:3]): tuple(r[3:]) for r in jobs.host_visitors_by_range(spark, data, ranges, table).collect()}

    table = jobs.load_host_visitors(spark, data, str(tmp_path / "days"), *jobs._span(ranges))
    assert found() == answer(rows)
    # The second day changes, the fifth loses its events; only they are loaded again.
    rows = [r for r in rows if r[3].day not in (2, 5)] + [(None, 77, "a", _at(2))]
    _events(spark, tmp_path, rows)
    for day in (2, 5):
        jobs.load_host_visitors(spark, data, table, dt.date(2023, 1, day), dt.date(2023, 1, day))
    assert found() == answer(rows)


def test_return_times_against_all_gaps(spark, tmp_path):
    rng = np.random.default_rng(6)
    rows = [(None, int(u), "h", _at(1) + dt.timedelta(microseconds=int(t)))
            for u, t in zip(rng.integers(0, 9, 3000), rng.integers(0, 9 * 86_400_000_000, 3000))]
    rows += rows[:50] + [(None, None, "h", _at(3)), (None, 99, "h", _at(3))]
    data = _events(spark, tmp_path, rows)
    ranges = [(dt.date(2023, 1, 2), dt.date(2023, 1, 7)), (dt.date(2023, 1, 9), dt.date(2023, 1, 9)), (dt.date(2023, 2, 1), dt.date(2023, 2, 2))]
    got = {r.first_day: r for r in jobs.user_return_times(spark, data, ranges).collect()}
    assert set(got) == {r[0] for r in ranges[:2]}
    for first, last in ranges[:2]:
        gaps = []
        for user in range(9):
            times = sorted({t for _, u, _, t in rows if u == user})
            gaps += [(b - a).total_seconds() for a, b in zip(times, times[1:]) if first <= b.date() <= last]
        gaps = np.array(gaps)
        assert got[first].gaps == len(gaps)
        for q, value in ((0.5, got[first].median_seconds), (0.95, got[first].p95_seconds)):
            assert (gaps < value).mean() <= q + 0.01 and (gaps <= value).mean() >= q - 0.01


def test_overlap_of_audiences(spark):
    rows = [(1, "a"), (1, "b"), (1, "b"), (2, "a"), (3, "b"), (3, "c"), (None, "a"), (4, "c")]
    df = spark.createDataFrame(rows, "user_id long, via string")
    got = {tuple(r[:2]): tuple(r[2:]) for r in audience.audience_overlap(df, F.col("via"), ["c", "b", "a", "unused"]).collect()}
    assert got == {("a", "b"): (1, 1, 1), ("a", "c"): (0, 2, 2), ("b", "c"): (1, 1, 1)}


def test_rank_solves_its_equation(spark):
    # A triangle with one heavy side, a pair apart from it, and one player without teammates.
    weights = {(0, 1): 5, (1, 2): 1, (0, 2): 1, (3, 4): 2}
    links = spark.createDataFrame([(a, b, w) for (x, y), w in weights.items() for a, b in ((x, y), (y, x))], "src long, dst long, weight long")
    got = {r.node: r.rank for r in graph.weighted_rank(spark.range(6).withColumnRenamed("id", "node"), links).collect()}
    share = np.zeros((6, 6))
    for (x, y), w in weights.items():
        share[x, y] = share[y, x] = w
    share = np.where(share.sum(0) > 0, share / np.maximum(share.sum(0), 1), 1 / 6)
    want = np.linalg.solve(np.eye(6) - 0.85 * share, np.full(6, 0.15 / 6))
    assert all(abs(got[i] - want[i]) <= 1e-4 * want[i] for i in range(6)) and abs(sum(got.values()) - 1) < 1e-9
    assert graph.weighted_rank(spark.range(0).withColumnRenamed("id", "node"), links.limit(0)).count() == 0
