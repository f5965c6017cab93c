"""Basketball jobs over ``game_details``, ``games`` and ``teams``: box-score hygiene,
multi-grain totals, top-k reports, streaks and the property graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import classify_tier
from tidemark.operators import facts, graph
from tidemark.operators.analytics import top_k
from tidemark.operators.history import as_of_join
from tidemark.operators.scd import scd2_backfill
from tidemark.session import new_location
from tidemark.sources.files import read_parquet, stored, write_parquet
from tidemark.sources.tables import load

BOX_KEY = ["game_id", "team_id", "player_id"]


def _with_games(rows: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    """Join rows carrying game_id and team_id to the deduplicated games, adding season, date
    and the win flag: a row wins when its team is home and the home team won, or away and
    the home team lost (no result is no win)."""
    games = facts.dedup_facts(load(spark, data_dir, "games").select(
        "game_id", "game_date_est", "season", "home_team_id", "visitor_team_id", "home_team_wins"), ["game_id"])
    won = (((F.col("team_id") == F.col("home_team_id")) & (F.col("home_team_wins") == 1))
           | ((F.col("team_id") == F.col("visitor_team_id")) & (F.col("home_team_wins") == 0)))
    return rows.join(games, "game_id", "inner").withColumn("won", F.coalesce(won, F.lit(False)))


def box_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated box scores joined to deduplicated games, with season, date and win flag."""
    return _with_games(facts.dedup_facts(load(spark, data_dir, "game_details"), BOX_KEY), spark, data_dir)


def multi_grain_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points and winning rows by (player, team), (player, season) and team in one pass.

    Box rows are first summed per (player, team, season), the finest grain all three sets
    share, so the grouping-set expansion works on those sums rather than on every box row
    (a sum of per-group sums keeps SQL's NULL handling: NULL only when every value is)."""
    cols = ["player_id", "team_id", "season"]
    rows = box_rows(spark, data_dir).groupBy(*cols).agg(
        F.sum("pts").cast("double").alias("_pts"), F.count_if("won").alias("_wins"))
    agg = rows.groupingSets([["player_id", "team_id"], ["player_id", "season"], ["team_id"]], *cols).agg(
        F.sum("_pts").alias("total_points"),
        F.sum("_wins").cast("bigint").alias("total_wins"),
        *[F.grouping(c).cast("int").alias(f"grp_{c.split('_')[0]}") for c in cols])
    return agg.select("player_id", "team_id", "season", "total_points", "total_wins",
                      "grp_player", "grp_team", "grp_season")


def top_scorer_by_team(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """The (player, team) with the most points."""
    totals = box_rows(spark, data_dir).groupBy("player_id", "team_id").agg(
        F.sum("pts").cast("double").alias("total_points"))
    return top_k(totals, [F.col("total_points").desc_nulls_last(), "player_id", "team_id"], k)


def top_scorer_by_season(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """The (player, season) with the most points."""
    totals = box_rows(spark, data_dir).groupBy("player_id", "season").agg(
        F.sum("pts").cast("double").alias("total_points"))
    return top_k(totals, [F.col("total_points").desc_nulls_last(), "player_id", "season"], k)


def team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (team, game) with its date and win flag, so a game counts once per team.
    Only the distinct (game, team) pairs of the box scores are joined to the games, not
    every player row."""
    pairs = load(spark, data_dir, "game_details").select("game_id", "team_id").distinct()
    return _with_games(pairs, spark, data_dir).select("team_id", "game_id", "game_date_est", "won")


def top_team_by_wins(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """The team with the most games won."""
    wins = team_games(spark, data_dir).groupBy("team_id").agg(F.count_if("won").alias("total_wins"))
    return top_k(wins, [F.col("total_wins").desc(), "team_id"], k)


def best_90_game_stretch(spark: SparkSession, data_dir: str, n: int = 90) -> DataFrame:
    """Per team, the most wins in any n consecutive games (shorter leading frames count)."""
    w = Window.partitionBy("team_id").orderBy("game_date_est", "game_id").rowsBetween(-(n - 1), 0)
    rolling = team_games(spark, data_dir).withColumn("_wins", F.sum(F.col("won").cast("bigint")).over(w))
    return rolling.groupBy("team_id").agg(F.max("_wins").alias(f"max_wins_in_{n}_games"))


def longest_scoring_streak(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    """Per player, the longest run of consecutive games with points above ``threshold``.
    A running count of failures numbers the runs; a NULL score fails and breaks a run."""
    rows = box_rows(spark, data_dir).select("player_id", "game_id", "team_id", "game_date_est", "pts")
    ok = F.coalesce(F.col("pts") > threshold, F.lit(False))
    w = (Window.partitionBy("player_id").orderBy("game_date_est", "game_id", "team_id")
         .rowsBetween(Window.unboundedPreceding, 0))
    runs = rows.select("player_id", ok.alias("_ok"), F.sum((~ok).cast("int")).over(w).alias("_run"))
    per_run = runs.groupBy("player_id", "_run").agg(F.count_if("_ok").alias("_len"))
    return per_run.groupBy("player_id").agg(F.max("_len").cast("bigint").alias("max_streak"))


# ------------------------------------------------------------------ box-score hygiene

def game_details_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (game, team, player), written as the deduplicated table."""
    details = load(spark, data_dir, "game_details")
    target = new_location(spark, "game_details_dedup")
    write_parquet(facts.dedup_facts(details, BOX_KEY), target)
    return read_parquet(spark, target).select(*details.columns)


def game_details_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The surplus rows deduplication drops, numbered 2..n per key."""
    return facts.find_duplicates(load(spark, data_dir, "game_details"), BOX_KEY)


def game_details_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-score keys that repeat or contain NULL."""
    return facts.check_primary_key(load(spark, data_dir, "game_details"), BOX_KEY)


# ------------------------------------------------------------------ property graph

TEAM_PROPS = ("abbreviation", "nickname", "city", "arena", "yearfounded")


def _team_rows(spark, data_dir):
    return graph.pick_row_by(load(spark, data_dir, "teams"), "team_id", "nickname", TEAM_PROPS)


def _team_props():
    return {"abbreviation": F.col("abbreviation"), "nickname": F.col("nickname"), "city": F.col("city"),
            "arena": F.col("arena"), "year_founded": F.col("yearfounded")}


def team_vertices_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team vertices with JSON properties, written to the vertices table."""
    vertices = graph.build_vertices(_team_rows(spark, data_dir), F.col("team_id").cast("string"), "team",
                                    graph.json_properties(_team_props()))
    target = new_location(spark, "vertices")
    write_parquet(vertices, target)
    return read_parquet(spark, target)


def team_vertex_job(spark: SparkSession, source: DataFrame, target: str) -> DataFrame:
    """The team vertex job: source rows in, vertices (string-map properties) overwritten at
    ``target``."""
    teams = graph.pick_row_by(source, "team_id", "nickname", TEAM_PROPS)
    vertices = graph.build_vertices(teams, F.col("team_id"), "team", graph.string_map_properties(_team_props()))
    write_parquet(vertices, target)
    return read_parquet(spark, target)


def team_vertices_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return team_vertex_job(spark, load(spark, data_dir, "teams"), new_location(spark, "team_vertices"))


def player_game_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """plays_in edges from each player to each game, written to the edges table. A player
    listed for two teams in one game keeps the smaller team id. Repeated box rows are exact
    copies, so picking the smallest team per (player, game) straight from the raw rows also
    deduplicates them: one shuffle instead of a dedup followed by a regroup."""
    details = load(spark, data_dir, "game_details")
    per_pair = details.groupBy("player_id", "game_id").agg(
        F.min_by(F.struct("start_position", "pts", "team_id", "team_abbreviation"), F.col("team_id")).alias("_r"))
    props = graph.json_properties({"start_position": F.col("_r.start_position"), "pts": F.col("_r.pts"),
                                   "team_id": F.col("_r.team_id"),
                                   "team_abbreviation": F.col("_r.team_abbreviation")})
    edges = graph.build_edges(per_pair, F.col("player_id").cast("string"), "player",
                              F.col("game_id").cast("string"), "game", F.lit("plays_in"), props)
    target = new_location(spark, "edges")
    write_parquet(edges, target)
    return read_parquet(spark, target)


def player_player_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teammate and opponent edges between players who shared a game. The names are stored first, so
    the planner knows their size when it joins them to the edges."""
    rows = load(spark, data_dir, "game_details")
    details = facts.dedup_facts(rows, BOX_KEY)
    names = stored(rows.groupBy("player_id").agg(F.max("player_name").alias("player_name")), "player_names")
    edges = graph.cooccurrence_edges(details, "player_id", "game_id", "team_abbreviation", "pts",
                                     names=names)
    return edges.select("subject_player_id", "subject_player_name", "object_player_id", "object_player_name",
                        "edge_type", "num_games", "left_points", "right_points")


def teammate_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player: teammates, and the fewest teammate links to the player who has the most.
    Players whom no chain of teammates connects to that player have a NULL separation."""
    details = load(spark, data_dir, "game_details")
    links = stored(graph.shared_group_links(details, "player_id", ["game_id", "team_abbreviation"]), "teammates")
    counts = links.groupBy(F.col("src").alias("player_id")).agg(F.count(F.lit(1)).alias("teammates"))
    players = stored(details.select("player_id").distinct().join(counts, "player_id", "left")
                     .select("player_id", F.coalesce("teammates", F.lit(0)).cast("bigint").alias("teammates")), "players")
    start = top_k(players, [F.col("teammates").desc(), "player_id"], 1).select(F.col("player_id").alias("node"))
    hops = graph.hops_from(links, start, new_location(spark, "separation"))
    return players.join(hops.select(F.col("node").alias("player_id"), F.col("hops").alias("separation")),
                        "player_id", "left")


def teammate_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """How central each player is among teammates: a player counts for more by playing often with
    players who count for much. Links are weighted by the games played together."""
    details = facts.dedup_facts(load(spark, data_dir, "game_details").select(*BOX_KEY, "team_abbreviation"), BOX_KEY)
    links = graph.shared_group_weights(details, "player_id", ["game_id", "team_abbreviation"])
    players = details.select(F.col("player_id").alias("node")).distinct()
    return graph.weighted_rank(players, links).withColumnRenamed("node", "player_id")


def player_class_history(rows: DataFrame) -> DataFrame:
    """Type-2 history of each player's scoring class: runs of seasons with the same class, by the mean
    points of the season's box rows. Seasons without points have no class and break no run."""
    seasons = (rows.groupBy("player_id", "season").agg(F.avg("pts").alias("_mean")).where(F.col("_mean").isNotNull())
               .select("player_id", "season", classify_tier("_mean").alias("scoring_class")))
    return scd2_backfill(seasons, ["player_id"], "season", ["scoring_class"], "start_season", "end_season")


def box_scores_past_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every box-score row with the scoring class that its player had earned before that season.

    A run of equal classes is known from its first season on, and where it ends is not used, so
    later games never change what a row gets.
    """
    rows = box_rows(spark, data_dir).select(*BOX_KEY, "season", "pts")
    history = stored(player_class_history(rows), "player_class_history").select(
        "player_id", F.col("start_season").alias("class_since"), F.col("scoring_class").alias("past_class"))
    return as_of_join(rows, history, ["player_id"], "season", "class_since", ["past_class", "class_since"])


def game_score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams whose final score is not the sum of their players' points, to look at before a load is
    used. A load that agrees gives no rows."""
    games = facts.dedup_facts(load(spark, data_dir, "games").select(
        "game_id", "home_team_id", "visitor_team_id", "pts_home", "pts_away"), ["game_id"])
    scores = games.select("game_id", F.inline(F.array(
        *[F.struct(F.col(team).alias("team_id"), F.col(points).cast("double").alias("points"))
          for team, points in (("home_team_id", "pts_home"), ("visitor_team_id", "pts_away"))])))
    players = (facts.dedup_facts(load(spark, data_dir, "game_details").select(*BOX_KEY, "pts"), BOX_KEY)
               .groupBy("game_id", "team_id").agg(F.sum("pts").alias("points")))
    return facts.reconcile(scores, players, ["game_id", "team_id"], "points", ("game_points", "player_points"))


# ------------------------------------------------------------------ reference SQL (DuckDB)

_BOX = """
details AS (SELECT DISTINCT * FROM game_details),
g AS (SELECT DISTINCT game_id, game_date_est, season, home_team_id, visitor_team_id, home_team_wins FROM games),
box AS (SELECT d.*, g.game_date_est, g.season,
               coalesce((d.team_id = g.home_team_id AND g.home_team_wins = 1)
                        OR (d.team_id = g.visitor_team_id AND g.home_team_wins = 0), false) AS won
        FROM details d JOIN g ON d.game_id = g.game_id)"""

MULTI_GRAIN_TOTALS_SQL = f"""
WITH {_BOX}
SELECT player_id, team_id, season, CAST(sum(pts) AS DOUBLE) AS total_points,
       count(*) FILTER (WHERE won) AS total_wins,
       CAST(grouping(player_id) AS INTEGER) AS grp_player, CAST(grouping(team_id) AS INTEGER) AS grp_team,
       CAST(grouping(season) AS INTEGER) AS grp_season
FROM box GROUP BY GROUPING SETS ((player_id, team_id), (player_id, season), (team_id))
"""

TOP_SCORER_BY_TEAM_SQL = f"""
WITH {_BOX}
SELECT player_id, team_id, CAST(sum(pts) AS DOUBLE) AS total_points FROM box GROUP BY player_id, team_id
ORDER BY total_points DESC NULLS LAST, player_id, team_id LIMIT 1
"""

TOP_SCORER_BY_SEASON_SQL = f"""
WITH {_BOX}
SELECT player_id, season, CAST(sum(pts) AS DOUBLE) AS total_points FROM box GROUP BY player_id, season
ORDER BY total_points DESC NULLS LAST, player_id, season LIMIT 1
"""

TOP_TEAM_BY_WINS_SQL = f"""
WITH {_BOX}, tg AS (SELECT DISTINCT team_id, game_id, won FROM box)
SELECT team_id, count(*) FILTER (WHERE won) AS total_wins FROM tg GROUP BY team_id
ORDER BY total_wins DESC, team_id LIMIT 1
"""

BEST_90_GAME_STRETCH_SQL = f"""
WITH {_BOX}, tg AS (SELECT DISTINCT team_id, game_id, game_date_est, won FROM box),
r AS (SELECT team_id, sum(CAST(won AS BIGINT)) OVER (PARTITION BY team_id ORDER BY game_date_est, game_id
                                                    ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS w FROM tg)
SELECT team_id, CAST(max(w) AS BIGINT) AS max_wins_in_90_games FROM r GROUP BY team_id
"""

LONGEST_SCORING_STREAK_SQL = f"""
WITH {_BOX},
r AS (SELECT player_id, coalesce(pts > 10, false) AS ok,
             sum(CASE WHEN coalesce(pts > 10, false) THEN 0 ELSE 1 END)
               OVER (PARTITION BY player_id ORDER BY game_date_est, game_id, team_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM box),
s AS (SELECT player_id, run, count(*) FILTER (WHERE ok) AS len FROM r GROUP BY player_id, run)
SELECT player_id, CAST(max(len) AS BIGINT) AS max_streak FROM s GROUP BY player_id
"""

GAME_DETAILS_DEDUP_SQL = "SELECT DISTINCT * FROM game_details"

GAME_DETAILS_DUPLICATES_SQL = """
WITH c AS (SELECT game_id, team_id, player_id, count(*) AS n FROM game_details GROUP BY ALL HAVING count(*) > 1)
SELECT game_id, team_id, player_id, CAST(unnest(range(2, n + 1)) AS INTEGER) AS row_num FROM c
"""

GAME_DETAILS_KEY_VIOLATIONS_SQL = """
SELECT game_id, team_id, player_id, count(*) AS n_rows FROM game_details GROUP BY ALL
HAVING count(*) > 1 OR game_id IS NULL OR team_id IS NULL OR player_id IS NULL
"""

_TEAMS = """
t AS (SELECT team_id, r.abbreviation, r.nickname, r.city, r.arena, r.yearfounded
      FROM (SELECT team_id, arg_max({'abbreviation': abbreviation, 'nickname': nickname, 'city': city,
                                     'arena': arena, 'yearfounded': yearfounded}, nickname) AS r
            FROM teams GROUP BY team_id))"""

TEAM_VERTICES_JSON_SQL = f"""
WITH {_TEAMS}
SELECT CAST(team_id AS VARCHAR) AS identifier, 'team' AS type,
       CAST(json_object('abbreviation', abbreviation, 'nickname', nickname, 'city', city, 'arena', arena,
                        'year_founded', yearfounded) AS VARCHAR) AS properties
FROM t
"""

TEAM_VERTICES_MAP_SQL = f"""
WITH {_TEAMS}
SELECT team_id AS identifier, 'team' AS type,
       MAP {{'abbreviation': abbreviation, 'nickname': nickname, 'city': city, 'arena': arena,
            'year_founded': CAST(yearfounded AS VARCHAR)}} AS properties
FROM t
"""

PLAYER_GAME_EDGES_SQL = """
WITH d AS (SELECT DISTINCT * FROM game_details),
p AS (SELECT player_id, game_id, r.start_position, r.pts, r.team_id, r.team_abbreviation
      FROM (SELECT player_id, game_id,
                   arg_min({'start_position': start_position, 'pts': pts, 'team_id': team_id,
                            'team_abbreviation': team_abbreviation}, team_id) AS r
            FROM d GROUP BY player_id, game_id))
SELECT CAST(player_id AS VARCHAR) AS subject_identifier, 'player' AS subject_type,
       CAST(game_id AS VARCHAR) AS object_identifier, 'game' AS object_type, 'plays_in' AS edge_type,
       CAST(json_object('start_position', start_position, 'pts', pts, 'team_id', team_id,
                        'team_abbreviation', team_abbreviation) AS VARCHAR) AS properties
FROM p
"""

PLAYER_PLAYER_EDGES_SQL = """
WITH d AS (SELECT DISTINCT game_id, team_id, player_id, team_abbreviation, pts FROM game_details),
n AS (SELECT player_id, max(player_name) AS player_name FROM game_details GROUP BY player_id)
SELECT l.player_id AS subject_player_id, ln.player_name AS subject_player_name,
       r.player_id AS object_player_id, rn.player_name AS object_player_name,
       CASE WHEN coalesce(l.team_abbreviation = r.team_abbreviation, false) THEN 'shares_team'
            ELSE 'plays_against' END AS edge_type,
       count(*) AS num_games, CAST(sum(l.pts) AS DOUBLE) AS left_points, CAST(sum(r.pts) AS DOUBLE) AS right_points
FROM d l JOIN d r ON l.game_id = r.game_id AND l.player_id > r.player_id
JOIN n ln ON ln.player_id = l.player_id JOIN n rn ON rn.player_id = r.player_id
GROUP BY ALL
"""

TEAMMATE_SEPARATION_SQL = """
WITH RECURSIVE d AS (SELECT DISTINCT game_id, team_abbreviation, player_id FROM game_details),
l AS (SELECT DISTINCT a.player_id AS src, b.player_id AS dst FROM d a JOIN d b
      ON a.game_id = b.game_id AND a.team_abbreviation = b.team_abbreviation AND a.player_id <> b.player_id),
p AS (SELECT player_id, count(l.dst) AS teammates FROM (SELECT DISTINCT player_id FROM d) q
      LEFT JOIN l ON l.src = q.player_id GROUP BY player_id),
r(node, hops) AS (SELECT * FROM (SELECT player_id, 0 FROM p ORDER BY teammates DESC, player_id LIMIT 1)
                  UNION SELECT l.dst, r.hops + 1 FROM r JOIN l ON l.src = r.node WHERE r.hops < 12),
h AS (SELECT node, min(hops) AS separation FROM r GROUP BY node)
SELECT p.player_id, p.teammates, h.separation FROM p LEFT JOIN h ON h.node = p.player_id
"""

BOX_SCORES_PAST_CLASS_SQL = f"""
WITH {_BOX},
c AS (SELECT player_id, season, CASE WHEN avg(pts) > 20 THEN 'star' WHEN avg(pts) > 15 THEN 'good'
                                     WHEN avg(pts) > 10 THEN 'average' ELSE 'bad' END AS class
      FROM box GROUP BY player_id, season HAVING count(pts) > 0),
n AS (SELECT *, lag(class) OVER (PARTITION BY player_id ORDER BY season) IS DISTINCT FROM class AS new FROM c),
r AS (SELECT player_id, season, class, max(CASE WHEN new THEN season END)
             OVER (PARTITION BY player_id ORDER BY season) AS since FROM n)
SELECT b.game_id, b.team_id, b.player_id, b.season, b.pts, r.class AS past_class, r.since AS class_since
FROM box b ASOF LEFT JOIN r ON b.player_id = r.player_id AND b.season > r.season
"""

GAME_SCORE_RECONCILIATION_SQL = """
WITH g AS (SELECT DISTINCT game_id, home_team_id, visitor_team_id, pts_home, pts_away FROM games),
s AS (SELECT game_id, home_team_id AS team_id, CAST(pts_home AS DOUBLE) AS game_points FROM g
      UNION ALL SELECT game_id, visitor_team_id, CAST(pts_away AS DOUBLE) FROM g),
p AS (SELECT game_id, team_id, CAST(sum(pts) AS DOUBLE) AS player_points
      FROM (SELECT DISTINCT game_id, team_id, player_id, pts FROM game_details) GROUP BY ALL)
SELECT game_id, team_id, game_points, player_points, game_points - player_points AS difference
FROM s FULL JOIN p USING (game_id, team_id) WHERE game_points IS DISTINCT FROM player_points
"""

MAP_COLUMNS = {"team_vertices_map": ("properties",)}
JSON_COLUMNS = {"team_vertices_json": ("properties",), "player_game_edges": ("properties",)}
