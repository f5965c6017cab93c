"""Players dimension jobs over ``player_seasons``: the cumulative snapshot, its one-pass
backfill, type-2 histories and the analyses read from the snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import dimensions as dim
from tidemark.operators.loads import PeriodFacts, fold_periods, state_buckets
from tidemark.operators.scd import scd2_backfill, scd2_incremental, scd2_integrity
from tidemark.session import new_location
from tidemark.sources.files import read_parquet, write_parquet, write_partition
from tidemark.sources.tables import load

END_SEASON = 2022

PLAYERS_SNAPSHOT_SCHEMA = (
    "player_name string, height string, college string, country string, draft_year string, "
    "draft_round string, draft_number string, "
    "seasons array<struct<season:int,pts:float,ast:float,reb:float,weight:int>>, "
    "scoring_class string, years_since_last_active int, current_season int, is_active boolean")

PLAYERS_SCD_SCHEMA = (
    "player_name string, scoring_class string, is_active boolean, start_season int, "
    "end_season int, current_season int")


def players_cumulative_snapshot(spark: SparkSession, data_dir: str, end: int = END_SEASON,
                                table: str | None = None, start: int | None = None, resume: bool = False) -> DataFrame:
    """Build the players dimension season by season from an empty snapshot, one partition per
    season; each step reads only the previous partition and that season's rows. With a ``start`` only the
    seasons from then on are loaded. Seasons that an existing ``table`` holds are replaced, or with
    ``resume`` kept, so a stopped load goes on."""
    table = table or new_location(spark, "players")
    rows = PeriodFacts(dim.player_season_rows(load(spark, data_dir, "player_seasons")),
                       new_location(spark, "player_season_rows"), "season")
    first = start or read_parquet(spark, rows.path).agg(F.min("season")).first()[0]
    fold_periods(spark, range(first, end + 1), table, "current_season", PLAYERS_SNAPSHOT_SCHEMA,
                 lambda prev, season: dim.cumulate_players(prev, rows.period(season), season),
                 bucket_key="player_name", buckets=state_buckets(spark), resume=resume)
    return read_parquet(spark, table, PLAYERS_SNAPSHOT_SCHEMA).select(*dim.PLAYER_COLUMNS)


def players_backfill_frame(spark: SparkSession, data_dir: str, end: int = END_SEASON) -> DataFrame:
    return dim.player_snapshots(dim.player_histories(load(spark, data_dir, "player_seasons")), end)


def players_snapshot_at(spark: SparkSession, data_dir: str, season: int) -> DataFrame:
    """One season's snapshot straight from the histories, without exploding other seasons."""
    return dim.player_snapshots(dim.player_histories(load(spark, data_dir, "player_seasons")),
                                season, start=season)


def players_backfill(spark: SparkSession, data_dir: str, end: int = END_SEASON,
                     table: str | None = None) -> DataFrame:
    """Every season snapshot in one pass, written partitioned by current_season."""
    table = table or new_location(spark, "players_backfill")
    write_parquet(players_backfill_frame(spark, data_dir, end), table, partition_by=["current_season"])
    return read_parquet(spark, table, PLAYERS_SNAPSHOT_SCHEMA).select(*dim.PLAYER_COLUMNS)


def player_history_unnest(spark: SparkSession, data_dir: str, season: int = END_SEASON) -> DataFrame:
    """One row per player and season played, from the snapshot of ``season``."""
    return dim.unnest_history(players_snapshot_at(spark, data_dir, season))


def player_improvement_ratio(spark: SparkSession, data_dir: str, season: int = END_SEASON) -> DataFrame:
    """Latest played season's points over the first season's points, per player."""
    return dim.latest_to_first_ratio(players_snapshot_at(spark, data_dir, season), "seasons", "pts")


def players_scd_job(spark: SparkSession, data_dir: str, end: int = END_SEASON) -> DataFrame:
    """Type-2 history of scoring class: read the cumulative players table, overwrite the
    history table."""
    players = players_backfill(spark, data_dir, end)
    history = scd2_backfill(players, ["player_name"], "current_season", ["scoring_class"])
    history = history.select("player_name", "scoring_class",
                             F.col("start_date").cast("bigint").alias("start_date"),
                             F.col("end_date").cast("bigint").alias("end_date"))
    target = new_location(spark, "players_scd")
    write_parquet(history, target)
    return read_parquet(spark, target)


def players_scd_frame(snapshots: DataFrame, as_of: int) -> DataFrame:
    runs = scd2_backfill(snapshots.where(F.col("current_season") <= as_of), ["player_name"],
                         "current_season", ["scoring_class", "is_active"],
                         start_col="start_season", end_col="end_season")
    return runs.select("player_name", "scoring_class", "is_active",
                       F.col("start_season").cast("int"), F.col("end_season").cast("int"),
                       F.lit(as_of).cast("int").alias("current_season"))


def players_scd_backfill(spark: SparkSession, data_dir: str, as_of: int = END_SEASON,
                         table: str | None = None) -> DataFrame:
    """Type-2 history over scoring class and activity, stamped and partitioned by as-of season."""
    table = table or new_location(spark, "players_scd_history")
    frame = players_scd_frame(players_backfill_frame(spark, data_dir, as_of), as_of)
    write_parquet(frame, table, partition_by=["current_season"])
    return read_parquet(spark, table, PLAYERS_SCD_SCHEMA).where(F.col("current_season") == as_of)


def players_scd_incremental(spark: SparkSession, data_dir: str, season: int = END_SEASON) -> DataFrame:
    """Advance the history from ``season - 1`` by one season with one full join, writing the
    new partition next to (not over) the previous one."""
    table = new_location(spark, "players_scd_history")
    snapshots = players_backfill_frame(spark, data_dir, season - 1)
    write_parquet(players_scd_frame(snapshots, season - 1), table, partition_by=["current_season"])
    history = read_parquet(spark, table, PLAYERS_SCD_SCHEMA).where(F.col("current_season") == season - 1)
    snapshot = players_snapshot_at(spark, data_dir, season)
    advanced = scd2_incremental(history, snapshot, ["player_name"], ["scoring_class", "is_active"],
                                season, "start_season", "end_season", "current_season")
    write_partition(advanced, table, "current_season", season)
    return read_parquet(spark, table, PLAYERS_SCD_SCHEMA).where(F.col("current_season") == season)


def players_scd_integrity_check(spark: SparkSession, data_dir: str, as_of: int = END_SEASON,
                                history: str | None = None) -> DataFrame:
    """Runs of the players type-2 history that overlap, leave a gap, end before they start,
    or (for a player's last run) stop short of the as-of season; empty when the history is
    sound. Meant to run after each load, before the history is published:
    ``history`` is the path of the stored table; without it the history is loaded first."""
    stored = (players_scd_backfill(spark, data_dir, as_of) if history is None else
              read_parquet(spark, history, PLAYERS_SCD_SCHEMA).where(F.col("current_season") == as_of))
    return scd2_integrity(stored, ["player_name"], "start_season", "end_season", as_of)


def player_state_changes(spark: SparkSession, data_dir: str, end: int = END_SEASON) -> DataFrame:
    """Each player-season labelled with the change in activity since the previous season."""
    return dim.activity_state_changes(players_backfill_frame(spark, data_dir, end),
                                      "player_name", "current_season")


# ------------------------------------------------------------------ reference SQL (DuckDB)

_PLAYER_SNAPSHOTS_CTE = """
rows AS (SELECT DISTINCT player_name, season, height, college, country, draft_year, draft_round,
                draft_number, pts, ast, reb, weight FROM player_seasons),
hist AS (SELECT player_name, min(season) AS first_season,
                max(height) AS height, max(college) AS college, max(country) AS country,
                max(draft_year) AS draft_year, max(draft_round) AS draft_round,
                max(draft_number) AS draft_number,
                arg_min({{'height': height, 'college': college, 'country': country, 'draft_year': draft_year,
                          'draft_round': draft_round, 'draft_number': draft_number}}, season) AS e
         FROM rows GROUP BY player_name),
spine AS (SELECT h.*, CAST(s.current_season AS INTEGER) AS current_season
          FROM hist h, LATERAL (SELECT unnest(range(h.first_season, {end} + 1)) AS current_season) s),
snaps AS (
  SELECT sp.player_name, {static},
         list({{'season': r.season, 'pts': r.pts, 'ast': r.ast, 'reb': r.reb, 'weight': r.weight}}
              ORDER BY r.season) AS seasons,
         CASE WHEN arg_max(r.pts, r.season) > 20 THEN 'star' WHEN arg_max(r.pts, r.season) > 15 THEN 'good'
              WHEN arg_max(r.pts, r.season) > 10 THEN 'average' ELSE 'bad' END AS scoring_class,
         CAST(sp.current_season - max(r.season) AS INTEGER) AS years_since_last_active,
         sp.current_season,
         max(r.season) = sp.current_season AS is_active
  FROM spine sp JOIN rows r ON r.player_name = sp.player_name AND r.season <= sp.current_season
  GROUP BY sp.player_name, sp.current_season)
"""

_STATIC = ("height", "college", "country", "draft_year", "draft_round", "draft_number")
_MAX_STATIC = ", ".join(f"any_value(sp.{c}) AS {c}" for c in _STATIC)
_EARLIEST_STATIC = ", ".join(f"any_value(sp.e.{c}) AS {c}" for c in _STATIC)

PLAYERS_BACKFILL_SQL = ("WITH " + _PLAYER_SNAPSHOTS_CTE.format(end=END_SEASON, static=_MAX_STATIC)
                        + "SELECT * FROM snaps")

PLAYERS_CUMULATIVE_SNAPSHOT_SQL = ("WITH " + _PLAYER_SNAPSHOTS_CTE.format(end=END_SEASON, static=_EARLIEST_STATIC)
                                   + "SELECT * FROM snaps")

PLAYER_HISTORY_UNNEST_SQL = """
SELECT DISTINCT player_name, season, pts, ast, reb, weight FROM player_seasons WHERE season <= 2022
"""

PLAYER_IMPROVEMENT_RATIO_SQL = ("WITH " + _PLAYER_SNAPSHOTS_CTE.format(end=END_SEASON, static=_MAX_STATIC) + """
SELECT player_name,
       CAST(seasons[-1].pts AS DOUBLE) / CASE WHEN seasons[1].pts = 0 THEN 1.0 ELSE CAST(seasons[1].pts AS DOUBLE) END
         AS improvement
FROM snaps WHERE current_season = 2022
""")

_RUNS_CTE = """
flagged AS (
  SELECT *, CASE WHEN lag(current_season) OVER w IS NULL
                   OR {changed} THEN 1 ELSE 0 END AS chg
  FROM snaps WINDOW w AS (PARTITION BY player_name ORDER BY current_season)),
runs AS (SELECT *, sum(chg) OVER (PARTITION BY player_name ORDER BY current_season
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM flagged)
"""

PLAYERS_SCD_JOB_SQL = ("WITH " + _PLAYER_SNAPSHOTS_CTE.format(end=END_SEASON, static=_MAX_STATIC) + ","
                       + _RUNS_CTE.format(changed="scoring_class IS DISTINCT FROM lag(scoring_class) OVER w") + """
SELECT player_name, any_value(scoring_class) AS scoring_class,
       CAST(min(current_season) AS BIGINT) AS start_date, CAST(max(current_season) AS BIGINT) AS end_date
FROM runs GROUP BY player_name, run
""")

_SCD_BOTH = ("scoring_class IS DISTINCT FROM lag(scoring_class) OVER w "
             "OR is_active IS DISTINCT FROM lag(is_active) OVER w")

PLAYERS_SCD_BACKFILL_SQL = ("WITH " + _PLAYER_SNAPSHOTS_CTE.format(end=END_SEASON, static=_MAX_STATIC) + ","
                            + _RUNS_CTE.format(changed=_SCD_BOTH) + """
SELECT player_name, any_value(scoring_class) AS scoring_class, any_value(is_active) AS is_active,
       min(current_season) AS start_season, max(current_season) AS end_season,
       2022 AS current_season
FROM runs GROUP BY player_name, run
""")

# The incremental advance must land on the same history as the one-pass backfill.
PLAYERS_SCD_INCREMENTAL_SQL = PLAYERS_SCD_BACKFILL_SQL

PLAYER_STATE_CHANGES_SQL = ("WITH " + _PLAYER_SNAPSHOTS_CTE.format(end=END_SEASON, static=_MAX_STATIC) + """
SELECT player_name, current_season, is_active,
       CASE WHEN lag(is_active) OVER w IS NULL THEN 'New'
            WHEN lag(is_active) OVER w AND is_active THEN 'Continued Playing'
            WHEN lag(is_active) OVER w AND NOT is_active THEN 'Retired'
            WHEN NOT lag(is_active) OVER w AND is_active THEN 'Returned from Retirement'
            ELSE 'Stayed Retired' END AS season_state
FROM snaps WINDOW w AS (PARTITION BY player_name ORDER BY current_season)
""")

PLAYERS_SCD_INTEGRITY_CHECK_SQL = "WITH h AS (" + PLAYERS_SCD_BACKFILL_SQL + """),
w AS (SELECT player_name, start_season, end_season,
             lag(end_season) OVER (PARTITION BY player_name ORDER BY start_season) AS prev_end,
             lead(start_season) OVER (PARTITION BY player_name ORDER BY start_season) AS next_start
      FROM h),
p AS (SELECT player_name, start_season, end_season,
             CASE WHEN end_season < start_season THEN 'inverted'
                  WHEN prev_end IS NOT NULL AND start_season <= prev_end THEN 'overlap'
                  WHEN prev_end IS NOT NULL AND start_season > prev_end + 1 THEN 'gap'
                  WHEN next_start IS NULL AND end_season <> 2022 THEN 'not_current' END AS problem
      FROM w)
SELECT * FROM p WHERE problem IS NOT NULL
"""
