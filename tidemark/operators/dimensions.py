"""Cumulative dimensions: a snapshot per period that carries all history so far.

Two shapes of each table are offered. The *step* builds period p from the stored snapshot
of p - 1 plus the facts of p (a full join on the entity key), which is how a daily or
yearly load runs. The *backfill* builds every period at once from one aggregation per
entity plus an ``explode`` of the period spine, with no joins and no loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import POINT_TIERS, RATING_TIERS, classify_tier

PLAYER_STATIC = ("height", "college", "country", "draft_year", "draft_round", "draft_number")
PLAYER_STATS = ("season", "pts", "ast", "reb", "weight")
PLAYER_COLUMNS = ("player_name", *PLAYER_STATIC, "seasons", "scoring_class",
                  "years_since_last_active", "current_season", "is_active")


def period_spine(start: Column, end: Column) -> Column:
    """Inclusive integer series; empty (not descending) when start > end."""
    return F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<int>"))


def season_struct(prefix: str = "") -> Column:
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in PLAYER_STATS])


def player_season_rows(player_seasons: DataFrame) -> DataFrame:
    """One row per (player_name, season); repeated rows are copies, so any one is kept."""
    return player_seasons.dropDuplicates(["player_name", "season"])


def cumulate_players(prev: DataFrame, season_rows: DataFrame, season: int) -> DataFrame:
    """The players snapshot of ``season`` from the snapshot of ``season - 1`` and its rows.

    Static columns keep the stored (earliest) value; a played season appends one struct and
    re-tiers the player; an idle player carries history and tier and ages by one season.
    """
    cur = season_rows.where(F.col("season") == season).select(
        "player_name", *[F.col(c).alias(f"_c_{c}") for c in (*PLAYER_STATIC, *PLAYER_STATS)])
    old = prev.select("player_name", *[F.col(c).alias(f"_p_{c}") for c in PLAYER_COLUMNS[1:]])
    j = old.join(cur, "player_name", "full")
    played = F.col("_c_season").isNotNull()
    seasons = F.when(played, F.concat(F.coalesce(F.col("_p_seasons"), F.array().cast(
        "array<struct<season:int,pts:float,ast:float,reb:float,weight:int>>")),
        F.array(season_struct("_c_")))).otherwise(F.col("_p_seasons"))
    return j.select(
        "player_name",
        *[F.when(F.col("_p_current_season").isNotNull(), F.col(f"_p_{c}")).otherwise(F.col(f"_c_{c}")).alias(c)
          for c in PLAYER_STATIC],
        seasons.alias("seasons"),
        F.when(played, classify_tier(F.col("_c_pts"), POINT_TIERS)).otherwise(
            F.col("_p_scoring_class")).alias("scoring_class"),
        F.when(played, F.lit(0)).otherwise(F.col("_p_years_since_last_active") + 1)
        .cast("int").alias("years_since_last_active"),
        F.lit(season).cast("int").alias("current_season"),
        played.alias("is_active"),
    )


def player_histories(player_seasons: DataFrame) -> DataFrame:
    """Per player: the largest value of each static column, every season struct (ascending)
    and the first season. History arrays are bounded by a career length."""
    rows = player_season_rows(player_seasons)
    return rows.groupBy("player_name").agg(
        *[F.max(c).alias(c) for c in PLAYER_STATIC],
        F.array_sort(F.collect_list(season_struct())).alias("_history"),
        F.min("season").alias("_first"))


def player_snapshots(histories: DataFrame, end: int, start: int | None = None) -> DataFrame:
    """Every snapshot from each player's first season (or ``start``) through ``end``."""
    lo = F.col("_first") if start is None else F.greatest(F.col("_first"), F.lit(start))
    spined = histories.withColumn("current_season", F.explode(period_spine(lo, F.lit(end))))
    return _player_state(spined)


def _player_state(df: DataFrame) -> DataFrame:
    seasons = F.filter("_history", lambda s: s["season"] <= F.col("current_season"))
    last = F.element_at(F.col("seasons"), -1)
    return (df.withColumn("seasons", seasons)
            .select("player_name", *PLAYER_STATIC, "seasons",
                    classify_tier(last["pts"], POINT_TIERS).alias("scoring_class"),
                    (F.col("current_season") - last["season"]).cast("int").alias("years_since_last_active"),
                    F.col("current_season").cast("int").alias("current_season"),
                    (last["season"] == F.col("current_season")).alias("is_active")))


def unnest_history(snapshot: DataFrame, array_col: str = "seasons",
                   key: Sequence[str] = ("player_name",)) -> DataFrame:
    """One row per element of each entity's history array."""
    return snapshot.select(*key, F.inline(array_col))


def latest_to_first_ratio(snapshot: DataFrame, array_col: str, field: str,
                          key: Sequence[str] = ("player_name",), out: str = "improvement") -> DataFrame:
    """Last element's metric over the first's, in double; a zero first value divides by 1."""
    first = F.element_at(F.col(array_col), 1)[field].cast("double")
    last = F.element_at(F.col(array_col), -1)[field].cast("double")
    return snapshot.select(*key, (last / F.when(first == 0, F.lit(1.0)).otherwise(first)).alias(out))


def activity_state_changes(snapshots: DataFrame, key: str, period: str, active: str = "is_active",
                           out: str = "season_state") -> DataFrame:
    """New on the first snapshot, then the transition of the activity flag since the last one."""
    w = Window.partitionBy(key).orderBy(period)
    prev = F.lag(active).over(w)
    first = F.lag(period).over(w).isNull()
    cur = F.col(active)
    state = (F.when(first, "New")
             .when(prev & cur, "Continued Playing")
             .when(prev & ~cur, "Retired")
             .when(~prev & cur, "Returned from Retirement")
             .otherwise("Stayed Retired"))
    return snapshots.select(key, period, active, state.alias(out))


# ---------------------------------------------------------------- actors (collections)

def film_credits(actor_films: DataFrame) -> DataFrame:
    """One row per (actorid, filmid); repeated credits are copies."""
    return actor_films.dropDuplicates(["actorid", "filmid"])


def film_struct() -> Column:
    return F.struct(F.col("year"), F.col("film"), F.col("votes"),
                    F.col("rating").cast("double").alias("rating"), F.col("filmid").alias("film_id"))


def actor_years(credits: DataFrame) -> DataFrame:
    """Per (actor, year): that year's films (sorted), mean rating and name (greatest)."""
    return credits.groupBy(F.col("actorid").alias("actor_id"), "year").agg(
        F.array_sort(F.collect_list(film_struct())).alias("films"),
        F.avg("rating").alias("avg_rating"),
        F.max("actor").alias("actor"))


def cumulate_actors(state: DataFrame, year_rows: DataFrame, year: int) -> DataFrame:
    """The actors state after ``year`` from the state after ``year - 1``: append unseen films,
    re-tier from this year's mean rating, and upsert one row per actor. Stored state wins
    over an absent row, and a film already held is never appended again."""
    cur = year_rows.where(F.col("year") == year).select(
        "actor_id", F.col("actor").alias("_c_actor"), F.col("films").alias("_c_films"),
        F.col("avg_rating").alias("_c_avg"))
    old = state.select("actor_id", *[F.col(c).alias(f"_p_{c}") for c in
                                     ("actor", "films", "quality_class", "is_active")])
    j = old.join(cur, "actor_id", "full")
    present = F.col("_c_films").isNotNull()
    held = F.coalesce(F.col("_p_films"), F.array().cast(
        "array<struct<year:int,film:string,votes:int,rating:double,film_id:string>>"))
    fresh = F.filter("_c_films", lambda f: ~F.exists(held, lambda o: o["film_id"] == f["film_id"]))
    return j.select(
        "actor_id",
        F.when(present, F.col("_c_actor")).otherwise(F.col("_p_actor")).alias("actor"),
        F.when(present, F.concat(held, fresh)).otherwise(F.col("_p_films")).alias("films"),
        F.when(present, classify_tier(F.col("_c_avg"), RATING_TIERS))
        .otherwise(F.col("_p_quality_class")).alias("quality_class"),
        present.alias("is_active"),
    )


def actor_histories(credits: DataFrame) -> DataFrame:
    """Per actor: the sorted list of (year, films, avg_rating, actor) and the first year."""
    years = actor_years(credits)
    return years.groupBy("actor_id").agg(
        F.array_sort(F.collect_list(F.struct("year", "films", "avg_rating", "actor"))).alias("_years"),
        F.min("year").alias("_first"))


def actor_states(histories: DataFrame, end: int, with_films: bool = True,
                 start: int | None = None) -> DataFrame:
    """The actors state after each year from the first film year (or ``start``) through ``end``."""
    lo = F.col("_first") if start is None else F.greatest(F.col("_first"), F.lit(start))
    df = histories.withColumn("current_year", F.explode(period_spine(lo, F.lit(end))))
    upto = F.filter("_years", lambda y: y["year"] <= F.col("current_year"))
    df = df.withColumn("_upto", upto)
    last = F.element_at(F.col("_upto"), -1)
    cols = [F.col("actor_id"), last["actor"].alias("actor")]
    if with_films:
        cols.append(F.flatten(F.transform("_upto", lambda y: y["films"])).alias("films"))
    cols += [classify_tier(last["avg_rating"], RATING_TIERS).alias("quality_class"),
             (last["year"] == F.col("current_year")).alias("is_active"),
             F.col("current_year").cast("int").alias("current_year")]
    return df.select(*cols)
