"""Match telemetry jobs over ``matches``, ``match_details`` and ``medals_matches_players``:
the bucketed star join and the reports read from it."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import utc_date
from tidemark.operators.analytics import top_k
from tidemark.session import new_location
from tidemark.sources.tables import load

BUCKETS = 16

STAR_COLUMNS = ("match_id", "mapid", "playlist_id", "is_team_game", "completion_date", "player_gamertag",
                "player_total_kills", "player_total_deaths", "medal_gamertag", "medal_id", "medal_count")


def write_bucketed(df: DataFrame, name: str, key: str, path: str, buckets: int = BUCKETS) -> DataFrame:
    """Write a catalog table hash-bucketed (and sorted) on ``key`` at ``path``. Joins between
    tables bucketed the same way on the join key read each bucket pair in one task, with no
    shuffle of either side."""
    (df.write.mode("overwrite").format("parquet").bucketBy(buckets, key).sortBy(key)
     .option("path", path).saveAsTable(name))
    return df.sparkSession.table(name)


def _star_inputs(spark: SparkSession, data_dir: str):
    matches = load(spark, data_dir, "matches").select("match_id", "mapid", "playlist_id", "is_team_game",
                                                      "completion_date")
    details = load(spark, data_dir, "match_details").select("match_id", "player_gamertag", "player_total_kills",
                                                            "player_total_deaths")
    medals = load(spark, data_dir, "medals_matches_players").select(
        "match_id", F.col("player_gamertag").alias("medal_gamertag"), "medal_id",
        F.col("count").alias("medal_count"))
    return matches, details, medals


def match_star_join(spark: SparkSession, data_dir: str, buckets: int = BUCKETS) -> DataFrame:
    """Details x medal rows x match on match_id (every detail row pairs with every medal row of
    its match). The three facts are written bucketed on match_id and joined bucket to bucket
    with sort-merge joins, so no side is reshuffled."""
    run = uuid.uuid4().hex[:10]
    root = new_location(spark, "match_star")
    matches, details, medals = _star_inputs(spark, data_dir)
    bm = write_bucketed(matches, f"matches_bucketed_{run}", "match_id", f"{root}/matches", buckets)
    bd = write_bucketed(details, f"match_details_bucketed_{run}", "match_id", f"{root}/match_details", buckets)
    bmd = write_bucketed(medals, f"medals_bucketed_{run}", "match_id", f"{root}/medals", buckets)
    star = bd.hint("merge").join(bmd, "match_id").hint("merge").join(bm.hint("merge"), "match_id")
    return star.select(*STAR_COLUMNS)


def most_common_medal(medals: DataFrame) -> Column:
    """The medal with the most award rows (smaller id on ties), as a scalar subquery."""
    top = medals.groupBy("medal_id").agg(F.count(F.lit(1)).alias("_n"))
    return top.orderBy(F.col("_n").desc(), "medal_id").limit(1).select("medal_id").scalar()


def player_match_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player over the star join (fan-out included): mean kills, rows with a playlist,
    rows with a map, and rows of the most common medal.

    The fan-out is never materialised: every detail row of a match repeats once per medal
    row of that match, so each per-player measure is a weighted sum over detail rows with
    weights from a per-match medal aggregate. Same answer, linear instead of quadratic size.
    """
    matches, details, medals = _star_inputs(spark, data_dir)
    m = most_common_medal(load(spark, data_dir, "medals_matches_players"))
    per_match = medals.groupBy("match_id").agg(F.count(F.lit(1)).alias("_rows"),
                                               F.count_if(F.col("medal_id") == m).alias("_m_rows"))
    rows = details.join(per_match, "match_id").join(matches, "match_id")
    kills = F.col("player_total_kills")
    return rows.groupBy("player_gamertag").agg(
        (F.sum(kills * F.col("_rows")) / F.sum(F.when(kills.isNotNull(), F.col("_rows")))).alias("avg_kills"),
        F.sum(F.when(F.col("playlist_id").isNotNull(), F.col("_rows")).otherwise(0)).cast("bigint").alias("playlist_count"),
        F.sum(F.when(F.col("mapid").isNotNull(), F.col("_rows")).otherwise(0)).cast("bigint").alias("map_count"),
        F.sum("_m_rows").cast("bigint").alias("medal_rows"))


def top_player_avg_kills(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """The player with the highest mean kills per match row."""
    per = (load(spark, data_dir, "match_details").where(F.col("player_total_kills").isNotNull())
           .groupBy("player_gamertag").agg(F.avg("player_total_kills").alias("avg_kills")))
    return top_k(per, [F.col("avg_kills").desc(), "player_gamertag"], k)


def most_played_playlist(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """The playlist with the most matches."""
    per = load(spark, data_dir, "matches").groupBy("playlist_id").agg(F.count(F.lit(1)).alias("num_matches"))
    return top_k(per, [F.col("num_matches").desc(), F.col("playlist_id").asc_nulls_last()], k)


def most_played_map(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """The map with the most matches; matches without a map form one group."""
    per = load(spark, data_dir, "matches").groupBy("mapid").agg(F.count(F.lit(1)).alias("num_matches"))
    return top_k(per, [F.col("num_matches").desc(), F.col("mapid").asc_nulls_last()], k)


def top_map_for_medal(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """The map with the most award rows of the most common medal."""
    medals = load(spark, data_dir, "medals_matches_players")
    m = most_common_medal(medals)
    awards = medals.where(F.col("medal_id") == m).select("match_id", "medal_id")
    per = (awards.join(load(spark, data_dir, "matches").select("match_id", "mapid"), "match_id")
           .groupBy("mapid").agg(F.first("medal_id").alias("medal_id"), F.count(F.lit(1)).alias("num_awards")))
    return top_k(per, [F.col("num_awards").desc(), F.col("mapid").asc_nulls_last()], k)


def map_medal_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medals earned per match by map and medal name, and that rate against all maps.

    Ids without a name fall into one NULL group; medal rows of unknown matches are left out.
    """
    maps = load(spark, data_dir, "maps").withColumnRenamed("name", "map_name")
    medals = load(spark, data_dir, "medals").withColumnRenamed("name", "medal_name")
    matches = load(spark, data_dir, "matches").join(maps, "mapid", "left").select("match_id", "map_name")
    played = matches.groupBy("map_name").agg(F.count(F.lit(1)).alias("matches_played"))
    earned = (load(spark, data_dir, "medals_matches_players").join(matches, "match_id")
              .join(medals, "medal_id", "left").groupBy("map_name", "medal_name")
              .agg(F.sum("count").alias("medals_earned"), F.count_distinct("player_gamertag").alias("players")))
    rates = (earned.join(played.withColumnRenamed("map_name", "_map"), F.col("map_name").eqNullSafe(F.col("_map")))
             .withColumn("medals_per_match", F.col("medals_earned") / F.col("matches_played")))
    everywhere = F.sum("medals_earned").over(Window.partitionBy("medal_name")) / matches.agg(F.count(F.lit(1))).scalar()
    return rates.select("map_name", "medal_name", "medals_earned", "players", "matches_played", "medals_per_match",
                        F.try_divide("medals_per_match", everywhere).alias("lift"))


def store_matches_by_day(spark: SparkSession, data_dir: str, name: str, buckets: int = BUCKETS) -> DataFrame:
    """Matches as catalog table ``name``: partitioned by UTC day, bucketed on match_id within it."""
    matches = load(spark, data_dir, "matches").withColumn("match_date", utc_date("completion_date"))
    (matches.repartition("match_date", F.pmod(F.hash("match_id"), F.lit(buckets)))
     .write.mode("overwrite").format("parquet").partitionBy("match_date").bucketBy(buckets, "match_id")
     .sortBy("match_id").option("path", new_location(spark, "matches_by_day")).saveAsTable(name))
    return spark.table(name)


def player_daily_performance(spark: SparkSession, data_dir: str, day: dt.date | None = None,
                             table: str | None = None) -> DataFrame:
    """Matches, wins, kills, deaths and their ratio per player and day.

    ``table`` names matches stored by ``store_matches_by_day``; without it they are stored first.
    With ``day`` only that day's partition of it is read.
    """
    matches = spark.table(table) if table else store_matches_by_day(
        spark, data_dir, f"matches_by_day_{uuid.uuid4().hex[:10]}")
    if day is not None:
        matches = matches.where(F.col("match_date") == F.lit(day))
    per_match = load(spark, data_dir, "match_details").groupBy("match_id", "player_gamertag").agg(
        F.count_if(F.col("did_win") == 1).alias("_wins"), F.sum("player_total_kills").alias("_kills"),
        F.sum("player_total_deaths").alias("_deaths"))
    daily = (per_match.join(matches.select("match_id", "match_date"), "match_id").groupBy("match_date", "player_gamertag")
             .agg(F.count(F.lit(1)).alias("matches"), F.count_if(F.col("_wins") > 0).alias("wins"),
                  F.sum("_kills").alias("kills"), F.sum("_deaths").alias("deaths")))
    return daily.withColumn("kd_ratio", F.try_divide("kills", "deaths"))


# ------------------------------------------------------------------ reference SQL (DuckDB)

_STAR = """
star AS (SELECT m.match_id, m.mapid, m.playlist_id, m.is_team_game, m.completion_date, d.player_gamertag,
                d.player_total_kills, d.player_total_deaths, x.player_gamertag AS medal_gamertag, x.medal_id,
                x.count AS medal_count
         FROM match_details d JOIN medals_matches_players x ON x.match_id = d.match_id
         JOIN matches m ON m.match_id = d.match_id)"""

_TOP_MEDAL = """
top_medal AS (SELECT medal_id FROM medals_matches_players GROUP BY medal_id ORDER BY count(*) DESC, medal_id LIMIT 1)"""

MATCH_STAR_JOIN_SQL = f"WITH {_STAR} SELECT * FROM star"

PLAYER_MATCH_STATS_SQL = f"""
WITH {_STAR}, {_TOP_MEDAL}
SELECT player_gamertag, avg(player_total_kills) AS avg_kills, count(playlist_id) AS playlist_count,
       count(mapid) AS map_count, count(*) FILTER (WHERE medal_id = (SELECT medal_id FROM top_medal)) AS medal_rows
FROM star GROUP BY player_gamertag
"""

MAP_MEDAL_RATES_SQL = """
WITH m AS (SELECT match_id, name AS map_name FROM matches LEFT JOIN maps USING (mapid)),
p AS (SELECT map_name, count(*) AS matches_played FROM m GROUP BY map_name),
e AS (SELECT m.map_name, medals.name AS medal_name, CAST(sum(x.count) AS BIGINT) AS medals_earned,
             count(DISTINCT x.player_gamertag) AS players
      FROM medals_matches_players x JOIN m USING (match_id) LEFT JOIN medals USING (medal_id) GROUP BY ALL),
r AS (SELECT e.*, p.matches_played, medals_earned / matches_played AS medals_per_match,
             sum(medals_earned) OVER (PARTITION BY medal_name) / (SELECT count(*) FROM matches) AS everywhere
      FROM e JOIN p ON e.map_name IS NOT DISTINCT FROM p.map_name)
SELECT map_name, medal_name, medals_earned, players, matches_played, medals_per_match,
       CASE WHEN everywhere <> 0 THEN medals_per_match / everywhere END AS lift
FROM r
"""

PLAYER_DAILY_PERFORMANCE_SQL = """
SELECT CAST(timezone('UTC', completion_date) AS DATE) AS match_date, player_gamertag,
       count(DISTINCT match_id) AS matches, count(DISTINCT match_id) FILTER (WHERE did_win = 1) AS wins,
       CAST(sum(player_total_kills) AS BIGINT) AS kills, CAST(sum(player_total_deaths) AS BIGINT) AS deaths,
       CASE WHEN deaths <> 0 THEN kills / deaths END AS kd_ratio
FROM match_details JOIN matches USING (match_id) GROUP BY 1, 2
"""

TOP_PLAYER_AVG_KILLS_SQL = """
SELECT player_gamertag, avg(player_total_kills) AS avg_kills FROM match_details
WHERE player_total_kills IS NOT NULL GROUP BY player_gamertag ORDER BY avg_kills DESC, player_gamertag LIMIT 1
"""

MOST_PLAYED_PLAYLIST_SQL = """
SELECT playlist_id, count(*) AS num_matches FROM matches GROUP BY playlist_id
ORDER BY num_matches DESC, playlist_id NULLS LAST LIMIT 1
"""

MOST_PLAYED_MAP_SQL = """
SELECT mapid, count(*) AS num_matches FROM matches GROUP BY mapid ORDER BY num_matches DESC, mapid NULLS LAST LIMIT 1
"""

TOP_MAP_FOR_MEDAL_SQL = f"""
WITH {_TOP_MEDAL}
SELECT m.mapid, x.medal_id, count(*) AS num_awards
FROM medals_matches_players x JOIN matches m ON m.match_id = x.match_id
WHERE x.medal_id = (SELECT medal_id FROM top_medal)
GROUP BY m.mapid, x.medal_id ORDER BY num_awards DESC, m.mapid NULLS LAST LIMIT 1
"""
