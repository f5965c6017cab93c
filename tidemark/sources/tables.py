"""Declared schemas of the raw tables and a loader that applies them.

Every job reads its inputs with an explicit ``StructType`` rather than inferring one, so a
file with a drifted type fails at read time instead of silently changing a result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


# Schemas are DDL text, which ``DataFrameReader.schema`` accepts directly.
WEB_EVENTS = (
    "url string, referrer string, user_id bigint, device_id bigint, host string, event_time timestamp")

DEVICES = (
    "device_id bigint, browser_type string, browser_version_major bigint, browser_version_minor bigint, "
    "browser_version_patch bigint, device_type string, device_version_major bigint, "
    "device_version_minor bigint, device_version_patch bigint, os_type string, os_version_major bigint, "
    "os_version_minor bigint, os_version_patch bigint")

EVENT_PAYLOADS = (
    "kafka_offset bigint, kafka_partition int, kafka_timestamp timestamp, value string")

IP_LOCATIONS = ("ip_start bigint, ip_end bigint, country string, state string, city string")

TEAMS = (
    "team_id bigint, abbreviation string, nickname string, city string, arena string, yearfounded bigint")

GAMES = (
    "game_date_est date, game_id bigint, game_status_text string, home_team_id bigint, "
    "visitor_team_id bigint, season int, team_id_home bigint, pts_home float, fg_pct_home float, "
    "ft_pct_home float, fg3_pct_home float, ast_home float, reb_home float, team_id_away bigint, "
    "pts_away float, fg_pct_away float, ft_pct_away float, fg3_pct_away float, ast_away float, "
    "reb_away float, home_team_wins bigint")

GAME_DETAILS = (
    "game_id bigint, team_id bigint, team_abbreviation string, team_city string, player_id bigint, "
    "player_name string, nickname string, start_position string, comment string, min string, "
    "fgm float, fga float, fg_pct float, fg3m float, fg3a float, fg3_pct float, ftm float, fta float, "
    "ft_pct float, oreb float, dreb float, reb float, ast float, stl float, blk float, `to` float, "
    "pf float, pts float, plus_minus float")

PLAYER_SEASONS = (
    "player_name string, age int, height string, weight int, college string, country string, "
    "draft_year string, draft_round string, draft_number string, gp float, pts float, reb float, "
    "ast float, netrtg float, oreb_pct float, dreb_pct float, usg_pct float, ts_pct float, "
    "ast_pct float, season int")

ACTOR_FILMS = (
    "actor string, actorid string, film string, year int, votes int, rating float, filmid string")

MATCHES = (
    "match_id string, mapid string, is_team_game boolean, playlist_id string, game_variant_id string, "
    "is_match_over boolean, completion_date timestamp, match_duration string, game_mode string, "
    "map_variant_id string")

MATCH_DETAILS = (
    "match_id string, player_gamertag string, previous_spartan_rank int, spartan_rank int, "
    "player_total_kills int, player_total_deaths int, player_total_assists int, did_win int, team_id int")

MEDALS_MATCHES_PLAYERS = (
    "match_id string, player_gamertag string, medal_id bigint, count int")

MAPS = "mapid string, name string"

MEDALS = "medal_id bigint, name string"

SCHEMAS: dict[str, str] = {
    "web_events": WEB_EVENTS,
    "devices": DEVICES,
    "event_payloads": EVENT_PAYLOADS,
    "ip_locations": IP_LOCATIONS,
    "teams": TEAMS,
    "games": GAMES,
    "game_details": GAME_DETAILS,
    "player_seasons": PLAYER_SEASONS,
    "actor_films": ACTOR_FILMS,
    "matches": MATCHES,
    "match_details": MATCH_DETAILS,
    "medals_matches_players": MEDALS_MATCHES_PLAYERS,
    "maps": MAPS,
    "medals": MEDALS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
