"""Data checks run before a table is loaded or joined: schema/domain rules on season lines and
key checks on the devices dimension. Each returns violations instead of failing the load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import facts
from tidemark.sources.tables import PLAYER_SEASONS, load, table_path

WHOLE_NUMBER = r"^[0-9]+$"
FEET_INCHES = r"^[0-9]+-[0-9]+$"


def _declared(df: DataFrame, ddl: str) -> DataFrame:
    """Cast every column to its declared type with ``try_cast``: a value that does not fit
    becomes NULL (and then breaks a not-null rule) instead of failing the load."""
    fields = [f.strip().split(" ", 1) for f in ddl.split(",")]
    return df.select(*[F.col(name).try_cast(kind.strip()).alias(name) for name, kind in fields])


def _draft_rule(col: str):
    """Broken by a value that is neither 'Undrafted' nor a whole number. As with a SQL CHECK,
    a NULL passes: whether a column may be NULL is the not-null rule's business."""
    value = F.col(col)
    return value.isNotNull() & ~((value == "Undrafted") | value.rlike(WHOLE_NUMBER))


def player_seasons_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """(player_name, season, rule) for every rule a season line breaks."""
    rows = _declared(spark.read.parquet(table_path(data_dir, "player_seasons")), PLAYER_SEASONS)
    rules = {
        "not_null": F.col("player_name").isNull() | F.col("season").isNull() | F.col("gp").isNull()
        | F.col("pts").isNull(),
        "draft_year": _draft_rule("draft_year"),
        "draft_round": _draft_rule("draft_round"),
        "draft_number": _draft_rule("draft_number"),
        "height": F.col("height").isNotNull() & ~F.col("height").rlike(FEET_INCHES),
    }
    return facts.check_rules(rows, ["player_name", "season"], rules)


def devices_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device ids that are NULL or repeat, with row counts and whether the rows are copies."""
    return facts.key_copies_check(load(spark, data_dir, "devices"), "device_id")


# ------------------------------------------------------------------ reference SQL (DuckDB)

PLAYER_SEASONS_SCHEMA_CHECK_SQL = """
WITH r AS (SELECT player_name, season,
                  player_name IS NULL OR season IS NULL OR gp IS NULL OR pts IS NULL AS not_null,
                  draft_year IS NOT NULL AND NOT (draft_year = 'Undrafted' OR regexp_full_match(draft_year, '[0-9]+')) AS draft_year,
                  draft_round IS NOT NULL AND NOT (draft_round = 'Undrafted' OR regexp_full_match(draft_round, '[0-9]+')) AS draft_round,
                  draft_number IS NOT NULL AND NOT (draft_number = 'Undrafted' OR regexp_full_match(draft_number, '[0-9]+')) AS draft_number,
                  height IS NOT NULL AND NOT regexp_full_match(height, '[0-9]+-[0-9]+') AS height
           FROM player_seasons),
g AS (SELECT player_name, season, count(*) AS n, bool_or(not_null) AS not_null, bool_or(draft_year) AS draft_year,
             bool_or(draft_round) AS draft_round, bool_or(draft_number) AS draft_number, bool_or(height) AS height
      FROM r GROUP BY player_name, season)
SELECT player_name, season, 'not_null' AS rule FROM g WHERE not_null
UNION ALL SELECT player_name, season, 'draft_year' FROM g WHERE draft_year
UNION ALL SELECT player_name, season, 'draft_round' FROM g WHERE draft_round
UNION ALL SELECT player_name, season, 'draft_number' FROM g WHERE draft_number
UNION ALL SELECT player_name, season, 'height' FROM g WHERE height
UNION ALL SELECT player_name, season, 'duplicate_key' FROM g WHERE n > 1
"""

DEVICES_KEY_CHECK_SQL = """
WITH rows AS (SELECT device_id, count(*) AS c FROM devices GROUP BY device_id, browser_type, browser_version_major,
                     browser_version_minor, browser_version_patch, device_type, device_version_major,
                     device_version_minor, device_version_patch, os_type, os_version_major, os_version_minor,
                     os_version_patch)
SELECT device_id, CAST(sum(c) AS BIGINT) AS n_rows, count(*) = 1 AS identical FROM rows GROUP BY device_id
HAVING device_id IS NULL OR sum(c) > 1
"""
