"""The button-color experiment over ``web_events``: assignment, event log, content filter,
per-cell KPIs and lift against the control cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import experiments as ex
from tidemark.sources.tables import load

EXPERIMENT = "button_color_v3"
# Cells of the button-color experiment, in order, with their traffic weights.
CELLS = (("Blue", 0.25), ("Green", 0.25), ("Red", 0.25), ("Orange", 0.25))
CELL_PARAMS = {name: {"button_color": name} for name, _ in CELLS}
CONTROL = "Blue"
# Tracked routes and the experiment event each one logs.
ROUTES = {"/signup": "visited_signup", "/": "visited_home"}
# Cells that see even item ids; every other cell sees odd ones.
EVEN_ITEM_CELLS = ("Red", "Orange")


def _units(spark, data_dir):
    return load(spark, data_dir, "web_events").where(F.col("user_id").isNotNull()).select("user_id").distinct()


def assign_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stable cell and button color for every user seen in the events."""
    return ex.assign_variants(_units(spark, data_dir), "user_id", EXPERIMENT, CELLS, CELL_PARAMS)


def experiment_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits on tracked routes as named experiment events, repeats included."""
    return ex.route_events(load(spark, data_dir, "web_events"), ROUTES)


def variant_content_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pages each unit requested that its cell allows it to see.

    Items are the pages (urls) of the site, identified by a stable non-negative 63-bit hash
    of the url. Red and Orange units see even item ids, the other cells odd ones. Filtering
    each unit's own requests keeps the output proportional to the traffic instead of
    pairing every unit with every item.
    """
    events = load(spark, data_dir, "web_events").where(F.col("user_id").isNotNull())
    seen = events.select("user_id", "url").distinct()
    item_id = F.xxhash64("url").bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    cell = ex.assign_cell(EXPERIMENT, "user_id", CELLS)
    even = cell.isin(*EVEN_ITEM_CELLS)
    return (seen.select("user_id", cell.alias("cell"), item_id.alias("item_id"), "url")
            .where(F.when(even, F.col("item_id") % 2 == 0).otherwise(F.col("item_id") % 2 == 1)))


def experiment_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell: units, sign-ups, sign-up rate and events per unit."""
    return ex.experiment_kpis(ex.unit_metrics(load(spark, data_dir, "web_events"), EXPERIMENT, CELLS))


def experiment_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cell against the control for sign-up rate and events per unit."""
    return ex.experiment_lift(ex.unit_metrics(load(spark, data_dir, "web_events"), EXPERIMENT, CELLS), CONTROL)


def engagement_bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cell's events per unit against the control, with an interval that also holds where a few
    units have most of the events."""
    return ex.bootstrap_intervals(ex.unit_metrics(load(spark, data_dir, "web_events"), EXPERIMENT, CELLS), CONTROL)


# ------------------------------------------------------------------ reference SQL (DuckDB)

_CELL = """
CASE WHEN h < 0.25 THEN 'Blue' WHEN h < 0.5 THEN 'Green' WHEN h < 0.75 THEN 'Red' ELSE 'Orange' END"""
_UNITS = f"""
units AS (SELECT user_id, {_CELL} AS cell
          FROM (SELECT user_id, CAST(('0x' || substr(md5('button_color_v3:' || CAST(user_id AS VARCHAR)), 1, 8))
                                     AS BIGINT) / 4294967296.0 AS h
                FROM (SELECT DISTINCT user_id FROM web_events WHERE user_id IS NOT NULL)))"""

ASSIGN_VARIANTS_SQL = f"""
WITH {_UNITS}
SELECT user_id, 'button_color_v3' AS experiment, cell, cell AS button_color FROM units
"""

EXPERIMENT_EVENT_LOG_SQL = """
SELECT user_id, CASE url WHEN '/signup' THEN 'visited_signup' ELSE 'visited_home' END AS event_name, event_time
FROM web_events WHERE user_id IS NOT NULL AND url IN ('/signup', '/')
"""

_PER_UNIT = f"""
{_UNITS},
per AS (SELECT u.user_id, u.cell, count(*) AS events, bool_or(e.url = '/signup') AS signed_up
        FROM units u JOIN web_events e ON e.user_id = u.user_id GROUP BY u.user_id, u.cell)"""

EXPERIMENT_KPIS_SQL = f"""
WITH {_PER_UNIT}
SELECT cell, count(*) AS units, count(*) FILTER (WHERE signed_up) AS signups,
       count(*) FILTER (WHERE signed_up) / count(*) AS signup_rate, avg(events) AS events_per_unit
FROM per GROUP BY cell
"""

EXPERIMENT_LIFT_SQL = f"""
WITH {_PER_UNIT},
c AS (SELECT cell, CAST(count(*) AS DOUBLE) AS n, CAST(count(*) FILTER (WHERE signed_up) AS DOUBLE) AS s,
             avg(events) AS m, var_samp(events) AS v FROM per GROUP BY cell),
j AS (SELECT t.cell, t.n, t.s, t.m, t.v, k.n AS n0, k.s AS s0, k.m AS m0, k.v AS v0
      FROM c t, (SELECT * FROM c WHERE cell = 'Blue') k WHERE t.cell <> 'Blue'),
r AS (SELECT cell, 'signup_rate' AS metric, s0 / n0 AS control_value, s / n AS treatment_value,
             (s + s0) / (n + n0) AS p, n, n0 FROM j)
SELECT cell, metric, control_value, treatment_value, treatment_value - control_value AS diff,
       CASE WHEN control_value = 0 THEN NULL ELSE (treatment_value - control_value) / control_value END AS lift,
       CASE WHEN p * (1 - p) * (1 / n + 1 / n0) = 0 THEN NULL
            ELSE (treatment_value - control_value) / sqrt(p * (1 - p) * (1 / n + 1 / n0)) END AS statistic
FROM r
UNION ALL
SELECT cell, 'events_per_unit', m0, m, m - m0,
       CASE WHEN m0 = 0 THEN NULL ELSE (m - m0) / m0 END,
       CASE WHEN v / n + v0 / n0 = 0 THEN NULL ELSE (m - m0) / sqrt(v / n + v0 / n0) END
FROM j
"""
