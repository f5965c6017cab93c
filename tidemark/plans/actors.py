"""Actors current-state table over ``actor_films``: the yearly upsert, its one-pass
backfill, and type-2 histories over quality class and activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import dimensions as dim
from tidemark.operators.loads import PeriodFacts, fold_periods, state_buckets
from tidemark.operators.scd import scd2_backfill, scd2_incremental
from tidemark.session import new_location
from tidemark.sources.files import read_parquet, read_partition, write_parquet
from tidemark.sources.tables import load

FIRST_YEAR = 1970
LAST_YEAR = 2021
FILMS_TYPE = "array<struct<year:int,film:string,votes:int,rating:double,film_id:string>>"
ACTORS_STATE_SCHEMA = (f"actor_id string, actor string, films {FILMS_TYPE}, quality_class string, "
                       "is_active boolean, current_year int")
ACTORS_COLUMNS = ("actor_id", "actor", "films", "quality_class", "is_active")


def _credits(spark, data_dir):
    return dim.film_credits(load(spark, data_dir, "actor_films"))


def actors_cumulative(spark: SparkSession, data_dir: str, first: int = FIRST_YEAR,
                      last: int = LAST_YEAR, table: str | None = None, resume: bool = False) -> DataFrame:
    """Upsert one row per actor for each year from an empty state; each year's state is its
    own partition, read by the next year. Years that an existing ``table`` holds are replaced, or with
    ``resume`` kept, so a stopped load goes on."""
    years = PeriodFacts(dim.actor_years(_credits(spark, data_dir)), new_location(spark, "actor_years"), "year")
    table = table or new_location(spark, "actors")
    fold_periods(spark, range(first, last + 1), table, "current_year", ACTORS_STATE_SCHEMA,
                 lambda prev, year: dim.cumulate_actors(prev, years.period(year), year), bucket_key="actor_id",
                 buckets=state_buckets(spark), resume=resume)
    return read_partition(spark, table, "current_year", last, ACTORS_STATE_SCHEMA).select(*ACTORS_COLUMNS)


def actors_backfill_frame(spark: SparkSession, data_dir: str, end: int = LAST_YEAR,
                          with_films: bool = True, start: int | None = None) -> DataFrame:
    return dim.actor_states(dim.actor_histories(_credits(spark, data_dir)), end, with_films, start)


def actors_backfill(spark: SparkSession, data_dir: str, end: int = LAST_YEAR) -> DataFrame:
    """The state after every year at once, written partitioned by current_year."""
    table = new_location(spark, "actors_backfill")
    write_parquet(actors_backfill_frame(spark, data_dir, end), table, partition_by=["current_year"])
    return read_parquet(spark, table, ACTORS_STATE_SCHEMA).select(*ACTORS_COLUMNS, "current_year")


def actors_scd_frame(states: DataFrame, as_of: int) -> DataFrame:
    runs = scd2_backfill(states.where(F.col("current_year") <= as_of), ["actor_id"], "current_year",
                         ["quality_class", "is_active"])
    return runs.select("actor_id", "quality_class", "is_active", F.col("start_date").cast("int"),
                       F.col("end_date").cast("int"), F.lit(as_of).cast("int").alias("active_date"))


def actors_scd_backfill(spark: SparkSession, data_dir: str, as_of: int = LAST_YEAR) -> DataFrame:
    """Type-2 history over (quality_class, is_active) from the yearly states."""
    return actors_scd_frame(actors_backfill_frame(spark, data_dir, as_of, with_films=False), as_of)


def actors_activity_span(spark: SparkSession, data_dir: str, year: int = LAST_YEAR) -> DataFrame:
    """One span per actor: state after ``year`` and first/last film year, stamped with the
    latest film year overall (a scalar subquery, evaluated once)."""
    credits = _credits(spark, data_dir).where(F.col("year") <= year)
    state = actors_backfill_frame(spark, data_dir, year, with_films=False, start=year)
    spans = credits.groupBy(F.col("actorid").alias("actor_id")).agg(
        F.min("year").alias("start_date"), F.max("year").alias("end_date"))
    latest = credits.select(F.max("year")).scalar()
    return (state.join(spans, "actor_id")
            .select("actor_id", "quality_class", "is_active", "start_date", "end_date",
                    latest.cast("int").alias("active_date")))


def actors_scd_incremental(spark: SparkSession, data_dir: str, year: int = LAST_YEAR) -> DataFrame:
    """Advance the history from ``year - 1`` to ``year`` with every actor's state after
    ``year``; an actor without a film that year turns inactive."""
    history = actors_scd_frame(actors_backfill_frame(spark, data_dir, year - 1, with_films=False), year - 1)
    table = new_location(spark, "actors_history_scd")
    write_parquet(history, table)
    stored = read_parquet(spark, table)
    current = actors_backfill_frame(spark, data_dir, year, with_films=False, start=year)
    advanced = scd2_incremental(stored, current, ["actor_id"], ["quality_class", "is_active"], year,
                                "start_date", "end_date", "active_date")
    return advanced.select("actor_id", "quality_class", "is_active", F.col("start_date").cast("int"),
                           F.col("end_date").cast("int"), "active_date")


# ------------------------------------------------------------------ reference SQL (DuckDB)

_ACTOR_YEARS = """
c AS (SELECT DISTINCT actor, actorid, film, year, votes, rating, filmid FROM actor_films),
y AS (SELECT actorid AS actor_id, year, avg(rating) AS avg_rating, max(actor) AS actor FROM c GROUP BY ALL),
f AS (SELECT actor_id, min(year) AS first_year FROM y GROUP BY actor_id),
sp AS (SELECT f.actor_id, CAST(unnest(range(f.first_year, {end} + 1)) AS INTEGER) AS current_year FROM f),
st AS (SELECT sp.actor_id, sp.current_year, arg_max(y.actor, y.year) AS actor,
              CASE WHEN arg_max(y.avg_rating, y.year) > 8 THEN 'star' WHEN arg_max(y.avg_rating, y.year) > 7 THEN 'good'
                   WHEN arg_max(y.avg_rating, y.year) > 6 THEN 'average' ELSE 'bad' END AS quality_class,
              max(y.year) = sp.current_year AS is_active
       FROM sp JOIN y ON y.actor_id = sp.actor_id AND y.year <= sp.current_year
       GROUP BY sp.actor_id, sp.current_year)"""

_FILM_LISTS = """
fl AS (SELECT sp.actor_id, sp.current_year,
              list({'year': c.year, 'film': c.film, 'votes': c.votes, 'rating': CAST(c.rating AS DOUBLE),
                    'film_id': c.filmid} ORDER BY c.year, c.film, c.votes, c.rating, c.filmid) AS films
       FROM sp JOIN c ON c.actorid = sp.actor_id AND c.year <= sp.current_year
       GROUP BY sp.actor_id, sp.current_year)"""

ACTORS_BACKFILL_SQL = ("WITH " + _ACTOR_YEARS.format(end=LAST_YEAR) + "," + _FILM_LISTS + """
SELECT st.actor_id, st.actor, fl.films, st.quality_class, st.is_active, st.current_year
FROM st JOIN fl USING (actor_id, current_year)
""")

ACTORS_CUMULATIVE_SQL = ("WITH " + _ACTOR_YEARS.format(end=LAST_YEAR) + "," + _FILM_LISTS + """
SELECT st.actor_id, st.actor, fl.films, st.quality_class, st.is_active
FROM st JOIN fl USING (actor_id, current_year) WHERE st.current_year = 2021
""")

_ACTOR_RUNS = """
flagged AS (SELECT *, CASE WHEN lag(current_year) OVER w IS NULL
                             OR quality_class IS DISTINCT FROM lag(quality_class) OVER w
                             OR is_active IS DISTINCT FROM lag(is_active) OVER w THEN 1 ELSE 0 END AS chg
            FROM st WHERE current_year <= {as_of} WINDOW w AS (PARTITION BY actor_id ORDER BY current_year)),
runs AS (SELECT *, sum(chg) OVER (PARTITION BY actor_id ORDER BY current_year
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM flagged),
hist AS (SELECT actor_id, any_value(quality_class) AS quality_class, any_value(is_active) AS is_active,
                min(current_year) AS start_date, max(current_year) AS end_date, {as_of} AS active_date
         FROM runs GROUP BY actor_id, run)"""

ACTORS_SCD_BACKFILL_SQL = ("WITH " + _ACTOR_YEARS.format(end=LAST_YEAR) + ","
                           + _ACTOR_RUNS.format(as_of=LAST_YEAR) + " SELECT * FROM hist")

ACTORS_ACTIVITY_SPAN_SQL = ("WITH " + _ACTOR_YEARS.format(end=LAST_YEAR) + """
SELECT st.actor_id, st.quality_class, st.is_active, min(y.year) AS start_date, max(y.year) AS end_date,
       (SELECT max(year) FROM actor_films) AS active_date
FROM st JOIN y ON y.actor_id = st.actor_id WHERE st.current_year = 2021
GROUP BY st.actor_id, st.quality_class, st.is_active
""")

ACTORS_SCD_INCREMENTAL_SQL = ("WITH " + _ACTOR_YEARS.format(end=LAST_YEAR) + ","
                              + _ACTOR_RUNS.format(as_of=LAST_YEAR - 1) + """,
cur AS (SELECT actor_id, quality_class, is_active FROM st WHERE current_year = 2021),
open AS (SELECT h.*, c.actor_id IS NOT NULL AS has_new, c.quality_class AS new_class, c.is_active AS new_active
         FROM hist h LEFT JOIN cur c ON c.actor_id = h.actor_id WHERE h.end_date = 2020)
SELECT actor_id, quality_class, is_active, start_date, end_date, 2021 AS active_date FROM hist WHERE end_date < 2020
UNION ALL
SELECT actor_id, quality_class, is_active, start_date,
       CASE WHEN has_new AND quality_class IS NOT DISTINCT FROM new_class AND is_active IS NOT DISTINCT FROM new_active
            THEN 2021 ELSE end_date END, 2021 FROM open
UNION ALL
SELECT actor_id, new_class, new_active, 2021, 2021, 2021 FROM open
WHERE has_new AND (quality_class IS DISTINCT FROM new_class OR is_active IS DISTINCT FROM new_active)
UNION ALL
SELECT c.actor_id, c.quality_class, c.is_active, 2021, 2021, 2021 FROM cur c
WHERE NOT EXISTS (SELECT 1 FROM hist h WHERE h.actor_id = c.actor_id)
""")
