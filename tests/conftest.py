"""Shared fixtures: one local Spark session, the test tables, and a DuckDB comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os
import tempfile

import duckdb
import pytest

from tidemark.session import build_session

TABLES = ("web_events", "devices", "event_payloads", "ip_locations", "teams", "games", "game_details",
          "player_seasons", "actor_films", "matches", "match_details", "medals_matches_players",
          "maps", "medals")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "tidemark-tests", shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        if value and all(isinstance(k, str) for k in value) and not getattr(value, "_is_map", False):
            return tuple(_norm(v) for v in value.values())
        return tuple(sorted((str(k), _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.6g}")
    if isinstance(value, int):
        return float(value) if abs(value) < 2 ** 53 else value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def normalized_rows(rows, map_columns=()) -> list:
    out = []
    for row in rows:
        values = list(row)
        out.append(tuple(_norm(v) for v in values))
    return sorted(out, key=repr)


def _json(v):
    parsed = json.loads(v)
    if isinstance(parsed, dict):
        return tuple(sorted((k, _norm(x)) for k, x in parsed.items()))
    return _norm(parsed)


def spark_rows(df, map_columns=(), json_columns=()):
    rows = df.collect()
    fixed = []
    for r in rows:
        vals = []
        for name, v in zip(df.columns, r):
            if name in json_columns and v is not None:
                vals.append(_json(v))
            elif name in map_columns and v is not None:
                vals.append(tuple(sorted((str(k), _norm(x)) for k, x in v.items())))
            else:
                vals.append(v)
        fixed.append(vals)
    return fixed


def duck_rows(con, sql, columns, map_columns=(), json_columns=()):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    assert names == list(columns), f"columns differ: {names} vs {columns}"
    fixed = []
    for r in res.fetchall():
        vals = []
        for name, v in zip(names, r):
            if name in json_columns and v is not None:
                vals.append(_json(v))
            elif name in map_columns and v is not None:
                vals.append(tuple(sorted((str(k), _norm(x)) for k, x in v.items())))
            else:
                vals.append(v)
        fixed.append(vals)
    return fixed


def assert_matches_sql(df, sql: str, data_dir: str, map_columns=(), json_columns=()):
    """The Spark result equals the DuckDB reference query as a multiset of rows."""
    con = duck(data_dir)
    expected = normalized_rows(duck_rows(con, sql, df.columns, map_columns, json_columns))
    actual = normalized_rows(spark_rows(df, map_columns, json_columns))
    assert len(actual) == len(expected), f"{len(actual)} rows vs {len(expected)} expected"
    for a, e in zip(actual, expected):
        assert a == e, f"row differs:\n  spark {a}\n  sql   {e}"
    return len(actual)
