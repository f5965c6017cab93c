"""Table building blocks: CSV, catalog tables, upserts, cached reuse, parameterized SQL, and
the resolver-based geo lookup."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tidemark.sources import catalog
from tidemark.streaming.geo import geo_lookup_udf


def test_csv_declared_inferred_and_text(spark, tmp_path):
    path = tmp_path / "maps.csv"
    path.write_text("mapid,name,size\nm1,Alpha,3\nm2,,4\n")
    typed = catalog.read_csv(spark, str(path), "mapid string, name string, size int")
    assert [tuple(r) for r in typed.orderBy("mapid").collect()] == [("m1", "Alpha", 3), ("m2", None, 4)]
    assert dict(catalog.read_csv(spark, str(path), infer=True).dtypes)["size"] == "int"
    assert dict(catalog.read_csv(spark, str(path)).dtypes)["size"] == "string"


def test_tables_insert_by_name_and_partition_by_year(spark, tmp_path):
    catalog.create_database(spark, "tidemark_test_db", str(tmp_path / "db"))
    catalog.create_database(spark, "tidemark_test_db", str(tmp_path / "db"))
    name = "tidemark_test_db.hosts"
    catalog.drop_table(spark, name)
    catalog.create_table(spark, name, "host string, hits bigint", str(tmp_path / "hosts"))
    catalog.create_table(spark, name, "host string, hits bigint", str(tmp_path / "hosts"))
    reordered = spark.createDataFrame([(5, "a")], "hits bigint, host string")
    catalog.write_table(reordered, name, mode="append")
    assert [tuple(r) for r in spark.table(name).collect()] == [("a", 5)]
    catalog.drop_table(spark, name)
    catalog.drop_database(spark, "tidemark_test_db")
    assert not spark.catalog.databaseExists("tidemark_test_db")
    dates = spark.createDataFrame([(dt.date(2021, 5, 1), 1), (dt.date(2022, 1, 1), 2)], "d date, v int")
    catalog.write_partitioned_by_year(dates, str(tmp_path / "by_year"), "d")
    assert sorted(p.name for p in (tmp_path / "by_year").iterdir() if p.is_dir()) == ["year=2021", "year=2022"]


def test_upsert_inserts_and_replaces_listed_columns(spark):
    target = spark.createDataFrame([(1, "old", 10), (2, "keep", 20)], "k int, name string, score int")
    updates = spark.createDataFrame([(1, "new", 11), (3, "fresh", 30)], "k int, name string, score int")
    got = sorted(tuple(r) for r in catalog.upsert(target, updates, ["k"], ["score"]).collect())
    assert got == [(1, "old", 11), (2, "keep", 20), (3, "fresh", 30)]


def test_reuse_cached_feeds_every_consumer_and_releases(spark):
    df = spark.range(10).withColumn("x", F.col("id") * 2)
    seen = []
    catalog.reuse_cached(df, [lambda d: seen.append(d.count()), lambda d: seen.append(d.agg(F.sum("x")).first()[0])])
    assert seen == [10, 90]
    assert not df.is_cached


def test_parameterized_sql(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "k string, v int")
    out = catalog.parameterized_sql(spark, "SELECT k FROM {t} WHERE v >= :lo ORDER BY k", {"lo": 2}, t=df)
    assert [r.k for r in out.collect()] == ["b", "c"]


def test_geo_lookup_udf_matches_resolver(spark):
    # Made-up resolver standing in for a location service.
    table = {"1.2.3.4": {"country": "AA", "state": None, "city": "Town"}}
    lookup = geo_lookup_udf(lambda ip: table.get(ip), name="tidemark_geo")
    df = spark.createDataFrame([("1.2.3.4",), ("5.6.7.8",), (None,)], "ip string")
    got = {r.ip: json.loads(r.g) for r in df.select("ip", lookup("ip").alias("g")).collect()}
    assert got == {"1.2.3.4": {"country": "AA", "state": "", "city": "Town"}, "5.6.7.8": {}, None: {}}
    df.createOrReplaceTempView("tidemark_ips")
    assert spark.sql("SELECT count(*) FROM tidemark_ips WHERE tidemark_geo(ip) = '{}'").first()[0] == 2
