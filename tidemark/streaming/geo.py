"""IP-to-location lookup as a table join (batch or stream-static), no per-row service call."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tidemark.functions.columns import ipv4_to_long

BLOCK_BITS = 16


def range_blocks(ranges: DataFrame) -> DataFrame:
    """Each IPv4 range repeated once per /16 block it touches, keyed by block number.

    Because the ranges do not overlap, the rows produced are at most 2^16 plus the number
    of ranges, whatever the input size: that bound is what makes broadcasting it safe.
    """
    return ranges.select(
        F.explode(F.sequence(F.shiftright("ip_start", BLOCK_BITS), F.shiftright("ip_end", BLOCK_BITS))).alias("_block"),
        "ip_start", "ip_end", "country", "state", "city")


def geo_lookup_join(df: DataFrame, ip_col: str, ranges: DataFrame, out: str = "geodata") -> DataFrame:
    """Add ``out``: JSON {country, state, city} of the range holding the address (missing
    fields as ''), or '{}' for no match, a NULL or a non-IPv4 address. One row out per row in:
    an equi-join on the /16 block plus a BETWEEN, against the broadcast block table."""
    value = ipv4_to_long(ip_col)
    keyed = df.withColumn("_ipv", value).withColumn("_block", F.shiftright(F.col("_ipv"), BLOCK_BITS))
    blocks = F.broadcast(range_blocks(ranges))
    joined = keyed.join(blocks, (keyed["_block"] == blocks["_block"])
                        & keyed["_ipv"].between(blocks["ip_start"], blocks["ip_end"]), "left")
    geo = F.when(blocks["country"].isNotNull(), F.to_json(F.struct(
        F.coalesce(blocks["country"], F.lit("")).alias("country"),
        F.coalesce(blocks["state"], F.lit("")).alias("state"),
        F.coalesce(blocks["city"], F.lit("")).alias("city")))).otherwise(F.lit("{}"))
    return joined.select(*[keyed[c] for c in df.columns], geo.alias(out))


def geo_lookup_udf(resolver, name: str | None = None):
    """The same JSON from a caller's resolver (ip -> {country, state, city} or None), as an
    Arrow-batched iterator pandas UDF with a per-task cache of resolved addresses. With
    ``name`` it is also registered for SQL. Prefer ``geo_lookup_join`` when the ranges are a
    table: it stays in the JVM."""
    def render(found) -> str:
        if not found:
            return "{}"
        return json.dumps({k: found.get(k) or "" for k in ("country", "state", "city")})

    @pandas_udf("string")
    def lookup(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        cache: dict = {}
        for ips in batches:
            out = []
            for ip in ips:
                if ip not in cache:
                    cache[ip] = render(resolver(ip)) if ip is not None else "{}"
                out.append(cache[ip])
            yield pd.Series(out)

    if name:
        SparkSession.getActiveSession().udf.register(name, lookup)
    return lookup
