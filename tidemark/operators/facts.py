"""Fact hygiene: deduplication, surplus-row listings, key and schema checks.

Each check returns the violating rows instead of failing, so a load can proceed and the
findings can be stored next to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedup_facts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key where repeated rows of a key are exact copies (so any one is right).
    ``dropDuplicates`` keeps the first row of each key with partial aggregation map-side."""
    return df.dropDuplicates(list(keys))


def find_duplicates(df: DataFrame, keys: Sequence[str], out: str = "row_num") -> DataFrame:
    """The surplus rows a dedup drops: for a key with n rows, rows numbered 2..n.

    Counting per key (partially aggregated) and expanding the count avoids sorting whole
    rows in a window."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return counts.select(*keys, F.explode(F.sequence(F.lit(2), F.col("_n").cast("int"))).alias(out))


def check_primary_key(df: DataFrame, keys: Sequence[str], out: str = "n_rows") -> DataFrame:
    """Key values that repeat or have a NULL part (NULL parts group together), with row counts."""
    any_null = None
    for k in keys:
        cond = F.col(k).isNull()
        any_null = cond if any_null is None else (any_null | cond)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))
    return counts.where((F.col(out) > 1) | any_null)


def key_copies_check(df: DataFrame, key: str) -> DataFrame:
    """Per key value that is NULL or repeats: its row count and whether all its rows are equal
    (NULLs equal). Two partially aggregated groupings: whole rows, then the key."""
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    per_key = rows.groupBy(key).agg(F.sum("_c").alias("n_rows"), F.count(F.lit(1)).alias("_distinct"))
    return (per_key.where(F.col(key).isNull() | (F.col("n_rows") > 1))
            .select(key, F.col("n_rows").cast("bigint"), (F.col("_distinct") == 1).alias("identical")))


def check_rules(df: DataFrame, keys: Sequence[str], rules: dict[str, Column],
                duplicate_rule: str | None = "duplicate_key", out: str = "rule") -> DataFrame:
    """One row per (key, rule) broken by any row of the key. ``rules`` maps a rule name to a
    column that is true when a row breaks it. Duplicate keys are found in the same grouping,
    so the whole check is one shuffle."""
    aggs = [F.max(F.coalesce(cond, F.lit(False))).alias(f"_r{i}") for i, cond in enumerate(rules.values())]
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), *aggs)
    flags = [F.when(F.col(f"_r{i}"), F.lit(name)) for i, name in enumerate(rules)]
    if duplicate_rule:
        flags.append(F.when(F.col("_n") > 1, F.lit(duplicate_rule)))
    return grouped.select(*keys, F.explode(F.filter(F.array(*flags), lambda x: x.isNotNull())).alias(out))


def reconcile(left: DataFrame, right: DataFrame, keys: Sequence[str], value: str, names: tuple[str, str],
              difference: str = "difference") -> DataFrame:
    """Keys of either table whose ``value`` differs between the two, with both values under ``names``. A key
    that one side lacks has NULL there; NULL equals NULL and nothing else. Both have one row per key."""
    both = left.select(*keys, F.col(value).alias(names[0])).join(right.select(*keys, F.col(value).alias(names[1])), list(keys), "full")
    return (both.where(~F.col(names[0]).eqNullSafe(F.col(names[1])))
            .withColumn(difference, F.col(names[0]) - F.col(names[1])))
