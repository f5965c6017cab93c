"""As-of lookups: the version of a record that was known before a fact happened."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(facts: DataFrame, history: DataFrame, key: Sequence[str], time: str, valid_from: str,
               values: Sequence[str], at_once: bool = False) -> DataFrame:
    """Add ``values`` of the key's last ``history`` row that starts before each fact's ``time``.

    With ``at_once`` a row that starts at that time counts too. Facts without such a row, or with a
    NULL in key or time, get NULLs. ``history`` has one row per key and start. The facts' distinct
    (key, time) pairs and the history are merged in time order and the last version is carried
    forward, so there is no range join, and a key with many facts is one short timeline.
    """
    moments = facts.select(*key, F.col(time).alias("_at")).dropna().distinct()
    versions = history.select(*key, F.col(valid_from).alias("_at"), F.struct(*values).alias("_version"))
    # On equal times a moment stands before the version, or behind it with ``at_once``.
    timeline = moments.withColumns({"_turn": F.lit(1 if at_once else -1), "_version": F.lit(None)}).unionByName(
        versions.withColumn("_turn", F.lit(0)))
    so_far = Window.partitionBy(*key).orderBy("_at", "_turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = (timeline.withColumn("_version", F.last("_version", ignorenulls=True).over(so_far))
             .where(F.col("_turn") != 0).select(*key, F.col("_at").alias(time), "_version"))
    return facts.join(known, [*key, time], "left").select(
        *[facts[c] for c in facts.columns], *[F.col(f"_version.{v}").alias(v) for v in values])
