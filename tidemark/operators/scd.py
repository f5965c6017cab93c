"""Type-2 slowly changing dimensions: collapse snapshots into runs, and advance a history by one period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import null_safe_changed


def scd2_backfill(snapshots: DataFrame, key: Sequence[str], period: str, tracked: Sequence[str],
                  start_col: str = "start_date", end_col: str = "end_date") -> DataFrame:
    """One row per run of consecutive periods with equal tracked values (NULLs compare equal).

    A, B, A gives three runs. The run id is a running count of changes, so lag, running sum
    and the regroup all reuse one shuffle on ``key``.
    """
    w = Window.partitionBy(*key).orderBy(period)
    cols = [F.col(c) for c in tracked]
    change = F.when(F.lag(period).over(w).isNull(), F.lit(1)).when(
        null_safe_changed(cols, [F.lag(c).over(w) for c in tracked]), F.lit(1)).otherwise(F.lit(0))
    flagged = snapshots.select(*key, *tracked, period, change.alias("_change"))
    runs = flagged.withColumn(
        "_run", F.sum("_change").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (runs.groupBy(*key, "_run")
            .agg(*[F.first(c, ignorenulls=False).alias(c) for c in tracked],
                 F.min(period).alias(start_col), F.max(period).alias(end_col))
            .drop("_run"))


def scd2_incremental(history: DataFrame, snapshot: DataFrame, key: Sequence[str],
                     tracked: Sequence[str], period: int, start_col: str, end_col: str,
                     stamp_col: str) -> DataFrame:
    """Advance a type-2 history from period - 1 to ``period`` with one full join.

    Closed rows (ending before period - 1) carry over. An open row whose tracked values equal
    the snapshot's (null-safe) is extended; a changed key keeps its old row and gains
    [period, period]; a key missing from the snapshot keeps its row unextended; a new key
    gets [period, period]. Every row is stamped with ``period``.
    """
    prev_period = period - 1
    closed = history.where(F.col(end_col) < prev_period)
    open_rows = history.where(F.col(end_col) >= prev_period).select(
        *key, *[F.col(c).alias(f"_old_{c}") for c in tracked],
        F.col(start_col).alias("_old_start"), F.col(end_col).alias("_old_end"), F.lit(True).alias("_has_old"))
    current = snapshot.select(*key, *[F.col(c).alias(f"_new_{c}") for c in tracked],
                              F.lit(True).alias("_has_new"))
    joined = open_rows.join(current, list(key), "full")
    old_vals = [F.col(f"_old_{c}") for c in tracked]
    new_vals = [F.col(f"_new_{c}") for c in tracked]

    def row(vals, start, end):
        return F.struct(*[v.alias(c) for v, c in zip(vals, tracked)],
                        start.alias(start_col), end.alias(end_col))

    has_old = F.col("_has_old").isNotNull()
    has_new = F.col("_has_new").isNotNull()
    same = ~null_safe_changed(new_vals, old_vals)
    p = F.lit(period)
    rows = (F.when(has_old & has_new & same, F.array(row(old_vals, F.col("_old_start"), p)))
            .when(has_old & has_new, F.array(row(old_vals, F.col("_old_start"), F.col("_old_end")),
                                             row(new_vals, p, p)))
            .when(has_old, F.array(row(old_vals, F.col("_old_start"), F.col("_old_end"))))
            .otherwise(F.array(row(new_vals, p, p))))
    advanced = joined.select(*key, F.inline(rows))
    out_cols = [*key, *tracked, start_col, end_col]
    return (closed.select(*out_cols).unionByName(advanced.select(*out_cols))
            .withColumn(stamp_col, F.lit(period).cast("int")))


def scd2_integrity(history: DataFrame, key: Sequence[str], start_col: str, end_col: str,
                   as_of: int | None = None) -> DataFrame:
    """Rows of a type-2 history that break its shape, with the problem: 'inverted' (end before
    start), 'overlap' or 'gap' against the key's previous run, or 'not_current' when the key's
    last run does not reach ``as_of``. A correct history gives no rows."""
    w = Window.partitionBy(*key).orderBy(start_col)
    prev_end = F.lag(end_col).over(w)
    is_last = F.lead(start_col).over(w).isNull()
    start, end = F.col(start_col), F.col(end_col)
    problem = (F.when(end < start, "inverted")
               .when(prev_end.isNotNull() & (start <= prev_end), "overlap")
               .when(prev_end.isNotNull() & (start > prev_end + 1), "gap"))
    if as_of is not None:
        problem = problem.when(is_last & (end != as_of), "not_current")
    return (history.select(*key, start_col, end_col, problem.alias("problem"))
            .where(F.col("problem").isNotNull()))
