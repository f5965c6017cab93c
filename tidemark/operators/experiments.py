"""Experiment analysis: stable variant assignment, event logs from tracked routes, per-cell
KPIs and lift statistics. Assignment is a pure function of (experiment, unit id), so it is
computed where the unit's rows already are and never needs a join or a lookup table."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def assignment_bucket(experiment: str, unit) -> Column:
    """u in [0, 1): the first 8 hex digits of md5('<experiment>:<unit id>') over 2^32."""
    unit = F.col(unit) if isinstance(unit, str) else unit
    digest = F.md5(F.concat(F.lit(f"{experiment}:"), unit.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def assign_cell(experiment: str, unit, cells: Sequence[tuple[str, float]]) -> Column:
    """The first cell whose cumulative weight exceeds the unit's bucket."""
    u = assignment_bucket(experiment, unit)
    expr, total = None, 0.0
    for name, weight in cells:
        total += weight
        expr = F.when(u < total, name) if expr is None else expr.when(u < total, name)
    return expr.otherwise(cells[-1][0])


def assign_variants(units: DataFrame, id_col: str, experiment: str, cells: Sequence[tuple[str, float]],
                    params: dict[str, dict[str, str]], defaults: dict[str, str] | None = None) -> DataFrame:
    """A stable cell per unit plus that cell's parameters (falling back to ``defaults``)."""
    cell = assign_cell(experiment, id_col, cells)
    out = units.select(id_col, F.lit(experiment).alias("experiment"), cell.alias("cell"))
    names = sorted({k for p in params.values() for k in p} | set(defaults or {}))
    for name in names:
        lookup = F.create_map(*[x for c, p in params.items() if name in p for x in (F.lit(c), F.lit(p[name]))])
        value = F.try_element_at(lookup, F.col("cell")) if any(name in p for p in params.values()) else F.lit(None)
        out = out.withColumn(name, F.coalesce(value, F.lit((defaults or {}).get(name))))
    return out


def route_events(requests: DataFrame, routes: dict[str, str], user_col: str = "user_id",
                 url_col: str = "url", time_col: str = "event_time") -> DataFrame:
    """Hits on tracked routes (exact match) as named per-user events; a literal map lookup,
    so no join is needed however many requests there are."""
    lookup = F.create_map(*[x for url, name in routes.items() for x in (F.lit(url), F.lit(name))])
    name = F.try_element_at(lookup, F.col(url_col))
    return (requests.where(F.col(user_col).isNotNull())
            .select(user_col, name.alias("event_name"), time_col)
            .where(F.col("event_name").isNotNull()))


def unit_metrics(events: DataFrame, experiment: str, cells, user_col: str = "user_id",
                 signup_url: str = "/signup") -> DataFrame:
    """Per unit: its cell, whether it signed up, and its event count (one aggregation)."""
    per = (events.where(F.col(user_col).isNotNull()).groupBy(user_col)
           .agg(F.count(F.lit(1)).alias("events"), F.max(F.col("url") == signup_url).alias("signed_up")))
    return per.withColumn("cell", assign_cell(experiment, user_col, cells))


def experiment_kpis(units: DataFrame) -> DataFrame:
    """Per cell: units, sign-ups, sign-up rate and mean events per unit."""
    return units.groupBy("cell").agg(
        F.count(F.lit(1)).alias("units"), F.count_if("signed_up").alias("signups"),
        (F.count_if("signed_up") / F.count(F.lit(1))).alias("signup_rate"),
        F.avg("events").alias("events_per_unit"))


def experiment_lift(units: DataFrame, control: str) -> DataFrame:
    """Each cell against the control: difference, lift and a test statistic for the sign-up
    rate (pooled two-proportion z) and events per unit (Welch t). NULL where a divisor is 0.
    Works on per-cell aggregates only, a handful of rows whatever the unit count."""
    per = units.groupBy("cell").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.count_if("signed_up").cast("double").alias("s"),
        F.avg("events").alias("m"), F.var_samp("events").alias("v"))
    everything = Window.partitionBy(F.lit(1))

    def control_of(c):
        return F.first(F.when(F.col("cell") == control, F.col(c)), ignorenulls=True).over(everything)

    both = per.select("*", *[control_of(c).alias(f"{c}0") for c in ("n", "s", "m", "v")])
    p1, p0 = F.try_divide(F.col("s"), F.col("n")), F.try_divide(F.col("s0"), F.col("n0"))
    pooled = F.try_divide(F.col("s") + F.col("s0"), F.col("n") + F.col("n0"))
    z_den = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1.0), F.col("n")) + F.try_divide(F.lit(1.0), F.col("n0"))))
    t_den = F.sqrt(F.try_divide(F.col("v"), F.col("n")) + F.try_divide(F.col("v0"), F.col("n0")))

    def metric(name, treat, ctrl, den):
        diff = treat - ctrl
        return F.struct(F.lit(name).alias("metric"), ctrl.alias("control_value"), treat.alias("treatment_value"),
                        diff.alias("diff"), F.try_divide(diff, ctrl).alias("lift"),
                        F.try_divide(diff, den).alias("statistic"))

    rows = both.where(F.col("cell") != control).select(
        "cell", F.inline(F.array(metric("signup_rate", p1, p0, z_den),
                                 metric("events_per_unit", F.col("m"), F.col("m0"), t_den))))
    return rows.select("cell", "metric", *[F.col(c).cast("double").alias(c) for c in
                                           ("control_value", "treatment_value", "diff", "lift", "statistic")])


RESAMPLES_PER_DRAW = 500
DRAW_CELLS = 1_000_000


def _resampled_means(cell: str, draw: int, values: np.ndarray, units: np.ndarray) -> np.ndarray:
    """Mean values of ``RESAMPLES_PER_DRAW`` resamples of a cell, which has ``units`` units of each value."""
    random = np.random.default_rng([zlib.crc32(cell.encode()), draw])
    n, step = int(units.sum()), max(1, DRAW_CELLS // len(values))
    sizes = [min(step, RESAMPLES_PER_DRAW - at) for at in range(0, RESAMPLES_PER_DRAW, step)]
    return np.concatenate([random.multinomial(n, units / n, size) @ values for size in sizes]) / n


def bootstrap_intervals(units: DataFrame, control: str, value: str = "events", draws: int = 80, level: float = 0.95) -> DataFrame:
    """Each cell's mean ``value`` against the control's, with the interval that holds the middle ``level`` of
    the differences when both cells' units are drawn again with replacement.

    Drawing units is drawing how often each distinct value comes up, so a resample costs as much as there
    are distinct values, however many units there are. Only those are brought together: values are
    whole numbers that are not negative, so there are at most about the square root of twice their sum.
    A draw depends on its number and the cell alone, so every run gives the same result.
    """
    spark = units.sparkSession
    counted = units.groupBy("cell", value).agg(F.count(F.lit(1)).alias("n")).toPandas().sort_values(["cell", value])
    cells = {cell: (rows[value].to_numpy(np.int64), rows["n"].to_numpy(np.int64)) for cell, rows in counted.groupby("cell")}
    others = [cell for cell in cells if cell != control] if control in cells else []
    means = {cell: float(v @ n / n.sum()) for cell, (v, n) in cells.items()}

    def differences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for draw in batch["id"]:
                base = _resampled_means(control, int(draw), *cells[control])
                for cell in others:
                    yield pd.DataFrame({"cell": cell, "diff": means[cell] - means[control],
                                        "drawn": _resampled_means(cell, int(draw), *cells[cell]) - base})

    drawn = spark.range(draws if others else 0).mapInPandas(differences, "cell string, diff double, drawn double")
    tail = (1 - level) / 2
    return drawn.groupBy("cell").agg(F.first("diff").alias("diff"), F.percentile("drawn", F.lit(tail)).alias("lower"),
                                     F.percentile("drawn", F.lit(1 - tail)).alias("upper"))
