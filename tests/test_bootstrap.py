"""Bootstrap intervals against plain resampling of made-up units."""

from __future__ import annotations

import numpy as np

from tidemark.operators import experiments


def test_intervals_equal_plain_resampling(spark):
    rng = np.random.default_rng(2)
    cells = {"Blue": rng.geometric(0.2, 80), "Red": np.r_[rng.geometric(0.1, 60), 900], "Green": np.array([3, 3, 3])}
    rows = [(cell, int(v)) for cell, values in cells.items() for v in values]
    units = spark.createDataFrame(rows, "cell string, events long")
    got = {r.cell: r for r in experiments.bootstrap_intervals(units, "Blue").collect()}
    assert set(got) == {"Red", "Green"}
    for cell, row in got.items():
        assert abs(row.diff - (cells[cell].mean() - cells["Blue"].mean())) < 1e-9
        drawn = (rng.choice(cells[cell], (100_000, len(cells[cell]))).mean(1) - rng.choice(cells["Blue"], (100_000, 80)).mean(1))
        assert (drawn < row.lower).mean() <= 0.035 and (drawn <= row.lower).mean() >= 0.015
        assert (drawn > row.upper).mean() <= 0.035 and (drawn >= row.upper).mean() >= 0.015
    again = experiments.bootstrap_intervals(units.orderBy("events").repartition(3), "Blue")
    assert {r.cell: r for r in again.collect()} == got
    assert experiments.bootstrap_intervals(units, "Orange").count() == 0
    assert experiments.bootstrap_intervals(units.where("cell = 'Blue'"), "Blue").count() == 0
