"""Randomised checks against plain-Python versions, many cases per Spark job."""

from __future__ import annotations

import datetime as dt
import random

from tidemark.operators import activity as act
from tidemark.operators.scd import scd2_backfill

AS_OF = dt.date(2023, 2, 28)


def test_bits_match_python(spark):
    rng = random.Random(11)
    cases = []
    for user in range(300):
        n = rng.randint(0, 12)
        cases.append((user, sorted({AS_OF - dt.timedelta(days=rng.randint(0, 40)) for _ in range(n)})))
    snap = spark.createDataFrame(cases, "user_id bigint, dates_active array<date>")
    got = {r.user_id: (r.datelist_int, r.l32, r.l7, r.weekly_active_previous_week)
           for r in act.activity_bit_metrics(act.encode_activity_bits(snap, AS_OF)).collect()}
    for user, dates in cases:
        lags = {(AS_OF - d).days for d in dates}
        bits = sum(2 ** (32 - n) for n in lags if 1 <= n <= 31)
        expected = (bits, sum(1 for n in lags if 1 <= n <= 31), sum(1 for n in lags if 1 <= n <= 7),
                    any(8 <= n <= 14 for n in lags))
        assert got[user] == expected, user


def _runs(values):
    """Plain-Python runs of equal consecutive values: (value, first period, last period)."""
    out = []
    for period, value in values:
        if out and out[-1][0] == value:
            out[-1] = (value, out[-1][1], period)
        else:
            out.append((value, period, period))
    return out


def test_scd_runs_match_python(spark):
    rng = random.Random(5)
    rows, expected = [], set()
    for key in range(200):
        length = rng.randint(1, 15)
        values = [(p, rng.choice(["a", "b", None])) for p in range(2000, 2000 + length)]
        rows += [(key, p, v) for p, v in values]
        expected |= {(key, v, s, e) for v, s, e in _runs(values)}
    df = spark.createDataFrame(rows, "k int, period int, v string")
    got = {(r.k, r.v, r.start_date, r.end_date) for r in scd2_backfill(df, ["k"], "period", ["v"]).collect()}
    assert got == expected
