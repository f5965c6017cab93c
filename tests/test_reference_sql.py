"""Every job that has reference SQL beside it must return the same rows as that SQL run by
DuckDB over the same tables, on the small scale and on the table copy with odd rows."""

from __future__ import annotations

import importlib

import pytest

from conftest import assert_matches_sql, data_root

MODULES = ("players", "web", "activity", "audience", "basketball", "checks", "actors", "matches", "experiments", "streams")


def _cases():
    cases = []
    for module_name in MODULES:
        module = importlib.import_module(f"tidemark.plans.{module_name}")
        for attr in sorted(dir(module)):
            if attr.startswith("_") or not attr.endswith("_SQL"):
                continue
            job = attr[:-4].lower()
            if hasattr(module, job):
                cases.append(pytest.param(module, job, id=f"{module_name}.{job}"))
    return cases


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,job", _cases())
def test_job_matches_reference_sql(spark, module, job, scale):
    data_dir = f"{data_root()}/{scale}"
    df = getattr(module, job)(spark, data_dir)
    assert_matches_sql(df, getattr(module, f"{job.upper()}_SQL"), data_dir,
                       getattr(module, "MAP_COLUMNS", {}).get(job, ()),
                       getattr(module, "JSON_COLUMNS", {}).get(job, ()))
