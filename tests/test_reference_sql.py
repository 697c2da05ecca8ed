"""Every job that has reference SQL beside it returns the same rows as that SQL in DuckDB,
on the smallest tables and on the copy with nulls, repeated rows and repeated keys."""

import importlib
import inspect

import pytest

from tests.oracle import assert_same, data_dir

PLAN_MODULES = ("links", "points", "clinical", "players", "roster", "posts", "temperatures", "routes")


def _cases():
    for mod_name in PLAN_MODULES:
        mod = importlib.import_module(f"quarry.plans.{mod_name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[:-4].lower(), None)
                if fn is not None and inspect.isfunction(fn):
                    yield pytest.param(fn, getattr(mod, attr), id=f"{mod_name}.{fn.__name__}")


CASES = list(_cases())


def test_every_plan_module_has_reference_sql():
    assert len(CASES) >= 48


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn,sql", CASES)
def test_job_matches_reference_sql(spark, fn, sql, sf):
    folder = data_dir(sf)
    assert_same(fn(spark, folder), sql, folder)
