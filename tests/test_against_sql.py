"""Each job that has a SQL statement of its result returns the same rows as
DuckDB running that statement over the same tables."""

from __future__ import annotations

import importlib
from pathlib import Path

import pytest

from tests.compare import assert_same
from tests.conftest import duck

SQL_DIR = Path(__file__).resolve().parents[1] / "solweave" / "plans" / "sql"
MODULES = ["enrichment", "readings", "registry", "weather", "names", "coverage", "energy", "replay"]


def job(name: str):
    for m in MODULES:
        mod = importlib.import_module(f"solweave.plans.{m}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


CASES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, name, which, sf001, odd):
    data_dir = sf001 if which == "sf0.01" else odd
    con = duck(data_dir)
    assert_same(job(name)(spark, data_dir), con, (SQL_DIR / f"{name}.sql").read_text())
