"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import importlib
import os

import pytest

from tests.frames import diff, duckdb_rows, spark_rows

TABLES = ["play_messages", "landed_events", "catalog_entries", "chart_pages"]
MODULES = ["windows", "events", "analytics", "catalog", "raw", "streams", "marts"]


def _cases():
    for m in MODULES:
        mod = importlib.import_module(f"cadence.plans.{m}")
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_") and name != "PLAY_EVENTS_SQL":
                job = name[: -len("_SQL")].lower()
                if hasattr(mod, job) and callable(getattr(mod, job)):
                    yield m, job


CASES = sorted(set(_cases()))
BATCH_ON_ODD = [c for c in CASES if c[0] != "streams"]


def _compare(spark, module, job, tables_dir):
    mod = importlib.import_module(f"cadence.plans.{module}")
    df = getattr(mod, job)(spark, tables_dir)
    got = spark_rows(df)
    want = duckdb_rows(getattr(mod, job.upper() + "_SQL"), tables_dir, TABLES, df.columns)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("module,job", CASES)
def test_matches_reference_sql(spark, small_tables, module, job):
    _compare(spark, module, job, small_tables)


@pytest.mark.parametrize("module,job", BATCH_ON_ODD)
def test_matches_reference_sql_on_dirty_tables(spark, data_root, module, job):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no dirty tables beside the scale folders")
    _compare(spark, module, job, odd)
