"""Every job that has a SQL statement of its result matches it on the small and the odd tables."""

from __future__ import annotations

import importlib

import pytest

import oracle

PLAN_MODULES = ["bulletins", "scraped", "runs", "pages", "collector", "streams"]


def job(name: str):
    for module in PLAN_MODULES:
        m = importlib.import_module(f"obralens.plans.{module}")
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", oracle.sql_names())
def test_job_matches_sql(spark, data_dir, name, folder):
    tables = f"{data_dir}/{folder}"
    problems = oracle.compare(job(name)(spark, tables), oracle.sql_text(name), tables)
    assert not problems, "\n".join(problems)
