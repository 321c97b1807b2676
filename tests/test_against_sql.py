"""Each job that has an independent DuckDB statement must return the same rows."""

from __future__ import annotations

import os

import duckdb
import pytest

from ledgerline import jobs
from ledgerline.plans.sql import duckdb_sql
from ledgerline.sources.schemas import SOURCE_TABLES

from .frames import assert_same_rows

STATEMENTS = duckdb_sql()


def duck(folder):
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from .conftest import data_root
    return os.path.join(data_root(), request.param)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(name, spark, folder):
    con = duck(folder)
    expected = con.execute(STATEMENTS[name]).fetchdf()
    con.close()
    actual = getattr(jobs, name)(spark, folder)
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert_same_rows(actual.toPandas(), expected, label=name)
