"""Each operator query against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from aguacero import entrypoints
from aguacero.operators.sql import reference_statements
from tests.frames import assert_same_rows

STATEMENTS = reference_statements()


def _duck(sf_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_reference_sql(spark, sf001, name):
    actual = getattr(entrypoints, name)(spark, sf001).toPandas()
    expected = _duck(sf001, STATEMENTS[name])
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    """The copy with NULLs, repeated rows and repeated keys."""
    odd = os.path.join(data_root, "odd")
    actual = getattr(entrypoints, name)(spark, odd).toPandas()
    expected = _duck(odd, STATEMENTS[name])
    assert_same_rows(actual, expected)
