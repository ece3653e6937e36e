"""Each query with a reference SQL statement returns what the SQL returns."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from pagesift.plans import catalog, catalog_sql, repairs

from .conftest import data_root
from .helpers import duck_rows, rows_of

CASES = sorted(name[:-4].lower() for name in dir(catalog_sql) if name.endswith("_SQL"))


# sf0.001 is the smallest scale; odd holds nulls, repeated rows and keys.
FOLDERS = ("sf0.001", "odd")


def _duck(folder: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_root(folder), "*.parquet")):
        name = os.path.basename(path)[:-8]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module")
def ducks():
    return {f: _duck(f) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", CASES)
def test_query_matches_reference_sql(spark, ducks, name, folder):
    expected = duck_rows(ducks[folder], getattr(catalog_sql, f"{name.upper()}_SQL"))
    query = getattr(catalog, name, None) or getattr(repairs, name)
    got = rows_of(query(spark, data_root(folder)))
    assert len(got) == len(expected)
    assert got == expected
