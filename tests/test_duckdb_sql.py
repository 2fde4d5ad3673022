"""Spark jobs against their DuckDB statements.

Each statement runs over the sf0.01 tables and over the small tables with
nulls, repeated rows and repeated keys.
"""

from collections import Counter

import duckdb
import pytest

from synclane.plans import jobs
from synclane.plans.duckdb_sql import DUCKDB_SQL
from tests.conftest import data_dir

TABLES = ("org_master", "person_roles", "crm_facilities", "crm_companies", "crm_contacts")
FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module")
def duck():
    connections = {}

    def connect(folder: str):
        if folder not in connections:
            con = duckdb.connect()
            root = data_dir(folder)
            for t in TABLES:
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
            connections[folder] = con
        return connections[folder]

    yield connect
    for con in connections.values():
        con.close()


def normalise(value):
    if isinstance(value, list):
        return tuple(value)
    return value


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(DUCKDB_SQL))
def test_job_equals_sql(spark, duck, folder, name):
    df = getattr(jobs, name)(spark, data_dir(folder))
    expected_cur = duck(folder).execute(DUCKDB_SQL[name])
    expected_cols = [d[0] for d in expected_cur.description]
    expected = Counter(tuple(normalise(v) for v in row) for row in expected_cur.fetchall())
    assert df.columns == expected_cols
    got = Counter(tuple(normalise(v) for v in row) for row in df.collect())
    assert got == expected
