"""Every job with reference SQL returns the same rows as the SQL.

Each job runs on the sf0.01 tables and on the small ``odd`` tables, which
hold nulls, repeated rows and repeated keys.
"""

import pytest

from cardrisk.operators.sql import available, reference_sql
from cardrisk.plans import jobs
from tests.compare import assert_same_rows, duckdb_tables
from tests.conftest import data_root

NAMES = available()
DATA_SETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=DATA_SETS)
def data_set(request):
    path = data_root() / request.param
    if not (path / "card_txn_staged.parquet").exists():
        pytest.skip(f"no {request.param} tables")
    return str(path), duckdb_tables(str(path))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_set, name):
    path, duck = data_set
    df = getattr(jobs, name)(spark, path)
    expected = duck.execute(reference_sql(name)).fetchall()
    assert_same_rows(df.collect(), expected)


@pytest.mark.parametrize("name", NAMES)
def test_columns_follow_reference_sql(spark, sf001, name):
    duck = duckdb_tables(sf001)
    df = getattr(jobs, name)(spark, sf001)
    cols = [d[0] for d in duck.execute(f"SELECT * FROM ({reference_sql(name)}) LIMIT 0").description]
    assert df.columns == cols
