"""Every analysis with an equivalent SQL statement agrees with DuckDB, on small tables and on the dirty copy."""

import pytest

from meridian.catalog import QUERIES, EQUIVALENT_SQL
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, duck

DATASETS = ["sf0.001", "odd"]
_connections = {}


def _con(name):
    if name not in _connections:
        _connections[name] = duck(data_dir(name))
    return _connections[name]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(EQUIVALENT_SQL))
def test_matches_equivalent_sql(spark, name, dataset):
    folder = data_dir(dataset)
    actual = QUERIES[name](spark, folder).collect()
    expected = _con(dataset).sql(EQUIVALENT_SQL[name]).fetchall()
    assert_same_rows(actual, expected)
