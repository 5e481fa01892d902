"""Check every query that has reference SQL against DuckDB's result for that SQL."""

import importlib
import pkgutil

import pyarrow.parquet as pq
import pytest

from starcast import plans
from tests.support import assert_same_rows, run_sql


def discover_sql_queries():
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, query in vars(module).items():
            statement = getattr(module, f"{name.upper()}_SQL", None)
            if statement and callable(query):
                yield pytest.param(query, statement, id=name)


@pytest.mark.parametrize(("query", "statement"), list(discover_sql_queries()))
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    result = query(spark, data_dir)
    columns, expected = run_sql(data_dir, statement)
    assert expected, "the tables should give every query something to return"
    assert result.columns == columns
    assert_same_rows(result.collect(), expected)
