"""Check that every query with a SQL definition returns the same result as that SQL."""

import importlib
import inspect
import pkgutil

import pytest

from countywatch.definitions import PACKAGE_DIR, load_sql_definition
from tests.support import assert_matches_sql, get_data_dir


def discover_queries():
    for module_info in pkgutil.walk_packages([str(PACKAGE_DIR)], "countywatch."):
        module = importlib.import_module(module_info.name)
        sql_dir = PACKAGE_DIR / module_info.name.split(".")[1] / "sql"
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_query = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if function.__module__ == module.__name__ and is_query:
                if (sql_dir / f"{name}.sql").exists():
                    yield pytest.param(function, id=name)


@pytest.mark.parametrize("query", list(discover_queries()))
def test_query_matches_sql_definition(spark, query):
    data_dir = get_data_dir("sf0.001")
    assert_matches_sql(
        query(spark, data_dir), load_sql_definition(query.__name__), data_dir
    )
