"""Compare each query with its reference SQL statement, where one is defined."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from creditloom import queries
from creditloom.settings import CURVE_ROUNDS, HOT_KEY_ROWS
from tests.comparison import assert_matches_sql

# Force large-data plans on small tables: many range partitions, shuffles and salted keys.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_ROWS.name: "50",
    CURVE_ROUNDS.name: "4",
}


def iter_queries_with_sql():
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, query in vars(module).items():
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if sql and getattr(query, "__module__", None) == module.__name__:
                yield query, sql


SQL_BY_QUERY = dict(iter_queries_with_sql())


@pytest.fixture(scope="module", params=["generated", "dirty"])
def comparisons(request, spark, data_root, dirty_dir):
    """Run all comparisons for one dataset concurrently, since each leaves most cores idle."""
    session, data_dir = spark.newSession(), str(data_root / "sf0.001")
    if request.param == "dirty":
        data_dir = dirty_dir
        for name, value in LARGE_DATA_CONF.items():
            session.conf.set(name, value)

    def compare(query) -> None:
        assert_matches_sql(query(session, data_dir), SQL_BY_QUERY[query], data_dir)

    with ThreadPoolExecutor(4) as pool:
        yield {query: pool.submit(compare, query) for query in SQL_BY_QUERY}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_matches_sql(comparisons, query):
    comparisons[query].result()
