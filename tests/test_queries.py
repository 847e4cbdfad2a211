"""Every query with a SQL equivalent must return exactly the same result as that SQL."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from logsmelt.queries import agents, audit, bronze, gold, medallion, quality, silver
from logsmelt.queries.sql import equivalent_sql
from tests.comparison import assert_matches_sql
from tests.extracts import write_edge_case_extract, write_empty_extract

QUERIES = {
    name: function
    for module in (
        agents,
        audit,
        bronze,
        gold,
        medallion,
        quality,
        silver,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
SQL = equivalent_sql()


@pytest.fixture(scope="module")
def extracts(data_root, tmp_path_factory):
    return {
        "sample": data_root / "sf0.001",
        "awkward": write_edge_case_extract(tmp_path_factory.mktemp("awkward")),
        "empty": write_empty_extract(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def comparisons(request, spark, extracts):
    """Run the selected comparisons concurrently, since one query on these small tables leaves most cores idle."""

    def compare(name: str, extract: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, str(extracts[extract])), SQL[name], extracts[extract]
        )

    cases = [
        test.callspec.params
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["extract"]): pool.submit(compare, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - SQL.keys()))
def test_query_without_sql_is_empty_only_for_empty_input(spark, extracts, name):
    populated_df, empty_df = (
        QUERIES[name](spark, str(extracts[extract])) for extract in ("awkward", "empty")
    )
    assert populated_df.collect()
    assert empty_df.collect() == []
    assert populated_df.dtypes == empty_df.dtypes


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"| `{name}` |" not in query_docs] == []
