"""Tests that each snapshot query with a SQL definition matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import ridelake
from ridelake.cli import discover_snapshot_queries
from ridelake.sql_text import load_sql_definition
from tests.support import assert_matches_sql

QUERIES = discover_snapshot_queries()
QUERIES_WITH_SQL = sorted(
    QUERIES.keys()
    & {file.stem for file in Path(ridelake.__file__).parent.glob("*/sql/*.sql")}
)
CASES = [("messy", name) for name in QUERIES_WITH_SQL]
CASES += [
    ("sf0.01", name)
    for name in (
        "city_view",
        "passenger_view",
        "load_active_feeds",
        "effective_privileges",
    )
]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, messy_snapshot):
    """Yield a future per selected case. Cases run concurrently because each small job leaves most cores idle."""

    def compare(snapshot: str, query_name: str) -> None:
        data_dir = messy_snapshot if snapshot == "messy" else str(data_root / snapshot)
        assert_matches_sql(
            QUERIES[query_name](spark, data_dir),
            load_sql_definition(query_name),
            data_dir,
        )

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    executor = ThreadPoolExecutor(4)
    yield {case: executor.submit(compare, *case) for case in selected_cases}
    executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_sql_definition(comparisons, case):
    comparisons[case].result()
