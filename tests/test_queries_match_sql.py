from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from tenorline.queries.plain_sql import has_plain_sql
from tenorline.queries.registry import get_all_queries
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_same_rows,
    collect_dicts,
    run_plain_sql,
)

QUERIES = get_all_queries()


@pytest.fixture(scope="module")
def folders(sample_root, odd_dir, empty_dir) -> dict[str, str]:
    return {"sample": str(sample_root / "sf0.001"), "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected queries concurrently and yield their futures; one query on tiny tables underuses the cores."""
    cluster_like_session = spark.newSession()
    for key, value in CLUSTER_LIKE_SETTINGS.items():
        cluster_like_session.conf.set(key, value)

    def run_query(name: str, tables: str) -> list[dict]:
        return collect_dicts(
            QUERIES[name](
                cluster_like_session if tables == "odd" else spark, folders[tables]
            )
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["tables"]): pool.submit(
            inheritable_thread_target(spark)(run_query), **case
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("name", [name for name in QUERIES if has_plain_sql(name)])
def test_query_matches_plain_sql(results, folders, name, tables):
    expected = run_plain_sql(name, folders[tables])
    if tables == "odd":
        assert expected, "the odd tables should give this query something to find"
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_tables_returns_no_rows(results, name, tables):
    assert results[name, tables].result() == []
