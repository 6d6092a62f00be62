"""Check that every plan with a reference SQL statement returns identical results on ordinary and edge-case data."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, write_data_dir
from threadscope.plans import sql
from threadscope.plans.catalog import discover_plans

STATEMENTS = sql.load_statements()


@pytest.fixture(scope="module")
def comparisons(
    request, spark, data_dir, awkward_dir
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since Spark scheduling overhead dominates on small data."""
    data_dirs = {"ordinary": data_dir, "awkward": awkward_dir}

    def compare(name: str, data: str) -> None:
        assert_matches_sql(
            discover_plans()[name](spark, data_dirs[data]),
            STATEMENTS[name],
            data_dirs[data],
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["ordinary", "awkward"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_plan_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()


@pytest.mark.parametrize("name", sorted(set(discover_plans()) - set(STATEMENTS)))
def test_plan_without_reference_sql_handles_empty_tables(spark, tmp_path, name):
    result_df = discover_plans()[name](spark, write_data_dir(tmp_path))
    # A requested term always gets a row, even if it is out of vocabulary.
    assert (
        result_df.drop("term").dropna("all")
        if "term" in result_df.columns
        else result_df
    ).collect() == []


def test_every_sql_statement_has_a_plan():
    assert set(STATEMENTS) <= set(discover_plans())
