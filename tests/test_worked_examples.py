"""Check job output against hand-calculated expected results."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.odd_tables import write_tables
from tests.support import assert_rows_equal
from tests.worked_examples import EXAMPLES
from tripflow.catalog import queries


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples in a thread pool and yield their futures, keyed by job name."""

    def run_example(name, folder):
        return (
            queries()[name](spark, write_tables(folder, EXAMPLES[name].tables))
            .filter(EXAMPLES[name].where)
            .collect()
        )

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
            for name in names
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    assert_rows_equal(results[name].result(), EXAMPLES[name].expected)
