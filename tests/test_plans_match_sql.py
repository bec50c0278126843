"""Tests that every plan matches its reference SQL, where it has one, and handles empty input."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from aneroid.plans import sql
from aneroid.plans.catalog import PLANS
from tests.support import LARGE_DATA_CONF, assert_matches_sql, write_inputs

RESULTS_PAGE = Path(__file__).parents[1] / "docs" / "results.md"


@pytest.fixture(scope="module")
def folders(samples, awkward_dir, tmp_path_factory):
    """Map each dataset name to its input directory."""
    empty_dir = write_inputs(tmp_path_factory.mktemp("empty"))
    return {
        "sample": str(samples / "sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future for each selected test case. Query planning dominates on small data, so cases run concurrently.

    The edge-case dataset ("awkward") uses the large-data strategies: broadcasts are disabled and hot keys are split.
    """

    def run_plan(tables, name):
        session = spark.newSession()
        for key, value in LARGE_DATA_CONF.items() if tables == "awkward" else ():
            session.conf.set(key, value)
        return PLANS[name](session, folders[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["tables"], case["name"]): pool.submit(run_plan, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sql.list_plan_names())
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_plan_matches_reference_sql(results, folders, tables, name):
    assert_matches_sql(results[tables, name].result(), name, folders[tables])


@pytest.mark.parametrize("name", PLANS)
@pytest.mark.parametrize("tables", ["empty"])
def test_empty_input_returns_no_rows(results, tables, name):
    assert results[tables, name].result().num_rows == 0


@pytest.mark.parametrize("name", PLANS)
@pytest.mark.parametrize("tables", ["empty"])
def test_output_schema_matches_docs(results, tables, name):
    schema = from_arrow_schema(
        results[tables, name].result().schema, prefer_timestamp_ntz=True
    )
    columns = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )
    assert (
        f"| `{name}` | {columns} |"
        in RESULTS_PAGE.read_text(encoding="utf-8").splitlines()
    )
