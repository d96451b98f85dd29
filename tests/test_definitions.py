"""Tests that every job with an exact result matches its SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from latewatch.definitions import load_sql_definitions
from latewatch.operators import joins
from tests.support import assert_matches_definition, write_tables


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir):
    """Run the selected comparisons concurrently, since a single small job leaves most cores idle."""
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        # Treat every sampled key as hot, so both the hot and non-hot branches of each skew join receive rows.
        patch.setattr(joins, "HOT_KEY_ROWS", 1)
        patch.setattr(joins, "HOT_KEY_FILL", 0)
        yield {
            name: pool.submit(assert_matches_definition, spark, awkward_dir, name)
            for name in job_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", load_sql_definitions())
def test_job_matches_sql_definition_on_edge_case_tables(comparisons, name):
    assert comparisons[name].result().num_rows > 0


@pytest.fixture(scope="module")
def empty_dir(small_dir, tmp_path_factory):
    fact_tables = [
        "order_history",
        "scoring_requests",
        "gateway_calls",
        "audit_events",
        "log_lines",
        "score_disputes",
    ]
    return write_tables(
        small_dir, tmp_path_factory.mktemp("empty"), **dict.fromkeys(fact_tables, ())
    )


@pytest.mark.parametrize(
    "name",
    [
        "score_requests",
        "threshold_sweep",
        "partial_dependence",
        "model_store_roundtrip",
        "canary_scorecard",
    ],
)
def test_job_matches_sql_definition_on_empty_tables(spark, empty_dir, name):
    assert_matches_definition(spark, empty_dir, name)
