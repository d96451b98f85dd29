import os
from pathlib import Path

import pytest

from latewatch.catalog import get_registered_jobs
from latewatch.session import build_session
from latewatch.sources.tables import Tables
from tests.awkward_tables import write_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone far from UTC to expose results that depend on the session time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(autouse=True)
def no_model_overrides(monkeypatch):
    for name in ("MODEL_PATH", "MODEL_VERSION", "ENVIRONMENT"):
        monkeypatch.delenv(name, raising=False)


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(small_dir, folder)
    return str(folder)


@pytest.fixture(scope="session")
def models(spark, small_dir):
    """Return the current and candidate models."""
    return list(Tables(spark, small_dir).current_and_candidate().values())


@pytest.fixture
def expect(spark, small_dir, tmp_path):
    """Return a helper that runs a job with every fact table row duplicated and checks its output, ignoring order."""

    def normalize(value):
        return (
            tuple(value)
            if isinstance(value, list)
            else round(value, 9) if isinstance(value, float) else value
        )

    def assert_job_output(name, expected, **tables):
        fact_tables = {
            "order_history",
            "scoring_requests",
            "gateway_calls",
            "audit_events",
            "log_lines",
        }
        input_tables = {
            table: rows * (2 if table in fact_tables else 1)
            for table, rows in tables.items()
        }
        data_dir = write_tables(small_dir, tmp_path, **input_tables)
        rows = (
            record.values()
            for record in get_registered_jobs()[name](spark, data_dir)
            .toArrow()
            .to_pylist()
        )
        actual = [tuple(map(normalize, row)) for row in rows]
        assert (set(actual), len(actual)) == (set(expected), len(expected))

    return assert_job_output
