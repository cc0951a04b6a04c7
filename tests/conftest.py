import pytest

from counterflow.session import build_session, temporary_settings
from tests.rough_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with DST to catch unintended time zone conversions of wall-clock timestamps.
    settings = {
        "spark.sql.session.timeZone": "Europe/Zurich",
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "3g",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def spread_out(spark):
    """Disable partition coalescing and auto-broadcast joins so that small inputs exercise large-input code paths."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("rough")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture
def many_files(monkeypatch):
    """Force the code paths for large file counts by setting the threshold to zero."""
    monkeypatch.setattr("counterflow.sinks.small_files.MANY_FILES", 0)
