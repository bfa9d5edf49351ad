from __future__ import annotations

from contextlib import contextmanager

import pytest

from retail_star.session import build_session
from retail_star.sources.folders import Folder
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with DST to expose accidental conversions of timezone-naive timestamps.
    settings = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow two attempts per task, because the tests cover task retries.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(configure):
    """Disable automatic broadcast joins and partition coalescing so small inputs get the query plans of large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a context manager that simulates a crash just before the named stored table commits a new version."""

    @contextmanager
    def simulate_crash(table_name):
        original_create_text = Folder.create_text

        def create_text_or_fail(folder, name, text):
            if f"/{table_name}/" in folder.path:
                raise InterruptedError("stopped by the test")
            original_create_text(folder, name, text)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Folder, "create_text", create_text_or_fail)
            yield

    return simulate_crash
