import os
from pathlib import Path

import pytest

from scansift.operators.baskets import INLINE_PORTS_SETTING
from scansift.operators.joins import BROADCAST_SETTING
from scansift.session import build_session, default_settings
from tests.made_up_tables import HEADER, START, make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.codegen.cache.maxEntries": "5000",
    }
    session = build_session("scansift-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write a dataset in which every table is empty except the models and the watchlist."""
    nonempty = ("port_centers", "bucket_centers", "port_watchlist")
    tables = {
        name: rows if name in nonempty else []
        for name, rows in make_edge_case_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(scope="session")
def blank_dir(tmp_path_factory) -> str:
    """Write a dataset with one scanner, line and report, with all nullable fields set to null."""
    lines = enumerate([HEADER, "1,,,,,,,,"], start=1)
    overrides = {
        "scanner_profiles": [{"scanner_id": 1}],
        "profile_feed": [{"report_id": 1, "scanner_id": 1, "sent_at": START}],
        "profile_lines": [
            {"file_name": "a", "line_no": n, "line": line} for n, line in lines
        ],
    }
    return write_tables(
        tmp_path_factory.mktemp("blank"), make_edge_case_tables() | overrides
    )


@pytest.fixture
def as_if_huge(spark):
    """Force large-data code paths: disable broadcasts, lookup inlining and partition coalescing."""
    settings = {
        BROADCAST_SETTING: "0",
        INLINE_PORTS_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with default_settings(spark, settings):
        yield
