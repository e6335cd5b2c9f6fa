import os
import uuid
from pathlib import Path

import pytest

from kitwright import build_session
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "kitwright-tests",
        {
            # Use all cores, and retry a failed task once to mimic a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scattered(spark):
    """Return a session in a DST time zone, with partition coalescing off so even small inputs span many tasks."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd():
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def odd_dir(odd, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), odd)
