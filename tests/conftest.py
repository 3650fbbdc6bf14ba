"""Shared fixtures for the Spark session and sample datasets."""

import os
from pathlib import Path

import pytest

from patronage.runtime import CHECKPOINT_DIR_KEY, session_builder
from tests.shop import make_edge_case_shop, make_realistic_shop, line, write_shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with daylight saving to expose time zone dependence."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        session_builder("patronage-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        .config(CHECKPOINT_DIR_KEY, str(tmp_dir / "shared"))
        .config("spark.ui.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.log.level", "ERROR")
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the sample data root, or skip if unset. Tests that build their own rows do not need it."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_root) -> str:
    """Return the path to a dataset with about 200 customers."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    """Return the path to a dataset with about 2,000 customers."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write a dataset of edge-case rows and boundary timestamps."""
    return write_shop(tmp_path_factory.mktemp("awkward"), make_edge_case_shop())


@pytest.fixture(scope="session")
def lifelike(tmp_path_factory) -> str:
    """Write the edge-case dataset plus 1,500 customers with known model parameters."""
    return write_shop(tmp_path_factory.mktemp("lifelike"), make_realistic_shop(1500))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Write a dataset of empty tables."""
    return write_shop(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def uniform(tmp_path_factory) -> str:
    """Write a dataset of three customers with identical purchases, so every variance is 0."""
    lines = [
        line(f"{day}{customer_id}", customer_id, day)
        for customer_id in "abc"
        for day in (0, 10, 40)
    ]
    return write_shop(
        tmp_path_factory.mktemp("uniform"),
        make_edge_case_shop() | {"invoice_lines": lines},
    )
