"""One local Spark session for all tests."""

from __future__ import annotations

import tempfile

import pytest

from sluice.session import build_session


@pytest.fixture(scope="session")
def spark():
    # Catalog tables made by tests go to a fresh temporary folder.
    catalog = tempfile.mkdtemp(prefix="sluice-catalog-")
    session = build_session("local[4]", app_name="sluice-tests", shuffle_partitions=8,
                            extra={"spark.sql.warehouse.dir": catalog})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
