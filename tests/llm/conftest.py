"""Use fewer shuffle partitions, since these tests launch many Python tasks on a few rows each."""

import pytest


@pytest.fixture(scope="package")
def spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session
