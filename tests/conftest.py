from contextlib import chdir

import pytest

from sitepulse.session import build_session, temporary_settings
from sitepulse.sources.deliveries import DeliveryStore
from tests import made_up_tables
from tests.support import get_sample_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # The test data spans a DST transition in this time zone, which must not affect results.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Start from a temp directory so that, as on a cluster, workers cannot import the package.
    with chdir(tmp_path_factory.mktemp("workers")):
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def many_partitions(spark):
    """Simulate large input by using many partitions, each with several Arrow batches."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture
def store(spark, tmp_path):
    return DeliveryStore(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return made_up_tables.write(
        tmp_path_factory.mktemp("odd"), made_up_tables.make_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return made_up_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, odd_tables):
    return odd_tables if request.param == "odd" else get_sample_data_dir("sf0.01")
