"""Shared SparkSession and test data fixtures."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.support import sample_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.local.dir", str(tmp_path_factory.mktemp("local")))
        # Results must not depend on the session time zone, so test with one that observes DST.
        .config("spark.sql.session.timeZone", "Europe/Berlin")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark) -> Iterator[None]:
    """Disable AQE partition coalescing so small shuffles use multiple tasks, as large ones do."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)


@pytest.fixture(scope="session")
def sample() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def small_sample() -> str:
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_rows(spark, tmp_path_factory) -> str:
    return awkward.write_data_dir(tmp_path_factory.mktemp("awkward"), awkward.TABLES)


@pytest.fixture(scope="session")
def no_rows(spark, tmp_path_factory) -> str:
    return awkward.write_data_dir(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def plain_delivery(tmp_path_factory) -> tuple[str, str]:
    """Write message and category CSVs with 40 synthetic rows: water for even ids, fire for odd."""
    texts = ("Need water here", "Big fire here")
    categories = ("water", "fire")
    files = {
        "messages.csv": ["id,message,source_text,genre"],
        "categories.csv": ["id,categories"],
    }
    for row_id in range(40):
        files["messages.csv"].append(f"{row_id},{texts[row_id % 2]},,sms")
        files["categories.csv"].append(
            f"{row_id},related-1;storm-0;{categories[row_id % 2]}-1"
        )
    data_dir = tmp_path_factory.mktemp("delivery")
    for name, lines in files.items():
        (data_dir / name).write_text("\n".join(lines))
    return str(data_dir / "messages.csv"), str(data_dir / "categories.csv")
