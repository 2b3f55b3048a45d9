import os
from pathlib import Path

import pytest

from wardlens.models import boosting
from wardlens.session import build_session

pytest.register_assert_rewrite("tests.helpers")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with DST. Results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def sample_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def tiny_dir():
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return sample_data_dir("sf0.1")


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def fragmented(configure):
    """Simulate a large dataset by splitting rows across many partitions and tiny Arrow batches."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "3")


@pytest.fixture
def fitted_widths(monkeypatch):
    """Record the partition count of each tree model fit, allowing as few as one stay per task."""
    original_fit = boosting.TrainingSet.fit
    partition_counts = []

    def fit_spy(train, settings):
        partition_counts.append(len(train.examples.inputFiles()))
        return original_fit(train, settings)

    monkeypatch.setattr(boosting, "STAYS_PER_TASK", (1, 10_000))
    monkeypatch.setattr(boosting.TrainingSet, "fit", fit_spy)
    return partition_counts
