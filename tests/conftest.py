import os

import pytest

from offerloom.operators import joins
from offerloom.session import build_session
from tests.awkward import write_edge_case_tables
from tests.helpers import Dataset, settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def load_sample_dataset(name: str) -> Dataset:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {name}",
            pytrace=False,
        )
    return Dataset(os.path.join(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample():
    return load_sample_dataset("sf0.01")


@pytest.fixture(scope="session")
def large_sample():
    """Load a sample dataset large enough for model evaluation."""
    return load_sample_dataset("sf0.1")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return Dataset(str(data_dir))


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-input code paths on small inputs, with a session time zone far from UTC."""
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 10)
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "TILE_ROWS", 4)
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    ):
        yield
