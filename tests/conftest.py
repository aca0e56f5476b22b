import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from gaugeline.session import CHECKPOINT_DIR_KEY, build_session
from tests.awkward import write_edge_case_tables
from tests.rig import StreamHarness


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the session time zone, so use one with an unusual offset.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("gaugeline tests", os.cpu_count(), settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Directory containing the recorded tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(test_data: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory containing the medium-sized recorded tables plus edge-case rows."""
    data_dir = tmp_path_factory.mktemp("tables")
    write_edge_case_tables(test_data / "sf0.01", data_dir)
    return str(data_dir)


@pytest.fixture
def rig(spark: SparkSession, tmp_path: Path) -> Iterator[StreamHarness]:
    yield StreamHarness(spark, tmp_path)
    for query in spark.streams.active:
        query.stop()
