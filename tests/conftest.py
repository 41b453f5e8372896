import os
from pathlib import Path

import pytest

from opsloom.operators.ordered import MIN_SLICE_ROWS_SETTING
from opsloom.session import build_session, settings
from tests.support import InputTables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": (
                "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
            ),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Reduce file creation, which accounts for much of the runtime on small inputs.
            "spark.shuffle.sort.bypassMergeThreshold": "1",
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
            ),
            # A zone with DST and a half-hour offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data():
    """Return the directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def inputs(spark, tmp_path):
    """Provide an empty directory for input tables."""
    return InputTables(tmp_path / "inputs")


@pytest.fixture
def out(tmp_path):
    """Return an output directory path that does not exist yet."""
    return str(tmp_path / "out")


@pytest.fixture
def tiny_slices(spark):
    """Lower the minimum slice size so that small test inputs trigger hot-key handling."""
    with settings(spark, {MIN_SLICE_ROWS_SETTING: "1"}):
        yield
