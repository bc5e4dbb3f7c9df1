import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests.messy_feeds import generate_messy_tables
from tests.support import write_tables
from viewloom.operators.ordered import SLICE_ROWS_SETTING
from viewloom.session import start_session
from viewloom.sources.lake import Lake
from viewloom.storage.tables import Table
from viewloom.storage.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session with a large UTC offset to expose time-zone-dependent results."""
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = start_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), "dev")


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"), "dev")


@pytest.fixture
def set_conf(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def override(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield override
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def tiny_slices(set_conf):
    """Lower the slice size so that any key with more than a few rows is treated as skewed."""
    set_conf(SLICE_ROWS_SETTING, "7")


@pytest.fixture
def fail_commit(monkeypatch):
    """Return a context manager that injects a failure before, or ``after``, ``table`` commits."""
    original_commit = Table.commit

    @contextmanager
    def inject_failure(table, after=False):
        def failing_commit(self, version):
            if self.location != table.location:
                return original_commit(self, version)
            if after:
                original_commit(self, version)
            raise OSError("the machine was lost")

        with monkeypatch.context() as patch:
            patch.setattr(Table, "commit", failing_commit)
            yield

    return inject_failure
