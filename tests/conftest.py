"""Fixtures shared by all tests. `TEST_DATA_DIR` names the folder that holds the sample tables sf0.001 and sf0.01."""

import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from aneroid.session import build_session
from aneroid.sources.filesystem import Folder
from aneroid.warehouse import Warehouse
from tests.awkward import make_edge_case_tables
from tests.support import LARGE_DATA_CONF, SimulatedJobFailure, write_inputs


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """A local SparkSession with task retries. Its time zone observes DST, to expose unintended timestamp shifts."""
    session = build_session(
        "aneroid-tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Chicago",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """The root folder of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A folder containing the edge-case tables from `tests.awkward`."""
    return write_inputs(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request: pytest.FixtureRequest, samples: Path, awkward_dir: str) -> str:
    """The input folder, parametrized over the sample and edge-case datasets."""
    return str(samples / "sf0.01") if request.param == "sample" else awkward_dir


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """An empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """A function that overrides a Spark config value for the duration of the test."""
    original_conf: dict[str, str | None] = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_for_large_data(setting: Callable[[str, object], None]) -> None:
    """Simulate large inputs: disable automatic broadcast joins and partition coalescing, and split hot keys."""
    for name, value in LARGE_DATA_CONF.items():
        setting(name, value)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture
def stopped_before_commit() -> Callable[..., AbstractContextManager]:
    """A context manager that injects a worst-case failure: after the data is written, just before the n-th commit."""
    return lambda number=1: _fail_at_commit(number, takes_effect=False)


@pytest.fixture
def stopped_after_commit() -> Callable[[], AbstractContextManager]:
    """A context manager that injects a failure after the first commit succeeds but before it is acknowledged."""
    return lambda: _fail_at_commit(1, takes_effect=True)


@contextmanager
def _fail_at_commit(number: int, takes_effect: bool) -> Iterator[None]:
    original_publish = Folder.publish_text
    commit_counter = count(1)

    def publish_or_fail(folder: Folder, name: str, text: str) -> bool:
        if next(commit_counter) < number:
            return original_publish(folder, name, text)
        if takes_effect:
            original_publish(folder, name, text)
        raise SimulatedJobFailure("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Folder, "publish_text", publish_or_fail)
        yield
