from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.awkward import write_edge_case_tables
from tests.support import LOW_MEMORY_CONF
from trailmesh import workspace
from trailmesh.sources import schemas


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a time zone with DST to expose unintended conversions of naive timestamps.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    if not session.conf.get(workspace.CHECKPOINT_SETTING, None):
        session.conf.set(
            workspace.CHECKPOINT_SETTING, str(tmp_path_factory.mktemp("shared"))
        )
    workspace.get_shared_folder(session)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR must name the folder that holds sf0.01 and sf0.1")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path of a dataset with enough trips to evaluate model quality."""
    return get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that sets Spark session config for one test. The keys are unset on teardown."""
    overridden_keys = []

    def set_conf(key: str, value: object) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def cramped(configure: Callable[[str, object], None]) -> None:
    for key, value in LOW_MEMORY_CONF.items():
        configure(key, value)


@pytest.fixture(params=["roomy", "cramped"])
def any_limits(request: pytest.FixtureRequest) -> None:
    if request.param == "cramped":
        request.getfixturevalue("cramped")


@pytest.fixture
def make_fixes(spark: SparkSession) -> Callable[[list[tuple]], DataFrame]:
    """Return a DataFrame factory for ``(tid, oid, lon, lat, ts)`` rows. Integer coordinates are cast to float."""

    def create_fixes_df(rows: list[tuple]) -> DataFrame:
        typed_rows = [
            (tid, oid, *(None if v is None else float(v) for v in (lon, lat)), ts)
            for tid, oid, lon, lat, ts in rows
        ]
        return spark.createDataFrame(typed_rows, schemas.FIX).checkpoint()

    return create_fixes_df
