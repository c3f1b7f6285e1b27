from __future__ import annotations

import os
from contextlib import contextmanager

import pytest

from ledgersift import build_session
from ledgersift.sources.folders import Folder
from tests.ledgers import make_edge_case_tables, write_dataset
from tests.running import LARGE_SCALE_CONF


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    return session


def _sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, object]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def large_plans(configure):
    configure(LARGE_SCALE_CONF)


@pytest.fixture(params=["sample", "odd"])
def data_dir(request) -> str:
    """Provide the sample dataset with default plans, then the edge-case dataset with large-scale plans."""
    if request.param == "sample":
        return request.getfixturevalue("small_dir")
    request.getfixturevalue("large_plans")
    return request.getfixturevalue("odd_dir")


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Return a context manager that injects and expects a failure on the first write whose path contains a substring.

    The failure occurs after the data files are written but before the commit becomes visible.
    """

    @contextmanager
    def inject_failure(path_substring: str):
        original_write_text = Folder.write_text

        def failing_write_text(folder: Folder, *args: str) -> None:
            if path_substring in folder.path:
                raise OSError("stopped by the test")
            original_write_text(folder, *args)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Folder, "write_text", failing_write_text)
            yield

    return inject_failure
