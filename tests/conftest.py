"""Shared pytest fixtures for the Spark session and input datasets."""

import pytest

from lokerlens.rules import RuleCatalog
from lokerlens.session import build_session
from tests import awkward, support

GENERATED_DATASETS = ("awkward", "empty")


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01,awkward,empty",
        help="sub-folders of TEST_DATA_DIR, or built ones, on which whole queries are compared",
    )


def pytest_generate_tests(metafunc):
    if "folder" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--tables").split(",")
        metafunc.parametrize("folder", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return support.write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return support.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def folder(request):
    """Return the input folder for each dataset selected by ``--tables``."""
    if request.param in GENERATED_DATASETS:
        return request.getfixturevalue(f"{request.param}_folder")
    return support.get_sample_dir(request.param)


@pytest.fixture(scope="session")
def rules(spark):
    return RuleCatalog(spark, support.get_sample_dir("sf0.001"))


@pytest.fixture
def many_tasks(spark):
    """Simulate large tables by using many shuffle partitions and disabling auto-broadcast joins."""
    with support.settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "13",
        },
    ):
        yield
