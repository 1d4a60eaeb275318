import os
from pathlib import Path

import pytest

from tests.awkward import LARGE_DATA_CONF, write_edge_case_folder
from tillbook.session import build_session, temporary_settings
from tillbook.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tillbook-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_folder(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def as_if_large(spark):
    with temporary_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test twice: with the default Spark config and with the ``as_if_large`` config."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
