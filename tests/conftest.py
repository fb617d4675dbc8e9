import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from planara.session import TASK_ROWS, build_session
from tests.support.tables import ReferenceTables


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR that the queries are tested on",
    )
    parser.addoption(
        "--setting",
        action="append",
        default=[],
        help="a further Spark setting, as key=value",
    )


@pytest.fixture(scope="session")
def spark(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    overrides = dict(
        setting.split("=", 1) for setting in request.config.getoption("--setting", [])
    )
    session = build_session("planara-tests", settings=settings | overrides)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def folder(request: pytest.FixtureRequest) -> str:
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--tables", "sf0.01")
    )


@pytest.fixture(scope="session")
def plain(folder: str) -> ReferenceTables:
    return ReferenceTables(folder)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configure: Callable[[dict], None]) -> None:
    """Force the large-input code paths by disabling automatic broadcasts and lowering the row limit per task."""
    configure({TASK_ROWS: 20, "spark.sql.adaptive.autoBroadcastJoinThreshold": -1})


@pytest.fixture(params=["small", "huge"])
def at_any_size(request: pytest.FixtureRequest) -> None:
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
