import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from farehouse.operators.skew import HOT_KEY_SETTING
from farehouse.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a zone with DST, since results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(params=["whole", "sliced"])
def slicing(request, configure) -> str:
    """Run a test with the defaults, then with every key over 12 rows treated as a hot key."""
    if request.param == "sliced":
        configure({HOT_KEY_SETTING: 12})
    return request.param
