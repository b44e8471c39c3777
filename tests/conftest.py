import os
from pathlib import Path

import pytest

from broadsheet.session import build_session
from tests.awkward_site import write_site

SPARK_CONF = {
    # Allow two attempts per task, so that tests can fail a task and verify the retry.
    "spark.master": "local[8,2]",
    "spark.default.parallelism": "3",
    "spark.sql.shuffle.partitions": "3",
    "spark.ui.showConsoleProgress": "false",
    # Far from the site's time zone, to expose any dependence on the session time zone.
    "spark.sql.session.timeZone": "America/Los_Angeles",
    # Fail on a missing join condition instead of computing a Cartesian product.
    "spark.sql.crossJoin.enabled": "false",
    # The remaining settings tune the JVM for thousands of small jobs.
    "spark.buffer.pageSize": "1m",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -Xmn600m -XX:MetaspaceSize=512m "
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "20",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("broadsheet tests", SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_site(spark, tmp_path_factory) -> str:
    return write_site(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
