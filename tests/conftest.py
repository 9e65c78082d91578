import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from gristwork.limits import BROADCAST_BYTES, KEY_ROWS, Limit
from gristwork.session import build_session
from tests.helpers import write_dataset
from tests.odd_rows import TABLES


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "tests", cores=4, conf={"spark.driver.memory": "4g", "spark.log.level": "ERROR"}
    )
    # Disable AQE coalescing so tiny test inputs span multiple partitions, as large inputs do.
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("odd"), **TABLES)


@pytest.fixture
def configure(spark):
    """Override a limit or Spark setting for the duration of one test."""
    original_conf = {}

    def set_conf(setting: Limit | str, value) -> None:
        key = setting.key if isinstance(setting, Limit) else setting
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, configure) -> None:
    """Run a test with broadcast joins, then with the salted joins used for lookups too large to broadcast."""
    if request.param == "salted":
        configure(BROADCAST_BYTES, 0)
        configure(KEY_ROWS, 5)
