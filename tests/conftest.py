"""Local SparkSession fixture shared by all tests."""

import pytest

from tagtide.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session that retries failed tasks and uses a DST time zone to expose time-zone-dependent results."""
    spark_conf = {
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        # Tests run many short jobs, which finish before the optimizing JIT compiler would pay off.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("tagtide tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()
