"""Shared fixtures: one local Spark session, the test-data folder and a writer of tiny tables."""

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from landspark.session import build_session
from small_tables import INFRA_SCHEMA, PLOTS_SCHEMA, UPLOADS_SCHEMA


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    s = build_session("local[4]", 4, app="landspark-tests", driver_memory="4g", scan_tasks=4)
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def tables(spark, tmp_path):
    """Write small tables (lists of tuples) as Parquet under a fresh folder; return the folder."""

    def write(**rows):
        schemas = {"plots": PLOTS_SCHEMA, "infra_features": INFRA_SCHEMA, "plot_uploads": UPLOADS_SCHEMA}
        for name, schema in schemas.items():
            data = rows.get(name, [])
            spark.createDataFrame(data, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write
