"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.support import LARGE_DATA_CONF, configured, write_tables
from wagelens import schemas
from wagelens.session import build_session

_FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Local Spark session with a large UTC offset to expose time zone dependencies."""
    overrides = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
        # Reduce planning and compilation overhead, which dominates across thousands of tiny jobs.
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": _FAST_JVM_OPTIONS,
        "spark.sql.ui.retainedExecutions": "5",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.codegen.cache.maxEntries": "5000",
    }
    session = build_session("local[8]", overrides)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of realistic tables with a few thousand rows."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Directory of realistic tables with a few hundred rows."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of skewed tables with blanks, boundary values and malformed CSV."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.generate_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def constant_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of a few jobs that differ only by id: zero variance, all category codes 0."""
    index_columns = [
        field.name
        for field in schemas.PREPARED_COLUMNS
        if field.name.endswith("_idx_num")
    ]
    constants = {
        "normalized_salary": 85200.4,
        "salary_source": "Original",
        "remote_allowed": 1.0,
    }
    jobs = [
        {"row_id": n, "job_id": n, **dict.fromkeys(index_columns, 0.0), **constants}
        for n in range(12)
    ]
    return write_tables(
        tmp_path_factory.mktemp("constant"), prepared_jobs=jobs, postings=jobs
    )


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Force the strategies for tables that are too large to broadcast, sort or solve at once."""
    with configured(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "as_if_huge"])
def any_size(request: pytest.FixtureRequest) -> None:
    """Parametrize the test over the small-table and large-table execution strategies."""
    if request.param == "as_if_huge":
        request.getfixturevalue("as_if_huge")
