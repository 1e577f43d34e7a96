import os
import shutil
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import samples
from tillhouse.plans.models import Models
from tillhouse.session import build_session
from tillhouse.sources.warehouse import Warehouse

# The tests run thousands of very short jobs, each with its own generated code.
JVM_OPTIONS = "-XX:+UseParallelGC -Xmn700m -XX:ReservedCodeCacheSize=512m"


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("odd"), **samples.generate_dirty_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def built(
    spark: SparkSession, odd_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> Models:
    """A full build over the dirty tables, shared across tests. Treat it as read-only."""
    return Models.over(spark, odd_dir, str(tmp_path_factory.mktemp("built"))).build()


@pytest.fixture
def models(spark: SparkSession, odd_dir: str, built: Models, tmp_path: Path) -> Models:
    """A copy of the full build that a test may modify."""
    root = shutil.copytree(built.warehouse.root, tmp_path / "copy")
    return Models.over(spark, odd_dir, str(root))
