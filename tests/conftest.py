import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from callworthy.models.base import TrainingSet
from callworthy.operators import joins
from callworthy.queries import inputs
from callworthy.sources.warehouse import Warehouse
from tests import builders


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.crossJoin.enabled", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_training_set(spark, tmp_path_factory) -> TrainingSet:
    """Build a five-fold training set from a few hundred synthetic contacts."""
    input_dir = builders.append_rows(
        tmp_path_factory.mktemp("contacts"), contacts=builders.make_random_contacts(450)
    )
    return TrainingSet.of(inputs.load_encoded_features(spark, input_dir))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark, monkeypatch) -> Iterator[None]:
    """Force the large-table code paths by disabling partition coalescing, literal inlining and broadcast joins."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "TINY_ROWS", 0)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
