import os
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.sample_tables import write_sample_tables
from vicinage import Namespace, get_session, settings
from vicinage.settings import Setting

# Low thresholds let a few hundred rows exercise the code paths designed for billions.
TIGHT_LIMITS = {
    settings.BROADCAST_BYTES: 0,
    settings.TILE_ROWS: 64,
    settings.DIRECT_ROWS: 8,
    settings.JOIN_CELL_ROWS: 8,
    settings.HOT_KEY_ROWS: 5,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # Tests read shuffle metrics right after a job, so the metrics must update immediately.
        "spark.ui.liveUpdate.period": "0",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Results must not depend on the time zone. This one has a half-hour UTC offset and a DST transition in March.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = get_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def even_dir(tmp_path_factory) -> str:
    """Symlink the sf0.1 dataset, exposing its unclustered vector tables under both their own and the standard names."""
    folder = tmp_path_factory.mktemp("even")
    standard_tables = ["vec_collections", "vec_records", "knn_requests"]
    for table in Path(os.environ["TEST_DATA_DIR"], "sf0.1").glob("*.parquet"):
        source = (
            table.with_stem(f"even_{table.stem.partition('_')[2]}")
            if table.stem in standard_tables
            else table
        )
        (folder / table.name).symlink_to(source)
    return str(folder)


@pytest.fixture(scope="session")
def sample_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("sample")
    write_sample_tables(folder)
    return str(folder)


@pytest.fixture
def namespace(spark, tmp_path) -> Namespace:
    return Namespace(spark, str(tmp_path / "namespace"))


@contextmanager
def configured(
    spark: SparkSession, values: Mapping[Setting | str, object]
) -> Iterator[None]:
    """Temporarily set library limits or Spark options, unsetting them on exit."""
    overrides = {
        getattr(setting, "key", setting): value for setting, value in values.items()
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in overrides:
            spark.conf.unset(key)


def with_tight_limits(spark: SparkSession) -> AbstractContextManager:
    return configured(spark, TIGHT_LIMITS)


@pytest.fixture
def tight_limits(spark) -> Iterator[None]:
    with with_tight_limits(spark):
        yield


@pytest.fixture(params=["default limits", "tight limits"])
def any_limits(request) -> None:
    if request.param == "tight limits":
        request.getfixturevalue("tight_limits")
