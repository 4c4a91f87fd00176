"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from nextread.operators.encoders import HashingEncoder
from nextread.plans.workspace import Workspace
from nextread.runtime import SESSION_SETTINGS
from nextread.settings import Settings
from tests.shop import odd_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session that retries failed tasks once and uses a non-UTC time zone to expose time zone bugs."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config(map=SESSION_SETTINGS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.default.parallelism", "3")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the folder containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_shop(data_dir: Path) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def larger_shop(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd_shop"), odd_tables())


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty_shop"),
        {name: rows[:0] for name, rows in odd_tables().items()},
    )


@pytest.fixture
def all_shops(sample_shop: str, odd_shop: str, empty_shop: str) -> list[str]:
    return [sample_shop, odd_shop, empty_shop]


@pytest.fixture(params=["sample_shop", "odd_shop", "empty_shop"])
def any_shop(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def open_workspace(
    spark: SparkSession, odd_shop: str, tmp_path: Path
) -> Callable[..., Workspace]:
    """Return a workspace factory for the edge-case dataset, with a separate output folder per test.

    Keyword arguments override the default settings.
    """
    defaults = {
        "source": odd_shop,
        "output": str(tmp_path / "output"),
        "encoder": HashingEncoder(),
    }
    return lambda **overrides: Workspace(spark, Settings(**defaults | overrides))


@pytest.fixture
def plans(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of every DataFrame written, checkpointed or collected during a test."""
    captured_plans, df_cls = [], type(spark.range(0))

    def capture_plan(action: Callable) -> Callable:
        def wrapper(df: DataFrame, *args):
            captured_plans.append(
                spark._jvm.PythonSQLUtils.explainString(
                    df._jdf.queryExecution(), "formatted"
                )
            )
            return action(df, *args)

        return wrapper

    monkeypatch.setattr(df_cls, "write", property(capture_plan(df_cls.write.fget)))
    for name in ("checkpoint", "toArrow", "collect"):
        monkeypatch.setattr(df_cls, name, capture_plan(getattr(df_cls, name)))
    return captured_plans
