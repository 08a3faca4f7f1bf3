from __future__ import annotations

import os
from contextlib import chdir
from pathlib import Path

import pytest

from tests.made_up import make_dirty_feeds, write_feeds
from tickgrove.session import build_session
from tickgrove.sources.feeds import Feeds
from tickgrove.sources.folders import Folder
from tickgrove.sources.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny stages, for which the optimizing JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.ui.explainMode": "simple",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    # Start Spark outside the repository so that, as on a cluster, Python workers can't import the package from the cwd.
    with chdir(tmp_path_factory.mktemp("workers")):
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001").resolve())


@pytest.fixture(scope="session")
def larger_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01").resolve())


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_feeds(tmp_path_factory.mktemp("odd"), **make_dirty_feeds())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def odd(spark, odd_dir) -> Feeds:
    return Feeds(spark, odd_dir)


@pytest.fixture
def make_feeds(spark, tmp_path_factory):
    """Return a factory that builds feeds from lists of rows keyed by table name. Omitted tables are empty."""
    return lambda **tables: Feeds(
        spark, write_feeds(tmp_path_factory.mktemp("feeds"), **tables)
    )


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def set_conf(spark):
    """Override Spark session settings for the duration of a test."""
    original_conf = {}

    def override(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def uncoalesced(set_conf) -> None:
    """Disable AQE partition coalescing so that tiny shuffles span several partitions, as large ones do."""
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Inject one failure per named table, after its data files are written but before the commit."""
    tables_to_fail, publish = set(), Folder.publish

    def publish_or_fail(folder: Folder, name: str, text: str) -> None:
        table = folder.uri().split("/")[-2]
        if table in tables_to_fail:
            tables_to_fail.remove(table)
            raise InterruptedError(f"stopped in {table}")
        publish(folder, name, text)

    monkeypatch.setattr(Folder, "publish", publish_or_fail)
    return lambda *tables: tables_to_fail.update(tables)
