"""Model registry: every version of each ticker's trees, and an index with each version's validation result.

A model is validated once, from its stored trees, and is considered registered only once it is in the index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgrove.operators.models import (
    MODEL_KEY,
    ModelRegistry,
    build_model_index,
    get_latest_models,
)
from tickgrove.operators.watchlists import TickerFilter, all_tickers
from tickgrove.schemas import FEEDS, STORE_SCHEMAS
from tickgrove.session import materialize
from tickgrove.sources.store import Store
from tickgrove.sources.tables import Table

_IMPORT_COMMIT_NAME = "import"


def add_models(store: Store, trees: DataFrame, commit_name: str) -> DataFrame:
    """Store and validate new models, once per ``commit_name``, and return their stored trees."""
    store.models.append(trees, commit_name)
    _index(store, commit_name)
    return store.models.read_written(commit_name)


def save_models(store: Store, trees: DataFrame) -> None:
    """Add models, from any number of runs, that are not yet in the registry. Corrupt models are stored and flagged."""
    new_trees = trees.join(
        store.models.read().select(*MODEL_KEY).distinct(), MODEL_KEY, "left_anti"
    )
    if not new_trees.isEmpty():
        store.models.append(
            new_trees, f"{_IMPORT_COMMIT_NAME}-{store.models.version()}"
        )
    # An earlier import may have been interrupted after writing its trees but before indexing them.
    for commit in store.models.named(f"{_IMPORT_COMMIT_NAME}-*"):
        _index(store, commit.name)


def load_registry(store: Store) -> ModelRegistry:
    """Load all model versions in the store."""
    return ModelRegistry(store.models_index.read(), store.models.read())


def load_models(spark: SparkSession, path: str) -> DataFrame:
    """Load all trees from a store's ``models`` folder or from plain Parquet with the same schema."""
    table = Table(spark, path, FEEDS["forest_trees"])
    return (
        table.read()
        if table.exists()
        else spark.read.schema(table.schema).parquet(path)
    )


def load_latest_models(
    spark: SparkSession, path: str, ticker_filter: TickerFilter = all_tickers
) -> ModelRegistry:
    """Load each ticker's latest model. The scan skips fully superseded runs, which are the majority.

    For a store, the index supplies the latest versions and their validation results without reading any trees.
    Models in plain Parquet are validated on load.
    """
    trees = ticker_filter(load_models(spark, path))
    index_table = Table(
        spark, f"{path.rstrip('/')}_index", STORE_SCHEMAS["models_index"]
    )
    is_indexed = index_table.version() > 0
    versions = ticker_filter(index_table.read()) if is_indexed else trees
    latest_runs = versions.groupBy("ticker").agg(F.max("run_seq").alias("run_seq"))
    trees = trees.filter(
        F.col("run_seq").isin(latest_runs.agg(F.collect_set("run_seq")).first()[0])
    )
    return ModelRegistry(
        (
            get_latest_models(versions)
            if is_indexed
            else materialize(build_model_index(get_latest_models(trees)))
        ),
        trees,
    )


def _index(store: Store, commit_name: str) -> None:
    if not store.models_index.has(commit_name):
        store.models_index.append(
            build_model_index(store.models.read_written(commit_name)), commit_name
        )
