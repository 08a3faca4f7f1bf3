"""Intermediate tables on the cluster's shared storage, and broadcast join hints based on their measured size."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgrove.session import get_checkpoint_root, materialize
from tickgrove.sources.folders import Folder

BROADCAST_BYTES = 8 * 2**20

_LEAN_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
_FIELD_BYTES = 16

# Scratch tables hold mostly hashes, which don't benefit from dictionary encoding or high compression levels.
_QUICK_PARQUET = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": False,
}


class ScratchSpace:
    """Temporary tables scoped to one operator run. They are on shared storage, so they survive executor loss."""

    def __init__(self, folder: str) -> None:
        self._paths = (f"{folder}/{index}" for index in count())

    def save(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as a temporary Parquet table and read it back."""
        path = next(self._paths)
        with lean_settings(rows.sparkSession):
            rows.write.options(**_QUICK_PARQUET).parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def result(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows`` so that the result stays readable after the scratch tables are deleted."""
        with lean_settings(rows.sparkSession):
            return materialize(rows)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Yield a `ScratchSpace` in a new temporary folder that is deleted on exit."""
    with Folder(spark, get_checkpoint_root(spark)).temporary_subfolder() as folder:
        yield ScratchSpace(folder.uri())


def write_table(
    rows: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: str | None = None,
) -> None:
    """Write ``rows`` as Parquet with `lean_settings` applied."""
    with lean_settings(rows.sparkSession):
        rows.write.parquet(
            path, mode=mode, partitionBy=partition_by, compression="zstd"
        )


def is_broadcastable(df: DataFrame) -> bool:
    """Measure a materialized DataFrame with a flat schema and return whether it is small enough to broadcast."""
    variable_width_cols = [
        name for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    byte_lengths = (
        F.coalesce(F.octet_length(name), F.lit(0)) for name in variable_width_cols
    )
    row_bytes = sum(byte_lengths, F.lit(_FIELD_BYTES * len(df.columns)))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `is_broadcastable`; otherwise rely on a shuffle join, where AQE splits skewed keys."""
    return F.broadcast(df) if is_broadcastable(df) else df


@contextmanager
def lean_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily send small Arrow batches to Python and clean up shuffle files as each job ends."""
    original_conf = {key: spark.conf.get(key) for key in _LEAN_SETTINGS}
    try:
        for key, value in _LEAN_SETTINGS.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
