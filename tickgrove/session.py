"""Spark session setup and helpers for materializing intermediate results in the shared checkpoint directory."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickgrove.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Most joins here feed an aggregation on the join key; without this, AQE won't split their skewed partitions.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Long-running streams create checkpoints in every micro-batch, which would otherwise accumulate.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # There are no session-specific classes, and looking them up slows every compilation on the executors.
    "spark.sql.artifact.isolation.enabled": "false",
    # A single feature plan generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column operation makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. None of the settings affect results."""
    builder = SparkSession.builder.appName("tickgrove").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if _is_local_master(spark) and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    return spark


def get_partition_count(spark: SparkSession, per_core: int = 1) -> int:
    """Return a partition count for stages that are expensive despite small inputs, which AQE would coalesce."""
    return max(
        int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)),
        per_core * spark.sparkContext.defaultParallelism,
    )


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, setting it if needed. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not _is_local_master(spark):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
        root = tempfile.mkdtemp(prefix="tickgrove-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so that the result survives executor loss."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_bucketed(rows: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Materialize ``rows`` as ``num_buckets`` files bucketed by ``key``, so grouping by it needs no further shuffle."""
    spark = rows.sparkSession
    table_name = f"tickgrove_buckets_{uuid.uuid4().hex}"
    path = Folder(spark, new_shared_path(spark, "buckets")).uri()
    rows.repartition(num_buckets, key).write.bucketBy(num_buckets, key).saveAsTable(
        table_name, "parquet", path=path
    )
    bucketed_df = spark.table(table_name)
    # Dropping an external table keeps its files, and the DataFrame has already resolved them.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


@contextmanager
def partitioned_copy(rows: DataFrame, column: str) -> Iterator[DataFrame]:
    """Yield a copy of ``rows`` partitioned by ``column`` to enable partition pruning. It is deleted on exit."""
    spark = rows.sparkSession
    with Folder(spark, get_checkpoint_root(spark)).temporary_subfolder() as temp_folder:
        path = f"{temp_folder.uri()}/rows"
        rows.write.partitionBy(column).parquet(path)
        yield spark.read.load(
            path,
            "parquet",
            rows.schema,
            ignoreCorruptFiles=False,
            ignoreMissingFiles=False,
        )


def _is_local_master(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
