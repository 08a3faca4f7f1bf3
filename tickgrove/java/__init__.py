"""Executor-side functions implemented in Java for speed, since they loop over every node of every tree.

The driver compiles the sources in this package with Janino, which ships with Spark, and adds them to the session as a
jar, so no JDK or build step is required. Janino supports neither lambdas nor generics.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
from functools import cache
from pathlib import Path
from weakref import WeakKeyDictionary
from zipfile import ZipFile

from py4j.java_gateway import JavaGateway, JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

# Maps each session that has the jar to the names of its registered UDFs.
_registered: WeakKeyDictionary[SparkSession, set[str]] = WeakKeyDictionary()


def call_java_udf(
    spark: SparkSession, class_name: str, return_type: DataType, *args: Column
) -> Column:
    """Call a Java UDF, registering it with the session on first use."""
    udf_name = f"tickgrove_{class_name}"
    if udf_name not in _registered.get(spark, ()):
        spark._jsparkSession.udf().register(
            udf_name,
            _new_instance(spark, class_name),
            _to_java_type(spark, return_type),
        )
        _registered[spark].add(udf_name)
    return F.call_function(udf_name, *args)


def map_partitions(class_name: str, df: DataFrame, schema: StructType) -> DataFrame:
    """Apply a ``MapPartitionsFunction`` to each partition."""
    spark = df.sparkSession
    return DataFrame(
        df._jdf.mapPartitions(
            _new_instance(spark, class_name), _row_encoder(spark, schema)
        ),
        spark,
    )


def map_groups(
    class_name: str, df: DataFrame, keys: list[str], sort_col: str, schema: StructType
) -> DataFrame:
    """Apply a ``FlatMapGroupsFunction`` to each group, with its rows sorted by ``sort_col``."""
    spark = df.sparkSession
    args = (
        _to_java_columns(spark, F.asc_nulls_last(sort_col)),
        _new_instance(spark, class_name),
        _row_encoder(spark, schema),
    )
    return DataFrame(_group_by_keys(df, keys).flatMapSortedGroups(*args), spark)


def cogroup(
    class_name: str,
    left_df: DataFrame,
    right_df: DataFrame,
    keys: list[str],
    sort_col: str,
    schema: StructType,
) -> DataFrame:
    """Cogroup two DataFrames by ``keys`` and apply a ``CoGroupFunction``, with the left rows sorted by ``sort_col``."""
    # Spark requires the key schemas of both sides to match, including nullability.
    nullable_keys = {key: F.expr(f"IF(true, {key}, NULL)") for key in keys}
    spark = left_df.sparkSession
    left_df = left_df.withColumns(nullable_keys)
    right_df = right_df.withColumns(nullable_keys)
    args = (
        _to_java_columns(spark, F.asc_nulls_last(sort_col)),
        _to_java_columns(spark),
        _new_instance(spark, class_name),
        _row_encoder(spark, schema),
    )
    return DataFrame(
        _group_by_keys(left_df, keys).cogroupSorted(
            _group_by_keys(right_df, keys), *args
        ),
        spark,
    )


def _group_by_keys(df: DataFrame, keys: list[str]) -> JavaObject:
    encoders = (
        _row_encoder(df.sparkSession, projection.schema)
        for projection in (df.select(keys), df)
    )
    return getattr(df.groupBy(keys)._jgd, "as")(*encoders)


def _row_encoder(spark: SparkSession, schema: StructType) -> JavaObject:
    return spark._jvm.org.apache.spark.sql.Encoders.row(_to_java_type(spark, schema))


def _to_java_type(spark: SparkSession, data_type: DataType) -> JavaObject:
    return spark._jvm.org.apache.spark.sql.types.DataType.fromJson(data_type.json())


def _to_java_columns(spark: SparkSession, *columns: Column) -> JavaObject:
    array = spark.sparkContext._gateway.new_array(
        spark._jvm.org.apache.spark.sql.Column, len(columns)
    )
    for i, column in enumerate(columns):
        array[i] = column._jc
    return array


def _new_instance(spark: SparkSession, class_name: str) -> JavaObject:
    """Instantiate a Java class, adding the jar to the session on first use so that executors can load it."""
    class_loader, jar_path = _compile(spark.sparkContext._gateway)
    if spark not in _registered:
        spark.sql(f'ADD JAR "{jar_path.as_uri()}"')
        _registered[spark] = set()
    return class_loader.loadClass(f"tickgrove.{class_name}").newInstance()


@cache
def _compile(gateway: JavaGateway) -> tuple[JavaObject, Path]:
    jvm = gateway.jvm
    resources = jvm.org.codehaus.commons.compiler.util.resource
    paths = sorted(Path(__file__).parent.glob("*.java"))
    sources = gateway.new_array(resources.Resource, len(paths))
    classes = jvm.java.util.HashMap()
    for i, path in enumerate(paths):
        sources[i] = resources.StringResource(path.name, path.read_text("utf-8"))
    compiler = jvm.org.codehaus.janino.Compiler()
    spark_loader = jvm.Thread.currentThread().getContextClassLoader()
    compiler.setIClassLoader(
        jvm.org.codehaus.janino.ClassLoaderIClassLoader(spark_loader)
    )
    compiler.setClassFileCreator(resources.MapResourceCreator(classes))
    compiler.compile(sources)

    temp_dir = Path(tempfile.mkdtemp(prefix="tickgrove-"))
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    # Use a unique name: Spark rejects duplicate jar names, and two threads may compile concurrently.
    jar_path = temp_dir / f"{temp_dir.name}.jar"
    with ZipFile(jar_path, "w") as archive:
        for name in classes.keySet().toArray():
            archive.writestr(name, classes[name])
    return (
        jvm.org.codehaus.commons.compiler.util.reflect.ByteArrayClassLoader(
            classes, spark_loader
        ),
        jar_path,
    )
