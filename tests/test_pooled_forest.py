"""Test the pooled forest against MLlib's RandomForestRegressor, using synthetic data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from tickgrove.operators import pooled_forest
from tickgrove.operators.forest import ForestSettings
from tickgrove.operators.pooled_forest import POOLED_FOREST, fit_pooled_forest
from tickgrove.schemas import FEATURES, HORIZONS, TARGETS
from tickgrove.session import materialize


def make_synthetic_rows(spark, size, num_partitions=1):
    rng = np.random.default_rng(size)
    features = rng.normal(size=(len(FEATURES), size))
    features[0], features[1], features[2] = 1, features[1].round(), features[2].clip(0)
    targets = (rng.standard_t(3, size=(2, size)) + features[1:3] * features[4:6]) / 100
    pdf = pd.DataFrame(
        {
            "id": range(size),
            **dict(zip([*FEATURES, *TARGETS], np.vstack([features, targets]))),
        }
    )
    return materialize(
        spark.createDataFrame(pdf)
        .repartition(num_partitions, "id")
        .sortWithinPartitions("id")
    )


@pytest.mark.parametrize(
    ("size", "partitions", "settings"),
    [
        (25, 1, ForestSettings(3, max_depth=7, min_leaf=1, seed=2**40)),
        (50, 1, ForestSettings(2, max_depth=0)),
        (12_000, 2, POOLED_FOREST),
    ],
)
def test_predictions_match_mllib(spark, monkeypatch, size, partitions, settings):
    monkeypatch.setattr(pooled_forest, "PASS_NODES", 500)
    df = make_synthetic_rows(spark, size, partitions)
    predictions_pdf = (
        fit_pooled_forest(df, settings)
        .transform(df.where("id < 500"))
        .drop("input")
        .toPandas()
    )
    assembled_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(df)
    for horizon in HORIZONS:
        mllib_model = RandomForestRegressor(
            labelCol=f"target_{horizon}",
            numTrees=settings.trees,
            maxDepth=settings.max_depth,
            minInstancesPerNode=settings.min_leaf,
            featureSubsetStrategy="0.5",
            bootstrap=False,
            seed=settings.seed,
        ).fit(assembled_df)
        expected = [
            row.prediction
            for row in mllib_model.transform(assembled_df.where("id < 500")).collect()
        ]
        assert predictions_pdf[f"return_{horizon}"].tolist() == pytest.approx(
            expected, 1e-12, 1e-15
        )


def test_input_is_scanned_only_for_counting_sampling_and_binning(spark):
    rows_read = spark.sparkContext.accumulator(0)
    count_reads_udf = F.udf(
        lambda _: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    fit_pooled_forest(
        make_synthetic_rows(spark, 100).where(count_reads_udf("id")),
        ForestSettings(2, max_depth=2),
    )
    assert rows_read.value == 3 * 100


def test_rejects_infinite_feature_values(spark):
    df = make_synthetic_rows(spark, 10).withColumn("gap", F.lit(float("inf")))
    with pytest.raises(PySparkException, match="NaN or infinite"):
        fit_pooled_forest(df)
