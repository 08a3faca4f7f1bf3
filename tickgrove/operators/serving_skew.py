"""Measure training-serving skew: how an on-demand forecast's features differ from that day's later training features.

A request is served from the bars fetched for it. The last bar may be incomplete, and any bar may be restated later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgrove.operators.features import complete_rows
from tickgrove.operators.forecasts import score_requests
from tickgrove.operators.keyed import prepare_for_skew_join
from tickgrove.operators.models import ModelRegistry
from tickgrove.schemas import FEATURES, HORIZONS
from tickgrove.session import materialize

REQUEST_KEY = ["fetch_id", "ticker"]

# Tolerance for rounding error: relative to the served value, or absolute when its magnitude is below 1.
SKEW_TOLERANCE = 1e-6


def compute_serving_skew(
    served: DataFrame, settled: DataFrame, registry: ModelRegistry
) -> DataFrame:
    """Return ``changed_features`` and the same model's served and settled predictions for each successful request.

    ``served`` has one feature row per request and ``settled`` one per ticker and day. Settled predictions are null if
    the settled row is missing or incomplete. The trend flips if exactly one of the two predicted prices is above its
    own row's close.
    """
    join_keys = ["ticker", "bar_date"]
    settled_features = prepare_for_skew_join(
        settled.select(*join_keys, F.struct(*FEATURES).alias("settled"))
    )
    joined = materialize(served.join(settled_features, join_keys, "left"))
    served_inputs = joined.select(
        *REQUEST_KEY, F.lit(False).alias("is_settled"), "bar_date", *FEATURES
    )
    inputs = served_inputs.union(
        complete_rows(joined.select(*REQUEST_KEY, F.lit(True), "bar_date", "settled.*"))
    )
    predictions = score_requests(
        inputs.select(*REQUEST_KEY, "is_settled"), inputs, registry
    ).filter("status = 'ok'")
    comparison = predictions.groupBy(*REQUEST_KEY).agg(
        *(
            F.expr(f"max(pred_{h}) FILTER (WHERE NOT is_settled) AS pred_{h}")
            for h in HORIZONS
        ),
        *(
            F.expr(f"max(pred_{h}) FILTER (WHERE is_settled) AS settled_pred_{h}")
            for h in HORIZONS
        ),
        *(
            F.expr(
                f"IF(count(*) = 2, count_if(trend_{h} = 'up') = 1, NULL) AS trend_flips_{h}"
            )
            for h in HORIZONS
        ),
    )
    changed = F.array_compact(
        F.array(*(F.when(_feature_differs(name), name) for name in FEATURES))
    )
    changes = joined.select(
        *REQUEST_KEY,
        F.col("bar_date").alias("prediction_date"),
        changed.alias("changed_features"),
    )
    return changes.join(comparison, REQUEST_KEY)


def _feature_differs(name: str) -> Column:
    served = F.col(name).cast("double")
    settled = F.col("settled")[name].cast("double")
    return settled.isNull() | (
        F.abs(settled - served) > SKEW_TOLERANCE * F.greatest(F.lit(1.0), F.abs(served))
    )
