import math

from tests.made_up import make_df
from tests.plans import get_physical_plan
from tickgrove.operators.features import complete_rows
from tickgrove.schemas import FEATURES
from tickgrove.session import materialize


def test_features_from_struct_are_null_checked_individually(spark):
    input_df = materialize(
        make_df(
            spark,
            "key int, value double",
            [(1, 2.0), (2, None), (3, math.nan), (4, math.inf)],
        )
    )
    fields = ", ".join(
        f"{'value' if name == 'gap' else 'key'} AS {name}" for name in FEATURES
    )
    complete_df = complete_rows(
        input_df.selectExpr("key", f"struct({fields}) AS settled").select(
            "key", "settled.*"
        )
    )
    assert "atleastnnonnulls" not in get_physical_plan(complete_df).lower()
    assert sorted(row.key for row in materialize(complete_df).collect()) == [1, 4]
