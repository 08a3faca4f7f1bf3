"""Compare series by digest to detect changes between versions and to validate stored bars against their coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgrove.operators.coverage import bar_digest
from tickgrove.operators.responses import SERIES_KEY
from tickgrove.schemas import BAR_VALUES, CORPORATE_ACTIONS, SERIES_EXTENT


def find_changed_series(old_coverage: DataFrame, new_coverage: DataFrame) -> DataFrame:
    """Return the series whose content differs between two coverage snapshots, or that appear in only one.

    Unless a series was fully rewritten in between, both snapshots use the same stored bars from ``shared_from`` to
    ``shared_through``.
    """
    non_empty = (
        coverage.filter("bar_count > 0") for coverage in (old_coverage, new_coverage)
    )
    joined = _pair_by_key(
        *non_empty, SERIES_KEY, ["digest", "write_no", *SERIES_EXTENT]
    )
    return joined.filter("NOT before.digest <=> now.digest").selectExpr(
        *SERIES_KEY,
        "IF(before.write_no = now.write_no, greatest(before.first_date, now.first_date), NULL) AS shared_from",
        "least(before.last_date, now.last_date) AS shared_through",
    )


def select_bars_to_compare(bars: DataFrame, changed_series: DataFrame) -> DataFrame:
    """Select the bars that may differ, given the output of `find_changed_series` for one kind of series.

    Bucketed bars aren't shuffled.
    """
    joined = bars.join(changed_series.drop("kind").hint("shuffle_hash"), "symbol")
    return joined.filter(
        "(bar_date BETWEEN shared_from AND shared_through) IS NOT TRUE"
    ).select(*bars.columns)


def diff_bars(old_bars: DataFrame, new_bars: DataFrame) -> DataFrame:
    """Return each ``added``, ``removed`` or ``restated`` bar with its ``old_close`` and its current values."""
    keys = [*SERIES_KEY, "bar_date"]
    joined = _pair_by_key(old_bars, new_bars, keys, [*BAR_VALUES, *CORPORATE_ACTIONS])
    return joined.filter("NOT before <=> now").selectExpr(
        *keys,
        "CASE WHEN before IS NULL THEN 'added' WHEN now IS NULL THEN 'removed' ELSE 'restated' END AS change",
        "before.close_price AS old_close",
        "now.*",
    )


def find_series_faults(coverage: DataFrame, bars: DataFrame) -> DataFrame:
    """Return ``bars_found`` and ``fault`` (missing, surplus, altered or none) for each series that should have bars."""
    actual = bars.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("bars_found"), F.bit_xor(bar_digest()).alias("content")
    )
    joined = (
        coverage.filter("bar_count > 0")
        .join(actual, SERIES_KEY, "left")
        .fillna({"bars_found": 0})
    )
    return joined.selectExpr(
        *SERIES_KEY,
        *SERIES_EXTENT,
        "bars_found",
        """CASE WHEN bars_found < bar_count THEN 'missing' WHEN bars_found > bar_count THEN 'surplus'
                WHEN content <> digest THEN 'altered' ELSE 'none' END AS fault""",
    )


def _pair_by_key(
    old_df: DataFrame, new_df: DataFrame, keys: list[str], value_cols: list[str]
) -> DataFrame:
    """Full outer join on ``keys`` into the structs ``before`` and ``now``, each null where its side lacks the key."""
    values = F.struct(*value_cols)
    return old_df.select(*keys, values.alias("before")).join(
        new_df.select(*keys, values.alias("now")), keys, "full"
    )
