"""Query and validate stored forests, which have one row per tree. A model is one ticker's trees from one run."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgrove import java
from tickgrove.operators.keyed import join_as_of, get_latest_groups
from tickgrove.schemas import FEATURES, INT, TREE_ARRAYS

MODEL_KEY = ["ticker", "run_seq"]

NO_FAULT = "none"

# Tree validation failures, in the order that `java/TreeFault.java` checks them: arrays that are empty, differ in length
# or contain nulls; nodes that don't form a single binary tree; an unknown feature; and invalid numeric values.
FAULT_TYPES = ("lists", "links", "feature", "values")

# Traverses the tree breadth-first until no internal nodes remain. A tree of n nodes is at most n / 2 levels deep.
_TREE_DEPTH_SQL = """
    aggregate(
        sequence(0, size(feature) div 2),
        named_struct('inner', filter(array(0), n -> feature[n] >= 0), 'depth', 0),
        (level, step) -> IF(size(level.inner) = 0, level, named_struct(
            'inner', filter(
                flatten(transform(level.inner, n -> array(left_child[n], right_child[n]))), n -> feature[n] >= 0),
            'depth', level.depth + 1)),
        level -> level.depth)"""


@dataclass(frozen=True)
class ModelRegistry:
    """Models and their validation results.

    ``index`` (see `build_model_index`) defines which models are registered; ``trees`` may also contain other models.
    """

    index: DataFrame
    trees: DataFrame

    def before(self, run_seq: int) -> ModelRegistry:
        """Return a registry of the model versions older than ``run_seq``."""
        return ModelRegistry(
            *(df.filter(F.col("run_seq") < run_seq) for df in (self.index, self.trees))
        )

    def newest(self) -> ModelRegistry:
        """Return a registry of each ticker's latest model, even if invalid. There is no fallback to older versions."""
        return replace(self, index=get_latest_models(self.index))

    def sound(self) -> DataFrame:
        return self.index.filter(F.col("fault") == NO_FAULT)

    def damaged(self) -> DataFrame:
        return self.index.filter(F.col("fault") != NO_FAULT)

    def sound_trees(self) -> DataFrame:
        """Return the trees of valid models, which are safe for scoring. They are not revalidated."""
        return self.trees.join(self.sound(), MODEL_KEY, "left_semi")


def get_latest_models(trees_df: DataFrame) -> DataFrame:
    """Return the rows with each ticker's highest ``run_seq``. Trees from different runs are never mixed."""
    return get_latest_groups(trees_df, ["ticker"], "run_seq")


def build_model_index(trees_df: DataFrame) -> DataFrame:
    """Return one row per model with its tree count (``trees``), ``train_rows`` if known, and validation result.

    ``fault`` is the first of the `FAULT_TYPES` found in any of its trees, or `NO_FAULT` for a valid model.
    ``faulty_tree_id`` is the first tree with that fault.
    """
    train_rows = (
        F.col("train_rows")
        if "train_rows" in trees_df.columns
        else F.lit(None).cast("long")
    )
    validated_df = trees_df.withColumns(
        {"train_rows": train_rows, "fault_no": _first_fault_index(trees_df)}
    )
    first_fault = F.min(F.struct("fault_no", "tree_id"))
    return validated_df.groupBy(*MODEL_KEY).agg(
        F.get(F.lit([*FAULT_TYPES, NO_FAULT]), first_fault["fault_no"]).alias("fault"),
        F.when(
            first_fault["fault_no"] < len(FAULT_TYPES), first_fault["tree_id"]
        ).alias("faulty_tree_id"),
        F.count("*").alias("trees"),
        F.max("train_rows").alias("train_rows"),
    )


def filter_valid_models(trees_df: DataFrame) -> DataFrame:
    """Drop all trees of any model that has an invalid tree. Use this when no model index is available."""
    return trees_df.join(
        trees_df.filter(~_is_valid_tree(trees_df)).select(*MODEL_KEY),
        MODEL_KEY,
        "left_anti",
    )


def summarize_models(trees_df: DataFrame) -> DataFrame:
    """Return each ticker's version count, plus its latest model's size and the maximum depth of its valid trees."""
    versions_df = trees_df.groupBy("ticker").agg(
        F.max("run_seq").alias("run_seq"), F.count_distinct("run_seq").alias("versions")
    )
    return (
        trees_df.join(versions_df, ["ticker", "run_seq"])
        .groupBy("ticker", "run_seq", "versions")
        .agg(
            F.count("*").alias("trees"),
            F.sum(F.size("feature")).alias("nodes"),
            F.expr("sum(size(feature) - size(array_remove(feature, -1))) AS leaves"),
            F.max(F.when(_is_valid_tree(trees_df), F.expr(_TREE_DEPTH_SQL))).alias(
                "max_depth"
            ),
        )
    )


def with_effective_model(
    df: DataFrame, trees_df: DataFrame, runs_df: DataFrame
) -> DataFrame:
    """Add ``model_run_seq``, the ticker's latest model from a known run as of ``bar_date``. Drop unmatched rows."""
    versions_df = (
        trees_df.select("ticker", "run_seq").distinct().join(runs_df, "run_seq")
    )
    dated_versions_df = versions_df.selectExpr(
        "ticker", "run_date AS bar_date", "run_seq AS model_run_seq"
    )
    since_first_run_df = df.filter(
        F.col("bar_date") >= runs_df.agg(F.min("run_date")).scalar()
    )
    return join_as_of(
        since_first_run_df, dated_versions_df, "ticker", "bar_date", "model_run_seq"
    )


def _first_fault_index(trees_df: DataFrame) -> Column:
    """Return the index in `FAULT_TYPES` of a tree's first fault, or ``len(FAULT_TYPES)`` if the tree is valid."""
    return java.call_java_udf(
        trees_df.sparkSession,
        "TreeFault",
        INT,
        F.struct(*TREE_ARRAYS),
        F.lit(len(FEATURES)),
    )


def _is_valid_tree(trees_df: DataFrame) -> Column:
    return _first_fault_index(trees_df) == len(FAULT_TYPES)
