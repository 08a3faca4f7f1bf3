"""Parse external forecast log and audit ledger CSV files line by line, without quote handling or trimming."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tickgrove.functions.accuracy import eval_id
from tickgrove.functions.text import DECIMAL_NUMBER
from tickgrove.operators.keyed import prepare_for_skew_join
from tickgrove.schemas import DATE, EVALUATION, HORIZONS, LOG_CSV, STRING
from tickgrove.session import materialize

# Non-error reasons for not importing a line. Any other reason means that the line is invalid.
SKIPPED, REPEATED = "skipped", "repeated"


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed log columns to ``line_no, line`` rows, with a ``reason`` for lines that are not imported."""
    return _parse_lines(lines, LOG_CSV, {"pred_1d", "pred_5d"}, {}).withColumnRenamed(
        "date", "prediction_date"
    )


def parse_ledger_lines(lines: DataFrame) -> DataFrame:
    """Parse ledger lines like `parse_log_lines`, flagging duplicates by ``eval_id``.

    Only the first valid line per key is imported, and ``repeats`` holds its number of duplicates.
    """
    checks = {
        "horizon": F.col("horizon").isin(*HORIZONS),
        "direction_correct": F.col("direction_correct").isin(0, 1),
        "eval_id": F.col("eval_id")
        == eval_id(F.col("prediction_date"), F.col("ticker"), F.col("horizon")),
    }
    nullable_cols = {"predicted_price", "actual_price", "mae_usd", "mae_pct"}
    # Materialize once for all three uses below. Otherwise each filter would re-split a line for every field reference.
    parsed_df = materialize(_parse_lines(lines, EVALUATION, nullable_cols, checks))
    valid_df = parsed_df.filter("reason IS NULL")
    rejected_df = parsed_df.filter("reason IS NOT NULL")
    key_stats_df = valid_df.groupBy("eval_id").agg(
        F.min("line_no").alias("first_line"), (F.count("*") - 1).alias("repeats")
    )
    valid_df = valid_df.join(prepare_for_skew_join(key_stats_df), "eval_id").withColumn(
        "reason", F.when(F.expr("line_no > first_line"), REPEATED)
    )
    return valid_df.drop("first_line").unionByName(
        rejected_df, allowMissingColumns=True
    )


def count_lines_by_status(parsed_df: DataFrame) -> DataFrame:
    """Return one row with the ``imported, repeated, bad, skipped`` line counts, which sum to the total."""
    reason = F.col("reason")
    return parsed_df.agg(
        F.count_if(reason.isNull()).alias("imported"),
        F.count_if(reason == REPEATED).alias("repeated"),
        F.count_if(~reason.isin(SKIPPED, REPEATED)).alias("bad"),
        F.count_if(reason == SKIPPED).alias("skipped"),
    )


def _parse_lines(
    lines: DataFrame,
    schema: Mapping[str, DataType],
    nullable_cols: set[str],
    checks: Mapping[str, Column],
) -> DataFrame:
    """Parse lines against ``schema``, setting ``reason`` to the first failed check, or `SKIPPED` if empty or a header."""
    cleaned_line = F.regexp_replace("line", r"\A\x{FEFF}|\r\z", "")
    raw_fields = {name: F.get("fields", index) for index, name in enumerate(schema)}
    parse_checks = {
        name: F.isnotnull(name)
        | (raw_fields[name] == "") & F.lit(name in nullable_cols)
        for name in schema
    }
    reason = F.when(cleaned_line.isin("", ",".join(schema)), SKIPPED).when(
        F.size("fields") != len(schema), "wrong number of fields"
    )
    for name, is_valid in (*parse_checks.items(), *checks.items()):
        reason = reason.when(~is_valid, f"bad {name}")
    typed_fields = {
        name: cast_field(raw_fields[name], data_type)
        for name, data_type in schema.items()
    }
    return (
        lines.withColumn("fields", F.split(cleaned_line, ","))
        .withColumns(typed_fields)
        .withColumn("reason", reason)
        .drop("fields")
    )


def cast_field(text: Column, data_type: DataType) -> Column:
    """Cast a raw field, returning null if it is empty or malformed. All numbers are parsed as finite doubles."""
    if data_type == STRING:
        return F.nullif(text, F.lit(""))
    if data_type == DATE:
        return F.when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast(DATE))
    number = text.try_cast("double")
    return F.when(
        text.rlike(rf"\A{DECIMAL_NUMBER}\z") & (F.abs(number) < float("inf")), number
    )
