"""Read and publish the forecast log and audit ledger in CSV, their interchange format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickgrove.operators.keyed import with_row_number_by_block
from tickgrove.schemas import EVALUATION, LOG_CSV, LOG_ENTRY, STRING, struct
from tickgrove.sources.tables import CommitLog

_LOG = struct(**LOG_CSV)
_LEDGER = struct(**EVALUATION)

MAX_COLUMNS = 20_480

# CSV options that round-trip values exactly and fail fast on malformed input.
STRICT_CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def publish_log_csv(log: DataFrame, folder: str) -> str:
    """Publish the log as CSV part files globally sorted by ``log_id`` and return the output path."""
    return _publish_csv(
        log.orderBy("log_id").withColumnRenamed("prediction_date", "date"), folder, _LOG
    )


def read_log_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a forecast log from a CSV file or folder, adding the 1-based row number ``log_position``."""
    log = _add_line_numbers(
        spark.read.load(path, "csv", _LOG, **STRICT_CSV_OPTIONS), "log_position"
    )
    return (
        _fill_null_ticker(log)
        .withColumnRenamed("date", "prediction_date")
        .select("log_position", *LOG_ENTRY)
    )


def publish_ledger_csv(evaluations: DataFrame, folder: str) -> str:
    """Publish the eleven ledger columns, then any ``extra`` columns sorted by name, and return the output path."""
    if "extra" not in evaluations.columns:
        return _publish_csv(evaluations, folder, _LEDGER)
    extra_names = (
        evaluations.select(F.explode(F.map_keys("extra"))).distinct().take(MAX_COLUMNS)
    )
    if len(_LEDGER) + len(extra_names) > MAX_COLUMNS:
        raise ValueError(
            f"The ledger has more than the {MAX_COLUMNS} columns that Spark reads from one CSV file."
        )
    extra_columns = (
        F.col("extra")[name].alias(name) for (name,) in sorted(extra_names)
    )
    return _publish_csv(evaluations, folder, _LEDGER, *extra_columns)


def read_ledger_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an audit ledger from a CSV file or folder."""
    return _fill_null_ticker(
        spark.read.load(path, "csv", _LEDGER, **STRICT_CSV_OPTIONS)
    )


def get_latest_publication(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest committed publication, or ``None`` if there is none."""
    last_commit = CommitLog(spark, folder).last()
    return last_commit.path if last_commit else None


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write ``line`` to text part files globally sorted by ``line_id``. Nulls become empty lines."""
    lines.orderBy("line_id").select(F.coalesce("line", F.lit(""))).write.text(folder)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or folder of part files as ``line`` and a 1-based ``line_no``, splitting only on line feeds."""
    reader = spark.read.schema(struct(line=STRING)).options(
        ignoreCorruptFiles=False, ignoreMissingFiles=False
    )
    return _add_line_numbers(reader.text(path, lineSep="\n"), "line_no")


def _add_line_numbers(lines: DataFrame, output_col: str) -> DataFrame:
    df = lines.select("*", "_metadata.file_name", "_metadata.file_block_start")
    return with_row_number_by_block(
        df, ["file_name", "file_block_start"], output_col
    ).select(output_col, *lines.columns)


def _publish_csv(
    df: DataFrame, folder: str, schema: StructType, *extra_columns: Column
) -> str:
    commit_log = CommitLog(df.sparkSession, folder)
    writer = df.select(
        *(F.col(field.name).cast(field.dataType) for field in schema), *extra_columns
    ).write
    commit_name = f"publication-{commit_log.version() + 1}"
    return commit_log.commit(
        commit_name,
        lambda commit: writer.options(**STRICT_CSV_OPTIONS).csv(commit.path),
    ).path


def _fill_null_ticker(df: DataFrame) -> DataFrame:
    """Restore empty tickers, which the CSV reader parses as null. Tickers are never null."""
    return df.fillna({"ticker": ""})
