"""Read folders of CSV files with differing schemas, resolving columns by header name.

Spark's CSV reader applies one schema to all files by position. This module joins each line to its own file's header
instead, so a single scan handles any number of schemas and large files are still split across tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tickgrove.operators.keyed import with_row_number_by_block
from tickgrove.operators.quoted_records import parse_csv_fields, merge_multiline_records
from tickgrove.operators.record_lines import cast_field
from tickgrove.schemas import STRING, struct
from tickgrove.session import materialize

# Maximum number of files listed in an error message.
MAX_REPORTED_FILES = 20

# Matches the last number in a file name. A hyphen is a minus sign only at the start or after an underscore.
_FILE_NUMBER_PATTERN = r"((?:(?<![^_])-)?\d++)\D*+\z"


class InvalidHeaderError(ValueError):
    """Raised when a CSV header is missing a key column or has duplicate column names."""


def read_by_header(
    spark: SparkSession, path: str, columns: Mapping[str, DataType], keys: Sequence[str]
) -> DataFrame:
    """Read a CSV file or folder into typed ``columns``, collecting any other columns in the ``extra`` map.

    Missing columns and empty fields are null. ``line_no`` orders all lines by ``file_no`` (the number in the file
    name, or 0 if there is none), then by path and position. Records with the wrong field count, a malformed value or
    a missing key get a rejection ``reason``. Blank lines and repeated headers are skipped. Quoted fields may span
    multiple lines, in which case the record takes its first line's number; see `merge_multiline_records`.

    Eagerly raises `InvalidHeaderError` if any header is missing one of the ``keys`` or has duplicate column names.
    """
    lines = merge_multiline_records(_read_numbered_lines(spark, path)).filter(
        "line <> ''"
    )
    headers = lines.groupBy("file_path").agg(
        F.min_by("line", "line_no").alias("header")
    )
    parsed_headers = materialize(
        headers.withColumn("names", parse_csv_fields(F.col("header")))
    )
    _validate_headers(parsed_headers, keys)

    fields = parse_csv_fields(F.col("line"))
    records = (
        lines.join(parsed_headers, "file_path")
        .filter("line <> header")
        .withColumn("fields", fields)
    )
    mapped_df = records.withColumn(
        "named",
        F.expr("IF(size(fields) = size(names), map_from_arrays(names, fields), NULL)"),
    )
    raw = {name: F.nullif(F.col("named")[name], F.lit("")) for name in columns}
    reason = F.when(F.isnull("named"), "wrong number of fields")
    for name in columns:
        reason = reason.when(
            F.isnull(name) & (raw[name].isNotNull() | F.lit(name in keys)),
            f"bad {name}",
        )
    extra = F.map_filter(
        "named", lambda name, value: ~name.isin(*columns) & (value != "")
    )
    typed_df = mapped_df.withColumns(
        {
            name: cast_field(raw[name], dtype).try_cast(dtype)
            for name, dtype in columns.items()
        }
    )
    source_columns = "file_no", "file_path", "line_no", "line"
    # Materialize so downstream filters aren't pushed below the parsing, which would re-split a line per field check.
    return materialize(
        typed_df.select(
            *source_columns, *columns, extra.alias("extra"), reason.alias("reason")
        )
    )


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    reader = spark.read.schema(struct(line=STRING)).options(
        ignoreCorruptFiles=False, ignoreMissingFiles=False
    )
    file_number = F.regexp_extract(
        "_metadata.file_name", _FILE_NUMBER_PATTERN, 1
    ).try_cast("long")
    lines = reader.text(path, recursiveFileLookup=True).select(
        F.regexp_replace("line", r"\A\x{FEFF}", "").alias("line"),
        F.coalesce(file_number, F.lit(0)).alias("file_no"),
        "_metadata.file_path",
        "_metadata.file_block_start",
    )
    return with_row_number_by_block(
        lines, ["file_no", "file_path", "file_block_start"], "line_no"
    )


def _validate_headers(headers: DataFrame, keys: Sequence[str]) -> None:
    missing_keys = F.array_except(F.lit(list(keys)), "names")
    error = F.when(
        F.size(missing_keys) > 0,
        F.concat(F.lit("lacks "), F.array_join(missing_keys, ", ")),
    ).when(F.size(F.array_distinct("names")) < F.size("names"), "names a column twice")
    errors_df = headers.select(
        F.concat("file_path", F.lit(" "), error).alias("fault")
    ).dropna()
    if sample := errors_df.orderBy("fault").take(MAX_REPORTED_FILES):
        raise InvalidHeaderError(
            f"{errors_df.count()} files can't be read: "
            + "; ".join(row.fault for row in sample)
        )
