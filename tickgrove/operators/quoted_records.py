"""Parse quoted CSV from numbered lines: merge multiline records and split records into fields.

Spark's CSV reader reads a whole file in one task when quoted fields may contain line breaks. This module only compares
each line that has an odd number of quotes with the next such line, so files of any size are processed in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgrove.operators.keyed import (
    with_global_row_number,
    get_earliest_rows,
    prepare_for_skew_join,
)
from tickgrove.session import materialize

# A quoted field that spans more lines than this is treated as malformed.
MAX_RECORD_LINES = 1_000

# The content of a quoted field, where quotes are escaped by doubling.
_INSIDE = r'[^"]*+(?:""[^"]*+)*+'

# A quoted field, or else anything up to the next comma.
_FIELD = rf'\G("{_INSIDE}"|[^,]*+),'

# A line that ends in an unclosed quoted field, and a line that starts with the remainder of such a field.
_OPENS = rf'\A(?:(?:"{_INSIDE}"|[^",]*+),)*+"{_INSIDE}\z'
_CLOSES = rf'\A{_INSIDE}"(?:,|\z)'


def parse_csv_fields(line: Column) -> Column:
    """Split a CSV record into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.like('"%"'), unescaped).otherwise(field)

    parsed_fields = F.transform(
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD), 1), unquote
    )
    return F.when(line.contains('"'), parsed_fields).otherwise(F.split(line, ","))


def merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge the ``file_path, line_no, line`` rows of each record into its first row, joining the lines with newlines.

    ``line_no`` must be consecutive across all files. Lines are not merged if a quote isn't properly closed within the
    same file and `MAX_RECORD_LINES`, so a truncated line doesn't corrupt the valid lines after it.
    """
    line = F.col("line")
    unbalanced_df = lines_df.filter(
        line.contains('"') & (F.regexp_count(line, F.lit('"')) % 2 == 1)
    )
    boundaries_df = unbalanced_df.select(
        "file_path",
        "line_no",
        line.rlike(_OPENS).alias("opens"),
        line.rlike(_CLOSES).alias("closes"),
    )
    if boundaries_df.filter("opens").isEmpty():
        return lines_df
    span_lines_df = _spans(boundaries_df).selectExpr(
        "first_line", "explode(sequence(first_line, last_line)) AS line_no"
    )
    keyed_df = lines_df.join(span_lines_df, "line_no", "left").withColumn(
        "first_line", F.coalesce("first_line", "line_no")
    )
    merged_line = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"], "\n"
    )
    return materialize(
        get_earliest_rows(keyed_df, ["first_line"], "line_no", line=merged_line).select(
            *lines_df.columns
        )
    )


def _spans(boundaries_df: DataFrame) -> DataFrame:
    """Return the ``first_line`` and ``last_line`` of each multiline record.

    A line such as ``a,"`` can either close or open a field, so adjacent pairs may overlap and form a chain. A chain's
    first line can only open a field, so every second pair, starting with the first, is a record.
    """
    boundaries_df = with_global_row_number(boundaries_df, ["line_no"], "end_no")
    opening_df = boundaries_df.filter("opens").selectExpr(
        "file_path", "end_no", "line_no AS first_line"
    )
    closing_df = boundaries_df.filter("closes").selectExpr(
        "file_path", "end_no - 1 AS end_no", "line_no AS last_line"
    )
    pairs_df = opening_df.join(closing_df, ["file_path", "end_no"]).filter(
        f"last_line - first_line < {MAX_RECORD_LINES}"
    )
    chained_df = with_global_row_number(pairs_df, ["end_no"], "pair_no").withColumn(
        "chain", F.expr("end_no - pair_no")
    )
    chain_starts_df = prepare_for_skew_join(
        chained_df.groupBy("chain").agg(F.min("pair_no").alias("first_pair"))
    )
    return (
        chained_df.join(chain_starts_df, "chain")
        .filter("(pair_no - first_pair) % 2 = 0")
        .select("first_line", "last_line")
    )
