"""Parsing of CSV sales extracts, where column order varies by file and any line may be malformed.

Spark's CSV reader assumes the same column order for all files and silently repairs malformed
quoting, so lines are split here with native expressions that run in the JVM.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.arithmetic import or_zero
from salesmart.operators.cleaning import all_not_null, select_rename
from salesmart.operators.joins import Dimension
from salesmart.schemas import HEADERS, SHEET_SCHEMAS
from salesmart.session import store

SALES_HEADERS = HEADERS["order_rows"]

# A field is either quoted, with inner quotes doubled, or contains no quotes or commas. Possessive
# quantifiers prevent backtracking, which keeps matching linear in the line length.
CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
CSV_LINE_PATTERN = rf"\A{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN})*+\z"

# Required formats for the non-string columns.
VALUE_PATTERNS = {
    "order_date": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "quantity": r"\A-?[0-9]+\z",
    "price": r"\A-?[0-9]{1,15}(\.[0-9]{1,4})?\z",
}


def read_extract_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files under `path` into the `extract_lines` schema.

    Large files are split into blocks, so lines are numbered within each block and then offset by
    the line count of the preceding blocks.
    """
    lines = spark.read.text(
        path, pathGlobFilter="*.csv", recursiveFileLookup=True
    ).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line_text"),
        F.monotonically_increasing_id().alias("read_order"),
    )
    preceding_window = Window.partitionBy("file_name").orderBy("block")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file_name", "block").count()
    blocks = blocks.withColumn(
        "lines_before", or_zero(F.sum("count").over(preceding_window))
    )
    row_number = F.row_number().over(
        Window.partitionBy("file_name", "block").orderBy("read_order")
    )
    return lines.join(blocks, ["file_name", "block"]).select(
        "file_name", (F.col("lines_before") + row_number).alias("line_no"), "line_text"
    )


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted, untrimmed fields. Return null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        content = F.substring(field, F.lit(2), F.length(field) - 2)
        unescaped = F.replace(content, F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({CSV_FIELD_PATTERN}),")
    )
    simple_split = F.when(~line.contains('"'), F.split(line, ","))
    return simple_split.when(
        line.rlike(CSV_LINE_PATTERN), F.transform(raw_fields, unquote)
    )


def parse_extracts(lines: DataFrame) -> DataFrame:
    """Deduplicate lines and parse them into typed order columns, flagging errors in `fault`.

    `fault` is null for valid records. Otherwise it is `bad_header` (the file's first line is not
    the eight sales headers), `bad_shape`, `bad_value` or `incomplete`. Of these, only `incomplete`
    records keep their parsed values.
    """
    layouts = Dimension(
        store(_parse_header_positions(lines)), "file_name", lines, spread_by="line_no"
    )
    records = layouts.join(lines.filter("line_no > 1").distinct(), "places")

    raw_values = {
        name: F.nullif(F.get("fields", F.col("places")[index]), F.lit(""))
        for index, name in enumerate(SALES_HEADERS)
    }
    values = {name: _cast_field(name) for name in SALES_HEADERS}
    cast_failures = (
        F.col(name).isNotNull() & values[name].isNull() for name in VALUE_PATTERNS
    )
    parse_error = (
        F.when(F.col("places").isNull(), "bad_header")
        .when(~F.array_size("fields").eqNullSafe(len(SALES_HEADERS)), "bad_shape")
        .when(reduce(or_, cast_failures), "bad_value")
    )
    missing_value_error = F.when(~all_not_null(list(SALES_HEADERS)), "incomplete")
    parsed = (
        records.withColumn("fields", split_fields(F.col("line_text")))
        .withColumns(raw_values)
        .withColumn("fault", parse_error)
        .withColumns(
            {name: F.when(F.isnull("fault"), value) for name, value in values.items()}
        )
        .withColumn("fault", F.coalesce("fault", missing_value_error))
    )
    return select_rename(parsed.drop("places", "fields"))


def _parse_header_positions(lines: DataFrame) -> DataFrame:
    """Return the indexes (`places`) of the eight columns for each file with a valid header."""
    headers = lines.filter("line_no = 1").distinct()
    headers = headers.withColumn("names", split_fields(F.col("line_text")))
    valid_headers = headers.filter(
        F.sort_array("names") == F.lit(sorted(SALES_HEADERS.values()))
    )
    positions = [
        F.array_position("names", name).cast("int") - 1
        for name in SALES_HEADERS.values()
    ]
    return valid_headers.select("file_name", F.array(*positions).alias("places"))


def _cast_field(name: str) -> Column:
    raw_value = F.col(name)
    if name not in VALUE_PATTERNS:
        return raw_value
    data_type = SHEET_SCHEMAS["order_rows"][name].dataType
    return F.when(raw_value.rlike(VALUE_PATTERNS[name]), raw_value.try_cast(data_type))
