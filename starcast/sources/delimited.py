"""Readers and writers for the comma-separated training, request and prediction files.

Each line has three positional fields: user id, business id and value. Extra fields are ignored.
There is no quoting or escaping: every comma is a delimiter, and quotes, backslashes and spaces are
literal characters in an id. Lines are split here rather than by Spark's CSV reader, which silently
drops blank lines and cannot distinguish a missing field from an empty one.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    size,
    split,
    struct,
    substring_index,
    trim,
    when,
)
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from starcast.axes import ID_COLUMNS
from starcast.functions.values import parse_decimal
from starcast.operators.joins import lookup
from starcast.operators.ordering import add_running_total
from starcast.sources.rejects import append_rejects
from starcast.sources.text import append_run, read_first_line, read_lines, read_text
from starcast.sources.workspace import materialize

# Header line of the prediction output. Unlike the data lines, it has spaces after its commas.
PREDICTION_HEADER = "user_id, business_id, prediction"


@dataclass(frozen=True)
class FileLayout:
    """The schema and header detection rule for one file type.

    `schema` lists the fields by position. If its value field is nullable, lines with a missing or
    invalid value are kept. With `first_line_is_header`, every line equal to the first line is a
    header, regardless of content. Otherwise a header is any line whose first field equals the first
    column name.
    """

    schema: StructType
    first_line_is_header: bool


def _pair_schema(value_col: str, *, optional: bool) -> StructType:
    id_fields = [StructField(name, StringType(), nullable=False) for name in ID_COLUMNS]
    return StructType(
        [*id_fields, StructField(value_col, DoubleType(), nullable=optional)]
    )


# Prediction job inputs.
TRAINING_LAYOUT = FileLayout(
    _pair_schema("stars", optional=False), first_line_is_header=True
)
REQUESTS_LAYOUT = FileLayout(
    _pair_schema("stars", optional=True), first_line_is_header=True
)

# Evaluation inputs: a validation file with or without stars, and predictions.
GROUND_TRUTH_LAYOUT = FileLayout(
    _pair_schema("stars", optional=False), first_line_is_header=False
)
EXPECTED_PAIRS_LAYOUT = FileLayout(
    _pair_schema("stars", optional=True), first_line_is_header=False
)
PREDICTIONS_LAYOUT = FileLayout(
    _pair_schema("prediction", optional=False), first_line_is_header=False
)


def parse_lines(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Parse numbered lines, adding the layout's fields and a rejection `reason` column.

    The reason is null for a valid line. Otherwise it is the first match among `header`,
    `blank`, `short`, `empty_id` and `bad_<value field>`.
    """
    return _parse_and_validate(
        lines, layout.schema, _is_header(layout, lambda: _get_first_line_text(lines))
    )


def drop_headers(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Filter out header lines, wherever they occur in the numbered input."""
    return lines.where(~_is_header(layout, lambda: _get_first_line_text(lines)))


def select_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return `line_no` and the parsed fields for each valid line."""
    return parsed.where(isnull("reason")).drop("line_text", "reason")


def select_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return `line_no`, `line_text` and `reason` for each rejected line."""
    return parsed.where(isnotnull("reason")).select("line_no", "line_text", "reason")


def scan(
    spark: SparkSession,
    path: str,
    layout: FileLayout,
    rejects_path: str,
    run_id: str | None = None,
) -> DataFrame:
    """Read the valid lines of a file or folder, and append rejected lines to a Parquet table.

    The append is idempotent for a given `run_id`.
    """
    is_header = _is_header(layout, lambda: read_first_line(spark, path))

    def parse(lines: DataFrame) -> DataFrame:
        rejected_text = when(isnotnull("reason"), col("line_text"))
        return _parse_and_validate(lines, layout.schema, is_header).withColumn(
            "line_text", rejected_text
        )

    parsed = read_lines(spark, path, parse)
    append_rejects(
        select_rejected_lines(parsed).withColumn("input_path", lit(path)),
        rejects_path,
        run_id,
    )
    return select_valid_lines(parsed)


def append_predictions(
    predictions: DataFrame,
    path: str,
    rejects_path: str,
    order: Sequence[str] = ID_COLUMNS,
    run_id: str | None = None,
) -> DataFrame:
    """Append one run to an output folder: a header, then the predictions sorted by `order`.

    Values are unquoted and unrounded, and existing files are not modified. The format cannot
    represent an id containing a comma or line break, so those rows are appended to the Parquet
    table at `rejects_path` instead. The run is published atomically, and both appends are
    idempotent for a given `run_id`. Returns the written rows with all their columns.
    """
    materialized = materialize(predictions)
    has_separator_in_id = concat_ws("", *ID_COLUMNS).rlike(r"[,\r\n]")
    rejects = materialized.where(has_separator_in_id).select(
        *PREDICTIONS_LAYOUT.schema.names
    )
    append_rejects(
        rejects.withColumn("reason", lit("separator_in_id")), rejects_path, run_id
    )

    valid_rows = materialized.where(~has_separator_in_id)
    line_text = concat_ws(",", *ID_COLUMNS, col("prediction").cast("string"))
    lines = valid_rows.select(
        struct(*order).alias("line_no"), line_text.alias("line_text")
    )
    append_run(lines, PREDICTION_HEADER, path, run_id)
    return valid_rows


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read exactly the rows written by `append_predictions`, even if an id is literally `user_id`."""
    lines = read_text(spark, path).where(col("line_text") != PREDICTION_HEADER)
    return _split_fields(lines, PREDICTIONS_LAYOUT.schema).select(
        *PREDICTIONS_LAYOUT.schema.names
    )


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """Like `read_predictions`, but add `run_no` and `position` within the run, both 1-based."""
    is_header = col("line_text") == PREDICTION_HEADER
    lines, _ = add_running_total(
        read_lines(spark, path), ["line_no"], is_header.cast("int"), "run_no"
    )
    headers = lines.where(is_header).select("run_no", col("line_no").alias("header_no"))
    predictions = _split_fields(
        lookup(lines.where(~is_header), headers, ["run_no"]), PREDICTIONS_LAYOUT.schema
    )
    position = (col("line_no") - col("header_no")).alias("position")
    return predictions.select("run_no", position, *PREDICTIONS_LAYOUT.schema.names)


def _parse_and_validate(
    lines: DataFrame, schema: StructType, is_header: Column
) -> DataFrame:
    user_field, business_field, value_field = schema
    num_required_fields = sum(not field.nullable for field in schema)
    reason = (
        when(is_header, "header")
        .when(trim("line_text") == "", "blank")
        .when(size("fields") < num_required_fields, "short")
        .when(
            (col(user_field.name) == "") | (col(business_field.name) == ""), "empty_id"
        )
    )
    if not value_field.nullable:
        reason = reason.when(isnull(value_field.name), f"bad_{value_field.name}")
    return _split_fields(lines, schema).withColumn("reason", reason).drop("fields")


def _split_fields(lines: DataFrame, schema: StructType) -> DataFrame:
    user_col, business_col, value_col = schema.names
    return lines.withColumn(
        "fields", split("line_text", ",", len(schema) + 1)
    ).withColumns(
        {
            user_col: get("fields", 0),
            business_col: get("fields", 1),
            value_col: parse_decimal(get("fields", 2)),
        }
    )


def _is_header(layout: FileLayout, get_first_line: Callable[[], str | None]) -> Column:
    if layout.first_line_is_header:
        return col("line_text") == lit(get_first_line())
    return substring_index("line_text", ",", 1) == layout.schema.names[0]


def _get_first_line_text(lines: DataFrame) -> str | None:
    return lines.agg(min_by("line_text", "line_no")).first()[0]
