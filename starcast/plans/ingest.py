"""Ingestion and export queries: validation, file scans and the prediction sink."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starcast.axes import ID_COLUMNS
from starcast.operators.fallback import mean_prediction
from starcast.operators.joins import join_id_fields, union_all
from starcast.operators.ordering import add_row_index
from starcast.operators.ratings import id_means
from starcast.operators.validation import split_by_status, with_status
from starcast.plans import inputs, sql
from starcast.sources import delimited
from starcast.sources.tables import read_checked_table, read_table
from starcast.sources.workspace import new_output_path, write_table


def typed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the ratings schema and write accepted and rejected rows to separate tables.

    Returns the union of both tables, including the `status` column.
    """
    validated = with_status(read_checked_table(spark, data_dir, "ratings"))
    output_dir = new_output_path(spark, "typed-ratings")
    tables = [
        write_table(df, f"{output_dir}/{name}")
        for name, df in split_by_status(validated).items()
    ]
    return union_all(tables).select("seq", *ID_COLUMNS, "stars", "status")


TYPED_RATINGS_SQL = f"""
SELECT seq, user_id, business_id, if(isfinite(stars), stars, NULL) AS stars, {sql.STATUS} AS status
FROM ratings"""


def drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the header and any repeated header rows from the training lines."""
    return delimited.drop_headers(
        read_table(spark, data_dir, "rating_lines"), delimited.TRAINING_LAYOUT
    )


DROP_HEADER_ROWS_SQL = f"""
SELECT line_no, line_text FROM {sql.fields("rating_lines", "stars")} WHERE NOT equals_first"""


def rating_lines_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid training lines to a quarantine table, each with its rejection reason."""
    parsed = delimited.parse_lines(
        read_table(spark, data_dir, "rating_lines"), delimited.TRAINING_LAYOUT
    )
    return write_table(
        delimited.select_rejected_lines(parsed), new_output_path(spark, "quarantine")
    )


RATING_LINES_QUARANTINE_SQL = f"""
SELECT line_no, line_text,
    CASE WHEN equals_first THEN 'header'
        WHEN replace(line_text, ' ', '') = '' THEN 'blank'
        WHEN len(string_split(line_text, ',')) < 3 THEN 'short'
        WHEN NOT ({sql.HAS_IDS}) THEN 'empty_id'
        WHEN stars IS NULL THEN 'bad_stars' END AS reason
FROM {sql.fields("rating_lines", "stars")} WHERE reason IS NOT NULL"""


def ratings_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the training file into typed ratings, with `seq` numbering the valid lines from 1."""
    ratings = _scan(spark, data_dir, "rating_lines", delimited.TRAINING_LAYOUT)
    numbered = add_row_index(ratings, ["line_no"], "place")
    return numbered.select((col("place") + 1).alias("seq"), *ID_COLUMNS, "stars")


RATINGS_CSV_SCAN_SQL = f"""{sql.FILE_CTES}
SELECT * REPLACE (row_number() OVER (ORDER BY seq) AS seq) FROM train"""


def requests_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the request file into pairs to score, with ground-truth stars where available."""
    return _scan(spark, data_dir, "request_lines", delimited.REQUESTS_LAYOUT).drop(
        "line_no"
    )


REQUESTS_CSV_SCAN_SQL = f"{sql.FILE_CTES} SELECT user_id, business_id, stars FROM asked"


def predictions_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a prediction file that several runs appended to, skipping all header rows."""
    return _scan(spark, data_dir, "score_lines", delimited.PREDICTIONS_LAYOUT).drop(
        "line_no"
    )


PREDICTIONS_CSV_SCAN_SQL = (
    f"{sql.MATCH_CTES} SELECT user_id, business_id, prediction FROM scores"
)


def predictions_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a mean prediction for every request in the output format, and read it back."""
    requests = join_id_fields(
        inputs.requests(spark, data_dir),
        id_means(inputs.ratings(spark, data_dir)),
        "mean",
    )
    predictions = requests.select(
        "request_id", *ID_COLUMNS, mean_prediction().alias("prediction")
    )
    base_dir = new_output_path(spark, "mean-predictions")
    output_path = f"{base_dir}/output"
    delimited.append_predictions(
        predictions, output_path, f"{base_dir}/rejects", order=["request_id"]
    )
    return delimited.read_predictions(spark, output_path)


PREDICTIONS_CSV_SINK_SQL = rf"""{sql.TABLE_CTES}
SELECT user_id, business_id, coalesce(user_mean, item_mean, 2.75) AS prediction
FROM asked {sql.JOIN_MEANS} WHERE NOT regexp_matches(user_id || business_id, '[,\r\n]')"""


def _scan(
    spark: SparkSession, data_dir: str, table_name: str, layout: delimited.FileLayout
) -> DataFrame:
    base_dir = new_output_path(spark, "scan")
    path = inputs.text_files(spark, data_dir, table_name, base_dir)
    return delimited.scan(spark, path, layout, f"{base_dir}/rejects")
