"""Queries that export the raw line tables as text files and run `starcast.jobs` on them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starcast import jobs
from starcast.axes import ITEM, USER, Axis
from starcast.plans import inputs, sql
from starcast.session import run_concurrently
from starcast.sources.delimited import read_predictions, read_runs
from starcast.sources.workspace import new_output_path


def als_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case 1: score the request file with ALS, falling back to means for unseen ids."""
    training_path, requests_path, output_path = _prepare_job_files(
        spark, data_dir, "rating_lines", "request_lines"
    )
    return jobs.predict_files_by_factors(
        spark, training_path, requests_path, output_path
    )


def user_knn_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case 2: score the request file using the five most similar users with a greater id."""
    training_path, requests_path, output_path = _prepare_job_files(
        spark, data_dir, "rating_lines", "request_lines"
    )
    jobs.predict_files_by_users(spark, training_path, requests_path, output_path)
    return read_predictions(spark, output_path)


USER_KNN_FILE_JOB_SQL = f"""{sql.FILE_CTES}
SELECT user_id, business_id, prediction FROM {sql.knn(USER, condition="a < b")}"""


def item_knn_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case 3: score the request file using the five most similar businesses with a greater id."""
    training_path, requests_path, output_path = _prepare_job_files(
        spark, data_dir, "rating_lines", "request_lines"
    )
    jobs.predict_files_by_businesses(spark, training_path, requests_path, output_path)
    return read_predictions(spark, output_path)


ITEM_KNN_FILE_JOB_SQL = f"""{sql.FILE_CTES}
SELECT user_id, business_id, prediction FROM {sql.knn(ITEM, condition="a < b")}"""


def case_dispatch_append_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append case 2 and then case 3 to the same output, and return the predictions of both."""
    return read_predictions(spark, _run_both_knn_cases(spark, data_dir))


CASE_DISPATCH_APPEND_JOB_SQL = (
    f"({USER_KNN_FILE_JOB_SQL}) UNION ALL ({ITEM_KNN_FILE_JOB_SQL})"
)


def ordered_runs_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append case 2 and then case 3 to one output, and read back each line's run and position."""
    return read_runs(spark, _run_both_knn_cases(spark, data_dir))


def _ordered_run_sql(run_no: int, axis: Axis) -> str:
    return f"""
SELECT {run_no}::BIGINT AS run_no, row_number() OVER (ORDER BY line_no) AS position,
    user_id, business_id, prediction
FROM {sql.knn(axis, condition="a < b")}"""


ORDERED_RUNS_FILE_JOB_SQL = (
    f"{sql.FILE_CTES} {_ordered_run_sql(1, USER)} UNION ALL {_ordered_run_sql(2, ITEM)}"
)


def rmse_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE of the prediction file against the validation file."""
    validation_path, predictions_path, rejects_path = _prepare_job_files(
        spark, data_dir, "request_lines", "score_lines"
    )
    return jobs.evaluate_files(spark, validation_path, predictions_path, rejects_path)


RMSE_FILE_JOB_SQL = f"""{sql.MATCH_CTES}
SELECT count(*) AS n, sqrt(avg((stars - prediction) ^ 2)) AS rmse FROM matches"""


def three_case_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three predictors on the same files and compare their prediction errors."""
    training_path, validation_path, output_path = _prepare_job_files(
        spark, data_dir, "rating_lines", "request_lines"
    )
    return jobs.compare_cases(spark, training_path, validation_path, output_path)


def _run_both_knn_cases(spark: SparkSession, data_dir: str) -> str:
    training_path, requests_path, output_path = _prepare_job_files(
        spark, data_dir, "rating_lines", "request_lines"
    )
    for case in (jobs.Case.USER, jobs.Case.ITEM):
        jobs.predict_files(spark, training_path, requests_path, case, output_path)
    return output_path


def _prepare_job_files(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[str]:
    """Export the tables as text files and return their paths, followed by a new output path."""
    job_dir = new_output_path(spark, "file-job")
    export_table = partial(inputs.text_files, spark, data_dir, folder=job_dir)
    return [*run_concurrently(spark, export_table, table_names), f"{job_dir}/output"]
