"""File-based batch jobs that predict ratings for a request file and evaluate a prediction file.

Inputs are comma-separated files or directories of them; see `starcast.sources.delimited`.
Invalid lines never fail a job. They are written to Parquet tables under a rejects directory, with
their line number and rejection reason.
"""

from enum import IntEnum

from pyspark.sql import DataFrame, SparkSession

from starcast.axes import ITEM, ID_COLUMNS, USER
from starcast.models.factors import FactorModel
from starcast.models.neighbors import NeighborModel
from starcast.operators.evaluation import matched_rmse
from starcast.operators.matrix import RatingMatrix
from starcast.operators.similarity import ONE_WAY_RULE, NeighborRule
from starcast.session import run_concurrently
from starcast.sources.delimited import (
    REQUESTS_LAYOUT,
    PREDICTIONS_LAYOUT,
    TRAINING_LAYOUT,
    GROUND_TRUTH_LAYOUT,
    FileLayout,
    append_predictions,
    read_predictions,
    scan,
)
from starcast.sources.files import exists, glob_exists
from starcast.sources.workspace import Scratch


class Case(IntEnum):
    """The prediction algorithms, identified by case number."""

    ALS = 1
    USER = 2
    ITEM = 3


def predict_files(
    spark: SparkSession,
    training_path: str,
    request_path: str,
    case: int,
    output_path: str,
    *,
    rule: NeighborRule = ONE_WAY_RULE,
    rejects_path: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Train a model and append one prediction per request line to the output directory.

    When read in path order, the output files contain each run's header followed by its predictions
    in request order. A failed run appends no predictions.

    Args:
        case: 1 for matrix factorisation, 2 for user-based neighbours, 3 for item-based neighbours.
            Any other value raises `ValueError` before anything is written.
        rule: Neighbour selection rule for cases 2 and 3. By default only greater ids qualify.
        rejects_path: Directory for invalid lines. Defaults to `<output_path>-rejects`.
        run_id: Idempotency key for the run. Its predictions and rejects are appended only once,
            however many times it is retried with the same id.

    Returns:
        The rows written by this run, including the `source` of each prediction.
    """
    algorithm = Case(case)
    rejects_path = rejects_path or _default_rejects_path(output_path)
    inputs = {
        "training": (training_path, TRAINING_LAYOUT),
        "requests": (request_path, REQUESTS_LAYOUT),
    }
    with Scratch() as scratch:
        predictions = _predict(
            algorithm, *_scan_inputs(spark, rejects_path, run_id, **inputs), rule
        )
        written = _append_output(
            predictions, output_path, f"{rejects_path}/predictions", run_id
        )
        return scratch.result(written)


def predict_files_by_factors(
    spark: SparkSession, training_path: str, request_path: str, output_path: str
) -> DataFrame:
    """Run `predict_files` with matrix factorisation (case 1)."""
    return predict_files(spark, training_path, request_path, Case.ALS, output_path)


def predict_files_by_users(
    spark: SparkSession, training_path: str, request_path: str, output_path: str
) -> DataFrame:
    """Run `predict_files` with user-based collaborative filtering (case 2)."""
    return predict_files(spark, training_path, request_path, Case.USER, output_path)


def predict_files_by_businesses(
    spark: SparkSession, training_path: str, request_path: str, output_path: str
) -> DataFrame:
    """Run `predict_files` with item-based collaborative filtering (case 3)."""
    return predict_files(spark, training_path, request_path, Case.ITEM, output_path)


def evaluate_files(
    spark: SparkSession,
    validation_path: str,
    prediction_path: str,
    rejects_path: str | None = None,
) -> DataFrame:
    """Join a prediction file to a validation file and return a single `(n, rmse)` row."""
    rejects_path = rejects_path or _default_rejects_path(prediction_path)
    ground_truth, predictions = _scan_inputs(
        spark,
        rejects_path,
        truth=(validation_path, GROUND_TRUTH_LAYOUT),
        scores=(prediction_path, PREDICTIONS_LAYOUT),
    )
    return matched_rmse(ground_truth, {"rmse": predictions})


def compare_cases(
    spark: SparkSession, training_path: str, validation_path: str, output_path: str
) -> DataFrame:
    """Write each case's predictions under a new directory, then read them back and evaluate them.

    Returns a single `(n, rmse_als, rmse_user, rmse_item)` row.
    """
    if exists(spark, output_path):
        raise FileExistsError(
            f"{output_path} exists, and its old predictions would count too."
        )
    rejects_path = f"{output_path}/rejects"
    training, requests, ground_truth = _scan_inputs(
        spark,
        rejects_path,
        training=(training_path, TRAINING_LAYOUT),
        requests=(validation_path, REQUESTS_LAYOUT),
        truth=(validation_path, GROUND_TRUTH_LAYOUT),
    )

    def run_case(case: Case) -> tuple[str, DataFrame]:
        name = case.name.lower()
        predictions = _predict(case, training, requests, ONE_WAY_RULE)
        _append_output(predictions, f"{output_path}/{name}", f"{rejects_path}/{name}")
        return f"rmse_{name}", read_predictions(spark, f"{output_path}/{name}")

    return matched_rmse(ground_truth, dict(run_concurrently(spark, run_case, Case)))


def _predict(
    case: Case, training: DataFrame, requests: DataFrame, rule: NeighborRule
) -> DataFrame:
    ratings = training.withColumnRenamed("line_no", "seq")
    pairs = requests.select("line_no", *ID_COLUMNS)
    if case == Case.ALS:
        return FactorModel.fit(ratings).predict(pairs)
    axis = USER if case == Case.USER else ITEM
    return NeighborModel.fit(RatingMatrix.build(ratings), axis, rule).predict(pairs)


def _append_output(
    predictions: DataFrame, path: str, rejects_path: str, run_id: str | None = None
) -> DataFrame:
    return append_predictions(
        predictions, path, rejects_path, ["line_no"], run_id
    ).drop("line_no")


def _scan_inputs(
    spark: SparkSession,
    rejects_path: str,
    run_id: str | None = None,
    **inputs: tuple[str, FileLayout],
) -> list[DataFrame]:
    """Return each input's valid lines, writing invalid ones to a rejects table named after it."""
    for path, _ in inputs.values():
        if not glob_exists(spark, path):
            raise FileNotFoundError(f"There is no input at {path}.")
    return run_concurrently(
        spark,
        lambda name: scan(spark, *inputs[name], f"{rejects_path}/{name}", run_id),
        inputs,
    )


def _default_rejects_path(path: str) -> str:
    return f"{path.rstrip('/')}-rejects"
