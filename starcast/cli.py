"""Command-line interface for the file-based jobs, run via `python -m starcast` or `spark-submit`."""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starcast.jobs import Case, compare_cases, evaluate_files, predict_files
from starcast.operators.similarity import DIRECTIONS, ONE_WAY_RULE, NeighborRule
from starcast.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job and print its summary as a line of JSON."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        summary = options.run(
            spark or build_session(f"starcast {options.job}"), options
        )
    except (FileExistsError, FileNotFoundError, ValueError) as exc:
        parser.error(str(exc))
    print(json.dumps(summary))


def _predict(spark: SparkSession, options: Namespace) -> dict:
    predictions = predict_files(
        spark,
        options.training,
        options.requests,
        options.case,
        options.output,
        rule=NeighborRule(k=options.neighbors, direction=options.direction),
        rejects_path=options.rejects,
        run_id=options.run_id,
    )
    return dict(sorted(predictions.groupBy("source").count().collect()))


def _evaluate(spark: SparkSession, options: Namespace) -> dict:
    metrics = evaluate_files(
        spark, options.validation, options.predictions, options.rejects
    )
    return metrics.first().asDict()


def _compare(spark: SparkSession, options: Namespace) -> dict:
    metrics = compare_cases(spark, options.training, options.validation, options.output)
    return metrics.first().asDict()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="starcast", description="Predict star ratings on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True)

    predict = subparsers.add_parser(
        "predict", help="append a prediction per request line to a folder"
    )
    predict.add_argument("training", help="lines of user,business,stars")
    predict.add_argument("requests", help="lines of user,business")
    predict.add_argument(
        "case",
        type=int,
        choices=[case.value for case in Case],
        help="1: matrix factorisation, 2: similar users, 3: similar businesses",
    )
    predict.add_argument("output", help="folder for lines of user,business,prediction")
    predict.add_argument(
        "--neighbors", type=int, default=ONE_WAY_RULE.k, help="for cases 2 and 3"
    )
    predict.add_argument(
        "--direction",
        choices=DIRECTIONS,
        default=ONE_WAY_RULE.direction,
        help="forward (default): only greater ids can be neighbours; symmetric: any id",
    )
    predict.add_argument(
        "--rejects", help="folder for unusable lines (default: OUTPUT-rejects)"
    )
    predict.add_argument(
        "--run-id", help="a name under which the run is appended only once"
    )
    predict.set_defaults(run=_predict)

    evaluate = subparsers.add_parser(
        "evaluate", help="measure predictions by root mean squared error"
    )
    evaluate.add_argument("validation", help="lines of user,business,stars")
    evaluate.add_argument("predictions", help="lines of user,business,prediction")
    evaluate.add_argument("--rejects", help="folder for unusable lines")
    evaluate.set_defaults(run=_evaluate)

    compare = subparsers.add_parser(
        "compare", help="run all three cases and measure each"
    )
    compare.add_argument("training", help="lines of user,business,stars")
    compare.add_argument("validation", help="lines of user,business,stars")
    compare.add_argument("output", help="new folder for the three outputs")
    compare.set_defaults(run=_compare)
    return parser
