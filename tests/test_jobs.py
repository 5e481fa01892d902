"""Test the file-based jobs and their CLI."""

import json
import math

import pandas as pd
import pytest

from starcast import predict_files
from starcast.axes import ID_COLUMNS
from starcast.cli import main
from starcast.plans import file_jobs, inputs
from starcast.sources.delimited import (
    REQUESTS_LAYOUT,
    TRAINING_LAYOUT,
    GROUND_TRUTH_LAYOUT,
)
from tests.support import assert_same_rows, rmse, run_sql
from tests.worked_example import TRIPLES

VALIDATION_CSV = "user_id,business_id,stars\nu1,b4,5\nu5,b3,3\nu9,b9,3\nu9,b9\n"


@pytest.fixture
def paths(tmp_path):
    lines = [
        "user_id,business_id,stars",
        *(",".join(map(str, triple)) for triple in TRIPLES),
    ]
    (tmp_path / "train.csv").write_text("\n".join(lines))
    (tmp_path / "validation.csv").write_text(VALIDATION_CSV)
    return [str(tmp_path / name) for name in ("train.csv", "validation.csv", "output")]


@pytest.mark.parametrize("case", [0, 4])
def test_unknown_case_raises_without_writing_output(spark, paths, tmp_path, case):
    training, validation, output = paths
    with pytest.raises(ValueError):
        predict_files(spark, training, validation, case, output)
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "train.csv",
        "validation.csv",
    ]


def test_cli_reports_invalid_arguments_before_writing_output(
    spark, paths, tmp_path, capsys
):
    training, validation, output = paths
    for argv, expected_error in [
        (["predict", training, f"{validation}.typo", "1", output], "no input"),
        (["evaluate", validation, f"{tmp_path}/none-*"], "no input"),
        (
            ["predict", training, validation, "2", output, "--neighbors", "0"],
            "k must be",
        ),
        (["compare", training, validation, str(tmp_path)], "old predictions"),
    ]:
        with pytest.raises(SystemExit):
            main(argv, spark)
        assert expected_error in capsys.readouterr().err
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "train.csv",
        "validation.csv",
    ]


def test_als_job_predicts_every_request_and_scores_duplicates_identically(
    spark, data_dir
):
    rows = file_jobs.als_file_job(spark, data_dir).collect()
    train = inputs.lines(spark, data_dir, "rating_lines", TRAINING_LAYOUT).toPandas()
    user_means, business_means = (
        train.groupby(column).stars.mean().to_dict() for column in ID_COLUMNS
    )

    def get_source_and_fallback(user, business):
        if user in user_means:
            return (
                ("als", None)
                if business in business_means
                else ("cold_item", user_means[user])
            )
        if business in business_means:
            return "cold_user", business_means[business]
        return "cold_both", 2.75

    requests = (
        inputs.lines(spark, data_dir, "request_lines", REQUESTS_LAYOUT)
        .select(*ID_COLUMNS)
        .collect()
    )
    assert_same_rows(
        [row[:4] for row in rows],
        [(*pair, *get_source_and_fallback(*pair)) for pair in requests],
    )
    assert len(set(rows)) == len({row[:2] for row in rows})
    assert all(math.isfinite(row.prediction) for row in rows)
    assert all(row.fallback in (None, row.prediction) for row in rows)


def test_als_job_beats_training_mean_baseline(spark, sample_dir):
    predictions = (
        file_jobs.als_file_job(spark, sample_dir).where("source = 'als'").distinct()
    )
    train, ground_truth = (
        inputs.lines(spark, sample_dir, *input_spec).toPandas()
        for input_spec in [
            ("rating_lines", TRAINING_LAYOUT),
            ("request_lines", GROUND_TRUTH_LAYOUT),
        ]
    )
    joined = ground_truth.merge(predictions.toPandas())
    assert rmse(joined.stars, joined.prediction) < rmse(
        joined.stars, train.stars.mean()
    )


def test_all_three_cases_are_evaluated_on_same_rows(spark, sample_dir):
    ground_truth = inputs.lines(
        spark, sample_dir, "request_lines", GROUND_TRUTH_LAYOUT
    ).toPandas()

    def evaluate_query(query):
        columns, rows = run_sql(sample_dir, query)
        joined = ground_truth.merge(pd.DataFrame(rows, columns=columns))
        return (
            len(joined),
            rmse(joined.stars, joined.prediction),
            rmse(joined.stars, 2.75),
        )

    n, user_rmse, baseline_rmse = evaluate_query(file_jobs.USER_KNN_FILE_JOB_SQL)
    _, item_rmse, _ = evaluate_query(file_jobs.ITEM_KNN_FILE_JOB_SQL)
    (result,) = file_jobs.three_case_evaluation_job(spark, sample_dir).collect()
    assert (result.n, result.rmse_user, result.rmse_item) == pytest.approx(
        (n, user_rmse, item_rmse)
    )
    assert result.rmse_als < baseline_rmse
