"""Evaluate predictions against ground-truth ratings.

*Truth* rows have `stars` and *score* rows have a `prediction`. The two are joined many-to-many on
user and business, so duplicate pairs multiply. Only `match_lines` produces one row per match; the
metrics pre-aggregate each side and use the match count as a weight.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    inline,
    least,
    lit,
    posexplode,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from starcast.axes import ITEM, ID_COLUMNS, USER
from starcast.functions.errors import mae, rmse
from starcast.operators.fallback import DEFAULT_STARS, mean_prediction
from starcast.operators.joins import join_id_fields, union_all
from starcast.operators.ordering import add_running_total
from starcast.operators.ratings import id_means, overall_mean
from starcast.operators.tiling import tiled_join
from starcast.sources.workspace import materialize

MAX_ERROR_BAND = 4
PERCENTILES = (50, 90, 95, 99)


def errors_by_predictor(
    df: DataFrame, label_col: str, predictions: Mapping[str | int, Column]
) -> DataFrame:
    """Compute `(<label_col>, n, rmse, mae)` for each prediction of `stars`, in a single pass."""
    metrics = [
        struct(
            lit(name).alias(label_col),
            count("*").alias("n"),
            rmse(prediction).alias("rmse"),
            mae(prediction).alias("mae"),
        )
        for name, prediction in predictions.items()
    ]
    return df.agg(array(*metrics).alias("results")).select(inline("results"))


def errors_by_source(predictions: DataFrame) -> DataFrame:
    """Compute `(source, n, rmse, mae)` for predictions that have ground-truth `stars`."""
    prediction = col("prediction")
    return predictions.groupBy("source").agg(
        count("*").alias("n"),
        rmse(prediction).alias("rmse"),
        mae(prediction).alias("mae"),
    )


def baseline_errors(ratings: DataFrame, truth: DataFrame) -> DataFrame:
    """Compute errors for the constant, global mean, user mean and business mean baselines."""
    means = materialize(id_means(ratings))
    baselines = {
        "constant": lit(DEFAULT_STARS),
        "global_mean": coalesce(lit(overall_mean(means)), lit(DEFAULT_STARS)),
        "user_mean": mean_prediction(USER),
        "item_mean": mean_prediction(ITEM),
    }
    return errors_by_predictor(
        join_id_fields(truth, means, "mean"), "baseline", baselines
    )


def match_lines(truth: DataFrame, scores: DataFrame) -> DataFrame:
    """Join truth to scores, returning one row per match with both line numbers and both values."""
    truth = truth.withColumnRenamed("line_no", "truth_line")
    scores = scores.withColumnRenamed("line_no", "score_line")
    matches = tiled_join(truth, scores, ID_COLUMNS, ("truth_line", "score_line"))
    return matches.select(
        "truth_line", "score_line", *ID_COLUMNS, "stars", "prediction"
    )


def matched_rmse(truth: DataFrame, outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row with the first output's match count `n` and an RMSE column named per output.

    The mean squared error over a pair's matches is the sum of both sides' variances plus the
    squared difference of their means, so the join needs one row per pair regardless of duplicates.
    """
    scores = union_all(
        df.select(lit(name).alias("output"), *ID_COLUMNS, "prediction")
        for name, df in outputs.items()
    )
    pairs = _aggregate_moments(truth, ID_COLUMNS, "stars").join(
        _aggregate_moments(scores, [*ID_COLUMNS, "output"], "prediction"), ID_COLUMNS
    )
    mean_diff = col("stars_mean") - col("prediction_mean")
    mse = col("stars_variance") + col("prediction_variance") + mean_diff * mean_diff

    def match_count(name: str) -> Column:
        return when(col("output") == name, col("stars_n") * col("prediction_n"))

    rmse_cols = [
        sqrt(F.sum(match_count(name) * mse) / F.sum(match_count(name))).alias(name)
        for name in outputs
    ]
    return pairs.agg(
        _sum_or_zero(match_count(next(iter(outputs)))).alias("n"), *rmse_cols
    )


def error_counts(
    truth: DataFrame, scores: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return absolute `error` values and their `matches` counts, with the scores' `group_cols`.

    On a star scale each pair has few distinct true values, so each distinct score joins to only a
    few rows. Pairs with many distinct values are split into tiles for the join.
    """
    truth_counts = truth.groupBy(*ID_COLUMNS, "stars").agg(count("*").alias("truths"))
    score_counts = scores.groupBy(*ID_COLUMNS, "prediction", *group_cols).agg(
        count("*").alias("guesses")
    )
    return tiled_join(
        score_counts, truth_counts, ID_COLUMNS, ("prediction", "stars")
    ).select(
        *group_cols,
        F.abs(col("stars") - col("prediction")).alias("error"),
        (col("truths") * col("guesses")).alias("matches"),
    )


def error_bands(truth: DataFrame, scores: DataFrame) -> DataFrame:
    """Return an error histogram `(band, n, fraction)` in one-star bands; the last is open-ended."""
    band = floor(least("error", lit(MAX_ERROR_BAND)))
    counts = [
        _sum_or_zero(when(band == i, col("matches"))) for i in range(MAX_ERROR_BAND + 1)
    ]
    totals = error_counts(truth, scores).agg(
        array(*counts).alias("counts"), F.sum("matches").alias("matches")
    )
    bands = totals.select(posexplode("counts").alias("band", "n"), "matches")
    return bands.select("band", "n", try_divide("n", "matches").alias("fraction"))


def error_quantiles(
    truth: DataFrame, scores: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return `(p, n, abs_error)`: the nearest-rank `p`th percentile of error over the `n` matches.

    Spark's quantile sketches do not support weights and would need one row per match. A running
    total over the distinct errors avoids that expansion and is exact.
    """
    counts = (
        error_counts(truth, scores)
        .groupBy("error")
        .agg(F.sum("matches").alias("matches"))
    )
    counts, n = add_running_total(counts, ["error"], col("matches"), "up_to")
    target_ranks = [
        struct(
            lit(p).alias("p"), lit(max(1, -(-p * n // 100))).cast("long").alias("place")
        )
        for p in percentiles
    ]
    contains_rank = col("place").between(
        col("up_to") - col("matches") + 1, col("up_to")
    )
    return (
        counts.select("*", inline(array(*target_ranks)))
        .where(contains_rank)
        .select("p", lit(n).cast("long").alias("n"), col("error").alias("abs_error"))
    )


def assign_run_numbers(parsed_lines: DataFrame) -> DataFrame:
    """Add `run_no`, the running count of headers, to the lines of an appended prediction file."""
    is_header = col("reason").eqNullSafe("header").cast("int")
    return add_running_total(parsed_lines, ["line_no"], is_header, "run_no")[0]


def errors_per_run(truth: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute `(run_no, scores, n, rmse, mae)` for scores that have a `run_no` column."""
    error, matches = col("error"), col("matches")
    run_errors = error_counts(truth, scores, ["run_no"])
    score_rows = scores.select("run_no", lit(1).alias("score"))
    per_run = run_errors.unionByName(score_rows, allowMissingColumns=True).groupBy(
        "run_no"
    )
    return per_run.agg(
        count("score").alias("scores"),
        _sum_or_zero(matches).alias("n"),
        sqrt(F.sum(matches * error * error) / F.sum(matches)).alias("rmse"),
        (F.sum(matches * error) / F.sum(matches)).alias("mae"),
    )


def coverage_gaps(requests: DataFrame, scores: DataFrame) -> DataFrame:
    """Return the pairs whose `requested` and `scored` counts differ, with a mismatch `status`."""
    tagged_pairs = requests.select(
        *ID_COLUMNS, lit(True).alias("is_request")
    ).unionByName(scores.select(*ID_COLUMNS, lit(False).alias("is_request")))
    counts = tagged_pairs.groupBy(*ID_COLUMNS).agg(
        count_if("is_request").alias("requested"),
        count_if(~col("is_request")).alias("scored"),
    )
    requested = col("requested")
    scored = col("scored")
    status = (
        when(scored == 0, "missing")
        .when(requested == 0, "unrequested")
        .when(scored < requested, "too_few")
        .otherwise("too_many")
    )
    return counts.where(requested != scored).withColumn("status", status)


def hit_counts(recommended: DataFrame, liked: DataFrame) -> DataFrame:
    """Return one row of `users`, `liked`, `recommended` and `hits` totals over users in `liked`.

    Both inputs must contain distinct pairs, with a bounded number of recommendations per user.
    """
    with_hit_flag = recommended.select(*ID_COLUMNS).join(
        liked.withColumn("hit", lit(1)), ID_COLUMNS, "left"
    )
    recommendation_counts = with_hit_flag.groupBy(USER.id).agg(
        count("*").alias("recommended"), count("hit").alias("hits")
    )
    like_counts = liked.groupBy(USER.id).agg(count("*").alias("liked"))
    totals = [
        _sum_or_zero(col(name)).alias(name) for name in ("liked", "recommended", "hits")
    ]
    return like_counts.join(recommendation_counts, USER.id, "left").agg(
        count("*").alias("users"), *totals
    )


def _aggregate_moments(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        count("*").alias(f"{value_col}_n"),
        avg(value_col).alias(f"{value_col}_mean"),
        var_pop(value_col).alias(f"{value_col}_variance"),
    )


def _sum_or_zero(column: Column) -> Column:
    return coalesce(F.sum(column), lit(0))
