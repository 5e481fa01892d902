"""Baseline predictor (Koren, 2008): the global mean plus regularized user and business biases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from starcast.axes import AXES, ITEM, ID_COLUMNS, USER, prepend_axis_column, select_axis
from starcast.operators.indexing import build_index, encode
from starcast.operators.joins import lookup, union_all
from starcast.operators.ratings import overall_mean
from starcast.sources.workspace import Scratch, materialize


def fit_biases(
    ratings: DataFrame, iterations: int = 10, damping: float = 5.0
) -> DataFrame:
    """Fit user and business biases and return the id table `(axis, id, n, overall_mean, bias)`.

    Biases start at 0. Each iteration sets every business's bias to the sum of its residuals divided
    by `n + damping`, then does the same for users. Duplicate ratings all count, but are
    pre-aggregated to one row per user-business pair.
    """
    index = build_index(ratings)
    global_mean = lit(overall_mean(index)).cast("double")
    pair_totals = ratings.groupBy(*ID_COLUMNS).agg(
        count("*").alias("n"), F.sum(col("stars") - global_mean).alias("excess")
    )
    pairs = materialize(encode(pair_totals, index))

    biases = {
        axis: select_axis(index, axis, "idx").withColumn("bias", lit(0.0))
        for axis in AXES
    }
    updated_bias = F.sum(col("excess") - col("n") * col("bias")) / (
        F.sum("n") + damping
    )
    with Scratch() as scratch:
        for _ in range(iterations):
            for axis in (ITEM, USER):
                residuals = lookup(pairs, biases[axis.other], [axis.other.idx])
                biases[axis] = residuals.groupBy(axis.idx).agg(
                    updated_bias.alias("bias")
                )
            biases[USER] = materialize(biases[USER])
            scratch.keep(*biases.values())

    all_biases = union_all(
        prepend_axis_column(biases[axis].toDF("idx", "bias"), axis) for axis in AXES
    )
    return index.join(all_biases, ["axis", "idx"]).select(
        "axis", "id", "n", global_mean.alias("overall_mean"), "bias"
    )
