"""Properties of the physical plans that matter on a cluster."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, when

from starcast import USER, AlsSettings, FactorModel, NeighborModel
from starcast.operators.joins import lookup
from starcast.operators.similarity import nearest_neighbors, pair_weights
from starcast.operators.tiling import TILE_COLUMNS, tiled_join
from starcast.plans import inputs, matrix
from tests.support import get_final_plan, measure_shuffle_bytes


@pytest.fixture
def like_a_cluster(configure):
    """Simulate large inputs by disabling auto-broadcast and lowering the AQE skew threshold."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )


def test_lookup_uses_skew_join_between_aggregations(spark, like_a_cluster):
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    df = spark.range(60_000, numPartitions=8).withColumn("key", skewed_key)
    means = df.groupBy("key").agg(avg("id").alias("mean"))

    def sum_residuals(joined):
        return joined.groupBy("key").agg(F.sum(col("id") - col("mean")))

    assert "skew=true" not in get_final_plan(
        sum_residuals(df.join(means, "key", "left"))
    )
    assert "skew=true" in get_final_plan(
        sum_residuals(lookup(df, means, ["key"], "left"))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join_output_and_shuffle_size(spark, like_a_cluster, how):
    df = spark.range(60_000, numPartitions=2).selectExpr(
        "id AS `a.b`", "nullif(id, 7) AS key"
    )
    lookup_df = spark.range(0, 60_000, 2, numPartitions=2).selectExpr(
        "-id AS value", "id AS key"
    )
    expected = df.join(lookup_df, "key", how)
    actual = lookup(df, lookup_df, ["key"], how)
    assert measure_shuffle_bytes(actual) < 1.1 * measure_shuffle_bytes(expected)
    assert actual.columns == expected.columns
    assert sorted(actual.collect(), key=repr) == sorted(expected.collect(), key=repr)


def test_lookup_rejects_join_key_types_that_hash_differently(spark):
    with pytest.raises(TypeError):
        lookup(spark.range(3), spark.range(3).select(col("id").cast("int")), ["id"])


def test_tiled_join_emits_each_pair_once_and_bounds_tile_size(spark):
    left = spark.range(300).select(lit("hot").alias("key"), col("id").alias("x"))
    right = spark.range(200).select(lit("hot").alias("key"), col("id").alias("y"))
    joined = tiled_join(left, right, ["key"], ("x", "y"), side=50)
    assert joined.count() == joined.select("x", "y").distinct().count() == 300 * 200
    assert (
        joined.groupBy(*TILE_COLUMNS).count().agg(F.max("count")).first()[0]
        < 2 * 50 * 50
    )


def test_neighbor_plans_use_only_equi_joins_and_no_python_udfs(
    spark, sample_dir, like_a_cluster
):
    model = NeighborModel.fit(inputs.matrix(spark, sample_dir), USER)
    fit_plan = get_final_plan(nearest_neighbors(pair_weights(model.matrix, USER)))
    predict_plan = get_final_plan(model.predict(inputs.requests(spark, sample_dir)))
    for forbidden in (
        "Cartesian",
        "NestedLoop",
        "Broadcast",
        "Python",
        "SinglePartition",
    ):
        assert forbidden not in fit_plan + predict_plan
    assert "row_number(), 5, Partial" in fit_plan


def test_fitted_models_do_not_depend_on_executor_storage(spark, sample_dir):
    factor_model = FactorModel.fit(
        inputs.ratings(spark, sample_dir), AlsSettings(iterations=1)
    )
    neighbor_model = NeighborModel.fit(inputs.matrix(spark, sample_dir), USER)
    for model in (factor_model, neighbor_model):
        plan = get_final_plan(model.predict(inputs.requests(spark, sample_dir)))
        assert set(re.findall(r"\w*Scan \w+", plan)) == {"FileScan parquet"}


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(matrix.user_means(spark, sample_dir))
    assert "Not(EqualTo(user_id,))" in plan
    assert "LessThan(stars,Infinity)" in plan
    assert "ReadSchema: struct<user_id:string,business_id:string,stars:double>" in plan
