import pytest
from pyspark.sql.functions import col, exp, floor, lit, pmod, when, xxhash64

from starcast.incremental import RaterCountStore
from starcast.operators.ratings import id_means
from starcast.operators.sketches import find_hot_keys
from starcast.plans import inputs, matrix


def assert_valid_hot_keys(hot_keys, ratings):
    total = ratings.count()
    frequent_ids = id_means(ratings).where(col("n") >= 0.0005 * total)
    counts = {row[:2]: row.n for row in frequent_ids.collect()}
    estimates = {row[:2]: row.estimate for row in hot_keys}
    assert {key for key, n in counts.items() if n >= 0.001 * total} <= estimates.keys()
    assert estimates.keys() <= counts.keys()
    assert all(abs(estimates[key] - counts[key]) <= 0.0005 * total for key in estimates)
    assert {row.total for row in hot_keys} == {total}


def test_approx_hot_keys_are_within_error_bounds(spark, data_dir):
    hot_keys = matrix.approx_hot_keys(spark, data_dir).collect()
    assert_valid_hot_keys(hot_keys, inputs.ratings(spark, data_dir))


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    long_tail = floor(exp(pmod(xxhash64(row_id), 10**6) / 10**6 * 20))
    ratings = spark.range(400_000, numPartitions=5).select(
        when(row_id % 3 == 0, -1).otherwise(row_id).cast("string").alias("user_id"),
        long_tail.cast("string").alias("business_id"),
        lit(3.0).alias("stars"),
    )
    assert_valid_hot_keys(find_hot_keys(ratings).collect(), ratings)


def test_overlapping_loads_do_not_double_count_raters(spark, tmp_path):
    store = RaterCountStore(spark, str(tmp_path))
    for start in (0, 100_000, 100_000):
        users = spark.range(start, start + 200_000)
        store.merge(users.selectExpr("string(id) AS user_id", "'hot' AS business_id"))
    assert dict(store.read().collect()) == {"hot": pytest.approx(300_000, rel=0.05)}
