import os

from pyspark.sql.functions import col

from starcast.sources.buckets import BucketSpec
from tests.support import get_final_plan


def test_join_on_bucket_key_shuffles_only_unbucketed_side(spark, configure, tmp_path):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    spec = BucketSpec("id", 3)
    path = os.path.relpath(tmp_path / "it's a table")
    spec.write(spark.range(100).withColumn("twice", col("id") * 2), path)
    bucketed_df = spec.read(spark, path, "id long, twice long")
    assert spark.catalog.listTables() == []
    assert os.path.isdir(path)

    joined_df = (
        spark.range(200).select((col("id") % 2).alias("id")).join(bucketed_df, "id")
    )
    assert set(joined_df.collect()) == {(0, 0), (1, 2)}
    assert get_final_plan(joined_df).count("Exchange") == 1


def test_bucket_pruning_skips_unselected_files(spark, tmp_path):
    spec = BucketSpec("id", 4)
    df = spark.range(100).select(col("id").cast("string"))
    bucketed_df = spec.write(df, f"{tmp_path}/table")
    for file in tmp_path.glob("table/*_0000[03].*"):
        file.write_text("spoilt on purpose")
    expected_df = df.where(spec.number_of("id").isin(1, 2))
    assert (
        sorted(spec.only(bucketed_df, [1, 2]).collect())
        == sorted(expected_df.collect())
        != []
    )


def test_bucket_count_scales_with_data_size(spark):
    specs = [
        BucketSpec.sized("id", spark.range(1), size, 10, 100)
        for size in (0, 25, 500, 5000)
    ]
    assert [spec.count for spec in specs] == [1, 3, 8, 50]
