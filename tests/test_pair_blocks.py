"""Block-wise ID joins resolve pair indices without shuffling pairs together with their IDs."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starcast import ITEM, USER, RatingMatrix
from starcast.operators import pair_blocks, parcels
from starcast.operators.overlap import co_ratings
from starcast.plans import similarity
from starcast.sources.buckets import BucketSpec
from tests.support import (
    assert_same_rows,
    brute_force_weights,
    random_triples,
    group_ratings_by_user,
    create_ratings_df,
    measure_shuffle_bytes,
)


def get_shuffled_columns(df, capsys):
    df.explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    return set(re.findall(r"(\w+)#", "".join(exchange_inputs)))


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(pair_blocks, "BLOCK_ROWS", (200, 200))


def test_multi_block_id_join_matches_brute_force(spark, small_blocks):
    triples = random_triples(5, users=50, businesses=20, size=300)
    matrix = RatingMatrix.build(create_ratings_df(spark, triples))
    user_ratings = group_ratings_by_user(triples)
    pairs = co_ratings(matrix.cells, USER, tile_side=80).withColumnRenamed(
        ITEM.idx, "via"
    )
    axis_by_column = {"a": USER, "b": USER, "via": ITEM}
    expected = [
        (a, b, business, user_ratings[a][business], user_ratings[b][business])
        for a, b in brute_force_weights(triples)
        for business in user_ratings[a].keys() & user_ratings[b].keys()
    ]
    joined = pair_blocks.join_id_fields_in_blocks(
        pairs, matrix.index, axis_by_column, "id"
    )
    assert_same_rows(joined.collect(), expected)


def test_hot_key_pairs_are_distributed_across_blocks(spark, small_blocks):
    pairs = spark.range(2500).selectExpr(
        "id div 50 AS a", "id % 50 + 50 AS b", "7L AS via"
    )
    block_sizes = (
        pair_blocks._arrange(pairs).groupBy("block").count().toPandas()["count"]
    )
    assert block_sizes.sum() == 2500
    assert block_sizes.max() < 700


def test_id_join_does_not_shuffle_co_ratings(spark, sample_dir, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shuffled_columns = get_shuffled_columns(
        similarity.user_co_ratings(spark, sample_dir), capsys
    )
    assert "id" in shuffled_columns
    assert not shuffled_columns & {"a", "b", "stars_a", "stars_b"}


def test_id_join_does_not_shuffle_edges(spark, sample_dir, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shuffled_columns = get_shuffled_columns(
        similarity.neighbor_edges(spark, sample_dir), capsys
    )
    assert "id" in shuffled_columns
    assert not shuffled_columns & {"a", "b", "weight"}


def test_block_partitioning_shuffles_under_two_bytes_per_pair(spark, monkeypatch):
    monkeypatch.setattr(BucketSpec, "materialize", lambda spec, df, **options: df)
    pairs = spark.range(100_000, numPartitions=2).selectExpr(
        "xxhash64(id div 50) AS a",
        "xxhash64(id div 2500, id % 50) AS b",
        "id div 2500 AS via",
    )
    blocks = pair_blocks._arrange(pairs).drop("block")
    assert measure_shuffle_bytes(blocks) < 2 * 100_000
    assert sorted(blocks.collect()) == sorted(pairs.collect())


def test_coalesce_batches_bounds_buffered_rows(monkeypatch):
    monkeypatch.setattr(parcels, "GATHERED_ROWS", 5)
    batches = [pa.record_batch({"block": [0, 1, 2]})] * 5
    assert [len(batch) for batch in parcels._coalesce_batches(iter(batches))] == [
        6,
        6,
        3,
    ]


def test_staged_pairs_use_under_one_byte_each_on_disk(spark, monkeypatch):
    original_arrange = pair_blocks._arrange
    file_sizes = []

    def arrange_spy(staged_df):
        file_sizes.extend(
            Path(urlparse(file).path).stat().st_size for file in staged_df.inputFiles()
        )
        return original_arrange(staged_df)

    monkeypatch.setattr(pair_blocks, "_arrange", arrange_spy)
    unordered_df = spark.range(100_000, numPartitions=1).sortWithinPartitions(
        F.hash("id")
    )
    pairs = unordered_df.selectExpr(
        "id div 2500 * 50 + id % 50 AS a", "id div 50 AS b", "id div 2500 AS via"
    )
    ids = spark.range(2000).selectExpr(
        "'user' AS axis", "id AS idx", "string(id) AS id"
    )
    joined = pair_blocks.join_id_fields_in_blocks(
        pairs, ids, {"a": USER, "b": USER}, "id"
    )
    assert joined.distinct().count() == 100_000
    assert 0 < sum(file_sizes) < 100_000
