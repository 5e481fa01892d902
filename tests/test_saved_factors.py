"""Tests for the layered storage of saved factor models."""

import re

import pandas as pd
import pytest

from starcast import ITEM, USER, AlsSettings, FactorModel
from starcast.models import saved_factors
from starcast.models.factors import fold_into_saved_model
from starcast.models.saved_factors import SavedFactors
from tests.support import PAIRS_SCHEMA, get_final_plan, create_df, create_ratings_df

TRAINED_USERS = [f"user{i}" for i in range(12)]


def create_factor_table(spark, axis, start, stop):
    """Create rank-1 factors for IDs such as `user7`, using the numeric suffix as the factor."""
    return spark.range(start, stop, numPartitions=1).selectExpr(
        f"'{axis.name}' AS axis",
        f"concat('{axis.name}', id) AS id",
        "1L AS n",
        "3d AS mean",
        "array(double(id)) AS factors",
    )


@pytest.fixture
def path(spark, configure, monkeypatch, tmp_path):
    """Save a model of 12 users and 12 businesses, about 4 IDs per bucket, and return its path."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(saved_factors, "BUCKET_IDS", (4, 4))
    table = create_factor_table(spark, USER, 0, 12).union(
        create_factor_table(spark, ITEM, 0, 12)
    )
    FactorModel(table, AlsSettings(rank=1)).save(str(tmp_path))
    return str(tmp_path)


def add_users(spark, path, start, stop):
    SavedFactors.open(spark, path).add(
        create_factor_table(spark, USER, start, stop), USER
    )
    return SavedFactors.open(spark, path)


def corrupt_files_without_ids(folder, ids):
    files = folder.glob("*/*.parquet")
    files_to_corrupt = [
        file for file in files if ids.isdisjoint(pd.read_parquet(file).id)
    ]
    for file in files_to_corrupt:
        file.write_text("spoilt on purpose")
    return {file.parent.name for file in files_to_corrupt}


def test_added_user_lookup_prunes_buckets_and_does_not_shuffle_factors(
    spark, path, tmp_path
):
    saved = add_users(spark, path, 12, 24)
    corrupted_folders = corrupt_files_without_ids(
        tmp_path, {*TRAINED_USERS, "user20", "item3"}
    )
    assert saved.layers[-1].folder in corrupted_folders

    factors_df = saved.rows_for(
        create_df(spark, [("user20", "item3")] * 2, PAIRS_SCHEMA)
    )
    actual = sorted((row.id, row.factors) for row in factors_df.collect())
    assert actual == [("item3", [3.0]), ("user20", [20.0])]
    exchange_inputs = re.findall(r"- Exchange .*\n(.*)", get_final_plan(factors_df))
    assert exchange_inputs and not any(
        "factors#" in source for source in exchange_inputs
    )


def test_layers_are_compacted_and_earlier_snapshots_are_preserved(spark, path):
    initial_snapshot = SavedFactors.open(spark, path)
    snapshots = [
        add_users(spark, path, *id_range)
        for id_range in [(12, 19), (19, 20), (20, 21), (21, 23)]
    ]
    added_layer_sizes = [
        [layer.size for layer in snapshot.layers[2:]] for snapshot in snapshots
    ]
    assert added_layer_sizes == [[7], [7, 1], [7, 2], [11]]
    assert set(initial_snapshot.layers) < set(snapshots[-1].layers)
    for snapshot, num_users in [
        (initial_snapshot, 12),
        (snapshots[1], 20),
        (snapshots[-1], 23),
    ]:
        rows = snapshot.table().where("axis = 'user'").collect()
        assert sorted(row.factors[0] for row in rows) == list(range(num_users))


def test_empty_or_failed_add_leaves_model_unchanged(spark, path, monkeypatch):
    def raise_connection_error(*_):
        raise OSError("The connection is lost on purpose.")

    initial_layers = SavedFactors.open(spark, path).layers
    assert add_users(spark, path, 12, 12).layers == initial_layers
    with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
        patch.setattr(saved_factors, "_publish", raise_connection_error)
        add_users(spark, path, 12, 14)
    assert SavedFactors.open(spark, path).layers == initial_layers
    assert add_users(spark, path, 12, 14).table().count() == 26


def test_fold_in_reads_only_buckets_of_rated_businesses(spark, path, tmp_path):
    assert corrupt_files_without_ids(tmp_path, {*TRAINED_USERS, "item2"})
    updated_model = fold_into_saved_model(
        path, create_ratings_df(spark, [("new", "item2", 4.2)])
    )
    (scored,) = updated_model.score(
        create_df(spark, [("new", "item2")], PAIRS_SCHEMA)
    ).collect()
    assert scored.user_factors == pytest.approx([2 * 4.2 / (2**2 + 0.2)])


def test_open_raises_when_manifest_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no whole factor model"):
        SavedFactors.open(spark, str(tmp_path))
