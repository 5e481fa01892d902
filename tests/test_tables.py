from types import SimpleNamespace

import pytest

from starcast import as_ratings, usable_ratings
from starcast.plans.ingest import typed_ratings
from starcast.sources.tables import read_checked_table
from starcast.sources.workspace import materialize, get_shared_folder
from tests.support import create_df


def test_schema_validation_reports_all_errors(spark, tmp_path):
    invalid_df = create_df(
        spark, [(1, "u", "4.0")], "seq long, user_id string, stars string"
    )
    invalid_df.write.parquet(f"{tmp_path}/ratings.parquet")
    with pytest.raises(
        ValueError, match="business_id .* missing; stars should be double"
    ):
        read_checked_table(spark, str(tmp_path), "ratings")


def test_valid_and_rejected_ratings_are_written_to_separate_tables(spark, data_dir):
    folders = {
        file.rsplit("/", 1)[0] for file in typed_ratings(spark, data_dir).inputFiles()
    }
    statuses = {
        folder.rsplit("/", 1)[1]: {
            row.status for row in spark.read.parquet(folder).collect()
        }
        for folder in folders
    }
    assert statuses == {
        "accepted": {"ok"},
        "quarantine": {"bad_user", "bad_business", "bad_stars"},
    }


def test_as_ratings_maps_custom_columns_to_ratings_schema(spark):
    rows = [(1, 7, "cafe", "4.5"), (2, 8, "cafe", "n/a")]
    reviews = create_df(spark, rows, "no int, who int, at string, x string")
    ratings = as_ratings(reviews, user="who", business="at", stars="x", order="no")
    assert usable_ratings(ratings).collect() == [(1, "7", "cafe", 4.5)]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


def stub_session_without_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(stub_session_without_folder(master))


def test_local_mode_falls_back_to_a_temporary_folder():
    assert get_shared_folder(stub_session_without_folder("local[2]")).startswith(
        "file:"
    )
