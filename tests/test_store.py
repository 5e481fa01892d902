import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error, xxhash64

from starcast.sources.files import publish_json, read_json
from starcast.sources.store import MAX_CHANGE_FOLDERS, TableStore
from tests.support import create_df

ROWS_SCHEMA = "key long, value long"


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path), {"latest": ["key"], "log": []})


def test_commits_upsert_keyed_tables_and_append_to_unkeyed_tables(spark, store):
    expected_latest, expected_log = {}, []
    for step in range(MAX_CHANGE_FOLDERS + 3):
        rows = [(step % 3, step), (100 + step, step)]
        store.commit(
            {name: create_df(spark, rows, ROWS_SCHEMA) for name in store.keys},
            step=step,
        )
        expected_latest.update(rows)
        expected_log += rows
        assert (store.version(), store.notes()) == (step + 1, {"step": step})

    for _ in ("as committed", "compacted"):
        assert sorted(store.read("latest").collect()) == sorted(expected_latest.items())
        assert sorted(store.read("log").collect()) == sorted(expected_log)
        store.compact("latest")
        store.compact("log")


def test_compaction_bounds_folder_count_and_write_amplification(spark, store, tmp_path):
    num_commits = 3 * MAX_CHANGE_FOLDERS
    for step in range(num_commits):
        df = spark.range(1000 * step, 1000 * (step + 1), numPartitions=1)
        df = df.select("id", xxhash64("id")).toDF("key", "value")
        store.commit(dict.fromkeys(store.keys, df))

    for name in store.keys:
        table = store.read(name)
        assert table.count() == 1000 * num_commits
        assert (
            len({file.rsplit("/", 1)[0] for file in table.inputFiles()})
            <= MAX_CHANGE_FOLDERS
        )
        assert spark.read.parquet(f"{tmp_path}/{name}/*").count() < 3 * table.count()


def test_read_returns_isolated_snapshot(spark, store):
    store.commit({"latest": create_df(spark, [(1, 1)], ROWS_SCHEMA)})
    snapshot = store.read("latest")
    store.commit({"latest": create_df(spark, [(1, 2)], ROWS_SCHEMA)})
    assert (snapshot.collect(), store.read("latest").collect()) == ([(1, 1)], [(1, 2)])


def test_failed_commit_leaves_all_tables_unchanged(spark, store):
    old_df = create_df(spark, [(1, 1)], ROWS_SCHEMA)
    new_df = create_df(spark, [(1, 2)], ROWS_SCHEMA)
    store.commit({"latest": old_df, "log": old_df})
    failing_df = new_df.withColumn("value", raise_error("made-up failure").cast("long"))
    with pytest.raises(PySparkException, match="made-up failure"):
        store.commit({"latest": new_df, "log": failing_df})
    assert store.read("latest").collect() == store.read("log").collect() == [(1, 1)]

    store.commit({"latest": new_df, "log": new_df})
    assert store.read("latest").collect() == [(1, 2)]


def test_reading_uncommitted_table_requires_schema_template(spark, store):
    assert (
        store.read("log", like=create_df(spark, [(1, 1)], ROWS_SCHEMA)).collect() == []
    )
    with pytest.raises(FileNotFoundError):
        store.read("log")


def test_publish_json_does_not_overwrite_existing_file(spark, tmp_path):
    path = f"{tmp_path}/settings.json"
    publish_json(spark, path, {"first": True})
    with pytest.raises(FileExistsError):
        publish_json(spark, path, {"first": False})
    assert read_json(spark, path) == {"first": True}
