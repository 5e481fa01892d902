"""Workspace cleanup deletes working tables that are no longer referenced, and nothing else."""

import threading
import time
from pathlib import Path

import pytest

from starcast.session import run_concurrently
from starcast.sources import workspace
from starcast.sources.buckets import BucketSpec
from starcast.sources.workspace import (
    Scratch,
    new_output_path,
    materialize,
    write_table,
)
from tests.support import list_working_tables


def test_scratch_scope_retains_only_result_dependencies(spark):
    tables_before = list_working_tables(spark)
    with Scratch() as scratch:
        source_df = materialize(spark.range(10))
        filtered_df = materialize(source_df.where("id < 5"))
        result = scratch.result(filtered_df.where("id > 2"))
        materialize(filtered_df)
    assert len(list_working_tables(spark) - tables_before) == 1
    assert sorted(row.id for row in result.collect()) == [3, 4]


def test_outer_scope_owns_retained_and_worker_thread_tables(spark):
    tables_before = list_working_tables(spark)
    with Scratch():
        with Scratch() as inner_scope:
            inner_scope.keep(materialize(spark.range(0)))
        run_concurrently(spark, lambda size: materialize(spark.range(size)), [1, 2])
        assert len(list_working_tables(spark) - tables_before) == 3
    assert list_working_tables(spark) == tables_before


def test_failed_scope_deletes_only_its_own_working_tables(spark):
    existing_df = materialize(spark.range(3))
    tables_before = list_working_tables(spark)
    with pytest.raises(KeyError), Scratch() as scratch:
        output_df = write_table(existing_df, new_output_path(spark, "output"))
        scratch.keep(materialize(output_df))
        raise KeyError
    assert list_working_tables(spark) == tables_before
    assert existing_df.count() == output_df.count() == 3


@pytest.mark.parametrize("store", [materialize, BucketSpec("id", 3).materialize])
def test_materialize_cleans_up_shuffle_files(spark, store):
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir.getPath()).glob("*/shuffle_*")
        }

    files_before = list_shuffle_files()
    deadline = time.monotonic() + 10
    table = store(spark.range(1000).repartition(3, "id"))
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before
    assert table.count() == 1000


def test_session_config_is_restored_when_last_overlapping_context_exits(spark):
    first, second = (workspace.releasing_shuffles(spark) for _ in range(2))
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(workspace.SHUFFLE_CLEANUP_SETTING) == "true"
    assert spark.conf.get(workspace.SHUFFLE_CLEANUP_SETTING) == "false"


def test_only_small_jobs_run_concurrently(spark):
    def get_thread_id(_):
        time.sleep(0.3)
        return threading.get_ident()

    assert len(set(run_concurrently(spark, get_thread_id, range(3), rows=10))) > 1
    assert len(set(run_concurrently(spark, get_thread_id, range(3), rows=10**12))) == 1
