"""An append-only text output folder in which each run is committed atomically.

Each run is a numbered subfolder of numbered part files, so reading the files in bytewise path order
is equivalent to reading one file that every run appended to. A run is staged in a hidden folder and
published by renaming that folder. A failure before the rename adds nothing, and no further writes
are needed after it.

Object stores rename a folder one file at a time, so each run also has an empty commit marker whose
name records the file count. Readers skip any run that does not match its marker. The marker also
contains the run token, which lets a retry detect that the run is already committed.
"""

import re
from collections.abc import Sequence
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import SparkSession

from starcast.sources.files import TemporaryFolder, exists, names_in, publish_text

_RUN_PATTERN = "run-" + "[0-9]" * 8
_SEAL = re.compile(r"_(?P<files>[0-9]+)-files-of-(?P<token>[0-9a-f]+)")


def list_complete_runs(spark: SparkSession, path: str) -> dict[str, str]:
    """Map each complete run's folder to the token in its commit marker, in run order."""
    runs = {}
    for run_name in sorted(names_in(spark, path, _RUN_PATTERN)):
        file_names = names_in(spark, f"{path}/{run_name}", "*")
        for marker in filter(None, map(_SEAL.fullmatch, file_names)):
            if int(marker["files"]) == sum(
                name.startswith("part-") for name in file_names
            ):
                runs[f"{path}/{run_name}"] = marker["token"]
    return runs


def has_run(spark: SparkSession, path: str, run_id: str | None) -> bool:
    """Return whether a run was published with this id. Always false if `run_id` is None."""
    return (
        run_id is not None
        and run_token(run_id) in list_complete_runs(spark, path).values()
    )


def publish_run(
    spark: SparkSession,
    draft: TemporaryFolder,
    files: Sequence[str],
    path: str,
    run_id: str | None,
) -> None:
    """Publish the files staged in `draft`, in the given order, as the next run under `path`.

    Raises `FileExistsError` and adds nothing if another writer claims the same run number first.
    """
    marker_name = (
        f"_{len(files)}-files-of-{run_token(uuid4().hex if run_id is None else run_id)}"
    )
    publish_text(spark, f"{draft.path}/_run/{marker_name}", "")
    for part_index, file in enumerate(files):
        draft.hand_over(file, f"{draft.path}/_run/part-{part_index:08d}.txt")

    run_numbers = [
        int(name.removeprefix("run-")) for name in names_in(spark, path, _RUN_PATTERN)
    ]
    run_path = f"{path}/run-{max(run_numbers, default=0) + 1:08d}"
    draft.hand_over("_run", run_path)
    # Renaming onto an existing folder nests `_run` inside it, where the underscore keeps it hidden.
    if not exists(spark, f"{run_path}/{marker_name}"):
        raise FileExistsError(run_path)


def run_token(run_id: str) -> str:
    """Hash a run id into a token that is safe to use in a file name."""
    return sha256(run_id.encode()).hexdigest()
