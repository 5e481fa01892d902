"""Read and write text files as DataFrames of numbered lines, `(line_no, line_text)`."""

import re
from collections.abc import Callable
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    monotonically_increasing_id,
    when,
)

from starcast.sources.files import TemporaryFolder, names_in, publish_text
from starcast.sources.runs import has_run, publish_run, list_complete_runs
from starcast.sources.workspace import materialize

BYTE_ORDER_MARK = "\ufeff"

# `monotonically_increasing_id` stores the row index within a partition in this many low bits.
ROW_COUNTER_BITS = 33


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or a folder's files and complete runs, as unordered `line_text` rows."""
    return spark.read.schema("line_text string").text(
        [path, *list_complete_runs(spark, path)]
    )


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """Return the first line in `read_lines` order, without opening later files."""
    lines = read_text(spark, path)
    for file in sorted(lines.inputFiles(), key=_natural_sort_key):
        in_file = col("_metadata.file_path").endswith(urlsplit(file).path)
        if first_row := lines.where(
            in_file & (col("_metadata.file_block_start") == 0)
        ).first():
            return first_row.line_text
    return None


def read_lines(
    spark: SparkSession,
    path: str,
    parse: Callable[[DataFrame], DataFrame] = lambda lines: lines,
) -> DataFrame:
    """Read a file, or a folder's files in natural sort order, with 1-based line numbers.

    Lines are not shuffled. Tasks assign consecutive ids within each input split, and a per-split
    offset converts them to global line numbers. This collects one summary row per split, as many as
    Spark already holds to plan the scan. The text is read once; `parse` may add or replace columns
    in the same pass.
    """
    position_cols = {
        "file": col("_metadata.file_path"),
        "start": col("_metadata.file_block_start"),
        "stamp": monotonically_increasing_id(),
    }
    indexed = materialize(parse(read_text(spark, path).withColumns(position_cols)))
    splits = indexed.groupBy("file", "start").agg(F.min("stamp"), count("*")).collect()
    splits.sort(key=lambda split: (_natural_sort_key(split.file), split.start))

    offsets = {"file": [], "start": [], "shift": []}
    next_line_no = 1
    for file, start, first_row_id, line_count in splits:
        offsets["file"].append(file)
        offsets["start"].append(start)
        offsets["shift"].append(next_line_no - first_row_id)
        next_line_no += line_count

    split_offsets = spark.createDataFrame(
        pa.table(offsets), "file string, start long, shift long"
    )
    line_no = (col("stamp") + col("shift")).alias("line_no")
    return indexed.join(split_offsets, ["file", "start"]).select(
        line_no, *indexed.drop(*position_cols).columns
    )


def _natural_sort_key(name: str) -> tuple[list[str | int], str]:
    """Return a sort key that puts `part-2` before `part-10`."""
    tokens = re.split(r"([0-9]+)", name)
    return [int(token) if i % 2 else token for i, token in enumerate(tokens)], name


def export_lines(lines: DataFrame, path: str) -> str:
    """Write numbered lines to a new folder that `read_lines` reads in order. Returns its path."""
    text = col("line_text")
    # Readers strip one byte order mark (BOM) at the start of a file, so double a leading BOM there.
    is_first_in_file = monotonically_increasing_id() % 2**ROW_COUNTER_BITS == 0
    bom_prefix = when(
        is_first_in_file & text.startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    )
    escaped_lines = lines.orderBy("line_no").select(concat_ws("", bom_prefix, text))
    escaped_lines.write.option("maxRecordsPerFile", 0).text(path)
    return path


def append_run(
    lines: DataFrame, header: str, path: str, run_id: str | None = None
) -> None:
    """Append a header, followed by the lines sorted by `line_no`, to a folder as one run.

    The run is published atomically; see `starcast.sources.runs`. The header is written to its own
    file, even if there are no lines. If the folder already has a run with this `run_id`, the call
    is a no-op, so it is safe to retry when the outcome is unknown.
    """
    spark = lines.sparkSession
    if has_run(spark, path, run_id):
        return
    staging = TemporaryFolder(spark, path, "_draft")
    try:
        publish_text(spark, f"{staging.path}/header", f"{header}\n")
        lines_path = export_lines(lines, f"{staging.path}/lines")
        part_files = sorted(
            names_in(spark, lines_path, "part-*"), key=_natural_sort_key
        )
        publish_run(
            spark,
            staging,
            ["header", *[f"lines/{name}" for name in part_files]],
            path,
            run_id,
        )
    finally:
        staging.remove()
