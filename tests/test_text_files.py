"""Tests for reading and writing CSV files. The malformed lines are synthetic test data."""

import gzip
import shutil
from itertools import count

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from starcast.sources import delimited, runs, text
from starcast.sources.files import TemporaryFolder
from starcast.sources.text import (
    append_run,
    export_lines,
    read_first_line,
    read_lines,
    read_text,
)
from tests.odd_tables import ODD_IDS
from tests.support import PAIRS_SCHEMA, assert_same_rows, create_df

LINES_SCHEMA = "line_no long, line_text string"
PREDICTIONS_SCHEMA = f"{PAIRS_SCHEMA}, prediction double"

writable_ids = st.text(
    st.characters(codec="utf-8", exclude_characters=",\r\n"), min_size=1
)
finite_numbers = st.floats(allow_nan=False, allow_infinity=False)


def test_read_lines_preserves_order_across_splits_and_files(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = [f"line {line_no}" if line_no % 9 else "" for line_no in range(1, 401)]
    (tmp_path / "part-1").write_text("")
    (tmp_path / "part-2").write_text("\n".join(lines[:89]))
    (tmp_path / "part-9.gz").write_bytes(
        gzip.compress("\n".join(lines[89:150]).encode())
    )
    (tmp_path / "part-10").write_bytes("\r\n".join(lines[150:]).encode())
    assert_same_rows(read_lines(spark, str(tmp_path)).collect(), enumerate(lines, 1))
    assert read_first_line(spark, str(tmp_path)) == lines[0]


def test_exported_lines_round_trip(spark, many_partitions, tmp_path):
    lines = [f"\ufeffstarts with a byte order mark {i}" for i in range(200)]
    rows = [(10 * i, line) for i, line in enumerate(lines)][::-1]
    path = export_lines(create_df(spark, rows, LINES_SCHEMA), str(tmp_path / "lines"))
    assert len(list((tmp_path / "lines").glob("part-*"))) > 1
    assert_same_rows(read_lines(spark, path).collect(), enumerate(lines, 1))


def test_scan_quarantines_invalid_lines_with_reason(spark, tmp_path):
    cases = [
        ("who,what,3", "header"),
        ("u1,b1,4,extra,fields", ("u1", "b1", 4.0)),
        ('"u3", b3 , +4.5e0 ', ('"u3"', " b3 ", 4.5)),
        ("who,what,3", "header"),
        ("user_id,business_id,-7", ("user_id", "business_id", -7.0)),
        ("  ", "blank"),
        ("u4,b4", "short"),
        (",b6,x", "empty_id"),
        ("u5,b5,", "bad_stars"),
        ("u5,b5,1e999", "bad_stars"),
        ("u5,b5,4f", "bad_stars"),
    ]
    source_path, rejects_path = tmp_path / "100% of #1 train.csv", str(
        tmp_path / "rejects"
    )
    source_path.write_text("\n".join(line for line, _ in cases))

    valid_rows = delimited.scan(
        spark, str(source_path), delimited.TRAINING_LAYOUT, rejects_path
    ).collect()
    outcomes = {row.line_no: row[1:] for row in valid_rows}
    outcomes |= {
        row.line_no: row.reason for row in spark.read.parquet(rejects_path).collect()
    }
    assert outcomes == {
        line_no: outcome for line_no, (_, outcome) in enumerate(cases, 1)
    }


def test_scan_returns_no_rows_for_empty_file(spark, tmp_path):
    (tmp_path / "empty.csv").touch()
    df = delimited.scan(
        spark, f"{tmp_path}/empty.csv", delimited.REQUESTS_LAYOUT, f"{tmp_path}/rejects"
    )
    assert df.collect() == []


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(writable_ids, writable_ids, finite_numbers), min_size=20, max_size=60
    )
)
@example(
    [
        (edge_case_id, edge_case_id, 0.1 + 0.2)
        for edge_case_id in [*ODD_IDS, "\0", "\ufeff", " "]
    ]
)
@example([("user_id", " business_id", 5e-324)])
def test_predictions_round_trip_losslessly(spark, tmp_path_factory, rows):
    folder = tmp_path_factory.mktemp("predictions")
    delimited.append_predictions(
        create_df(spark, rows, PREDICTIONS_SCHEMA), f"{folder}/out", f"{folder}/bad"
    )
    assert sorted(
        delimited.read_predictions(spark, f"{folder}/out").collect()
    ) == sorted(rows)


def test_writes_unquoted_csv_with_header_and_rejects_ids_with_delimiters(
    spark, tmp_path
):
    rows = [
        ('#"u"', "b\\ ", 3.5),
        ("u,1", "b", 1.0),
        ("u", "b\r", 1.0),
        ("u\n", "b", 1.0),
    ]
    predictions = create_df(spark, rows, PREDICTIONS_SCHEMA).coalesce(1)
    delimited.append_predictions(predictions, f"{tmp_path}/out", f"{tmp_path}/rejects")

    output_text = "".join(
        part.read_text() for part in sorted(tmp_path.glob("out/run-*/part-*"))
    )
    assert output_text == 'user_id, business_id, prediction\n#"u",b\\ ,3.5\n'
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/rejects").drop("reason").collect(), rows[1:]
    )


def test_multi_file_runs_preserve_run_boundaries_and_row_order(
    spark, many_partitions, tmp_path
):
    sizes = (300, 0, 200)
    rows_by_run = [
        [(f"u{7 * line_no % 300}", "b", line_no / 4) for line_no in range(size)]
        for size in sizes
    ]
    output_dir = tmp_path / "out"
    for rows in rows_by_run:
        numbered_rows = [(line_no, *row) for line_no, row in enumerate(rows)][::-1]
        predictions = create_df(
            spark, numbered_rows, f"line long, {PREDICTIONS_SCHEMA}"
        )
        delimited.append_predictions(
            predictions, str(output_dir), f"{tmp_path}/rejects", ["line"]
        )

    files = sorted(file for file in output_dir.rglob("[!._]*") if file.is_file())
    assert len(files) > 3 * len(rows_by_run)
    assert "".join(file.read_text() for file in files).splitlines() == [
        line
        for rows in rows_by_run
        for line in (
            delimited.PREDICTION_HEADER,
            *(",".join(map(str, row)) for row in rows),
        )
    ]
    assert sorted(delimited.read_runs(spark, str(output_dir)).collect()) == [
        (run_no, position, *row)
        for run_no, rows in enumerate(rows_by_run, 1)
        for position, row in enumerate(rows, 1)
    ]


def create_lines_df(spark, num_lines):
    return create_df(
        spark,
        [(line_no, f"u{line_no},b,1.0") for line_no in range(num_lines)],
        LINES_SCHEMA,
    )


def test_append_is_atomic_when_any_step_fails(
    spark, configure, many_partitions, tmp_path, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": "2"})
    lines = create_lines_df(spark, 100)
    counts_after_failure = []

    def inject_failure(func):
        def wrapper(*args):
            result = func(*args)
            if next(step_counter) == failing_step:
                raise OSError("The connection is lost on purpose.")
            return result

        return wrapper

    patch_targets = [
        (text, "export_lines"),
        (text, "publish_text"),
        (runs, "publish_text"),
    ]
    for target, name in [*patch_targets, (TemporaryFolder, "hand_over")]:
        monkeypatch.setattr(target, name, inject_failure(getattr(target, name)))

    for failing_step in range(7):
        step_counter, output_dir = count(), f"{tmp_path}/out{failing_step}"
        with pytest.raises(OSError, match="on purpose"):
            append_run(lines, "header", output_dir, "nightly")
        counts_after_failure.append(read_text(spark, output_dir).count())
        append_run(lines, "header", output_dir, "nightly")
        assert read_text(spark, output_dir).count() == 101
    assert counts_after_failure == [0] * 6 + [101]


def test_readers_skip_partially_renamed_run(spark, many_partitions, tmp_path):
    output_dir = tmp_path / "out"
    header = delimited.PREDICTION_HEADER
    append_run(create_lines_df(spark, 100), header, f"{tmp_path}/whole", "first")
    shutil.copytree(
        tmp_path / "whole", output_dir, ignore=shutil.ignore_patterns("*-00000002.txt*")
    )
    assert delimited.read_predictions(spark, str(output_dir)).count() == 0

    append_run(create_lines_df(spark, 100), header, str(output_dir), "first")
    rows = delimited.read_runs(spark, str(output_dir)).collect()
    assert sorted(row[:3] for row in rows) == [
        (1, line_no + 1, f"u{line_no}") for line_no in range(100)
    ]


def test_conflicting_append_fails_without_adding_rows(spark, tmp_path, monkeypatch):
    append_run(create_lines_df(spark, 3), "first", str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(FileExistsError):
        patch.setattr(runs, "names_in", lambda *_: [])
        append_run(create_lines_df(spark, 5), "second", str(tmp_path))
    assert read_text(spark, str(tmp_path)).count() == 4
