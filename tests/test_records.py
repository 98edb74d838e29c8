"""Tests for files with multiline records, extra fields or reordered columns.

All file contents, including the malformed ones, are synthetic test data.
"""

import csv
import io
import random
import re

import pyarrow.parquet as pq
import pytest

from staycourse.columns import FEATURES, HEADERS, RAW_COLUMNS
from staycourse.functions.cells import ALL_NA_VALUES
from staycourse.operators.uploads import file_headers
from staycourse.plans import exports, roster, uploads
from staycourse.sources.delimited import read_delimited
from staycourse.sources.lines import read_upload_lines
from staycourse.sources.records import read_records
from staycourse.streaming.jobs import score_arrivals
from tests.support import (
    assert_same_rows,
    capture_executed_plans,
    get_physical_plan,
    collect_sorted_rows,
)

MULTILINE_NOTE = 'called twice,\r\n\nno "answer"'


def to_csv_text(rows, delimiter=","):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter, lineterminator="\n").writerows(rows)
    return buffer.getvalue()


def rows_in(folder):
    contents = (
        path.read_text("utf-8", newline="") for path in sorted(folder.rglob("*.csv"))
    )
    return [
        row
        for text in contents
        for row in csv.DictReader(io.StringIO(text, newline=""))
    ]


def make_small_block_session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 500)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    return session


def test_records_are_reassembled_and_numbered_across_file_splits(spark, tmp_path):
    rng = random.Random(12)
    notes = ["plain", '"', MULTILINE_NOTE, "\n", "long\n" * 300]
    records = [
        to_csv_text([[i, *rng.choices(notes, [40, 9, 9, 9, 1], k=2)]])
        for i in range(150)
    ]
    (tmp_path / "a.csv").write_text("".join(records), newline="")
    (tmp_path / "b.csv").write_text('a,b\n\n1,"never' + "\nclosed" * 200)
    start_lines = [1 + "".join(records[:i]).count("\n") for i in range(150)]
    assert collect_sorted_rows(
        read_records(make_small_block_session(spark), str(tmp_path))[1].drop(
            "file_name"
        )
    ) == [
        *((1, start_lines[i], i, record[:-1]) for i, record in enumerate(records)),
        *[(2, 1, 0, "a,b"), (2, 2, 0, ""), (2, 3, 1, '1,"never')],
    ]


def test_large_file_is_read_in_parallel_and_shuffled_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("staycourse.operators.lookup.MAX_BROADCAST_BYTES", 0)
    (tmp_path / "plain.csv").write_text("a,b\n" + "1,2\n" * 1000)
    session = make_small_block_session(spark)
    results = []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    plans = capture_executed_plans(
        session, lambda: results.append(read_upload_lines(session, str(tmp_path)))
    )
    shuffles = [
        set(re.findall(r"\) Exchange\nInput .*\bline#.*\n[^[]*", plan))
        for plan in plans
    ]
    assert sum(map(len, shuffles)) == 1
    assert len(results[0].inputFiles()) > 1

    header_plan = get_physical_plan(file_headers(results[0]))
    assert (
        not re.search("Join|Exchange", header_plan)
        and header_plan.count("FileScan") == 1
    )


@pytest.mark.parametrize(
    "line, complaint",
    [
        ("3,4,,99", "more fields"),
        ("5,6,NA,7", "more fields"),
        ("7,8,", "more"),
        ('9,"', "a quote"),
    ],
)
def test_rejects_extra_fields_and_unclosed_quotes(spark, tmp_path, line, complaint):
    (tmp_path / "table.csv").write_text(f"a,b\n1,2\n{line}\n")
    with pytest.raises(ValueError, match=f"Line 3 of .*table.csv has {complaint}"):
        read_delimited(spark, str(tmp_path))


def test_columns_are_matched_to_schema_by_name(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("b,a\n20,10\n")
    (tmp_path / "usual.csv").write_text("a;b\n1;2\n")
    assert collect_sorted_rows(
        read_delimited(spark, str(tmp_path), schema="a int, b int")
    ) == [(1, 2), (10, 20)]
    with pytest.raises(ValueError, match="has the headers"):
        read_delimited(spark, str(tmp_path), schema="a int, c int")


@pytest.mark.parametrize(
    "job", [uploads.score_uploads, uploads.score_table_files, score_arrivals]
)
def test_scoring_preserves_multiline_fields(spark, small_dir, tmp_path, job):
    header = ["Note", *(HEADERS[name] for name in FEATURES)]
    (tmp_path / "in").mkdir()
    text = to_csv_text(
        [header, [MULTILINE_NOTE, *[1] * 36], ["fine", "#N/A", *[0] * 35]]
    )
    (tmp_path / "in/two.csv").write_text(text, newline="")
    scored_df = job(
        spark,
        f"{tmp_path}/in",
        bundle_dir=small_dir,
        output_dir=f"{tmp_path}/out",
        file_kind="engineered",
        missing_texts=ALL_NA_VALUES,
    )
    assert scored_df.count() == 2
    written = sorted(
        (row["Note"], row["Marital status"]) for row in rows_in(tmp_path / "out")
    )
    assert written == [(MULTILINE_NOTE, "1"), ("fine", "")]


def test_rejects_upload_with_unclosed_quote(spark, tmp_path):
    text = to_csv_text(
        [
            [*(HEADERS[name] for name in RAW_COLUMNS), "Note"],
            [1] * 36,
            [*[1] * 36, MULTILINE_NOTE],
        ]
    )
    (tmp_path / "cut.csv").write_text(text[:-15], newline="")
    assert collect_sorted_rows(uploads.validate_uploads(spark, str(tmp_path))) == [
        (1, "open_quote", 1, 3)
    ]


def test_prediction_files_round_trip(spark, odd_dir, tmp_path):
    written_df = roster.write_prediction_files(spark, odd_dir, output_dir=str(tmp_path))
    reloaded_df = read_delimited(spark, f"{tmp_path}/files", missing_texts=[""])
    columns = ["row_id", "advisor_note", "p_dropout"]
    assert_same_rows(
        reloaded_df.withColumnRenamed("P(Dropout)", "p_dropout").select(columns),
        written_df.select(columns),
    )


def test_model_table_is_independent_of_input_column_order(spark, tmp_path):
    rows = [
        [*(HEADERS[name] for name in RAW_COLUMNS), "Target"],
        [*range(36), "Dropout"],
        ["null", *range(35, 0, -1), "a;b"],
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/1.csv").write_text(to_csv_text([*rows, [1] * 38], ";"))
    reordered = [[MULTILINE_NOTE, *reversed(row)] for row in rows]
    (tmp_path / "in/2.csv").write_text(to_csv_text([*reordered, [1] * 39]), newline="")
    model_df = exports.build_model_table(
        spark,
        f"{tmp_path}/in",
        output_dir=f"{tmp_path}/out",
        missing_texts=ALL_NA_VALUES,
    )
    actual = [row[2:] for row in collect_sorted_rows(model_df)]
    assert len(actual) == 4 and actual[:2] == actual[2:]
    assert (
        pq.read_table(tmp_path / "out/quarantine")["reason"].to_pylist()
        == ["long_line"] * 2
    )


def test_merged_training_data_matches_for_file_and_table_sources(
    spark, odd_dir, tmp_path
):
    (tmp_path / "in").mkdir()
    for file in pq.read_table(f"{odd_dir}/inbox_files.parquet").to_pylist():
        (tmp_path / f"in/{file['inbox_id']:02d}.csv").write_bytes(
            file["content"].encode()
        )
    merged_df = exports.merge_training_files(
        spark, f"{tmp_path}/in", output_dir=f"{tmp_path}/out"
    )
    renumbered_df = merged_df.selectExpr(
        "inbox_id - 1 AS inbox_id", "* EXCEPT (inbox_id)"
    )
    assert_same_rows(renumbered_df, exports.merge_training_files(spark, odd_dir))

    skipped = (
        spark.read.parquet(f"{tmp_path}/out/skipped_files")
        .orderBy("inbox_id")
        .collect()
    )
    assert [(row.file_name[-6:-4], row.reason) for row in skipped] == [
        ("04", "missing_column"),
        ("05", "duplicate_column"),
        ("07", "missing_column"),
        ("09", "cut_off"),
        ("10", "empty_file"),
        ("11", "empty_file"),
    ]
    assert skipped[0].absent_columns == ["Marital status", "Application mode", "Target"]
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    extra_fields_df = quarantine_df.filter("reason = 'long_record'").select(
        "inbox_id", "record_no"
    )
    assert collect_sorted_rows(extra_fields_df) == [(1, 2), (1, 7), (1, 12)]
    assert quarantine_df.count() + merged_df.count() == 12 + 70 + 12 + 12 + 12
