"""Round-trip tests for delimited file I/O against Python's csv module.

All file contents, including the malformed ones, are synthetic test data.
"""

import csv
import io
from datetime import datetime
from urllib.parse import unquote

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staycourse.columns import PREDICTION_HEADERS
from staycourse.functions import cells
from staycourse.functions.cells import BOM, DELIMITERS
from staycourse.plans import exports, uploads
from staycourse.sources.delimited import read_delimited, write_delimited
from staycourse.sources.lines import read_text_files
from tests.odd_tables import NOTES
from tests.support import (
    assert_same_rows,
    run_sql,
    collect_sorted_rows,
    write_csv_files,
)

FIELDS = st.lists(
    st.text('",;|\t \\a.\n\xe9\xa0\x85' + BOM, max_size=6), min_size=1, max_size=6
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(FIELDS, st.sampled_from(list(DELIMITERS.values()))), min_size=40)
)
def test_csv_fields_round_trip(spark, cases):
    def format_line(fields, delimiter):
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=delimiter, lineterminator="\n").writerow(fields)
        return buffer.getvalue()[:-1]

    rows = [(format_line(*case), *case) for case in cases]
    lines_df = spark.createDataFrame(
        rows, "line string, fields array<string>, mark string"
    )
    result_df = lines_df.selectExpr(
        "fields",
        cells.split_fields("line", "mark"),
        cells.split_headers("line", "mark"),
        cells.to_csv_line("fields"),
    )
    for fields, parsed_fields, headers, csv_line in result_df.collect():
        assert parsed_fields == fields
        assert headers == [" ".join(field.replace(BOM, "").split()) for field in fields]
        assert (next(csv.reader([csv_line])) or [""]) == fields


@pytest.mark.parametrize(
    "header, delimiter",
    [
        ("alone", ","),
        ("a;b,c", ","),
        ("a|b\tc", "\t"),
        ('"a,b,c";d', ";"),
        ('"a"",;"|b', "|"),
    ],
)
def test_detects_most_frequent_unquoted_delimiter(spark, header, delimiter):
    header_df = spark.createDataFrame([(header,)], "line string")
    assert header_df.selectExpr(cells.detect_delimiter("line")).first()[0] == delimiter


@pytest.mark.parametrize("delimiter", DELIMITERS.values(), ids=DELIMITERS)
def test_read_delimited_handles_all_delimiters(spark, tmp_path, delimiter):
    text = f'{BOM}"Id "@Grade@Age@Note\r\n1@12@NA@"a@""b"""\r\n\r\n2@1e1@ 20 @7\r\n3@NaN\r\n'
    (tmp_path / "table.csv").write_text(
        text.replace("@", delimiter), "utf-8", newline=""
    )
    df = read_delimited(spark, str(tmp_path))
    assert dict(df.dtypes) == {
        "Id": "bigint",
        "Grade": "double",
        "Age": "bigint",
        "Note": "string",
    }
    assert collect_sorted_rows(df) == [
        (1, 12, None, f'a{delimiter}"b"'),
        (2, 10, 20, "7"),
        (3, None, None, None),
    ]


def test_read_delimited_rejects_extra_fields_and_applies_explicit_schema(
    spark, tmp_path
):
    (tmp_path / "long.csv").write_text("a,b\n1,2\n1,2,3\n")
    (tmp_path / "sound.csv").write_text("a;b\n1;2\n")
    with pytest.raises(ValueError, match="more fields"):
        read_delimited(spark, f"{tmp_path}/long.csv")
    df = read_delimited(spark, f"{tmp_path}/sound.csv", schema="a string, b double")
    assert collect_sorted_rows(df) == [("1", 2.0)]


def test_write_delimited_round_trips_and_writes_standard_csv(spark, tmp_path):
    timestamp = datetime(2026, 1, 2, 3, 4, 5, 678901)
    rows = [
        (row_id, note, row_id == 0, 1 / 3e7, timestamp)
        for row_id, note in enumerate(NOTES)
    ]
    df = spark.createDataFrame(
        rows, "id int, note string, flag boolean, p double, at timestamp"
    )
    reloaded_df = write_delimited(df, f"{tmp_path}/out")
    assert collect_sorted_rows(reloaded_df) == [
        (row_id, note or None, str(flag), p, ts) for row_id, note, flag, p, ts in rows
    ]

    notes = {}
    for path in tmp_path.glob("out/*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            notes |= {int(row["id"]): row["note"] for row in csv.DictReader(file)}
    assert notes == {row_id: note or "" for row_id, note in enumerate(NOTES)}


@pytest.mark.parametrize("limit", [0, 1 << 20], ids=["shuffled", "broadcast"])
def test_line_numbers_are_consecutive_across_file_splits(
    spark, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr("staycourse.operators.lookup.MAX_BROADCAST_BYTES", limit)
    contents = {
        "a b.txt": [f"line {n}" * (n % 4) for n in range(1, 900)],
        "b.txt": [],
        "c.txt": ["x"],
    }
    for name, lines in contents.items():
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    files, lines = read_text_files(session, str(tmp_path))
    file_names = dict(files.collect())
    assert [
        unquote(file_names[file_id]).split("/")[-1] for file_id in (1, 2, 3)
    ] == list(contents)
    assert collect_sorted_rows(lines) == [
        (file_id, file_names[file_id], line_no, line)
        for file_id, file_lines in enumerate(contents.values(), start=1)
        for line_no, line in enumerate(file_lines, start=1)
    ]


def test_training_export_matches_for_file_and_table_sources(spark, odd_dir, tmp_path):
    write_csv_files(odd_dir, "export_lines", tmp_path)
    csv_df, table_df = (
        exports.read_training_export(spark, path) for path in (str(tmp_path), odd_dir)
    )
    lineage_columns = ["file_id", "file_name", "line_no"]
    assert_same_rows(csv_df.drop(*lineage_columns), table_df.drop(*lineage_columns))
    assert csv_df.where("file_id = 1").first().file_name.endswith("/0.csv")

    (tmp_path / "other.csv").write_text("Course;Target\n33;Dropout\n")
    with pytest.raises(ValueError, match="1 export file.*Course"):
        exports.read_training_export(spark, str(tmp_path))


def test_model_table_and_quarantine_counts_reconcile_with_input(
    spark, odd_dir, tmp_path
):
    model_pdf = exports.build_model_table(
        spark, odd_dir, output_dir=str(tmp_path)
    ).toPandas()
    quarantine_df, parsed_df, shape_df, preview_df = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("quarantine", "parsed_lines", "shape", "preview")
    )
    assert len(model_pdf) + quarantine_df.count() == parsed_df.count()
    assert {row.reason for row in quarantine_df.collect()} == {
        "bad_number",
        "long_line",
        "missing_flag",
    }
    assert collect_sorted_rows(shape_df) == [
        (len(model_pdf), 37, model_pdf.isna().sum().sum())
    ]
    assert preview_df.count() == 5


def test_scored_upload_files_preserve_input_columns(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("staycourse.sources.delimited.ROWS_PER_PART", 25)
    scored_rows = collect_sorted_rows(
        uploads.score_uploads(spark, odd_dir, output_dir=str(tmp_path))
    )
    expected = {row[:2]: {} for row in scored_rows}
    for upload_id, line_no, _, header, cell in collect_sorted_rows(
        uploads.read_upload_cells(spark, odd_dir)
    ):
        if (upload_id, line_no) in expected and header not in PREDICTION_HEADERS:
            expected[upload_id, line_no][header] = cell or ""

    written = []
    manifest = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/files/manifest"))
    # Part files are split by row count, regardless of gaps in line numbers.
    assert [
        (upload_id, part, row_count) for upload_id, part, _, row_count in manifest[:4]
    ] == [(0, 0, 25), (0, 1, 25), (0, 2, 10), (1, 0, 8)]
    assert len(manifest) == len(list(tmp_path.glob("files/*/*.csv")))
    for *_, name, row_count in manifest:
        with (tmp_path / "files" / name).open(encoding="utf-8", newline="") as file:
            header, *lines = csv.reader(file)
        assert (tuple(header[-5:]), len(lines)) == (PREDICTION_HEADERS, row_count)
        written += [
            (list(zip(header[:-5], line[:-5], strict=True)), line[-5:])
            for line in lines
        ]
    for (inputs, outputs), row in zip(written, scored_rows, strict=True):
        assert inputs == list(expected[row[:2]].items())
        assert (outputs[0], *map(float, outputs[1:4]), outputs[4]) == (
            *row[2:6],
            str(row[6]),
        )

    rejected = {
        row.upload_id: row
        for row in spark.read.parquet(f"{tmp_path}/rejected").collect()
    }
    upload_count = run_sql(odd_dir, "FROM uploads").num_rows
    assert (
        len(rejected) + spark.read.parquet(f"{tmp_path}/summary").count()
        == upload_count
    )
    assert rejected[9].absent_columns[2:4] == ["Application order", "Course"]
    assert (
        spark.read.parquet(f"{tmp_path}/preview").where("upload_id = 0").count() == 50
    )


def test_dirty_uploads_cover_all_validation_statuses(spark, odd_dir):
    assert {
        row.status for row in uploads.validate_uploads(spark, odd_dir).collect()
    } == {
        "accepted",
        "no_rows",
        "duplicate_column",
        "missing_column",
        "long_line",
        "bad_number",
        "missing_flag",
    }


def test_score_table_files_matches_score_uploads(spark, odd_dir, tmp_path):
    write_csv_files(odd_dir, "upload_lines", tmp_path)
    upload_df = uploads.score_uploads(spark, f"{tmp_path}/0.csv", bundle_dir=odd_dir)
    table_df = uploads.score_table_files(spark, f"{tmp_path}/0.csv", bundle_dir=odd_dir)
    assert len(table_df.columns) == 41
    assert collect_sorted_rows(table_df.select("P(Dropout)")) == collect_sorted_rows(
        upload_df.select("p_dropout")
    )
