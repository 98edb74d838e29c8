"""Tests for byte-exact WARC round trips. All pages and corrupt files are synthetic."""

import gzip
import hashlib
import io
import random
import re
import tracemalloc

import pytest
from pyspark.errors import PySparkException

from staycourse.llm import warc
from staycourse.llm.warc_records import WarcError, read_records, write_record
from tests.llm.corpus import table, sorted_tuples, with_conflicting_columns
from tests.support import inject_first_attempt_failure

DATE = "2026-01-02T03:04:05Z"
SCHEMA = "page_id bigint, url string, html string"
NESTED_WARC_RECORD = (
    "WARC/1.0\r\nX-Note: folded\r\n line\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n"
)
PAGES = [
    *(
        (page_id, f"https://a.example/{page_id}", "é" * 500)
        for page_id in (3, 9, 4, 4, None)
    ),
    *((page_id, "https://b.example/", "x" * 999) for page_id in (10, 11, 11)),
    (12, None, None),
    (13, "", ""),
    (
        -14,
        "https://c.example/a b\r\nContent-Length: 0",
        f"\r\n\r\n{NESTED_WARC_RECORD}\0",
    ),
    (15, "https://d.example/", random.Random(11).randbytes(20_480).hex()),
]


def payload(html):
    return (html or "").encode()


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "first 100%"
    chunks_df = warc.chunk_pages(
        with_conflicting_columns(table(spark, PAGES, SCHEMA)), DATE, 1000, 512
    )
    manifest_df = warc.write_archives(
        inject_first_attempt_failure(chunks_df),
        str(archive_dir),
        in_order=True,
        file_bytes=700,
    )
    return archive_dir, manifest_df.collect()


def assert_all_pages(records_df):
    def build_expected_row(page_id, _, html):
        original_id = 9 if html == PAGES[0][2] and page_id != 9 else None
        digest = hashlib.sha1(payload(html)).hexdigest()
        return (
            page_id,
            len(payload(html)),
            digest,
            "revisit" if original_id else "response",
            original_id,
        )

    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "original_page_id",
    ]
    assert sorted_tuples(records_df.select(columns).collect()) == sorted_tuples(
        build_expected_row(*page) for page in PAGES
    )


def test_writes_one_record_per_page_despite_task_retries(spark, archived):
    archive_dir, manifest = archived
    assert_all_pages(warc.verify_records(warc.read_archives(spark, str(archive_dir))))
    sizes = {path.name: path.stat().st_size for path in archive_dir.glob("*.warc.gz")}
    assert sizes == {row.file: row.bytes for row in manifest} and len(sizes) > 3
    assert sum(row.records for row in manifest) == len(PAGES)


def test_chunks_have_bounded_size_and_running_digest(spark, archived):
    chunks = (
        warc.read_archives(spark, str(archived[0]), 4096)
        .filter("page_id = 15")
        .collect()
    )
    assert [(row.chunk_no, row.is_last) for row in chunks] == [
        (i, i == 9) for i in range(10)
    ]
    full_payload = payload(PAGES[-1][2])
    assert b"".join(row.chunk for row in chunks) == full_payload
    for row in chunks:
        assert (
            row.digest_so_far
            == hashlib.sha1(full_payload[: row.bytes_so_far]).hexdigest()
        )


def test_files_conform_to_warc_format(archived):
    remaining = b"".join(
        gzip.decompress(path.read_bytes()) for path in archived[0].glob("*.warc.gz")
    )
    bodies = []
    while remaining:
        header, _, remaining = remaining.partition(b"\r\n\r\n")
        assert re.match(
            rb"WARC/1.1\r\nWARC-Type: \w+\r\nWARC-Record-ID: <urn:uuid:.{36}>", header
        )
        length = int(re.findall(rb"\nContent-Length: (\d+)", header)[0])
        bodies.append(remaining[:length].partition(b"\r\n\r\n")[2])
        assert remaining[length : length + 4] == b"\r\n\r\n"
        remaining = remaining[length + 4 :]
    assert set(bodies) == {payload(html) for *_, html in PAGES}


def test_rewriting_shuffled_chunks_removes_duplicates(spark, archived, tmp_path):
    original_df = warc.read_archives(spark, str(archived[0]), 300)
    warc.write_archives(original_df.repartition(5), f"{tmp_path}/again")
    rewritten_df = warc.read_archives(spark, f"{tmp_path}/again", 300).drop("file")
    assert sorted_tuples(rewritten_df.collect()) == sorted_tuples(
        original_df.drop("file").distinct().collect()
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(original_df, f"{tmp_path}/again")


def test_corruption_is_reported_after_valid_records(spark, tmp_path):
    valid_record = NESTED_WARC_RECORD.encode()
    (tmp_path / "plain.warc").write_bytes(valid_record * 2)
    (tmp_path / "junk.warc").write_bytes(valid_record + b"junk")
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(valid_record)[:30]
    )
    chunks_df = warc.read_archives(spark, str(tmp_path))
    rows = chunks_df.collect()
    assert [row.chunk for row in rows if not row.error] == [b"hi"] * 4
    assert {row.file.split("/")[-1] for row in rows if row.error} == {
        "junk.warc",
        "cut.warc.gz",
    }
    with pytest.raises(PySparkException, match=r"\.warc"):
        warc.verify_records(chunks_df)


def test_empty_input_produces_no_records(spark, tmp_path):
    chunks_df = warc.chunk_pages(table(spark, [], SCHEMA), DATE)
    warc.write_archives(chunks_df, f"{tmp_path}/none", in_order=True)
    assert (
        warc.verify_records(warc.read_archives(spark, f"{tmp_path}/none")).count() == 0
    )


def test_large_record_is_streamed_with_bounded_memory():
    record = dict.fromkeys(warc.RECORD_FIELDS) | {
        "payload_bytes": 64 << 20,
        "chunk": bytes(1 << 16),
    }
    file = io.BytesIO()
    tracemalloc.start()
    write_record(file, (record for _ in range(1024)))
    file.seek(0)
    assert (
        sum(len(row["chunk"]) for row in read_records(gzip.open(file), 1 << 16))
        == 64 << 20
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 4 << 20
    with pytest.raises(WarcError, match="add up"):
        write_record(file, iter([record]))
