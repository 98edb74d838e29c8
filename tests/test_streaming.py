"""Test that streaming results are unaffected by arrival order or crash recovery."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from staycourse.plans import uploads, uploads_sql
from staycourse.streaming import jobs, jobs_sql
from tests.support import (
    assert_same_rows,
    run_sql,
    get_selected_param_values,
    run_concurrently,
    collect_sorted_rows,
    write_csv_files,
)

STREAMS = {
    jobs.stream_score_roster: ("roster_rows", jobs_sql.REPORT_SCORES),
    jobs.stream_daily_risk_counts: ("roster_rows", jobs_sql.DAILY_COUNTS),
    jobs.stream_first_risk_alerts: ("roster_rows", jobs_sql.FIRST_ALERTS),
    jobs.stream_confusion_matrix: ("roster_rows", jobs_sql.REPORT_CONFUSION_MATRIX),
    jobs.stream_input_quality: ("roster_rows", jobs_sql.INPUT_QUALITY),
    jobs.stream_whatif_answers: ("whatif_profiles", jobs_sql.TOP_REASONS),
    jobs.stream_score_uploads: ("uploads", uploads_sql.LINE_PREDICTIONS),
}


def delete_last_commit(output_dir: Path) -> None:
    """Simulate a crash between writing a micro-batch and committing it to the checkpoint."""
    for commits_dir in output_dir.glob("progress/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def restarted(request, spark, odd_dir, tmp_path_factory):
    """Return each job's result after a simulated crash and restart halfway through its input."""
    root = tmp_path_factory.mktemp("streams")

    def run_with_crash(job):
        table_name, _ = STREAMS[job]
        job_dir = root / job.__name__
        source_dir = job_dir / f"{table_name}.parquet"
        source_dir.mkdir(parents=True)
        shutil.copy(f"{odd_dir}/upload_lines.parquet", job_dir)
        rows = pq.read_table(f"{odd_dir}/{table_name}.parquet")
        options = {"bundle_dir": odd_dir, "output_dir": f"{job_dir}/out"}

        pq.write_table(rows[len(rows) // 2 :], source_dir / "first.parquet")
        job(spark, str(job_dir), **options)
        delete_last_commit(job_dir / "out")
        pq.write_table(rows[: len(rows) // 2], source_dir / "second.parquet")
        return job(spark, str(job_dir), **options).toArrow()

    return run_concurrently(run_with_crash, get_selected_param_values(request, "job"))


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_crash_recovery_does_not_lose_or_duplicate_rows(restarted, odd_dir, job):
    _, statement = STREAMS[job]
    assert_same_rows(restarted[job].result(), run_sql(odd_dir, statement))


def test_inbox_files_are_scored_exactly_once(spark, odd_dir, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    options = {"bundle_dir": odd_dir, "output_dir": f"{tmp_path}/out"}
    assert jobs.score_arrivals(spark, str(inbox), **options).count() == 0

    write_csv_files(odd_dir, "upload_lines", inbox)
    initial_count = jobs.score_arrivals(spark, str(inbox), **options).count()
    shutil.copy(inbox / "0.csv", inbox / "copy [1] 50%.csv")
    stream_df = jobs.score_arrivals(spark, str(inbox), **options)
    assert stream_df.count() == initial_count + 60

    batch_df = uploads.score_uploads(spark, str(inbox), bundle_dir=odd_dir)
    assert collect_sorted_rows(stream_df.drop("file_name")) == collect_sorted_rows(
        batch_df.drop("upload_id")
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/out/batches/0*/rejected")
    assert rejected_df.count() + stream_df.select("file_name").distinct().count() == 18
