"""Tests for task counts on many small files and for session defaults shared by concurrent jobs."""

from contextlib import ExitStack

from pyspark import TaskContext

from staycourse.session import default_settings
from staycourse.sources.lines import rebalance_lines
from staycourse.sources.records import read_records
from staycourse.streaming.jobs import score_arrivals

FILE_COUNT = 900


def write_small_files(folder):
    folder.mkdir()
    for i in range(FILE_COUNT):
        (folder / f"{i}.csv").write_text(f"a,b\n{i},1\n")
    return str(folder)


def get_latest_stage_id(spark):
    sc = spark.sparkContext
    return (
        sc.parallelize([0], 1).map(lambda _: TaskContext.get().stageId()).collect()[0]
    )


def get_max_task_count_since(spark, stage_id):
    stages = map(
        spark.sparkContext.statusTracker().getStageInfo,
        range(stage_id, get_latest_stage_id(spark)),
    )
    return max(stage_info.numTasks for stage_info in stages if stage_info)


def test_small_files_are_read_with_bounded_task_count(spark, tmp_path):
    folder = write_small_files(tmp_path / "files")
    stage_id = get_latest_stage_id(spark)
    assert read_records(spark, folder)[1].count() == 2 * FILE_COUNT
    assert (
        get_max_task_count_since(spark, stage_id)
        <= 3 * spark.sparkContext.defaultParallelism
    )


def test_score_arrivals_does_not_launch_one_task_per_file(spark, small_dir, tmp_path):
    inbox = write_small_files(tmp_path / "inbox")
    stage_id = get_latest_stage_id(spark)
    score_arrivals(spark, inbox, bundle_dir=small_dir, output_dir=f"{tmp_path}/out")
    assert (
        get_max_task_count_since(spark, stage_id)
        <= 3 * spark.sparkContext.defaultParallelism
    )
    assert (
        spark.read.parquet(f"{tmp_path}/out/batches/0*/rejected").count() == FILE_COUNT
    )


def test_rebalance_lines_partitions_large_file_evenly(spark):
    lines_df = spark.range(0, 8000, numPartitions=1).selectExpr(
        "1 AS upload_id", "id AS line_no"
    )
    sizes = rebalance_lines(lines_df).rdd.glom().map(len).collect()
    assert (
        sum(sizes) == 8000
        and max(sizes) < 1.2 * 8000 / spark.sparkContext.defaultParallelism
    )


def test_default_settings_apply_until_last_overlapping_context_exits(spark):
    key = "spark.staycourse.example"
    with ExitStack() as stack:
        with default_settings(spark, {key: "1"}):
            stack.enter_context(default_settings(spark, {key: "1"}))
        assert spark.conf.get(key, None) == "1"
    assert spark.conf.get(key, None) is None


def test_default_settings_do_not_override_explicit_config(spark):
    key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(key)
    with default_settings(spark, {key: "999"}):
        assert spark.conf.get(key) == original_value
    assert spark.conf.get(key) == original_value
