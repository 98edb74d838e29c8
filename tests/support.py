"""Test helpers for querying a data directory with DuckDB and comparing tables in any row order."""

import math
import uuid
from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET enable_progress_bar = false")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with exact values first, so floating-point error cannot reorder rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [
        f"{value + 0:.6g}" for value in row if isinstance(value, float)
    ]


def _get_sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_sort_key)


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-10)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        _get_sorted_rows(actual), _get_sorted_rows(expected)
    ):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""
    return [tuple(row) for row in df.orderBy(*range(1, len(df.columns) + 1)).collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def write_csv_files(data_dir: str, table: str, folder: Path) -> None:
    """Write a table of lines to one ``<id>.csv`` file per file ID."""
    lines = run_sql(data_dir, f"FROM {table} ORDER BY 1, 2")
    for file_id, _, line in zip(*lines.to_pydict().values()):
        with (folder / f"{file_id}.csv").open(
            "a", encoding="utf-8", newline=""
        ) as file:
            file.write(f"{line}\n")


def run_concurrently(
    func: Callable, cases: Iterable[Hashable]
) -> dict[Hashable, Future]:
    """Run the cases in a thread pool, since a single job on small tables leaves most cores idle."""
    with ThreadPoolExecutor(5) as pool:
        return {case: pool.submit(func, case) for case in dict.fromkeys(cases)}


def get_selected_param_values(request: pytest.FixtureRequest, param_name: str) -> list:
    """Return a parameter's values across the selected tests in the requesting module."""
    tests = (item for item in request.session.items if item.module is request.module)
    return [
        item.callspec.params[param_name]
        for item in tests
        if param_name in item.fixturenames
    ]


def inject_first_attempt_failure(df: DataFrame) -> DataFrame:
    """Wrap the DataFrame so that every task computing it fails on its first attempt."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("The executor is gone")

    return df.mapInArrow(fail_first_attempt, df.schema)


def capture_executed_plans(
    spark: SparkSession, func: Callable[[], object]
) -> list[str]:
    """Call ``func`` and return the detailed final physical plan of each query it executes."""
    description = uuid.uuid4().hex
    spark.sparkContext.setJobDescription(description)
    try:
        func()
    finally:
        spark.sparkContext.setJobDescription(None)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    store = spark._jsparkSession.sharedState().statusStore()
    latest = store.executionsList(max(store.executionsCount() - 200, 0), 200)
    executions = (latest.apply(i) for i in range(latest.size()))
    return [
        execution.physicalPlanDescription()
        for execution in executions
        if execution.description() == description
    ]


def with_scan_counter(df: DataFrame) -> tuple[DataFrame, Callable[[], float]]:
    """Return an instrumented DataFrame and a function reporting how many times it was scanned."""
    rows_scanned = df.sparkSession.sparkContext.accumulator(0)
    row_count = df.count()

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), lambda: rows_scanned.value / row_count
