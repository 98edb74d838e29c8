"""Partition training data for iterative model fitting, which scans it hundreds of times."""

import math

from pyspark.sql import DataFrame

MAX_TASK_ROWS = 2_000_000


def repartition_for_iteration(
    df: DataFrame, row_count: int, min_task_rows: int
) -> DataFrame:
    """Repartition rows evenly, since every iteration waits for its slowest task.

    Large tables get a partition count that is a multiple of the core count. Small tables use fewer
    cores, because each task has a fixed overhead per iteration.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_waves = math.ceil(row_count / (num_cores * MAX_TASK_ROWS))
    return df.repartition(
        max(2, min(num_cores * num_waves, math.ceil(row_count / min_task_rows)))
    )
