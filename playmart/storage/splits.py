"""Read highly compressed Parquet files in input splits small enough to fit in task memory."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playmart.session import setting_in_bytes

# Log records expand to about 20 times their on-disk size during a sort.
SPLIT_BYTES = 16 * 2**20

# Target row count per task for narrow rows, whose shuffle size is a poor proxy for memory usage.
ROWS_PER_TASK = 400_000

_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"


def estimate_task_count(df: DataFrame) -> int | None:
    """Return the number of tasks needed at ``ROWS_PER_TASK`` rows each, or None if one is enough.

    By default, Spark sizes tasks by compressed bytes, which can put many millions of timestamps in
    one task. This runs a count, so use it on DataFrames that are cheap to scan twice, such as
    stored data.
    """
    num_tasks = math.ceil(df.count() / ROWS_PER_TASK)
    return num_tasks if num_tasks > 1 else None


def read_with_small_splits(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Load a DataFrame with ``read``, capping input splits at about ``SPLIT_BYTES``.

    A scan takes its split size from the session that opened the files. Large inputs are opened in a
    cloned session to avoid changing the caller's configuration; the result is bound to ``spark``.
    """
    df = read(spark)
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if min(size_bytes, setting_in_bytes(spark, _SPLIT_SETTING)) <= SPLIT_BYTES:
        return df
    reader_session = spark.newSession()
    reader_conf = {**spark.conf.getAll, _SPLIT_SETTING: str(SPLIT_BYTES)}
    for key, value in reader_conf.items() - reader_session.conf.getAll.items():
        reader_session.conf.set(key, value)
    view_name = f"playmart_{uuid.uuid4().hex}"
    read(reader_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
