"""Replay historical data through a streaming job to backfill its tables.

The data lands in an input folder one delivery at a time, and the job is restarted for each.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from playmart.sources.archive import restore_logs
from playmart.sources.deliveries import DELIVERY_STARTS, split_into_deliveries
from playmart.sources.landing import stream_log_lines
from playmart.storage.scratch import create_scratch_folder

Job = Callable[[DataFrame], StreamingQuery]


def replay_events(
    events: DataFrame, job: Job, start_dates: Sequence[date] = DELIVERY_STARTS
) -> None:
    """Stream all staged events to the job, split by log date before each of ``start_dates``."""
    spark = events.sparkSession
    folder = create_scratch_folder(spark, "replay")
    folder.make_folder("inbox")
    reader = spark.readStream.schema(events.schema).option(
        "recursiveFileLookup", "true"
    )
    stream_df = reader.parquet(folder / "inbox")
    # Write each delivery separately: a single partitioned write would sort every event.
    for number, delivery_df in split_into_deliveries(events, sorted(start_dates)):
        if not delivery_df.isEmpty():
            delivery_df.write.parquet(folder / f"waiting/{number}")
            folder.rename(f"waiting/{number}", f"inbox/{number}")
            job(stream_df).awaitTermination()


def replay_log_files(log_lines: DataFrame, job: Job) -> None:
    """Stream all archived log files to the job: the backlog first, then the latest file."""
    spark = log_lines.sparkSession
    is_latest_file = col("file_path") == log_lines.agg(F.max("file_path")).scalar()
    landing_folder = restore_logs(log_lines.filter(~is_latest_file))
    stream_df = stream_log_lines(spark, landing_folder.uri)
    job(stream_df).awaitTermination()
    restore_logs(log_lines.filter(is_latest_file), landing_folder)
    job(stream_df).awaitTermination()
