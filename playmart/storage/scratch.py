"""Materialize intermediate results to shared storage, where they survive executor loss."""

from __future__ import annotations

import posixpath
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from playmart.storage.buckets import read_bucketed, write_bucketed
from playmart.storage.files import NO_SUCCESS_FILE, UniqueFolder


def create_scratch_folder(spark: SparkSession, purpose: str) -> UniqueFolder:
    """A new folder under the session's ``spark.checkpoint.dir``.

    Where that is unset, a session without executors of its own gets a temporary folder. On a
    cluster it is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _local_root()
    return UniqueFolder(spark, posixpath.join(root, "playmart"), purpose)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write rows to scratch and reload them, to compute once, get size stats and truncate lineage."""
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession, purpose))


@contextmanager
def materialized(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block, deleting the files on exit."""
    scratch_dir = create_scratch_folder(rows.sparkSession, purpose)
    try:
        yield _write_and_read(rows, scratch_dir)
    finally:
        scratch_dir.discard()


def materialize_bucketed(
    rows: DataFrame, bucket_column: str, purpose: str
) -> DataFrame:
    """Materialize ``rows`` in buckets so grouping or joining on ``bucket_column`` avoids a shuffle.

    The write does not shuffle either, so use it when each task holds only a few distinct keys.
    """
    spark = rows.sparkSession
    scratch_dir = create_scratch_folder(spark, purpose)
    conf_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    num_buckets = min(int(spark.conf.get(key)) for key in conf_keys)
    write_bucketed(
        spark,
        rows.write.option("compression", "zstd"),
        scratch_dir.uri,
        bucket_column,
        num_buckets,
    )
    return read_bucketed(
        spark,
        scratch_dir.uri,
        rows.schema.toNullable().toDDL(),
        bucket_column,
        num_buckets,
    )


def materialize_with_metrics(
    rows: DataFrame, purpose: str, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and return them with aggregate metrics computed in the same pass."""
    return IterationCheckpoint(purpose).save(rows, **metrics)


class IterationCheckpoint:
    """Checkpoint for an iterative job. Each save deletes the previous checkpoint's files."""

    def __init__(self, purpose: str):
        self._purpose = purpose
        self._folder: UniqueFolder | None = None

    def save(self, rows: DataFrame, /, **metrics: Column) -> tuple[DataFrame, dict]:
        """Checkpoint ``rows`` and return the reloaded DataFrame and the observed metrics."""
        observation = Observation()
        observed_df = rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
        scratch_dir = create_scratch_folder(rows.sparkSession, self._purpose)
        checkpoint_df = _write_and_read(observed_df, scratch_dir)
        if self._folder:
            self._folder.discard()
        self._folder = scratch_dir
        return checkpoint_df, observation.get


@cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="playmart-")


def _write_and_read(rows: DataFrame, scratch_dir: UniqueFolder) -> DataFrame:
    rows.write.options(**NO_SUCCESS_FILE).parquet(scratch_dir.uri)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_dir.uri)
