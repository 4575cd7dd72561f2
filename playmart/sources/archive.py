"""Read raw files archived in Parquet tables and restore them to folders for loading."""

from __future__ import annotations

import posixpath
import re
import uuid
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from playmart.functions.text import strip_byte_order_mark
from playmart.sources.landing import RESTORED_MARKER, resolve_arrow_location
from playmart.storage.files import Folder
from playmart.storage.scratch import create_scratch_folder

LINES_PER_CHUNK = 100_000

# Characters escaped in restored paths to prevent path traversal, glob expansion and hidden files.
_UNSAFE_PATH_PATTERN = re.compile(r"[^A-Za-z0-9/._-]|(?<![^/])[/._]|(?<=\.)_|/\Z")


def log_records(log_lines: DataFrame) -> DataFrame:
    """Convert archived log lines to raw records, preserving line numbers."""
    raw = strip_byte_order_mark(col("line")).alias("raw")
    return _repartition_if_small(log_lines.select("file_path", "line_no", raw))


def song_records(song_files: DataFrame) -> DataFrame:
    """Convert each archived song file to a raw record with line number 1."""
    return log_records(
        song_files.selectExpr("file_path", "1L AS line_no", "body AS line")
    )


def restore_logs(
    log_lines: DataFrame,
    folder: Folder | None = None,
    lines_per_piece: int = LINES_PER_CHUNK,
) -> Folder:
    """Restore archived logs under their original paths, by default in a new scratch folder.

    Large files continue in chunks named ``<file>~1``, ``<file>~2`` and so on, so no single task
    has to write the whole file. A marker file makes loads from the folder record the original paths.
    """
    chunk_expr = f"floor((line_no - 1) / {lines_per_piece}) AS piece"
    lines = log_lines.selectExpr(
        "file_path", chunk_expr, "line_no", "line || '\\n' AS text"
    )
    chunk_key = ["file_path", "piece"]
    return _write_files(
        lines.repartition(*chunk_key).sortWithinPartitions(*chunk_key, "line_no"),
        folder,
    )


def restore_songs(song_files: DataFrame) -> Folder:
    """Restore archived song files under their original paths in a new scratch folder."""
    files = song_files.selectExpr("file_path", "0 AS piece", "body AS text")
    # Cost scales with file count rather than size, so use all cores even for a small archive.
    num_partitions = files.sparkSession.sparkContext.defaultParallelism
    return _write_files(files.repartition(num_partitions, "file_path"))


def _repartition_if_small(records: DataFrame) -> DataFrame:
    """Ensure at least one partition per core, as a few compressed megabytes hold a lot of JSON."""
    parallelism = records.sparkSession.sparkContext.defaultParallelism
    if records.rdd.getNumPartitions() >= parallelism:
        return records
    return records.repartition(parallelism, "file_path", "line_no")


def _write_files(df: DataFrame, folder: Folder | None = None) -> Folder:
    """Write consecutive rows sharing a ``file_path`` and ``piece`` to one file. Tasks are idempotent."""
    folder = folder or create_scratch_folder(df.sparkSession, "landing")
    if not folder.exists(RESTORED_MARKER):
        folder.write_text(RESTORED_MARKER, "")
    file_system, root = resolve_arrow_location(folder)

    def concat_by_chunk(batch):
        runs = pc.run_end_encode(batch["name"])
        offsets = [0, *runs.run_ends.to_pylist()]
        text_lists = pa.ListArray.from_arrays(offsets, batch["text"].cast("string"))
        return zip(runs.values.to_pylist(), pc.binary_join(text_lists, ""))

    def build_output_path(chunk_name):
        file_path, chunk_index = chunk_name.rsplit("~", 1)
        escaped = _UNSAFE_PATH_PATTERN.sub(
            lambda match: "%" + match[0].encode().hex("%"), file_path
        )
        return f"{root}/{escaped}" + ("" if chunk_index == "0" else f"~{chunk_index}")

    def write_partition(batches):
        for chunk_name, parts in groupby(
            chain.from_iterable(map(concat_by_chunk, batches)), itemgetter(0)
        ):
            path = build_output_path(chunk_name)
            temp_path = f"{posixpath.dirname(path)}/_pending-{uuid.uuid4().hex}"
            file_system.create_dir(posixpath.dirname(path))
            with file_system.open_output_stream(temp_path) as stream:
                for _, text in parts:
                    stream.write(text.as_buffer())
            file_system.move(temp_path, path)
        yield from ()

    chunk_rows = df.selectExpr("file_path || '~' || piece AS name", "text")
    chunk_rows.mapInArrow(write_partition, "name string").write.format("noop").mode(
        "append"
    ).save()
    return folder
