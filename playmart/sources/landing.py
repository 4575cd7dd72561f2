"""Read raw files from the landing zone as rows of ``file_path`` and ``raw`` text.

Logs hold one JSON object per line, in files such as ``2025/03/2025-03-21-events.json``. The song
catalog holds one object per file, under three levels of one-letter folders called the prefix.
"""

from __future__ import annotations

import posixpath
import re
from collections import Counter, deque
from collections.abc import Collection, Sequence
from itertools import batched, product
from string import ascii_uppercase
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    url_decode,
    when,
)

from playmart.functions.text import strip_byte_order_mark
from playmart.session import create_local_df
from playmart.storage.files import Folder

ALL_PREFIXES = tuple(
    "/".join(letters) for letters in product(ascii_uppercase, repeat=3)
)

# Marker file indicating that a folder was restored from an archive.
RESTORED_MARKER = "_restored"

_LINE_READ_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}
_SCHEME_AND_HOST = r"^[a-zA-Z][\w+.-]*:(//[^/]*)?"

# Listing runs in one task until this many folders per core are queued, then continues in parallel.
_FOLDERS_PER_CORE = 16
_FILES_PER_BATCH = 2048
_LISTING_SCHEMA = "file_path string, file_size bigint, place string"


def read_log_lines(
    spark: SparkSession, folder: str, loaded_files: DataFrame | None = None
) -> DataFrame:
    """Recursively read all log lines under the folder. Large files are split across tasks.

    Files whose ``delivery`` ID is in ``loaded_files`` are skipped without being opened.
    """
    lines = spark.read.options(**_LINE_READ_OPTIONS).text(str(folder))
    if loaded_files is not None:
        new_paths = [
            row.file_path
            for row in _find_new_log_files(spark, folder, loaded_files).collect()
        ]
        lines = lines.filter(col("_metadata.file_path").isin(new_paths))
    return _to_records(lines, folder, "_metadata.")


def find_changed_log_files(
    spark: SparkSession, folder: str, loaded_files: DataFrame
) -> DataFrame:
    """Pair each changed file's new ``delivery`` ID with every ``earlier`` ID for the same path."""
    path = regexp_replace("delivery", r" \d+$", "").alias("file_path")
    previous_versions = loaded_files.select(
        path, col("delivery").alias("earlier")
    ).distinct()
    return (
        _find_new_log_files(spark, folder, loaded_files)
        .join(previous_versions, "file_path")
        .drop("file_path")
    )


def stream_log_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read log lines as a stream, processing each file once. Files must be written atomically."""
    reader = spark.readStream.options(**_LINE_READ_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, Spark ignores files modified more than a week before the newest file.
    lines = reader.option("maxFileAge", "36500d").text(str(folder))
    return _to_records(lines, folder, "_metadata.")


def list_files(
    spark: SparkSession, folder: str, prefixes: Collection[str] | None = None
) -> DataFrame:
    """Recursively list each ``file_path`` and ``file_size``, optionally limited to ``prefixes``.

    Listing runs on the executors, and each process lists only one folder at a time. Hidden files
    are skipped and missing prefixes are ignored.
    """
    catalog = Folder(spark, folder)
    if not catalog.exists(""):
        if prefixes is None:
            raise FileNotFoundError(catalog.uri)
        return create_local_df(spark, [], _LISTING_SCHEMA)
    file_system, root = resolve_arrow_location(catalog)
    uri = catalog.uri
    parallelism = spark.sparkContext.defaultParallelism
    arrow_schema = pa.schema(
        {"file_path": pa.string(), "file_size": pa.int64(), "place": pa.string()}
    )

    def expand_folders(entries: DataFrame, max_queued: float) -> DataFrame:
        """Expand folders (rows with a null size) breadth-first until ``max_queued`` are queued."""

        def iter_entries(batches):
            queue = deque()
            for row in (row for batch in batches for row in batch.to_pylist()):
                if row["file_size"] is None:
                    queue.append(row["place"])
                else:
                    yield row
            while 0 < len(queue) < max_queued:
                folder_path = queue.popleft()
                if (
                    file_system.get_file_info(folder_path).type
                    != arrow_fs.FileType.Directory
                ):
                    continue
                for entry in file_system.get_file_info(
                    arrow_fs.FileSelector(folder_path)
                ):
                    if entry.base_name[0] in "._":
                        continue
                    if entry.is_file:
                        path = quote(uri + entry.path.removeprefix(root), safe="/:@=")
                        yield {
                            "file_path": path,
                            "file_size": entry.size,
                            "place": entry.path,
                        }
                    else:
                        queue.append(entry.path)
            yield from ({"place": folder_path} for folder_path in queue)

        def list_partition(batches):
            for rows in batched(iter_entries(batches), _FILES_PER_BATCH):
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

        return entries.mapInArrow(list_partition, entries.schema)

    start_paths = (
        [root]
        if prefixes is None
        else [f"{root}/{path}" for path in _covering_folders(prefixes)]
    )
    start_entries = create_local_df(
        spark, [(None, None, path) for path in start_paths], _LISTING_SCHEMA
    )
    partial_listing = expand_folders(
        start_entries.coalesce(1), _FOLDERS_PER_CORE * parallelism
    )
    files = expand_folders(
        partial_listing.repartition(parallelism, "place"), float("inf")
    )
    return (
        files if prefixes is None else files.filter(extract_prefix(spark, folder) != "")
    )


def read_song_files(
    spark: SparkSession,
    folder: str,
    prefixes: Collection[str] | None = None,
    loaded_files: DataFrame | None = None,
) -> DataFrame:
    """Read each file from ``list_files`` as one record, skipping those in ``loaded_files``."""
    files = list_files(spark, folder, prefixes)
    catalog = Folder(spark, folder)
    if not catalog.exists(""):
        return _to_records(files.withColumn("value", lit("")), folder)
    if loaded_files is not None:
        files = files.select("*", _delivery_id()).join(
            loaded_files, "delivery", "left_anti"
        )
    file_system, _ = resolve_arrow_location(catalog)

    def read_bytes(path: str) -> bytes:
        with file_system.open_input_stream(path) as stream:
            return stream.read()

    def read_partition(batches):
        for batch in batches:
            contents = pa.array(
                map(read_bytes, batch["place"].to_pylist()), pa.binary()
            )
            yield batch.select(["file_path", "file_size"]).append_column(
                "value", contents
            )

    # Cost scales with file count rather than size, so use all cores even for a small catalog.
    repartitioned = files.repartition(spark.sparkContext.defaultParallelism, "place")
    file_contents = repartitioned.mapInArrow(
        read_partition, "file_path string, file_size bigint, value binary"
    )
    return _to_records(file_contents, folder)


def first_prefixes(count: int) -> Sequence[str]:
    """Return the first ``count`` prefixes in alphabetical order, or all of them if it is 0."""
    if count < 0:
        raise ValueError(f"the number of prefixes must not be negative: {count}")
    return ALL_PREFIXES[: count or None]


def extract_prefix(spark: SparkSession, folder: str) -> Column:
    """Extract the song catalog prefix from ``file_path``, or an empty string if it has none."""
    relative_path = _relative_path(Folder(spark, folder), "file_path")
    return regexp_extract(relative_path, r"\A([A-Z]/[A-Z]/[A-Z])/", 1)


def strip_scheme_and_host(uri: str, escaped: bool = False) -> str:
    """Remove the scheme and host from a URI, percent-decoding the path if ``escaped`` is true."""
    path = re.sub(_SCHEME_AND_HOST, "", uri)
    return unquote(path) if escaped else path


def count_files(
    spark: SparkSession, folder: str, prefixes: Sequence[str]
) -> dict[str, int]:
    """Count files per prefix, including empty files. Prefixes with no files are omitted."""
    files = list_files(spark, folder, prefixes)
    return dict(files.groupBy(extract_prefix(spark, folder)).count().collect())


def resolve_arrow_location(folder: Folder) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve the folder to a PyArrow file system and path for use in Python tasks."""
    uri = folder.real_uri()
    if uri.startswith("file:"):
        return arrow_fs.LocalFileSystem(), strip_scheme_and_host(uri)
    return arrow_fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _find_new_log_files(
    spark: SparkSession, folder: str, loaded_files: DataFrame
) -> DataFrame:
    listing = (
        spark.read.format("binaryFile").options(**_LINE_READ_OPTIONS).load(str(folder))
    )
    files = listing.select("_metadata.file_path", _delivery_id("_metadata."))
    return files.join(loaded_files, "delivery", "left_anti")


def _covering_folders(prefixes: Collection[str]) -> list[str]:
    """Return folders covering exactly these prefixes, using a parent when all its children appear."""
    child_counts = Counter(map(posixpath.dirname, set(prefixes)))
    full_parents = {
        parent
        for parent, count in child_counts.items()
        if count == len(ascii_uppercase)
    }
    return sorted(
        full_parents | {p for p in prefixes if posixpath.dirname(p) not in full_parents}
    )


def _relative_path(folder: Folder, uri_column: str) -> Column:
    """Convert a URI column to paths relative to the folder, preserving percent-encoding."""
    depth = strip_scheme_and_host(folder.uri).count("/")
    base_uri_expr = f"substring_index({uri_column}, '/', {depth} + if(contains({uri_column}, '://'), 3, 1))"
    return expr(f"substring({uri_column}, length({base_uri_expr}) + 2)")


def _delivery_id(column_prefix: str = "") -> Column:
    """Build a file's ID from its path and size. A redelivery with a different size counts as new."""
    return concat_ws(
        " ", f"{column_prefix}file_path", f"{column_prefix}file_size"
    ).alias("delivery")


def _to_records(df: DataFrame, folder: str, column_prefix: str = "") -> DataFrame:
    """Convert file contents to raw records, mapping restored chunks back to their original paths."""
    path = col(f"{column_prefix}file_path")
    root = Folder(df.sparkSession, folder)
    if root.exists(RESTORED_MARKER):
        # The path was percent-encoded twice: once for the restored file name and once for its URI.
        path = substring_index(
            _relative_path(root, f"{column_prefix}file_path"), "~", 1
        )
        path = when(path.contains("%"), url_decode(url_decode(path))).otherwise(path)
    raw = strip_byte_order_mark(col("value").cast("string"))
    return df.select(
        path.alias("file_path"), _delivery_id(column_prefix), raw.alias("raw")
    )
