"""Build, parse, read and write WARC records (ISO 28500) as binary columns."""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    concat_ws,
    conv,
    format_string,
    get,
    lit,
    lower,
    lpad,
    make_valid_utf8,
    octet_length,
    regexp_extract,
    regexp_replace,
    sha1,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    trim,
    when,
)

from playmart.llm.columns import batch_by_size, let
from playmart.sources.landing import resolve_arrow_location
from playmart.storage.files import Folder

_CRLF = "\r\n"
_BLANK_LINE = b"\r\n\r\n"
_BYTES_PER_BATCH = 1 << 24
_SUFFIXES = {"gzip": ".warc.gz", "none": ".warc"}

# The base 32 alphabets used by `conv` and by RFC 4648.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

# The URL namespace UUID from RFC 4122.
_UUID_URL_NAMESPACE = bytes.fromhex("6ba7b8119dad11d180b400c04fd430c8")


def digest(content: Column) -> Column:
    """Compute a digest in WARC header format: ``sha1:`` followed by the Base32-encoded hash."""

    def to_base32(hex_digest: Column) -> Column:
        groups = (
            conv(substring(hex_digest, start, 10), 16, 32) for start in (1, 11, 21, 31)
        )
        return concat(*(lpad(group, 8, "0") for group in groups))

    encoded = translate(let(sha1(content), to_base32), _CONV_DIGITS, _BASE32_DIGITS)
    return concat(lit("sha1:"), encoded)


def record_id(name: Column) -> Column:
    """Build a record id from the version 5 UUID of ``name``, so ids are stable across runs."""

    def format_uuid_urn(hex_digest: Column) -> Column:
        variant = translate(
            substring(hex_digest, 17, 1), "0123456789abcdef", "89ab" * 4
        )
        field_spans = (1, 8), (9, 4), (14, 3), (18, 3), (21, 12)
        parts = [substring(hex_digest, start, length) for start, length in field_spans]
        return format_string(
            "<urn:uuid:%s-%s-5%s-%s%s-%s>", *parts[:3], variant, *parts[3:]
        )

    return let(
        sha1(concat(lit(_UUID_URL_NAMESPACE), name.cast("binary"))), format_uuid_urn
    )


def build_message(
    first_line: str, headers: Mapping[str, Column], body: Column
) -> Column:
    """A WARC or HTTP message with its ``Content-Length``.

    Null headers are left out, and line breaks in a header become spaces.
    """
    lines = (
        concat(lit(f"{name}: "), regexp_replace(value.cast("string"), r"[\r\n]+", " "))
        for name, value in {**headers, "Content-Length": octet_length(body)}.items()
    )
    head = concat_ws(_CRLF, lit(first_line), *lines)
    return concat(head.cast("binary"), lit(_BLANK_LINE), body)


def build_record(headers: Mapping[str, Column], block: Column) -> Column:
    """Build a WARC record from headers and a binary block, adding the block's digest and length."""
    message = build_message(
        "WARC/1.1", {**headers, "WARC-Block-Digest": digest(block)}, block
    )
    return concat(message, lit(_BLANK_LINE))


def parse_message(content: Column) -> Column:
    """Parse a WARC record or HTTP message into ``first_line``, ``headers`` and ``body``.

    Header order, case and duplicates are preserved, and folded headers are unfolded. The body is
    empty if no blank line follows the headers.
    """

    def parse_header(line: Column) -> Column:
        value = regexp_replace(
            regexp_extract(line, "(?s):(.*)", 1), r"\r?\n[ \t]+", " "
        )
        name = trim(substring_index(line, ":", 1))
        return struct(name.alias("name"), btrim(value, lit(" \t")).alias("value"))

    def split_message(head: Column) -> Column:
        head_length = octet_length(head)
        separator_length = when(
            substring(content, head_length + 1, lit(1)) == b"\r", 4
        ).otherwise(2)
        lines = split(make_valid_utf8(head), r"\r?\n(?![ \t])")
        headers = F.filter(lines, lambda line, index: (index > 0) & line.contains(":"))
        return struct(
            lines[0].alias("first_line"),
            transform(headers, parse_header).alias("headers"),
            substring(
                content, head_length + separator_length + 1, octet_length(content)
            ).alias("body"),
        )

    up_to_blank_line = substring_index(content.cast("string"), _BLANK_LINE.decode(), 1)
    return let(substring_index(up_to_blank_line, "\n\n", 1), split_message)


def get_header(headers: Column, name: str) -> Column:
    """Return the first value of a header, matching its name case-insensitively."""
    matches = F.filter(headers, lambda entry: lower(entry["name"]) == name.lower())
    return get(matches, 0)["value"]


def read_records(
    spark: SparkSession, path: str, skip_damage: bool = False
) -> DataFrame:
    """Read the plain or gzipped WARC files under ``path`` into ``file`` and ``record`` columns.

    ``*.gz`` files are streamed and can be any size. Other files are loaded whole, one at a time per
    task, because an input split could fall inside a record. Bytes between records are skipped. A
    truncated ``*.gz`` file fails the job unless ``skip_damage`` is set, in which case the data
    before the truncation is returned.
    """

    def load_files(file_format: str, **options) -> DataFrame:
        return spark.read.load(path, file_format, recursiveFileLookup=True, **options)

    is_gzipped = col("_metadata.file_name").endswith(".gz")
    streamed = load_files(
        "text", lineSep=_BLANK_LINE.decode(), ignoreCorruptFiles=skip_damage
    )
    with_separator = concat(col("value").cast("binary"), lit(_BLANK_LINE))
    chunks = streamed.filter(is_gzipped).select(
        "_metadata.file_path", with_separator.alias("content")
    )
    whole_files = (
        load_files("binaryFile")
        .filter(~is_gzipped)
        .select("_metadata.file_path", "content")
    )
    return chunks.union(whole_files).mapInArrow(
        _split_files, "file string, record binary"
    )


def write_records(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the non-null ``record`` values to a new directory, one file per partition.

    With ``gzip``, each record is a separate gzip member, as the standard recommends, so it can be
    indexed by offset; ``none`` writes uncompressed files. Files are committed by rename, so task
    retries are safe. ``_SUCCESS`` is written after the last file.
    """
    if compression not in _SUFFIXES:
        raise ValueError(
            f"the compression must be one of {sorted(_SUFFIXES)}, not {compression}"
        )
    folder = Folder(records.sparkSession, path)
    if folder.exists(""):
        raise FileExistsError(folder.uri)
    folder.make_folder("")
    write_partition = partial(_write_file, *resolve_arrow_location(folder), compression)
    non_null_records = records.select("record").filter("record IS NOT NULL")
    non_null_records.mapInArrow(write_partition, "file string").write.format(
        "noop"
    ).mode("append").save()
    folder.write_text("_SUCCESS", "")


def _write_file(
    file_system: FileSystem,
    root: str,
    compression: str,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    records = (record.as_py() for batch in batches for record in batch["record"])
    if (first := next(records, None)) is not None:
        task = TaskContext.get()
        temp_path = f"{root}/_pending-{task.taskAttemptId()}"
        encode = (
            partial(gzip.compress, compresslevel=6, mtime=0)
            if compression == "gzip"
            else bytes
        )
        with file_system.open_output_stream(temp_path, buffer_size=1 << 20) as stream:
            stream.writelines(map(encode, chain([first], records)))
        file_system.move(
            temp_path, f"{root}/part-{task.partitionId():05}{_SUFFIXES[compression]}"
        )
    yield from ()


class _ConcatenatedStream(io.RawIOBase):
    """A readable stream over an iterable of byte chunks."""

    def __init__(self, stretches: Iterable[bytes]):
        self._stretches = filter(None, stretches)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        chunk = self._rest or memoryview(next(self._stretches, b""))
        size = min(len(buffer), len(chunk))
        buffer[:size], self._rest = chunk[:size], chunk[size:]
        return size


def _split_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row for batch in batches for row in zip(batch["file_path"], batch["content"])
    )
    for path, file_rows in groupby(rows, itemgetter(0)):
        stream = io.BufferedReader(
            _ConcatenatedStream(content.as_py() for _, content in file_rows)
        )
        for records in batch_by_size(_iter_records(stream), len, _BYTES_PER_BATCH):
            yield pa.record_batch(
                {"file": pa.repeat(path, len(records)), "record": records}
            )


def _iter_records(stream: io.BufferedReader) -> Iterator[bytes]:
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.open(stream)
    while line := stream.readline():
        if line.startswith(b"WARC/"):
            header_lines = [line]
            while header_lines[-1].strip(b"\r\n"):
                header_lines.append(stream.readline())
            length_match = re.search(
                rb"(?im)^content-length:[ \t]*([0-9]{1,10})", b"".join(header_lines)
            )
            yield b"".join(
                [
                    *header_lines,
                    *_read_chunks(stream, int(length_match[1]) if length_match else 0),
                    _BLANK_LINE,
                ]
            )


def _read_chunks(stream: io.BufferedIOBase, size: int) -> Iterator[bytes]:
    """Read up to ``size`` bytes in chunks, so a corrupt length cannot force a huge allocation."""
    while chunk := stream.read(min(size, _BYTES_PER_BATCH)):
        size -= len(chunk)
        yield chunk
