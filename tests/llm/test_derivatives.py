"""Tests for WARC derivative records, using synthetic archives parsed with the standard library."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import random
import uuid
import zlib

import pytest

from playmart.llm.derivatives import derive_records
from playmart.llm.warc import read_records, write_records
from playmart.session import create_local_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import get_executed_plan, to_sorted_rows

SAMPLE_HTML = (
    '<!DOCTYPE html><html><head><title>Caf&eacute; &amp; co</title><script>x = "</p>"</script>'
    "<style>p {}</style></head><body><!-- <p>hidden --><h1>Menu</h1><p>Tea,\n <b>black</b> or 1 < 2"
    "<br><a title='a > b' href=\"/a?x=1&amp;y=2\">größer</a> <A HREF=b.html>more</A></p></body>"
)
EXPECTED_TEXT = "Café & co\nMenu\nTea, black or 1 < 2\ngrößer more"


def sha1(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def record(
    block: bytes, record_id: str | None = "a", kind: str = "response", more: str = ""
) -> bytes:
    id_header = f"WARC-Record-ID: <urn:test:{record_id}>\r\n" if record_id else ""
    headers = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\n{id_header}WARC-Date: 2025-01-06T12:00:00Z\r\n"
        f"warc-target-uri: http://example.org/é\r\n{more}Content-Length: {len(block)}\r\n\r\n"
    )
    return headers.encode() + block + b"\r\n\r\n"


def response(payload: bytes, headers: str = "Content-Type: text/html") -> bytes:
    return f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + payload


def run_derive_records(spark, *records):
    records_df = create_local_df(spark, enumerate(records), "number int, record binary")
    return derive_records(with_conflicting_columns(records_df))


def parse_and_verify_record(content: bytes) -> tuple[dict, bytes]:
    """Verify a WARC record's framing and digest, and return its headers and content block."""
    raw_headers, _, rest = bytes(content).partition(b"\r\n\r\n")
    version, *lines = raw_headers.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    block = rest[: int(headers["Content-Length"])]
    assert (version, rest) == ("WARC/1.1", block + b"\r\n\r\n")
    assert headers["WARC-Block-Digest"] == sha1(block)
    return headers, block


def test_derivatives_reference_response_and_preserve_headers_and_digests(spark):
    block = response(
        SAMPLE_HTML.encode(), "Content-Type: text/html\r\nVia: a\r\nVia: b,\r\n\tc"
    )
    result = run_derive_records(
        spark,
        record(block, more=f"WARC-Payload-Digest: {sha1(SAMPLE_HTML.encode())}\r\n"),
    )
    rows = {row.warc_type: row for row in result.collect()}
    for warc_type, row in rows.items():
        headers, _ = parse_and_verify_record(row.record)
        expected_id = (
            f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'<urn:test:a>#{warc_type}').urn}>"
        )
        assert (headers["WARC-Type"], headers["WARC-Record-ID"]) == (
            warc_type,
            expected_id,
        )
        assert headers["WARC-Refers-To"] == row.refers_to == "<urn:test:a>"
        assert headers["WARC-Target-URI"] == "http://example.org/é"
        assert headers["WARC-Date"] == "2025-01-06T12:00:00Z"
        assert headers["WARC-Source-Block-Digest"] == sha1(block)
        assert (
            headers["WARC-Source-Payload-Digest"]
            == row.source_digest
            == sha1(SAMPLE_HTML.encode())
        )
        assert (row.record_id, row.source_intact, row.block) == (
            expected_id,
            True,
            "theirs",
        )
    assert (
        parse_and_verify_record(rows["conversion"].record)[1].decode() == EXPECTED_TEXT
    )
    headers, metadata_json = parse_and_verify_record(rows["metadata"].record)
    metadata = json.loads(metadata_json)
    assert headers["WARC-Concurrent-To"] == rows["conversion"].record_id
    assert (metadata["title"], metadata["links"]) == (
        "Café & co",
        ["/a?x=1&y=2", "b.html"],
    )
    assert [entry["value"] for entry in metadata["http_headers"]] == [
        "text/html",
        "a",
        "b, c",
    ]
    assert metadata["warc_headers"][3] == {
        "name": "warc-target-uri",
        "value": "http://example.org/é",
    }
    assert "Exchange" not in get_executed_plan(result)


def test_handles_encodings_charsets_and_edge_case_payloads(spark):
    compressed = gzip.compress(SAMPLE_HTML.encode())
    chunked = b"5\r\n%s\r\n%x;x=y\r\n%s\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    cases = [
        (
            response(chunked, "Transfer-Encoding: chunked\r\ncontent-encoding: GZIP"),
            EXPECTED_TEXT,
        ),
        (
            response(
                SAMPLE_HTML.encode("latin-1"),
                "Content-Type: text/html; charset=ISO-8859-1",
            ),
            EXPECTED_TEXT,
        ),
        (response(b"<meta charset='cp1252'>\x80"), "€"),
        (response(b"a\xffb", "Content-Type: text/html; charset=nonsense"), "a\ufffdb"),
        (
            b"HTTP/1.0 200 OK\nContent-Type: text/plain\n\n<b>\r\n\r\nkept",
            "<b>\r\n\r\nkept",
        ),
        (response(b"<p>word " * 200_000), "\n".join(["word"] * 200_000)),
        (response(b"<a " * 50_000 + b"<!--" * 50_000), " ".join(["<a"] * 50_000)),
        (
            response(b"&#%s;&#%s65;&#%s;" % (b"9" * 5000, b"0" * 5000, b"0" * 9)),
            "\ufffdA\ufffd",
        ),
        (response(b""), ""),
        (b"", ""),
        (response(b"\x89PNG", "Content-Type: image/png"), None),
        (response(b"not packed", "Content-Encoding: gzip"), None),
        (response(b"?", "Content-Encoding: unheard-of"), None),
    ]
    rows = run_derive_records(spark, *(record(block) for block, _ in cases)).collect()
    blocks = {
        (row.number, row.warc_type): parse_and_verify_record(row.record)[1].decode()
        for row in rows
    }
    for index, (_, expected_text) in enumerate(cases):
        assert blocks.get((index, "conversion")) == expected_text
        assert ("problem" in json.loads(blocks[index, "metadata"])) == (
            expected_text is None
        )


def test_skips_non_response_records_and_flags_corrupt_records(spark):
    block = response(b"text")
    non_responses = [None, b"", b"\xff\xfe no record", record(block, kind="request")]
    corrupt_record = record(block, more=f"WARC-Block-Digest: {sha1(b'another')}\r\n")
    result = run_derive_records(
        spark, *non_responses, corrupt_record, record(block, None), record(block, None)
    )
    rows = to_sorted_rows(
        result.filter("warc_type = 'metadata'"), "number", "source_intact", "record"
    )
    assert [row[:2] for row in rows] == [(4, False), (5, None), (6, None)]
    assert (
        rows[1][2] == rows[2][2]
        and parse_and_verify_record(rows[1][2])[0]["WARC-Refers-To"]
    )
    assert run_derive_records(spark).collect() == []


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_archives_round_trip_byte_for_byte(spark, tmp_path, compression):
    block_with_delimiters = response(
        b"\xff\r\n\r\nWARC/1.0\r\n\r\n", "Content-Type: text/plain"
    )
    records = [record(block_with_delimiters + b"%d" % n, str(n)) for n in range(6)]
    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl" / "a.warc").write_bytes(b"".join(records[:3]))
    (tmp_path / "crawl" / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[3:]))
    )
    source_df = read_records(spark, str(tmp_path / "crawl"))
    assert to_sorted_rows(source_df, "record") == sorted(zip(records))
    combined_df = source_df.select("record").union(
        derive_records(source_df).select("record")
    )
    write_records(combined_df, str(tmp_path / "out"), compression)
    assert to_sorted_rows(
        read_records(spark, str(tmp_path / "out")), "record"
    ) == to_sorted_rows(combined_df)


def test_writes_one_gzip_member_per_record(spark, tmp_path):
    records = [record(b"%d" % n) for n in range(3)]
    output_dir = tmp_path / "out"
    records_df = create_local_df(
        spark, zip([*records, None]), "record binary"
    ).coalesce(1)
    write_records(records_df, str(output_dir))
    compressed = (output_dir / "part-00000.warc.gz").read_bytes()
    members = []
    while compressed:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        members.append(decompressor.decompress(compressed))
        compressed = decompressor.unused_data
    assert members == records and (output_dir / "_SUCCESS").exists()
    with pytest.raises(FileExistsError):
        write_records(records_df, str(output_dir))
    write_records(records_df.limit(0), str(tmp_path / "none"))
    assert read_records(spark, str(tmp_path / "none")).collect() == []


def test_streams_compressed_archives_with_arbitrary_block_content(
    spark, settings, tmp_path
):
    settings(
        {
            "spark.sql.sources.binaryFile.maxLength": "1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
        }
    )
    rng = random.Random(0)
    parts = [b"\r", b"\n", b"\r\n", b"\xff", b"WARC/1.0"]
    records = [record(b"".join(rng.choices(parts, k=n**4)), str(n)) for n in range(20)]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    assert to_sorted_rows(read_records(spark, str(tmp_path)), "record") == sorted(
        zip(records)
    )


def test_truncated_archive_raises_unless_skip_damage_is_set(spark, tmp_path):
    records = [record(random.Random(n).randbytes(200_000), str(n)) for n in range(4)]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records))[:-1000])
    with pytest.raises(Exception, match="a.warc.gz"):
        read_records(spark, str(tmp_path)).collect()
    recovered = to_sorted_rows(
        read_records(spark, str(tmp_path), skip_damage=True), "record"
    )
    assert recovered[:3] == list(zip(records[:3]))
