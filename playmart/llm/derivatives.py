"""Derive a metadata record and a plain-text record from each WARC response.

Both reference their response in ``WARC-Refers-To``, and the metadata record references the text
record in ``WARC-Concurrent-To``. Responses are converted independently, so no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    inline,
    isnotnull,
    least,
    lit,
    lower,
    struct,
    substring,
    to_json,
    upper,
    when,
)

from playmart.llm.columns import unpack_row_struct
from playmart.llm.pages import read_page
from playmart.llm.warc import build_record, digest, get_header, parse_message, record_id


def derive_records(records: DataFrame) -> DataFrame:
    """Derive records from each response in the binary ``record`` column, keeping other columns.

    The ``metadata`` record contains JSON: the response's original WARC and HTTP headers, its block
    and payload digests, whether its declared digests match them, and the page's title and links.
    The ``conversion`` record contains the page's text in UTF-8. A response that is not text or
    cannot be decoded produces only a metadata record, with the reason in ``problem``.

    Nulls and other record types are skipped. A response without an ID gets one generated from its
    content. Derived record IDs are computed from the response ID, so duplicate responses and reruns
    produce identical records. Input columns with the same name as a new column are replaced.

    New columns: ``warc_type``, ``record_id``, ``refers_to``, ``target_uri``, ``source_digest`` of
    the response's payload, ``source_intact``, and the derived record as ``record``.
    """
    responses = _parse_responses(records)
    source_headers = {
        "WARC-Date": col("date"),
        "WARC-Target-URI": col("target_uri"),
        "WARC-Refers-To": col("refers_to"),
        "WARC-Source-Block-Digest": col("block_digest"),
        "WARC-Source-Payload-Digest": col("payload_digest"),
    }

    def build_derived_record(
        warc_type: str, content_type: str, extra_headers: dict[str, Column]
    ) -> Column:
        id_headers = {
            "WARC-Type": lit(warc_type),
            "WARC-Record-ID": col(f"{warc_type}_id"),
        }
        headers = {
            **id_headers,
            **source_headers,
            **extra_headers,
            "Content-Type": lit(content_type),
        }
        return struct(
            lit(warc_type).alias("warc_type"),
            col(f"{warc_type}_id").alias("record_id"),
            build_record(headers, col(warc_type)).alias("record"),
        )

    metadata = struct(
        "warc_headers",
        "http_status",
        "http_headers",
        "block_digest",
        "payload_digest",
        "source_intact",
        "page.title",
        "page.links",
        "page.problem",
    )
    blocks_df = responses.withColumns(
        {
            "metadata": to_json(metadata).cast("binary"),
            "metadata_id": record_id(concat("refers_to", lit("#metadata"))),
            "conversion": col("page.text").cast("binary"),
            "conversion_id": record_id(concat("refers_to", lit("#conversion"))),
        }
    )
    concurrent_to = {
        "WARC-Concurrent-To": when(isnotnull("conversion"), col("conversion_id"))
    }
    derived_records = array(
        build_derived_record("metadata", "application/json", concurrent_to),
        build_derived_record("conversion", "text/plain; charset=utf-8", {}),
    )
    derived_df = blocks_df.select(
        "row",
        "refers_to",
        "target_uri",
        col("payload_digest").alias("source_digest"),
        "source_intact",
        inline(derived_records),
    ).filter("record IS NOT NULL")
    return unpack_row_struct(derived_df, *derived_df.columns[1:])


def _evaluate_once(value: Column) -> Column:
    """Wrap the value in a generator to block predicate pushdown, which would re-evaluate it."""
    return explode(array(value))


def _parse_responses(records: DataFrame) -> DataFrame:
    """Parse each WARC response, keeping its input columns in the ``row`` struct."""
    row = struct("*").withField("record", lit(None).cast("binary"))
    warc_df = records.select(
        row.alias("row"), _evaluate_once(parse_message(col("record"))).alias("warc")
    )
    warc_headers = col("warc_headers")
    http_headers = col("http.headers")
    length = get_header(warc_headers, "Content-Length").try_cast("int")
    responses = (
        warc_df.selectExpr(
            "row", "warc.first_line", "warc.body", "warc.headers AS warc_headers"
        )
        .filter(col("first_line").startswith("WARC/"))
        .filter(lower(get_header(warc_headers, "WARC-Type")) == "response")
        .withColumn(
            "block", substring("body", lit(1), coalesce(length, F.length("body")))
        )
    )
    is_http = substring("block", 1, 5) == b"HTTP/"
    http_df = responses.withColumn(
        "http", _evaluate_once(when(is_http, parse_message(col("block"))))
    )
    payload = coalesce("http.body", "block")
    content_type = get_header(coalesce(http_headers, warc_headers), "Content-Type")
    encodings = [
        get_header(http_headers, name)
        for name in ("Transfer-Encoding", "Content-Encoding")
    ]
    pages_df = http_df.select(
        "row",
        "warc_headers",
        col("http.first_line").alias("http_status"),
        http_headers.alias("http_headers"),
        digest(col("block")).alias("block_digest"),
        digest(payload).alias("payload_digest"),
        payload.alias("payload"),
        content_type.alias("content_type"),
        concat_ws(",", *encodings).alias("codings"),
    ).withColumn("page", read_page(col("payload"), col("content_type"), col("codings")))

    def digest_matches(header_name: str, digest_col: str) -> Column:
        declared = upper(get_header(warc_headers, header_name))
        return when(
            declared.rlike("^SHA1:[A-Z2-7]{32}$"), declared == upper(digest_col)
        )

    fallback_id = record_id(concat(to_json(warc_headers), "block_digest"))
    return pages_df.withColumns(
        {
            "refers_to": coalesce(
                get_header(warc_headers, "WARC-Record-ID"), fallback_id
            ),
            "target_uri": get_header(warc_headers, "WARC-Target-URI"),
            "date": get_header(warc_headers, "WARC-Date"),
            "source_intact": least(
                digest_matches("WARC-Block-Digest", "block_digest"),
                digest_matches("WARC-Payload-Digest", "payload_digest"),
            ),
        }
    )
