"""Extract readable text, the title and links from an HTTP payload."""

from __future__ import annotations

import html
import re
import zlib

from pyspark.sql import Column

from playmart.llm.columns import apply_row_udf

PAGE_SCHEMA = "text string, title string, links array<string>, problem string"

# A payload that decompresses to more than this is reported as an error instead of being parsed.
MAX_PAGE_BYTES = 1 << 28

_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"\s*+([0-9a-fA-F]++)[^\n]*+\n")
_HIDDEN_CONTENT = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template)\b.*?(?:</\1\s*>|\Z))",
    re.IGNORECASE | re.DOTALL,
)
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_TITLE = re.compile(r"<title\b[^<>]*>([^<]*)", re.IGNORECASE)
_LINK = re.compile(
    r"""<a(?=\s)(?>"[^"<]*"|'[^'<]*'|[^<>])*?\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s<>]+))""",
    re.IGNORECASE,
)
_REST_OF_TAG = r"""(?:[^<>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+>"""
_TAG = re.compile(rf"<[a-zA-Z/!?]{_REST_OF_TAG}")

# Tags that produce a line break in the extracted text.
_LINE_TAG = re.compile(
    r"</?(?:p|br|li|div|h[1-6]|address|article|aside|blockquote|dd|dl|dt|figcaption|footer|form"
    rf"|header|hr|main|nav|ol|option|pre|section|table|td|th|title|tr|ul)\b{_REST_OF_TAG}",
    re.IGNORECASE,
)


def read_page(payload: Column, content_type: Column, codings: Column) -> Column:
    """Parse a page into a struct of ``text``, ``title`` and ``links``, or ``problem`` on failure.

    ``codings`` lists the transfer and content encodings; chunked, gzip and deflate are decoded. A
    payload without a content type is treated as HTML, other text is returned as is, and non-text
    content is reported in ``problem``. Bytes invalid in the declared charset become U+FFFD.
    """
    return apply_row_udf(_read_page, PAGE_SCHEMA, payload, content_type, codings)


def _read_page(
    payload: bytes | None, content_type: str | None, codings: str | None
) -> tuple:
    media_type = (content_type or "text/html").lower()
    if "html" not in media_type and not media_type.startswith("text/"):
        return None, None, [], "not text"
    try:
        content = _decompress_payload(
            payload or b"", set(re.findall(r"[\w-]+", (codings or "").lower()))
        )
    except (ValueError, zlib.error) as error:
        return None, None, [], str(error)
    source = _decode_text(content, media_type)
    if "html" not in media_type:
        return source, None, [], None
    source = " ".join(_HIDDEN_CONTENT.sub("", source).split())
    title_match = _TITLE.search(source)
    links = [_unescape_html("".join(groups)) for groups in _LINK.findall(source)]
    lines = _unescape_html(_TAG.sub("", _LINE_TAG.sub("\n", source))).split("\n")
    text = "\n".join(filter(None, map(str.strip, lines)))
    return text, title_match and _unescape_html(title_match[1]).strip(), links, None


def _unescape_html(text: str) -> str:
    # Truncate long numeric references, as Python rejects integers with thousands of digits.
    # Eight digits already exceed the maximum code point.
    return (
        html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
    )


def _decompress_payload(payload: bytes, codings: set[str]) -> bytes:
    if unknown := codings - {"identity", "chunked", "gzip", "x-gzip", "deflate"}:
        raise ValueError(f"unknown coding {min(unknown)}")
    if "chunked" in codings and _CHUNK_SIZE.match(payload):
        chunks, offset = [], 0
        while (header := _CHUNK_SIZE.match(payload, offset)) and (
            size := int(header[1], 16)
        ):
            offset = min(header.end() + size, len(payload))
            chunks.append(payload[header.end() : offset])
        payload = b"".join(chunks)
    if codings - {"identity", "chunked"}:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 32)
        payload = decompressor.decompress(payload, MAX_PAGE_BYTES)
        if decompressor.unconsumed_tail:
            raise ValueError("too large when unpacked")
    return payload


def _decode_text(content: bytes, content_type: str) -> str:
    # HTML requires an in-page charset declaration to appear within the first 1,024 bytes.
    charset_match = _CHARSET.search(content_type.encode()) or _CHARSET.search(
        content, 0, 1024
    )
    try:
        text = content.decode(
            charset_match[1].decode() if charset_match else "utf-8", "replace"
        )
        text.encode()
    except (LookupError, UnicodeError):
        text = content.decode("utf-8", "replace")
    return text.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
