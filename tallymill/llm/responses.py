"""Parse an archived HTTP response into its status, headers, and page title, links and text.

Patterns match to the end of the page when a closing delimiter is missing, so malformed HTML also takes linear time.
"""

import codecs
import html
import io
import re
import zlib
from typing import NamedTuple

import zstandard

from tallymill.llm.warc import read_headers

INFLATE_STEP_BYTES = 1 << 12

# Text media types, non-rendered elements and block-level elements.
HTML_TYPES = ("text/html", "application/xhtml+xml")
PLAIN_TYPES = ("text/plain",)
HIDDEN_TAGS = ("script", "style", "noscript", "template", "title", "svg")
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre
    search section summary table tbody td tfoot th thead tr ul""".split()
)

_TAG_REST = r"""(?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+(?:>|\Z)"""
_HIDDEN = re.compile(
    rf"<(?!/)(?:!--.*?(?:-->|\Z)|({'|'.join(HIDDEN_TAGS)})(?![\w-]){_TAG_REST}(?<!/>)(.*?)(?:</\1\s*>|\Z))",
    re.I | re.S,
)
_TAG = re.compile(rf"<[/!?]?([a-zA-Z][\w:-]*+)(>|{_TAG_REST})")
_LINK_ATTRIBUTE = re.compile(
    r"""\s(href|src)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I
)
_OVERLONG_CHAR_REF = re.compile(r"&#\d{9,};?")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.I)


class Response(NamedTuple):
    """A parsed HTTP response. ``payload_start`` is the byte offset of the payload within the response block."""

    status: int | None = None
    http_headers: list[tuple[str, str]] | None = None
    payload_start: int = 0
    title: str | None = None
    links: list[tuple[str, str]] | None = None
    text: str | None = None
    problem: str | None = None


def _normalise_html_text(text: str) -> str:
    """Unescape HTML entities and collapse whitespace, with fast paths because most text needs neither."""
    if "&" in text:
        text = html.unescape(_OVERLONG_CHAR_REF.sub("\ufffd", text))
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )


def parse_html(page: str) -> tuple[str | None, list[tuple[str, str]], str]:
    """Extract an HTML page's title, links as ``(TAG@/attribute, url)``, and text with one line per block element."""
    splits = _HIDDEN.split(page)
    titles = (
        _normalise_html_text(text)
        for tag, text in zip(splits[1::3], splits[2::3])
        if tag and tag.lower() == "title"
    )
    parts = _TAG.split("".join(splits[::3]))
    tags = parts[1::3]
    attributes = parts[2::3]
    texts = parts[3::3]
    link_matches = (
        (tag, _LINK_ATTRIBUTE.search(attrs))
        for tag, attrs in zip(tags, attributes)
        if "=" in attrs
    )
    links = [
        (f"{tag.upper()}@/{m[1].lower()}", _normalise_html_text(m[m.lastindex]))
        for tag, m in link_matches
        if m
    ]
    blocks = [block := [parts[0]]]
    for tag, text in zip(tags, texts):
        if block and tag.lower() in BLOCK_TAGS:
            blocks.append(block := [])
        if text:
            block.append(text)
    return (
        next(titles, None),
        links,
        "\n".join(filter(None, map(_normalise_html_text, map("".join, blocks)))),
    )


def _dechunk_body(body: bytes, headers: dict[str, str]) -> tuple[bytes, str | None]:
    """Decode chunked transfer encoding, returning the body and an error message if it is truncated.

    Some crawlers store the body already dechunked, in which case it is returned unchanged.
    """
    stream = io.BytesIO(body)
    chunks = []
    content_length = headers.get("content-length", "")
    is_truncated = (
        content_length.isdecimal()
        and len(content_length) < 19
        and len(body) < int(content_length)
    )
    if "chunked" in headers.get("transfer-encoding", ""):
        while size_match := re.match(
            rb"\s*([0-9a-fA-F]{1,8})\s*(;|$)", stream.readline()
        ):
            chunks.append(stream.read(int(size_match[1], 16)))
            is_truncated = int(size_match[1], 16) > 0
            stream.readline()
    return b"".join(chunks) if chunks else body, (
        "the body is cut short" if is_truncated else None
    )


def _decompress_body(
    body: bytes, encoding: str, max_bytes: int | None
) -> tuple[bytes, str | None]:
    """Decompress all members or frames. For truncated input, return the partial payload and an error message."""
    if encoding in ("", "identity") or not body:
        return body, None
    if encoding not in ("gzip", "x-gzip", "deflate", "zstd"):
        raise ValueError(f"unsupported Content-Encoding {encoding}")
    wbits = (
        -zlib.MAX_WBITS
        if encoding == "deflate" and body[:1] != b"\x78"
        else zlib.MAX_WBITS | 32
    )
    payload, offset = bytearray(), 0
    while body.startswith(body[:2], offset):
        decompressor = (
            zstandard.ZstdDecompressor().decompressobj()
            if encoding == "zstd"
            else zlib.decompressobj(wbits)
        )
        while not decompressor.eof:
            if not (chunk := body[offset : offset + INFLATE_STEP_BYTES]):
                return bytes(payload), "the compressed payload is cut short"
            payload += decompressor.decompress(chunk)
            offset += len(chunk) - len(decompressor.unused_data)
            if max_bytes is not None and len(payload) > max_bytes:
                raise ValueError(f"the payload inflates to over {max_bytes} bytes")
    return bytes(payload), None


def _decode_body(body: bytes, content_type: str) -> str:
    """Decode the body using, in order of precedence, its BOM, the header charset, the page charset or UTF-8."""
    if body.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return body.decode("utf-16", "replace")
    if not body.startswith(codecs.BOM_UTF8):
        for charset in _CHARSET.findall(
            f"{content_type} {body[:1024].decode('latin-1')}"
        ):
            try:
                return body.decode(charset, "replace").encode().decode()
            except (LookupError, UnicodeError):
                continue
    return body.decode("utf-8-sig", "replace")


def read_response(
    block: bytes | None, max_inflated_bytes: int | None = None
) -> Response:
    """Parse a response block. ``text`` is only set for HTML or plain text, and ``problem`` describes any error."""
    stream = io.BytesIO(block)
    if not (status_match := re.match(rb"HTTP/[\d.]+ +(\d{3})", stream.readline())):
        return Response(problem="no HTTP status line")
    response = Response(int(status_match[1]), read_headers(stream), stream.tell())
    headers = {
        name.lower(): value.lower() for name, value in reversed(response.http_headers)
    }
    body = stream.read()
    content_type = headers.get("content-type", HTML_TYPES[0])
    if not content_type.startswith(HTML_TYPES + PLAIN_TYPES):
        return response
    body, body_error = _dechunk_body(body, headers)
    try:
        payload, payload_error = _decompress_body(
            body, headers.get("content-encoding", ""), max_inflated_bytes
        )
    except (ValueError, zlib.error, zstandard.ZstdError) as error:
        return response._replace(problem=str(error))
    content = _decode_body(payload, content_type)
    title, links, text = (
        parse_html(content)
        if content_type.startswith(HTML_TYPES)
        else (None, None, content)
    )
    return response._replace(
        title=title, links=links, text=text, problem=payload_error or body_error
    )
