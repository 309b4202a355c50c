"""Tests for reading and writing WARC files and building derived records."""

import base64
import gzip
import hashlib
import json
from html.parser import HTMLParser

import pytest
import zstandard

from tallymill.llm import derivatives, jobs, warc
from tallymill.llm.responses import parse_html, read_response
from tests.support import assert_rows, get_physical_plan, collect_rows, sql_rows

SCHEMA = f"headers {warc.HEADERS_TYPE}, block binary"

# Synthetic HTML page.
PAGE = """<!DOCTYPE html><title>Caf&eacute;
 menu</title><script>var t = "</p>";</script><!-- <p>no</p> --><h1>Prices</h1>
<p title="a > b">Tea <b>&lt; 3</b> €<br>1 < 2 <A HREF='/more?a=1&amp;b=2'>more</A><img src=cup.png></p>"""
TEXT = "Prices\nTea < 3 €\n1 < 2 more"


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_http_response(body, *header_lines):
    return "\r\n".join(["HTTP/1.1 200 OK", *header_lines, "", ""]).encode() + body


def make_warc_record(block, headers):
    header_lines = [
        f"{name}: {value}"
        for name, value in (headers | {"Content-Length": len(block)}).items()
    ]
    return (
        "\r\n".join(["WARC/1.0", *header_lines, "", ""]).encode() + block + b"\r\n\r\n"
    )


def headers_to_dict(headers):
    return {field["name"]: field["value"] for field in headers}


def test_parse_html_extracts_title_links_and_text():
    assert parse_html(PAGE) == (
        "Café menu",
        [("A@/href", "/more?a=1&b=2"), ("IMG@/src", "cup.png")],
        TEXT,
    )


@pytest.mark.parametrize(
    "unclosed", ["<a x='", "<script>", "<!--", "<", "<b ", "&#1111"]
)
def test_long_malformed_html_parses_without_hanging(unclosed):
    assert parse_html("kept<p>" + unclosed * 100_000 + "1" * 5000)[2].startswith("kept")


def test_read_response_handles_encodings_and_charsets():
    compressed = gzip.compress(PAGE.encode("cp1252"))
    chunked = b"5;x\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    header_lines = (
        "Content-Type: text/html; charset=windows-1252",
        "Content-Encoding: gzip",
        "Transfer-Encoding: chunked",
    )
    assert read_response(make_http_response(chunked, *header_lines)).text == TEXT
    assert (
        read_response(
            make_http_response(
                b"<meta charset=latin-1>\xe9", "Content-Type: text/html; charset=none"
            )
        ).text
        == "é"
    )
    assert (
        read_response(make_http_response(b"<b>\xff", "Content-Type: text/plain")).text
        == "<b>�"
    )
    assert (
        read_response(make_http_response(b"?", "Content-Encoding: br")).problem
        == "unsupported Content-Encoding br"
    )


def test_derived_records_are_linked_and_written(spark, tmp_path):
    page = make_http_response(
        PAGE.encode(),
        "Content-Type: text/html",
        "X-Note: one",
        "X-Note: two,",
        "\tfolded",
    )
    base_headers = {
        "WARC-Type": "response",
        "WARC-Date": "2020-02-02T00:00:00Z",
        "WARC-Target-URI": "https://example.org/é",
    }
    digests = {
        "WARC-Block-Digest": sha1(b"other"),
        "WARC-Payload-Digest": sha1(PAGE.encode()),
    }
    html_record = make_warc_record(
        page, base_headers | {"WARC-Record-ID": "<urn:x:1>"} | digests
    )
    image_record = make_warc_record(
        make_http_response(b"\x89PNG\r\nWARC/1.0\r\n", "Content-Type: image/png"),
        base_headers | {"warc-record-id": "<urn:x:2>"},
    )
    (input_dir := tmp_path / "in").mkdir()
    request_record = make_warc_record(b"GET /", {"WARC-Type": "request"})
    (input_dir / "a.warc.gz").write_bytes(
        gzip.compress(request_record) + gzip.compress(html_record)
    )
    (input_dir / "b.warc").write_bytes(image_record)

    result = jobs.archive_derivatives(spark, str(input_dir), str(tmp_path / "out"))
    rows = {
        (row["refers_to"], row["warc_type"]): row
        for row in result.toArrow().to_pylist()
    }
    assert set(rows) == {
        ("<urn:x:1>", "metadata"),
        ("<urn:x:1>", "conversion"),
        ("<urn:x:2>", "metadata"),
    }
    assert len({row["record_id"] for row in rows.values()}) == 3
    metadata = rows["<urn:x:1>", "metadata"]
    conversion = rows["<urn:x:1>", "conversion"]
    assert conversion["content"] == TEXT
    assert headers_to_dict(conversion["headers"]) == base_headers | {
        "WARC-Type": "conversion",
        "WARC-Record-ID": headers_to_dict(metadata["headers"])["WARC-Concurrent-To"],
        "WARC-Refers-To": "<urn:x:1>",
        "WARC-Block-Digest": sha1(TEXT.encode()),
        "Content-Type": "text/plain; charset=utf-8",
        "Content-Length": str(len(TEXT.encode())),
    }
    envelope = json.loads(metadata["content"])["Envelope"]
    response = envelope["HTTP-Response-Metadata"]
    assert (base_headers | digests).items() < headers_to_dict(
        envelope["WARC-Headers"]
    ).items()
    assert (envelope["Block-Digest"], envelope["Block-Digest-Matches"]) == (
        sha1(page),
        False,
    )
    assert (response["Status"], response["Entity-Digest-Matches"]) == (200, True)
    assert [field["value"] for field in response["Headers"]] == [
        "text/html",
        "one",
        "two, folded",
    ]
    assert response["HTML-Metadata"]["Title"] == "Café menu"
    written = warc.read_warc(spark, str(tmp_path / "out")).selectExpr(
        "headers", "string(block)", "error"
    )
    assert_rows(
        written, [(row["headers"], row["content"], None) for row in rows.values()]
    )


def test_reader_reports_corrupt_records_and_continues(spark, tmp_path):
    # These archives are intentionally corrupt.
    valid_record = make_warc_record(b"good", {"WARC-Type": "resource"})
    missing_length_record = b"WARC/1.0\r\nA: b\r\n\r\nlost\r\n"
    (tmp_path / "a.warc").write_bytes(
        b"junk\r\nmore\r\n"
        + valid_record
        + missing_length_record
        + valid_record
        + valid_record[:-6]
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(valid_record)[:20]
    )
    (tmp_path / "c.warc").write_bytes(b"")
    rows = collect_rows(
        warc.read_warc(spark, str(tmp_path))
        .orderBy("file", "record_no")
        .select("block", "error")
    )
    expected = [
        (None, True),
        (b"good", False),
        (None, True),
        (b"good", False),
        (b"go", True),
    ]
    assert [(block, bool(error)) for block, error in rows] == [
        *expected,
        (b"good", False),
        (None, True),
    ]


@pytest.mark.parametrize("place", [0, 30, -8], ids=["magic", "data", "checksum"])
@pytest.mark.parametrize("damaged", [0, 10, 99])
def test_corrupt_gzip_member_does_not_affect_other_records(
    spark, tmp_path, damaged, place
):
    headers = [
        {"WARC-Type": "response", "WARC-Record-ID": f"<urn:x:{n}>"} for n in range(100)
    ]
    members = [
        bytearray(
            gzip.compress(
                make_warc_record(make_http_response(b"page %d" % n), record_headers)
            )
        )
        for n, record_headers in enumerate(headers)
    ]
    # Intentionally corrupt one byte.
    members[damaged][place] ^= 0xFF
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    rows = collect_rows(
        jobs.archive_derivatives(spark, str(tmp_path)).select(
            "warc_type", "problem", "content"
        )
    )
    assert [text for warc_type, _, text in rows if warc_type == "conversion"] == [
        f"page {n}" for n in range(100) if n != damaged
    ]
    ((error, metadata),) = [row[1:] for row in rows if row[1]]
    start = sum(map(len, members[:damaged]))
    assert (
        f"bytes {start} to {start + len(members[damaged])}"
        in error
        == json.loads(metadata)["Envelope"]["Problem"]
    )


def test_reads_multiple_large_records_from_one_gzip_member(spark, tmp_path, prose):
    blocks = [prose(40_000).encode(), b"\0" * (9 << 20), b""]
    long_header = "x" * (3 << 20)
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(
            b"".join(make_warc_record(block, {"Note": long_header}) for block in blocks)
        )
    )
    result = warc.read_warc(spark, str(tmp_path)).select(
        "block", warc.get_header("Note") == long_header, "error"
    )
    assert collect_rows(result) == [(block, True, None) for block in blocks]


@pytest.mark.parametrize(
    ("encoding", "pack"), [("gzip", gzip.compress), ("zstd", zstandard.compress)]
)
def test_payloads_decompress_fully_or_report_an_error(prose, encoding, pack):
    text = prose(60_000)
    header_lines = ("Content-Type: text/plain", f"Content-Encoding: {encoding}")
    compressed = pack(text.encode())
    assert read_response(make_http_response(compressed * 2 + b"\r\n", *header_lines))[
        -2:
    ] == (text * 2, None)
    truncated = read_response(
        make_http_response(compressed[: len(compressed) // 2], *header_lines)
    )
    assert (
        truncated.problem == "the compressed payload is cut short"
        and text.startswith(truncated.text[:-1])
        and truncated.text
    )
    assert read_response(make_http_response(compressed, *header_lines), 1000)[-2:] == (
        None,
        "the payload inflates to over 1000 bytes",
    )


def test_truncated_bodies_are_reported():
    for block in (
        make_http_response(b"some", "Content-Length: 9"),
        make_http_response(b"9\r\nsome", "Transfer-Encoding: chunked"),
    ):
        assert read_response(block)[-2:] == ("some", "the body is cut short")


def test_only_block_elements_insert_line_breaks():
    page = "<p>On <time>Monday</time>, <cite>A</cite> <my-tag>said</my-tag><li>so"
    assert parse_html(page)[2] == "On Monday, A said\nso"


class VisibleTextParser(HTMLParser):
    """Reference text extractor built on the standard library parser. Supports only the elements in the test pages."""

    def __init__(self, page):
        super().__init__()
        self.blocks, self.is_hidden = [""], False
        self.feed(page)
        self.close()
        self.text = "\n".join(
            filter(None, (" ".join(block.split()) for block in self.blocks))
        )

    def handle_starttag(self, tag, attributes):
        self.handle_endtag(tag)
        self.is_hidden = tag in ("script", "style", "title")

    def handle_endtag(self, tag):
        self.blocks, self.is_hidden = (
            self.blocks + [""] * (tag not in ("a", "b")),
            False,
        )

    def handle_data(self, data):
        self.blocks[-1] += "" if self.is_hidden else data


def test_job_text_matches_reference_parser(spark, shared_dir, tmp_path):
    pages = sql_rows(
        shared_dir, "SELECT '<urn:page:' || page_id || '>', url, html FROM pages"
    )
    with (tmp_path / "pages.warc.gz").open("wb") as archive:
        for page_id, url, page in pages:
            headers = {
                "WARC-Type": "response",
                "WARC-Record-ID": page_id,
                "WARC-Target-URI": url,
            }
            archive.write(
                gzip.compress(
                    make_warc_record(make_http_response(page.encode()), headers)
                )
            )
    conversions = jobs.archive_derivatives(spark, str(tmp_path)).filter(
        "warc_type = 'conversion'"
    )
    expected = [
        (page_id, url, VisibleTextParser(page).text) for page_id, url, page in pages
    ]
    assert_rows(conversions.select("refers_to", "target_uri", "content"), expected)


def test_edge_case_rows(frame):
    headers = [("WARC-Type", "response")]
    long_response = make_http_response(b"<p>word" * 100_000)
    rows = [
        (headers, None),
        (headers, None),
        (headers, b""),
        (headers, make_http_response(b"")),
        (headers, long_response),
        (None, long_response),
        ([], long_response),
    ]
    derived = derivatives.build_derived_records(
        frame(rows, SCHEMA).selectExpr("*", "1 AS response", "2 AS text")
    )
    assert "Exchange" not in get_physical_plan(derived)
    blocks = collect_rows(derived.select("warc_type", "block"))
    assert sorted(
        len(block) for warc_type, block in blocks if warc_type == "conversion"
    ) == [0, 499_999]
    assert (
        sorted(
            b"Problem" in block
            for warc_type, block in blocks
            if warc_type == "metadata"
        )
        == [False] * 2 + [True] * 3
    )


def test_empty_input(spark, frame, tmp_path):
    warc.write_warc(frame([], SCHEMA), str(tmp_path / "none"))
    assert collect_rows(jobs.archive_derivatives(spark, str(tmp_path / "none"))) == []
