"""Derive metadata (WAT) and plain-text conversion (WET) records from WARC response records.

Each response is processed independently, so no shuffle is needed.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    expr,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    struct,
    substr,
    to_json,
    upper,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallymill.functions.columns import as_column
from tallymill.llm.responses import read_response
from tallymill.llm.warc import (
    HEADERS_TYPE,
    get_header,
    build_headers,
    record_id,
    sha1_digest,
)

RESPONSE_TYPE = f"""struct<status: int, http_headers: {HEADERS_TYPE}, payload_start: int, title: string,
    links: array<struct<path: string, url: string>>, text: string, problem: string>"""
BATCH_ROWS = 256

# WARC headers carried over from a response to its derived records, keyed by column name.
SOURCE_HEADERS = {
    "refers_to": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "stated_block_digest": "WARC-Block-Digest",
    "stated_payload_digest": "WARC-Payload-Digest",
}


def _parse_responses(records: DataFrame, max_inflated_bytes: int | None) -> DataFrame:
    arrow_type = to_arrow_type(DataType.fromDDL(RESPONSE_TYPE))
    parse_block = partial(read_response, max_inflated_bytes=max_inflated_bytes)

    @arrow_udf(RESPONSE_TYPE)
    def parse(blocks: pa.Array) -> pa.Array:
        batches = (
            blocks[start : start + BATCH_ROWS].to_pylist()
            for start in range(0, len(blocks), BATCH_ROWS)
        )
        return pa.concat_arrays(
            [pa.array(list(map(parse_block, batch)), arrow_type) for batch in batches]
        )

    read_error = expr("string(NULL) AS damage")
    if {"file", "record_no", "error"} <= set(records.columns):
        read_error = expr(
            "concat(error, ' (record ', record_no, ' of ', file, ')') AS damage"
        )
    is_response = lower(get_header("WARC-Type")) == "response"
    responses = records.select("headers", "block", read_error).where(
        is_response | isnotnull("damage")
    )
    parsed = responses.withColumn("response", parse("block"))
    return parsed.select(
        "headers",
        "damage",
        "response.*",
        *(get_header(name).alias(column) for column, name in SOURCE_HEADERS.items()),
        length("block").alias("block_length"),
        sha1_digest("block").alias("block_digest"),
        sha1_digest(substr("block", col("response.payload_start") + 1)).alias(
            "payload_digest"
        ),
    )


def _named_struct(fields: dict[str, Column | str]) -> Column:
    return struct(*(as_column(value).alias(name) for name, value in fields.items()))


def _digest_matches(kind: str) -> Column:
    """Compare the declared and computed digests. Return null unless the source declares a Base32 SHA-1."""
    declared = upper(f"stated_{kind}_digest")
    return when(
        declared.rlike("^SHA1:[A-Z2-7]{32}$"), declared == upper(f"{kind}_digest")
    )


def _build_metadata_json() -> Column:
    """Build the JSON body of a metadata record. Headers are stored as lists because names can repeat."""
    response = {
        "Status": "status",
        "Headers": "http_headers",
        "Entity-Length": col("block_length") - col("payload_start"),
        "Entity-Digest": "payload_digest",
        "Entity-Digest-Matches": _digest_matches("payload"),
        "HTML-Metadata": _named_struct({"Title": "title", "Links": "links"}),
    }
    envelope = {
        "WARC-Headers": "headers",
        "Block-Length": "block_length",
        "Block-Digest": "block_digest",
        "Block-Digest-Matches": _digest_matches("block"),
        "HTTP-Response-Metadata": _named_struct(response),
        "Problem": "problem",
    }
    return to_json(
        _named_struct({"Envelope": _named_struct(envelope)}),
        {"ignoreNullFields": "true"},
    )


def build_derived_records(
    records: DataFrame, max_inflated_bytes: int | None = None
) -> DataFrame:
    """Build metadata (WAT) and conversion (WET) records from WARC responses.

    Returns ``record_id``, ``warc_type``, ``refers_to``, ``target_uri``, ``problem``, ``headers`` and ``block``.

    Every response produces a metadata record whose JSON contains all WARC and HTTP headers, the declared and computed
    digests, the title and the links. HTML and plain-text responses, even empty ones, also produce a conversion record.
    Both reference the response ID and copy its target URI and date, and the metadata record links to the conversion
    through ``WARC-Concurrent-To``. Values missing from the response are omitted.

    Null, truncated or unreadable blocks are reported in ``problem`` and in the metadata JSON, as are ``read_warc``
    errors on records of any type. IDs are derived from the source, so duplicate rows produce duplicate records.
    Other records and columns are ignored, and empty input returns no rows.

    Pages are converted in full regardless of length. To guard against decompression bombs, set
    ``max_inflated_bytes``; larger payloads are then reported in ``problem`` instead.
    """
    id_columns = [*SOURCE_HEADERS, "block_digest", "damage"]
    conversion_id = when(isnotnull("text"), record_id(lit("conversion"), *id_columns))
    responses = _parse_responses(records, max_inflated_bytes).withColumns(
        {"conversion_id": conversion_id, "problem": coalesce("damage", "problem")}
    )

    def build_record(
        warc_type: str, derived_id: Column, content_type: str, content: Column
    ) -> Column:
        fields = {
            "warc_type": lit(warc_type),
            "record_id": derived_id,
            "content_type": lit(content_type),
        }
        return _named_struct(fields | {"block": content.cast("binary")})

    derived = array(
        build_record(
            "metadata",
            record_id(lit("metadata"), *id_columns),
            "application/json",
            _build_metadata_json(),
        ),
        build_record(
            "conversion", col("conversion_id"), "text/plain; charset=utf-8", col("text")
        ),
    )
    rows = responses.select(
        *SOURCE_HEADERS, "conversion_id", "problem", inline(derived)
    ).dropna(subset="record_id")
    headers = {
        "WARC-Type": col("warc_type"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": col("date"),
        "WARC-Target-URI": col("target_uri"),
        "WARC-Refers-To": col("refers_to"),
        "WARC-Concurrent-To": when(
            col("warc_type") == "metadata", col("conversion_id")
        ),
        "WARC-Block-Digest": sha1_digest("block"),
        "Content-Type": col("content_type"),
        "Content-Length": length("block"),
    }
    summary_columns = "record_id", "warc_type", "refers_to", "target_uri", "problem"
    return rows.select(
        *summary_columns, build_headers(headers).alias("headers"), "block"
    )
