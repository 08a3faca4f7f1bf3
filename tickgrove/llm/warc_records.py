"""WARC 1.1 (ISO 28500) record headers for crawled pages. Here, a header is everything before the record's payload."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgrove.llm.text import content_digest
from tickgrove.operators.keyed import prepare_for_skew_join

RESPONSE, REVISIT = "response", "revisit"
RECORD_END = b"\r\n\r\n"

# Smaller payloads are always written in full, because a revisit record would take more space.
MIN_REVISIT_BYTES = 100

# Extension fields that link a record to its source row.
PAGE_ID = "X-Page-ID"
REFERS_TO_PAGE = "X-Refers-To-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def page_payload() -> Column:
    """Return the page's ``html`` as UTF-8 bytes, treating null as empty."""
    return F.coalesce("html", F.lit("")).cast("binary")


def extract_page_metadata(pages: DataFrame) -> DataFrame:
    """Select the metadata needed for headers, plus a ``row`` id that distinguishes duplicate rows once materialized."""
    return pages.select(
        F.col("page_id").cast("long"),
        "url",
        content_digest(page_payload()).alias("digest"),
        F.length(page_payload()).cast("long").alias("size"),
        F.monotonically_increasing_id().alias("row"),
    )


def build_page_headers(
    page_metadata: DataFrame,
    captured_at: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Return ``header, digest, has_payload`` for materialized `extract_page_metadata` rows.

    Each header ends with the HTTP response header. Among pages that share a payload of at least ``min_revisit_bytes``,
    the page with the smallest id is the response and the others are revisits. Null ids sort last, and ties are broken
    by row order.
    """
    sort_key = F.struct(
        F.col("page_id").isNull().alias("no_id"), "page_id", "row", "url"
    )
    first_pages = page_metadata.groupBy("digest").agg(F.min(sort_key).alias("first"))
    is_revisit = (F.col("size") >= min_revisit_bytes) & (
        F.col("row") != F.col("first.row")
    )
    http_header = F.format_string(_HTTP_HEADER_TEMPLATE, "size")
    fields = {
        "WARC-Type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": _record_id(sort_key, captured_at),
        "WARC-Date": F.lit(captured_at),
        "WARC-Target-URI": _target_uri(F.col("url")),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.lower(F.hex("digest"))),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(F.col("first"), captured_at)),
        "WARC-Refers-To-Target-URI": F.when(
            is_revisit, _target_uri(F.col("first.url"))
        ),
        "WARC-Refers-To-Date": F.when(is_revisit, captured_at),
        PAGE_ID: F.col("page_id"),
        REFERS_TO_PAGE: F.when(is_revisit, F.col("first.page_id")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("size")),
    }
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), http_header
    ).cast("binary")
    return page_metadata.join(prepare_for_skew_join(first_pages), "digest").select(
        header.alias("header"), "digest", (~is_revisit).alias("has_payload")
    )


def extract_header_field(header: Column, name: str) -> Column:
    """Return the value of a WARC header field, or null if it is missing. HTTP header fields are ignored."""
    warc_header = F.substring_index(header.cast("string"), "\r\n\r\n", 1)
    return F.nullif(
        F.regexp_extract(warc_header, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1), F.lit("")
    )


def _record_id(page_key: Column, captured_at: str) -> Column:
    """Return a deterministic name-based UUID, so that a retried task writes the same record."""
    md5_hex = F.md5(
        F.concat_ws(
            "/",
            F.lit(captured_at),
            page_key["page_id"],
            page_key["row"],
            F.hex("digest"),
        )
    )
    return F.regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _target_uri(url: Column) -> Column:
    """Return the URL with line breaks percent-encoded, since they would terminate the header field."""
    return F.replace(
        F.replace(F.coalesce(url, F.lit("about:blank")), F.lit("\r"), F.lit("%0D")),
        F.lit("\n"),
        F.lit("%0A"),
    )
