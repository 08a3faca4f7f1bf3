"""A content-addressed web archive. Payloads are deduplicated by SHA-256 and stored separately from record headers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickgrove.llm.scratch import lean_settings, scratch_space, write_table
from tickgrove.llm.text import content_digest
from tickgrove.llm.warc_records import (
    RECORD_END,
    REVISIT,
    extract_page_metadata,
    extract_header_field,
    build_page_headers,
    page_payload,
)
from tickgrove.sources.folders import Folder
from tickgrove.sources.tables import Table

_HEADERS_SCHEMA = "header binary, digest binary, has_payload boolean"
_PAYLOADS_SCHEMA = "digest binary, payload binary"


class WarcArchive:
    """Two append-only Parquet tables under ``path``. Concurrent writers are not supported.

    ``headers`` has one row per record: its exact bytes up to the payload, the payload's ``digest``, and whether the
    record contains that payload or is a revisit. ``payloads`` has one row per digest. Payloads are written first, so a
    failed job never leaves a header without its payload. Headers are appended atomically and only once per ``batch``
    name, so a named write is idempotent and safe to retry. An unnamed write is always treated as a new batch.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._payloads = f"{path}/payloads"
        self._headers = Table(
            spark,
            f"{path}/headers",
            StructType.fromDDL(_HEADERS_SCHEMA),
            options={"compression": "zstd"},
        )

    def headers(self) -> DataFrame:
        return self._headers.read()

    def payloads(self) -> DataFrame:
        Folder(self._spark, self._payloads).create()
        return self._spark.read.schema(_PAYLOADS_SCHEMA).parquet(self._payloads)

    def add_pages(
        self, pages: DataFrame, captured_at: str, batch: str | None = None
    ) -> None:
        """Append a record for each row of ``pages`` (``page_id, url, html``), dated ``captured_at`` (ISO 8601).

        Null HTML becomes an empty payload and a null URL becomes ``about:blank``. Duplicate rows become separate
        records. `build_page_headers` classifies pages as responses or revisits within this batch only. Long pages are
        not truncated, and empty input adds nothing.
        """
        self._add_payloads(pages.select(page_payload().alias("payload")))
        with scratch_space(self._spark) as scratch:
            self._add_headers(
                build_page_headers(
                    scratch.save(extract_page_metadata(pages)), captured_at
                ),
                batch,
            )

    def add_records(self, records: DataFrame, batch: str | None = None) -> None:
        """Append existing records (``header, payload``) unmodified.

        A revisit record is keyed by the hex SHA-256 digest it declares, if any. All other digests are computed from
        the payload and never taken from the header.
        """
        header = F.col("header")
        payload = F.coalesce("payload", F.lit(b""))
        declared_digest = F.regexp_extract(
            extract_header_field(header, "WARC-Payload-Digest"),
            "^sha256:([0-9a-fA-F]{64})$",
            1,
        )
        is_revisit = (
            (extract_header_field(header, "WARC-Type") == REVISIT)
            & (F.length(payload) == 0)
            & (declared_digest != "")
        )
        is_revisit = F.coalesce(is_revisit, F.lit(False))
        digest = F.when(is_revisit, F.unhex(declared_digest)).otherwise(
            content_digest(payload)
        )
        self._add_payloads(records.filter(~is_revisit).select(payload.alias("payload")))
        self._add_headers(
            records.select(
                header, digest.alias("digest"), (~is_revisit).alias("has_payload")
            ),
            batch,
        )

    def records(self) -> DataFrame:
        """Return ``header, digest, payload, record``: each record's exact bytes and full payload, even for revisits.

        Each payload is verified against its digest on read. A corrupt or missing payload fails the job, except that
        ``payload`` is null for a revisit whose original was never added. A payload shared by many records causes
        ordinary join skew, which adaptive query execution handles.
        """
        payload = F.col("payload")
        digest = F.col("digest")
        has_payload = F.col("has_payload")
        integrity_error = F.raise_error(
            F.format_string(
                "The payload %s is damaged or missing.", F.lower(F.hex(digest))
            )
        )
        verified_payloads = self.payloads().select(
            digest,
            F.when(content_digest(payload) == digest, payload)
            .otherwise(integrity_error)
            .alias("payload"),
        )
        body = F.when(~has_payload, F.lit(b"")).otherwise(
            F.coalesce(payload, integrity_error)
        )
        record = F.concat("header", body, F.lit(RECORD_END))
        return (
            self.headers()
            .join(verified_payloads, "digest", "left")
            .select("header", digest, payload, record.alias("record"))
        )

    def _add_payloads(self, payloads: DataFrame) -> None:
        deduplicated = payloads.select(
            content_digest(F.col("payload")).alias("digest"), "payload"
        ).dropDuplicates(["digest"])
        write_table(
            deduplicated.join(self.payloads().select("digest"), "digest", "left_anti"),
            self._payloads,
            "append",
        )

    def _add_headers(self, headers: DataFrame, batch: str | None) -> None:
        with lean_settings(self._spark):
            self._headers.append(
                headers,
                (uuid.uuid5(uuid.NAMESPACE_URL, batch) if batch else uuid.uuid4()).hex,
            )
