import gzip
import hashlib
import io
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, multiset, make_random_text
from tickgrove.llm.warc_archive import WarcArchive
from tickgrove.llm.warc_files import parse_records, read_warc_files, write_warc_files
from tickgrove.llm.warc_records import PAGE_ID, REFERS_TO_PAGE, extract_header_field

CAPTURE_TIMESTAMP = "2025-07-18T00:00:00Z"
SCHEMA = "page_id long, url string, html string"

# Synthetic pages. The SHARED payload is exactly 100 bytes and SMALL is 99.
SHARED, SMALL = "é" * 50, "x" * 99
FAKE_RECORD_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
PAGES = [
    (7, "http://a.example/", SHARED),
    (3, "http://b.example/\r\nWARC-Type: forged", SHARED),
    (3, "http://b.example/\r\nWARC-Type: forged", SHARED),
    (None, None, SHARED),
    (4, "", SMALL),
    (5, "http://c.example/", SMALL),
    (6, "http://d.example/", None),
    (8, "http://e.example/", FAKE_RECORD_HEADER),
    (9, "http://f.example/", make_random_text("long", 300_000)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive = WarcArchive(spark, str(tmp_path_factory.mktemp("archive")))
    archive.add_pages(documents(spark, PAGES, SCHEMA), CAPTURE_TIMESTAMP)
    return archive


def test_lowest_page_id_is_response_and_all_records_have_full_payload(archive):
    header_fields = [
        extract_header_field(F.col("header"), name)
        for name in (PAGE_ID, "WARC-Type", REFERS_TO_PAGE)
    ]
    revisits = [(page_id, "revisit", "3", SHARED) for page_id in ("7", "3", None)]
    responses = [
        (str(page_id), "response", None, html or "")
        for page_id, _, html in (PAGES[1], *PAGES[4:])
    ]
    assert multiset(
        archive.records().select(*header_fields, F.col("payload").cast("string"))
    ) == multiset(revisits + responses)


def test_payloads_are_deduplicated_by_digest(archive):
    payloads = {(html or "").encode() for *_, html in PAGES}
    assert multiset(archive.payloads()) == multiset(
        (hashlib.sha256(payload).digest(), payload) for payload in payloads
    )


def test_records_round_trip_byte_for_byte_through_warc_files(spark, archive, tmp_path):
    output_dir = tmp_path / "a b%20"
    write_warc_files(archive.records(), str(output_dir))
    written_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in output_dir.glob("*.warc.gz")
    )
    restored_archive = WarcArchive(spark, str(tmp_path / "second"))
    restored_archive.add_records(read_warc_files(spark, str(output_dir)))
    records = restored_archive.records().collect()
    assert multiset(records) == multiset(archive.records())
    assert sum(len(row.record) for row in records) == len(written_bytes) and all(
        row.record in written_bytes for row in records
    )
    with pytest.raises(FileExistsError):
        write_warc_files(archive.records(), str(output_dir))


def test_importing_external_records_preserves_headers_and_deduplicates_payloads(
    spark, tmp_path
):
    # Synthetic record with unusual header whitespace and an incorrect digest.
    record = b"WARC/1.0\r\nwarc-type:\tresource \r\nWARC-Payload-Digest: sha1:WRONG\r\n"
    record += b"content-length:3\r\n\r\n\xff\0\n\r\n\r\n"
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "one.warc").write_bytes(record)
    archive = WarcArchive(spark, str(tmp_path / "archive"))
    for _ in range(2):
        archive.add_records(read_warc_files(spark, str(tmp_path / "in")))
    assert [row.record for row in archive.records().collect()] == [record, record]
    assert archive.payloads().count() == 1


def test_named_batch_is_idempotent_across_retries(spark, tmp_path, stop_before_commit):
    archive = WarcArchive(spark, str(tmp_path))
    pages_df = documents(spark, PAGES[:4], SCHEMA)
    stop_before_commit("headers")
    with pytest.raises(InterruptedError):
        archive.add_pages(pages_df, CAPTURE_TIMESTAMP, batch=CAPTURE_TIMESTAMP)
    for _ in range(2):
        archive.add_pages(pages_df, CAPTURE_TIMESTAMP, batch=CAPTURE_TIMESTAMP)
    assert (archive.records().count(), archive.payloads().count()) == (4, 1)


def test_read_fails_on_payload_digest_mismatch(spark, tmp_path):
    archive = WarcArchive(spark, str(tmp_path))
    archive.add_pages(documents(spark, PAGES[:1], SCHEMA), CAPTURE_TIMESTAMP)
    # Simulate corruption by storing a different payload under an existing digest.
    corrupt_table = pa.table(
        {"digest": [hashlib.sha256(SHARED.encode()).digest()], "payload": [b"other"]}
    )
    pq.write_table(corrupt_table, Path(tmp_path, "payloads", "damaged.parquet"))
    with pytest.raises(Exception, match="damaged or missing"):
        archive.records().collect()


def test_truncated_record_raises():
    with pytest.raises(ValueError, match="cut off"):
        list(parse_records(io.BytesIO(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort")))
