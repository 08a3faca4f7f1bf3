"""Read and write ``.warc.gz`` files on the executors, streaming through PyArrow file systems."""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tickgrove.llm.scratch import lean_settings
from tickgrove.llm.warc_records import RECORD_END
from tickgrove.sources.folders import Folder, get_arrow_file_system, generate_temp_name

_BATCH_BYTES = 2**23
_CONTENT_LENGTH_PATTERN = re.compile(rb"\r\nContent-Length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"\r\nContent-Type:[ \t]*application/http", re.IGNORECASE
)


def write_warc_files(
    records: DataFrame, folder: str, compression_level: int = 1
) -> None:
    """Write the ``record`` column to an empty folder: one file per partition, one gzip member per record.

    Each file is written to a temporary path and renamed on completion. A retried task overwrites its file.
    """
    output_folder = Folder(records.sparkSession, folder)
    if output_folder.names_like("*.warc*"):
        raise FileExistsError(f"{folder} already holds WARC files.")
    output_folder.create()
    output_uri = output_folder.uri()

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = get_arrow_file_system(output_uri)
        temp_path = f"{root}/{generate_temp_name()}"
        final_path = f"{root}/{TaskContext.get().partitionId():06d}.warc.gz"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as stream:
            for batch in batches:
                for record in batch["record"].drop_null():
                    stream.write(
                        gzip.compress(record.as_py(), compression_level, mtime=0)
                    )
        fs.move(temp_path, final_path)
        yield pa.record_batch({"file": [final_path]})

    with lean_settings(records.sparkSession):
        records.select("record").mapInArrow(write_partition, "file string").write.save(
            format="noop", mode="append"
        )


def read_warc_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``header, payload`` for every record in the folder's ``.warc`` and ``.warc.gz`` files.

    The header includes the HTTP header, if the record has one. A malformed or truncated record fails the job.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["file_path"].to_pylist()):
            fs, path = get_arrow_file_system(unquote(uri))
            if fs.get_file_info(path).size:
                with fs.open_input_stream(path, compression="detect") as stream:
                    yield from _to_record_batches(
                        parse_records(io.BufferedReader(stream, 2**16))
                    )

    files = spark.read.load(
        folder, format="binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    )
    return files.select("_metadata.file_path").mapInArrow(
        read_partition, "header binary, payload binary"
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield each record's header and payload. Concatenated with `RECORD_END`, they reproduce its exact bytes."""
    while line := stream.readline():
        lines = [line]
        while lines[-1] not in (b"\r\n", b""):
            lines.append(stream.readline())
        header = b"".join(lines)
        length_match = _CONTENT_LENGTH_PATTERN.search(header)
        if not header.startswith(b"WARC/") or not length_match:
            raise ValueError(f"Not a WARC record: {header[:200]!r}")
        block = stream.read(int(length_match[1]))
        if stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(
                f"This WARC record is cut off or has a wrong length: {header[:200]!r}"
            )
        if _HTTP_CONTENT_TYPE_PATTERN.search(header):
            http_header, separator, block = block.partition(b"\r\n\r\n")
            header += http_header + separator
        yield header, block


def _to_record_batches(
    records: Iterator[tuple[bytes, bytes]],
) -> Iterator[pa.RecordBatch]:
    while True:
        headers, payloads, num_bytes = [], [], 0
        while num_bytes < _BATCH_BYTES and (record := next(records, None)):
            headers.append(record[0])
            payloads.append(record[1])
            num_bytes += len(record[0]) + len(record[1])
        if not headers:
            return
        yield pa.record_batch({"header": headers, "payload": payloads})
