"""Convert between standard WARC files and the rows stored in a content-addressed archive."""

import gzip
import io
import re
from collections.abc import Iterator
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from transferlens.llm.batches import map_batches
from transferlens.llm.warc_archive import SECTION_END

GZIP_MAGIC = b"\x1f\x8b"
RECORDS_PER_BATCH = 100

_SECTION_END = SECTION_END.encode()
_CONTENT_LENGTH = re.compile(rb"\ncontent-length:[ \t]*([0-9]+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE = re.compile(
    rb"\ncontent-type:[ \t]*application/http", re.IGNORECASE
)


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzipped WARC files. One task loads each whole file, so files must be under 2 GB.

    Returns ``file``, the record's ``position`` in it, its ``payload``, and ``header``: all bytes before
    the payload, including any HTTP header. An empty file yields no records, and a corrupt file fails the job.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return map_batches(
        files, "file string, position long, header binary, payload binary", _parse_files
    )


def write_warc_files(records: DataFrame, path: str, compress: bool = True) -> None:
    """Write the ``record`` column to a new directory as WARC files, one per partition."""
    unterminated = expr(
        f"substring(record, 1, length(record) - {len(SECTION_END)})"
    ).cast("string")
    records.select(unterminated).write.text(
        path, compression="gzip" if compress else "none", lineSep=SECTION_END
    )


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            records = _iter_records(
                gzip.open(stream) if stream.peek().startswith(GZIP_MAGIC) else stream,
                path,
            )
            rows = (
                (path, position, *record) for position, record in enumerate(records)
            )
            yield from (list(zip(*chunk)) for chunk in batched(rows, RECORDS_PER_BATCH))


def _iter_records(stream: BinaryIO, path: str) -> Iterator[tuple[bytes, bytes]]:
    while warc_header := stream.readline():
        if not warc_header.startswith(b"WARC/"):
            raise ValueError(
                f"{path}: expected a WARC record, found {warc_header[:40]!r}"
            )
        while not warc_header.endswith(_SECTION_END) and (line := stream.readline()):
            warc_header += line
        length_match = _CONTENT_LENGTH.search(warc_header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(_SECTION_END)) != _SECTION_END:
            raise ValueError(
                f"{path}: a record is cut short or has a wrong Content-Length"
            )
        http_header_end = (
            block.find(_SECTION_END) if _HTTP_CONTENT_TYPE.search(warc_header) else -1
        )
        payload_start = (
            http_header_end + len(_SECTION_END) if http_header_end >= 0 else 0
        )
        yield warc_header + block[:payload_start], block[payload_start:]
