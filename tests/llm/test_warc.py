import gzip
import hashlib
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PySparkException

from tests.comparison import assert_matches_sql
from tests.llm.samples import prose, table, with_conflicting_columns
from transferlens.llm import queries
from transferlens.llm.warc_archive import archive_pages, archive_records, read_archive
from transferlens.llm.warc_files import read_warc_files, write_warc_files

SCHEMA = "page_id long, url string, html string"

# All pages and records in this file, including the corrupted ones, are synthetic test data.
PAGES = [
    *((page_id, f"https://example.org/{page_id}", "é" * 500) for page_id in (3, 9, 5)),
    *((page_id, "https://example.org/short", "x" * 999) for page_id in (10, 11)),
    (12, None, None),
    (13, "https://example.org/\r\nWARC-Type: revisit", ""),
    (14, "https://example.org/ü", "\r\n\r\nWARC/1.1\r\nRefers-To-Page-ID: 1\r\n\r\n"),
    (15, "https://example.org/long", prose(1, 200_000)),
]


def record(fields: bytes, block: bytes) -> bytes:
    return b"WARC/1.0\r\n%bcontent-length:  %d\r\n\r\n%b\r\n\r\n" % (
        fields,
        len(block),
        block,
    )


def parse_warc_record(raw: bytes) -> tuple[dict[str, str], bytes]:
    header, rest = raw.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    assert rest[int(fields["Content-Length"]) :] == b"\r\n\r\n"
    return fields, rest[:-4].split(b"\r\n\r\n", 1)[1]


def test_round_trip_matches_sql_on_full_table_and_edge_cases(
    spark, small_data, tmp_path
):
    pq.write_table(table(spark, PAGES, SCHEMA).toArrow(), tmp_path / "pages.parquet")
    for data_dir in (small_data, str(tmp_path)):
        assert_matches_sql(
            queries.warc_round_trip(spark, data_dir),
            queries.WARC_ROUND_TRIP_SQL,
            data_dir,
        )


def test_payloads_are_deduplicated_and_records_are_well_formed(spark, tmp_path):
    pages = [*PAGES, PAGES[1], (None, None, PAGES[0][2])]
    input_df = with_conflicting_columns(
        table(spark, pages, SCHEMA), "payload payload_key header size original sha1"
    )
    archive_pages(input_df, str(tmp_path), datetime(2024, 5, 1, 12, tzinfo=UTC))
    stored_payloads = pq.read_table(tmp_path / "payloads")["payload"].to_pylist()
    assert sorted(stored_payloads) == sorted(
        {(page[2] or "").encode() for page in pages}
    )

    rows = read_archive(spark, str(tmp_path)).collect()
    records = [(*parse_warc_record(row.record), row.payload) for row in rows]
    responses = {
        fields["WARC-Record-ID"]: body
        for fields, body, _ in records
        if fields["WARC-Type"] == "response"
    }
    assert sorted(row.payload for row in rows) == sorted(
        (page[2] or "").encode() for page in pages
    )
    assert {
        fields.get("Page-ID")
        for fields, _, _ in records
        if fields["WARC-Type"] == "revisit"
    } == {"3", "5", None}
    for fields, body, payload in records:
        assert fields["WARC-Date"] == "2024-05-01T12:00:00Z"
        assert (
            fields["WARC-Payload-Digest"] == f"sha1:{hashlib.sha1(payload).hexdigest()}"
        )
        if fields["WARC-Type"] == "revisit":
            assert (body, responses[fields["WARC-Refers-To"]]) == (b"", payload)
        else:
            assert body == payload


@pytest.mark.parametrize("compress", [True, False])
def test_external_warc_records_round_trip_byte_for_byte(spark, tmp_path, compress):
    http_fields = (
        b"Content-Type: application/http;msgtype=response\r\nX-Folded: a\r\n\tb\xff\r\n"
    )
    records = [
        record(b"WARC-Type: warcinfo\r\n", b"software: none\r\n\r\n"),
        *(
            record(
                http_fields,
                b"HTTP/1.1 200 OK\r\nDate: %d\r\n\r\n%b" % (day, bytes(range(256))),
            )
            for day in range(150)
        ),
        record(http_fields, b"HTTP/1.1 204"),
        record(b"", b""),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/plain.warc").write_bytes(b"".join(records[:3]))
    (tmp_path / "in/members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[3:]))
    )
    (tmp_path / "in/empty.warc").touch()
    archive_records(read_warc_files(spark, f"{tmp_path}/in"), f"{tmp_path}/archive")
    assert pq.read_table(tmp_path / "archive/payloads").num_rows == 4
    write_warc_files(
        read_archive(spark, f"{tmp_path}/archive"), f"{tmp_path}/out", compress
    )
    restored_records = [
        row.header + row.payload + b"\r\n\r\n"
        for row in read_warc_files(spark, f"{tmp_path}/out").collect()
    ]
    assert sorted(restored_records) == sorted(records)


def test_detects_corrupted_payload_and_truncated_record(spark, tmp_path):
    archive_pages(table(spark, PAGES[:1], SCHEMA), str(tmp_path))
    for part_file in (tmp_path / "payloads").glob("*.parquet"):
        payload_table = pq.read_table(part_file)
        pq.write_table(
            payload_table.set_column(
                1, "payload", pa.array([b"altered"] * len(payload_table), pa.binary())
            ),
            part_file,
        )
    with pytest.raises(PySparkException, match="damaged payload"):
        read_archive(spark, str(tmp_path)).collect()
    (tmp_path / "cut.warc").write_bytes(record(b"", b"whole block")[:-8])
    with pytest.raises(PySparkException, match="cut short"):
        read_warc_files(spark, f"{tmp_path}/cut.warc").collect()


def test_empty_input_creates_empty_archive_that_is_not_overwritten(spark, tmp_path):
    archive_pages(table(spark, [], SCHEMA), str(tmp_path))
    with pytest.raises(AnalysisException, match="already exists"):
        archive_pages(table(spark, PAGES[:1], SCHEMA), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).collect() == []
