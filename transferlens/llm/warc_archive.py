"""A content-addressed archive of WARC records.

An archive is a directory with two Parquet tables. ``payloads`` stores each distinct payload once, keyed by its
SHA-256. ``headers`` stores, for every record, the exact bytes before its payload and the key of that
payload. Joining them reconstructs the records byte for byte. ``headers`` is written last, so an archive
whose write was interrupted cannot be read.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    lower,
    md5,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha1,
    sha2,
    struct,
    substring_index,
    try_element_at,
    unhex,
    when,
)

from transferlens.llm.corpus import low_footprint_writes, store
from transferlens.scaling.joins import join_lookup

# Smaller payloads do not justify the overhead of a revisit record.
MIN_REVISIT_BYTES = 1000

PAGE_ID_FIELD = "Page-ID"
REFERS_TO_PAGE_FIELD = "Refers-To-Page-ID"

# Fixed parts of a WARC 1.1 record that wraps an HTTP response.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
LINE_END = "\r\n"
SECTION_END = "\r\n\r\n"

HEADERS_SCHEMA = "header binary, payload_key binary, holds_payload boolean"
PAYLOADS_SCHEMA = "payload_key binary, payload binary"

# Small row groups bound the memory of writers and readers, and let large files be read in parallel.
ROW_GROUP_BYTES = 16 << 20


def archive_pages(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write a new archive with one record per row of ``page_id``, ``url`` and ``html``.

    The payload is the UTF-8 encoded HTML, or empty if null. Among identical payloads of ``min_revisit_bytes`` or
    more, the largest ``page_id`` becomes the response record and the others become revisit records. Rows tied
    for that id are all responses, and a null id ranks lowest. Duplicate rows produce duplicate records.
    The field for a null URL or id is omitted, and line breaks in a URL are percent-encoded. Other columns
    are ignored, and empty input produces an empty archive. ``captured_at`` defaults to the current time.
    """
    payload = coalesce("html", lit("")).cast("binary")
    url = replace(replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    page_metadata = pages.select(
        "page_id", url.alias("url"), payload.alias("payload")
    ).select(
        "page_id",
        "url",
        _payload_key(col("payload")).alias("payload_key"),
        sha1("payload").alias("sha1"),
        length("payload").alias("size"),
    )
    captures = store(page_metadata)
    originals = (
        captures.rows.where(col("size") >= min_revisit_bytes)
        .groupBy("payload_key")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    is_revisit = col("original").isNotNull() & ~col("page_id").eqNullSafe(
        col("original.page_id")
    )
    headers = join_lookup(captures.rows, originals, ["payload_key"], "left").select(
        _build_page_header(is_revisit, captured_at or datetime.now(UTC)).alias(
            "header"
        ),
        "payload_key",
        (~is_revisit).alias("holds_payload"),
    )
    _write_archive(headers, pages.select(payload.alias("payload")), path)
    captures.discard()


def archive_records(records: DataFrame, path: str) -> None:
    """Write a new archive from existing ``header`` and ``payload`` records, treating a null payload as empty."""
    payload = coalesce("payload", lit(b""))
    headers = records.select(
        "header",
        _payload_key(payload).alias("payload_key"),
        lit(True).alias("holds_payload"),
    )
    _write_archive(headers, records.select(payload.alias("payload")), path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read every record as ``header``, ``payload`` and ``record`` (its exact bytes).

    For a revisit written by ``archive_pages``, ``payload`` is the payload it refers to. Reading
    fails if a payload is missing or does not match its digest.
    """
    headers = spark.read.schema(HEADERS_SCHEMA).parquet(f"{path}/headers")
    payloads = spark.read.schema(PAYLOADS_SCHEMA).parquet(f"{path}/payloads")
    verified_payloads = payloads.where(
        _payload_key(col("payload")) == col("payload_key")
    )
    integrity_error = raise_error(
        concat(lit("Missing or damaged payload "), lower(F.hex("payload_key")))
    )
    # Use the small headers table as the build side of a hash join to avoid sorting the payloads.
    joined = join_lookup(
        headers.hint("shuffle_hash"), verified_payloads, ["payload_key"], "left"
    )
    validated = joined.withColumn("payload", coalesce("payload", integrity_error))
    body = when(col("holds_payload"), col("payload")).otherwise(lit(b""))
    return validated.select(
        "header",
        "payload",
        concat("header", body, lit(SECTION_END.encode())).alias("record"),
    )


def warc_field(record: Column, name: str) -> Column:
    """Extract a named WARC field from a record or header, returning null if it is absent."""
    fields = substring_index(record.cast("string"), SECTION_END, 1)
    return try_element_at(
        regexp_extract_all(fields, lit(rf"(?i)\n\Q{name}\E:[ \t]*([^\r]*)")), lit(1)
    )


def _payload_key(payload: Column) -> Column:
    return unhex(sha2(payload, 256))


def _write_archive(headers: DataFrame, payloads: DataFrame, path: str) -> None:
    """Write both tables. Payloads are deduplicated map-side first, so a frequent one does not become a hot key."""
    distinct_payloads = payloads.select(
        _payload_key(col("payload")).alias("payload_key"), "payload"
    ).dropDuplicates(["payload_key"])
    with low_footprint_writes(headers.sparkSession):
        distinct_payloads.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
            f"{path}/payloads"
        )
        headers.write.parquet(f"{path}/headers")


def _build_page_header(is_revisit: Column, captured_at: datetime) -> Column:
    date = lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    http_header = concat(
        lit(HTTP_HEADER_PREFIX), col("size").cast("string"), lit(SECTION_END)
    )
    revisit_fields = {
        "WARC-Profile": lit(REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(
            col("original.page_id"), col("original.url"), date
        ),
        "WARC-Refers-To-Target-URI": col("original.url"),
        "WARC-Refers-To-Date": date,
        REFERS_TO_PAGE_FIELD: col("original.page_id"),
    }
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("page_id"), col("url"), date),
        "WARC-Date": date,
        "WARC-Target-URI": col("url"),
        PAGE_ID_FIELD: col("page_id"),
        **{name: when(is_revisit, value) for name, value in revisit_fields.items()},
        "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header)
        + when(is_revisit, 0).otherwise(col("size")),
    }
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat(
        concat_ws(LINE_END, lit("WARC/1.1"), *lines), lit(SECTION_END), http_header
    ).cast("binary")


def _record_id(page_id: Column, url: Column, date: Column) -> Column:
    """Build a deterministic name-based UUID, so a retried task writes the same record."""
    digest = md5(concat_ws(" ", page_id.cast("string"), url, date, "sha1"))
    return regexp_replace(
        digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
