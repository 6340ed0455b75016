"""Query plans for loading, normalising, validating, exporting and updating transfer records."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from transferlens.functions import time, transfers
from transferlens.jobs import analyses, searches, storage
from transferlens.operators import profiles, quality, records
from transferlens.plans.sql_parts import (
    DATE_SQL,
    HOUR_SQL,
    LATEST_DELIVERIES_SQL,
    RECORDS_SQL,
    TRANSFER_FIELDS_SQL,
    VALID_SQL,
)
from transferlens.runtime.scratch import new_scratch_path
from transferlens.schema import TRANSFER_COLUMNS
from transferlens.sources.tables import (
    load_exports,
    load_table,
    load_transfers,
    table_path,
)

_CSV_FIELDS = """(
    SELECT file_name, line_no,
           [nullif(trim(field, '"'), '') FOR field IN regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1)] AS fields
    FROM transfer_csv_lines WHERE line_no = 1 OR trim(line) <> '')"""
_CSV_HEADERS = (
    f"(SELECT file_name, fields AS header FROM {_CSV_FIELDS} WHERE line_no = 1)"
)
_CSV_TEXTS = ", ".join(
    f"fields[list_position(header, '{name}')] AS {name}" for name in TRANSFER_COLUMNS
)
_WHOLE = "' *[+-]?[0-9]+ *'"
_DECIMAL = "' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *'"

LOAD_TRANSFER_CSV_SQL = f"""
    WITH texts AS (
        SELECT file_name, {_CSV_TEXTS} FROM {_CSV_FIELDS} JOIN {_CSV_HEADERS} USING (file_name) WHERE line_no <> 1),
    typed AS (
        SELECT * REPLACE (
            if(regexp_full_match(amount, {_DECIMAL}) AND isfinite(TRY_CAST(amount AS DOUBLE)),
               TRY_CAST(amount AS DOUBLE), NULL) AS amount,
            if(regexp_full_match(timestamp, ' *[0-9]{{1,14}} *'), TRY_CAST(timestamp AS BIGINT), NULL) AS timestamp)
        FROM texts)
    SELECT *, {DATE_SQL} AS date, {VALID_SQL} AS is_valid FROM typed"""


def load_transfer_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports into a date-partitioned table and a quarantine table, then read both back."""
    return storage.load_csv_exports(
        spark, load_exports(spark, data_dir), new_scratch_path(spark, "loaded")
    ).rows


INFER_CSV_SCHEMA_SQL = f"""
    WITH named AS (
        SELECT file_name, generate_subscripts(header, 1) AS position, unnest(header) AS name FROM {_CSV_HEADERS}),
    cells AS (
        SELECT named.*, line_no, fields[position] AS text
        FROM named LEFT JOIN (FROM {_CSV_FIELDS} WHERE line_no <> 1) USING (file_name)),
    fits AS (
        SELECT *,
               regexp_full_match(text, {_WHOLE}) AND TRY_CAST(text AS INTEGER) IS NOT NULL AS fits_int,
               regexp_full_match(text, {_WHOLE}) AND TRY_CAST(text AS BIGINT) IS NOT NULL AS fits_bigint,
               regexp_full_match(text, {_DECIMAL}) OR trim(text) = 'NaN' AS fits_double
        FROM cells)
    SELECT file_name, CAST(position AS INTEGER) AS position, coalesce(name, '') AS column_name,
           CASE WHEN bool_and(fits_int) FILTER (text IS NOT NULL) THEN 'int'
                WHEN bool_and(fits_bigint) FILTER (text IS NOT NULL) THEN 'bigint'
                WHEN bool_and(fits_double) FILTER (text IS NOT NULL) THEN 'double'
                ELSE 'string' END AS inferred_type,
           count(text) AS value_count, count(line_no) - count(text) AS null_count
    FROM fits GROUP BY 1, 2, 3"""


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each CSV export to help detect malformed files."""
    return load_exports(spark, data_dir).inferred_schema()


TRANSFER_RECORDS_SQL = f"SELECT *, {VALID_SQL} AS is_valid FROM {RECORDS_SQL}"


def transfer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored transfers in the public schema, flagging rows that are missing a required field."""
    return records.transfer_records(
        spark.read.parquet(table_path(data_dir, "transfers"))
    )


RECORDS_EXPORT_SQL = f"SELECT * FROM {RECORDS_SQL}"


def records_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all transfers as JSON records and read them back."""
    return searches.export_transfers(
        spark, table_path(data_dir, "transfers"), new_scratch_path(spark, "export")
    ).rows


TRANSFER_QUALITY_REPORT_SQL = f"""
    SELECT date, count(*) AS row_count,
           count(*) FILTER (NOT {VALID_SQL}) AS invalid_rows,
           count(*) - count(DISTINCT ({TRANSFER_FIELDS_SQL})) AS repeated_rows,
           count(*) FILTER (fromChain IS NULL OR toChain IS NULL) AS missing_chain_rows,
           count(*) FILTER (split_part(fromAddress, '.', 1) <> fromChain AND fromAddress IS NOT NULL
                            OR split_part(toAddress, '.', 1) <> toChain AND toAddress IS NOT NULL)
               AS chain_mismatch_rows,
           count(*) FILTER (fromAddress = toAddress) AS self_transfer_rows
    FROM {RECORDS_SQL} GROUP BY date"""


def transfer_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of the data quality issues that affect searches and scores."""
    return quality.transfer_quality_report(load_transfers(spark, data_dir))


DEDUPLICATE_TRANSFERS_SQL = (
    f"SELECT {TRANSFER_FIELDS_SQL}, count(*) AS copies FROM transfers GROUP BY ALL"
)


def deduplicate_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate transfers and count the occurrences of each distinct row."""
    return quality.deduplicate_transfers(load_transfers(spark, data_dir))


_LOWERED = (
    f"nullif(translate(trim({{}}, ' '), '{ascii_uppercase}', '{ascii_lowercase}'), '')"
)

REPAIR_TRANSFERS_SQL = f"""
    WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS n, * FROM transfers),
    ends AS (
        SELECT n, side, timestamp, chain_id, {_LOWERED.format("given")} AS address,
               {_LOWERED.format("given_chain")} AS chain,
               nullif(regexp_extract(address, '^([^.]*)[.]', 1), '') AS prefix,
               regexp_replace(address, '^[^.]*[.]', '') AS id
        FROM (SELECT n, timestamp, unnest([0, 1]) AS side, unnest([fromAddress, toAddress]) AS given,
                     unnest([fromChain, toChain]) AS given_chain, unnest([fromChainId, toChainId]) AS chain_id
              FROM numbered)),
    sole AS (SELECT id, min(prefix) AS found FROM ends GROUP BY id HAVING count(DISTINCT prefix) = 1),
    chained AS (
        SELECT n, side, timestamp, chain_id, coalesce(found || '.' || id, address) AS address,
               coalesce(chain, prefix, found) AS chain
        FROM ends LEFT JOIN sole USING (id)),
    ids AS (SELECT chain, timestamp, max(chain_id) AS known FROM chained WHERE chain_id IS NOT NULL GROUP BY 1, 2),
    whole AS (
        SELECT n, side, address, chain, coalesce(chain_id, known) AS chain_id
        FROM chained ASOF LEFT JOIN ids USING (chain, timestamp)),
    cleaned AS (
        SELECT nullif(translate(trim(txhash, ' '), '{ascii_lowercase}', '{ascii_uppercase}'), '') AS txhash,
               a.address AS fromAddress, b.address AS toAddress, amount, timestamp, type, denom, dpDenom,
               a.chain AS fromChain, a.chain_id AS fromChainId, b.chain AS toChain, b.chain_id AS toChainId, original
        FROM (SELECT *, ({TRANSFER_FIELDS_SQL}) AS original FROM numbered) AS t
        JOIN whole AS a ON a.n = t.n AND a.side = 0 JOIN whole AS b ON b.n = t.n AND b.side = 1)
    SELECT {TRANSFER_FIELDS_SQL}, ({TRANSFER_FIELDS_SQL}) IS DISTINCT FROM original AS repaired FROM cleaned"""


def repair_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise identifiers and fill in missing chains and chain IDs, then write the transfers and read them back."""
    return analyses.repair_transfers(
        spark, table_path(data_dir, "transfers"), new_scratch_path(spark, "cleaned")
    ).rows


MERGE_TRANSFER_FEED_SQL = f"""
    SELECT * FROM {RECORDS_SQL} ANTI JOIN {LATEST_DELIVERIES_SQL} USING (txhash, fromAddress, toAddress)
    UNION ALL
    SELECT {TRANSFER_FIELDS_SQL}, {DATE_SQL} FROM {LATEST_DELIVERIES_SQL} WHERE removed IS NOT TRUE"""


def merge_transfer_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the transfers partitioned by date, then merge in the feed's inserts, updates and deletes."""
    output = new_scratch_path(spark, "merged")
    storage.store_transfers(spark, table_path(data_dir, "transfers"), output)
    return storage.merge_feed(
        spark, load_table(spark, data_dir, "transfer_feed"), output
    ).rows


TRANSFER_DATE_SQL = f"SELECT txhash, timestamp, {DATE_SQL} AS date FROM transfers"


def transfer_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC date of each transfer."""
    return load_transfers(spark, data_dir).select(
        "txhash", "timestamp", time.transfer_date().alias("date")
    )


TRANSFER_HOUR_SQL = f"SELECT txhash, timestamp, {HOUR_SQL} AS hour FROM transfers"


def transfer_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC hour of day of each transfer."""
    return load_transfers(spark, data_dir).select(
        "txhash", "timestamp", time.transfer_hour().alias("hour")
    )


SHORT_TXHASH_SQL = "SELECT txhash, left(txhash, 5) AS short_txhash FROM transfers"


def short_txhash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction hash with the truncated form used in published output."""
    return load_transfers(spark, data_dir).select(
        "txhash", transfers.short_txhash().alias("short_txhash")
    )


ADDRESS_UNIVERSE_SQL = """
    SELECT * FROM (SELECT fromAddress AS address FROM transfers UNION SELECT toAddress FROM transfers)
    WHERE address IS NOT NULL"""


def address_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct sender and receiver addresses."""
    return profiles.distinct_addresses(load_transfers(spark, data_dir))


ADDRESS_CHAIN_SQL = f"SELECT address, split_part(address, '.', 1) AS chain FROM ({ADDRESS_UNIVERSE_SQL})"


def address_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the chain from each address, using the prefix before the first dot."""
    return address_universe(spark, data_dir).withColumn(
        "chain", transfers.address_chain()
    )


SHORT_ADDRESS_SQL = (
    f"SELECT address, left(address, 5) AS short_address FROM ({ADDRESS_UNIVERSE_SQL})"
)


def short_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address with the truncated form used in published output."""
    return address_universe(spark, data_dir).withColumn(
        "short_address", transfers.short_address()
    )
