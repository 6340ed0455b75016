"""Jobs that query transfers and nodes and export the results as JSON records."""

from pyspark.sql import DataFrame, SparkSession

from transferlens.functions.time import Day
from transferlens.jobs.outcome import Outcome, with_scratch_cleanup, report_result
from transferlens.operators import accounts, requests, search
from transferlens.schema import ANALYSIS_COLUMNS, CORE_COLUMNS
from transferlens.sources.json_records import export_records
from transferlens.sources.tables import Source, read_transfers

# Result message templates. Downstream consumers depend on the exact wording.
NODES_LISTED_MESSAGE = "Retrieved {count} nodes"
ADDRESS_FOUND_MESSAGE = "Retrieved {count} transactions"
ADDRESS_NOT_FOUND_MESSAGE = "No transactions found"
DATE_RANGE_RESULT_MESSAGE = "Found {count} transactions between {start} and {end}"
SEARCH_RESULT_MESSAGE = "Found {count} transactions matching criteria"


@with_scratch_cleanup
def list_nodes(
    spark: SparkSession,
    source: Source,
    output: str,
    limit: int | None = accounts.DEFAULT_NODE_LIMIT,
) -> Outcome:
    """Export the most active senders as the nodes of the transfer graph."""
    export = export_records(
        accounts.list_nodes(read_transfers(spark, source), limit), output
    )
    return report_result(
        export.rows, export.path, NODES_LISTED_MESSAGE.format(count=export.count())
    )


@with_scratch_cleanup
def node_transfers(
    spark: SparkSession,
    source: Source,
    output: str,
    address: str,
    limit: int | None = search.DEFAULT_ROW_LIMIT,
) -> Outcome:
    """Export the earliest transfers of an address. The result is marked unsuccessful if there are none."""
    export = export_records(
        search.node_transfers(read_transfers(spark, source), address, limit), output
    )
    count = export.count()
    if not count:
        return report_result(
            export.rows, export.path, ADDRESS_NOT_FOUND_MESSAGE, success=False
        )
    return report_result(
        export.rows, export.path, ADDRESS_FOUND_MESSAGE.format(count=count)
    )


@with_scratch_cleanup
def transfers_between_dates(
    spark: SparkSession,
    source: Source,
    output: str,
    start: Day | None = None,
    end: Day | None = None,
) -> Outcome:
    """Export all transfers within a date range."""
    export = export_records(
        search.filter_date_between(read_transfers(spark, source), start, end), output
    )
    return report_result(
        export.rows,
        export.path,
        DATE_RANGE_RESULT_MESSAGE.format(count=export.count(), start=start, end=end),
    )


@with_scratch_cleanup
def search_transfers(
    spark: SparkSession,
    source: Source,
    output: str,
    start: Day | None = None,
    end: Day | None = None,
    chain: str | None = None,
    limit: int | None = None,
) -> Outcome:
    """Export the transfers that match the date range and chain filters."""
    transfers = read_transfers(
        spark, source, ANALYSIS_COLUMNS if chain else CORE_COLUMNS
    )
    export = export_records(
        search.search_transfers(transfers, start, end, chain, limit), output
    )
    return report_result(
        export.rows, export.path, SEARCH_RESULT_MESSAGE.format(count=export.count())
    )


@with_scratch_cleanup
def export_transfers(spark: SparkSession, source: Source, output: str) -> Outcome:
    """Export all transfers as JSON records that round-trip losslessly."""
    export = export_records(read_transfers(spark, source), output)
    return report_result(export.rows, export.path, "Exported all transfers")


@with_scratch_cleanup
def answer_searches(
    spark: SparkSession, source: Source, output: str, searches: DataFrame
) -> Outcome:
    """Run a table of saved searches and export the results partitioned by ``request_id``."""
    results = requests.answer_searches(
        read_transfers(spark, source, ANALYSIS_COLUMNS), searches
    )
    export = export_records(results, output, partition_by=["request_id"])
    return report_result(export.rows, export.path, "Answered all searches")


@with_scratch_cleanup
def answer_lookups(
    spark: SparkSession, source: Source, output: str, lookups: DataFrame
) -> Outcome:
    """Resolve a table of address lookup requests and export the results."""
    export = export_records(
        requests.resolve_lookup_requests(read_transfers(spark, source), lookups), output
    )
    return report_result(export.rows, export.path, "Answered all lookups")
