"""Jobs that rank addresses and export the result as JSON."""

from pyspark.sql import DataFrame, SparkSession

from transferlens.functions.scores import DEFAULT_WEIGHTS, Weights
from transferlens.functions.time import Day
from transferlens.functions.transfers import short_address
from transferlens.jobs.outcome import Outcome, with_scratch_cleanup, report_result
from transferlens.operators import ranking, requests
from transferlens.operators.ranking import DEFAULT_TOP_N, RANKING_MESSAGE
from transferlens.operators.search import filter_date_between
from transferlens.sources.csv_exports import CsvExports
from transferlens.sources.json_records import export_records
from transferlens.sources.tables import Source, read_exports, read_transfers


@with_scratch_cleanup
def rank_addresses(
    spark: SparkSession,
    source: Source,
    output: str,
    start: Day | None = None,
    end: Day | None = None,
    weights: Weights = DEFAULT_WEIGHTS,
    top_n: int = DEFAULT_TOP_N,
) -> Outcome:
    """Export the top-ranked addresses for a date range, in their abbreviated public format."""
    nodes = ranking.rank_top_nodes(
        filter_date_between(read_transfers(spark, source), start, end), weights, top_n
    )
    export = export_records(nodes.withColumn("address", short_address()), output)
    return report_result(export.rows, export.path, RANKING_MESSAGE % export.count())


@with_scratch_cleanup
def related_transfers(
    spark: SparkSession,
    source: Source,
    output: str,
    start: Day | None = None,
    end: Day | None = None,
    weights: Weights = DEFAULT_WEIGHTS,
    top_n: int = DEFAULT_TOP_N,
) -> Outcome:
    """Export the earliest transfers involving the top-ranked addresses for a date range."""
    related = ranking.rank_addresses(
        read_transfers(spark, source), start, end, weights, top_n
    ).related
    export = export_records(related, output)
    return report_result(
        export.rows, export.path, f"Retrieved {export.count()} related transactions"
    )


@with_scratch_cleanup
def publish_ranking(
    spark: SparkSession,
    source: Source,
    output: str,
    start: Day | None = None,
    end: Day | None = None,
    weights: Weights = DEFAULT_WEIGHTS,
    top_n: int = DEFAULT_TOP_N,
) -> Outcome:
    """Publish the top-ranked addresses and their related transfers as one nested JSON document."""
    ranking_result = ranking.rank_addresses(
        read_transfers(spark, source), start, end, weights, top_n
    )
    export = export_records(ranking.ranking_document(ranking_result), output)
    return report_result(
        export.rows, export.path, export.rows.select("message").first().message
    )


@with_scratch_cleanup
def rank_csv_exports(
    spark: SparkSession,
    source: str | CsvExports,
    output: str,
    start: Day | None = None,
    end: Day | None = None,
    weights: Weights = DEFAULT_WEIGHTS,
    top_n: int = DEFAULT_TOP_N,
) -> Outcome:
    """Rank directly from raw CSV exports, including incomplete records, and export unabbreviated addresses."""
    transfers = filter_date_between(read_exports(spark, source).records(), start, end)
    top_addresses = ranking.rank_top_nodes(transfers, weights, top_n)
    export = export_records(
        top_addresses.select("rank", "address", "final_score", "tier"), output
    )
    return report_result(export.rows, export.path, RANKING_MESSAGE % export.count())


@with_scratch_cleanup
def answer_rankings(
    spark: SparkSession,
    source: Source,
    output: str,
    rankings: DataFrame,
    top_n: int = DEFAULT_TOP_N,
) -> Outcome:
    """Process a batch of ranking requests, each with its own date range and weights."""
    export = export_records(
        requests.resolve_ranking_requests(
            read_transfers(spark, source), rankings, top_n
        ),
        output,
    )
    return report_result(export.rows, export.path, "Answered all ranking requests")
