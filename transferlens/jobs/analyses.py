"""Jobs that publish account reports and the feature, score and edge tables."""

from pyspark.sql import DataFrame, SparkSession

from transferlens.functions.scores import DEFAULT_WEIGHTS, Weights
from transferlens.jobs.outcome import Outcome, with_scratch_cleanup, report_result
from transferlens.operators import accounts, features, flows, ranking, repair, scoring
from transferlens.schema import ANALYSIS_COLUMNS
from transferlens.sources.json_records import export_records
from transferlens.sources.stored_tables import UnpartitionedTable
from transferlens.sources.tables import Source, read_transfers


def publish_table(rows: DataFrame, output: str, content: str) -> Outcome:
    """Overwrite the Parquet table at ``output`` with ``rows``. ``content`` describes it in the status message."""
    table = UnpartitionedTable(rows.sparkSession, output, rows.schema)
    table.replace(rows)
    return report_result(table.read(), table.newest().path, f"Published {content}")


def publish_records(rows: DataFrame, output: str, content: str) -> Outcome:
    """Overwrite the JSON records at ``output`` with ``rows``. ``content`` describes them in the status message."""
    export = export_records(rows, output)
    return report_result(export.rows, export.path, f"Published {content}")


@with_scratch_cleanup
def sender_stats(spark: SparkSession, source: Source, output: str) -> Outcome:
    """Report every sender's transfer count, total and average amount, most active first."""
    return publish_records(
        accounts.sender_stats(read_transfers(spark, source)),
        output,
        "the sender statistics",
    )


@with_scratch_cleanup
def hourly_activity(
    spark: SparkSession, source: Source, output: str, epoch_unit: str = "ms"
) -> Outcome:
    """Report the distribution of transfers by hour of day."""
    activity = accounts.hourly_activity(read_transfers(spark, source), epoch_unit)
    return publish_records(activity, output, "the hourly activity")


@with_scratch_cleanup
def top_accounts(
    spark: SparkSession,
    source: Source,
    output: str,
    top_n: int = accounts.DEFAULT_ACCOUNT_LIMIT,
) -> Outcome:
    """Report the most active senders and receivers."""
    return publish_records(
        accounts.top_accounts(read_transfers(spark, source), top_n),
        output,
        "the top accounts",
    )


@with_scratch_cleanup
def address_features(spark: SparkSession, source: Source, output: str) -> Outcome:
    """Publish the twelve features of every address as a table."""
    return publish_table(
        _compute_features(spark, source), output, "the address features"
    )


@with_scratch_cleanup
def address_scores(
    spark: SparkSession, source: Source, output: str, weights: Weights = DEFAULT_WEIGHTS
) -> Outcome:
    """Publish every address's features, component scores, score and tier as a table."""
    return publish_table(
        scoring.score_addresses(_compute_features(spark, source), weights),
        output,
        "the address scores",
    )


@with_scratch_cleanup
def top_nodes(
    spark: SparkSession,
    source: Source,
    output: str,
    weights: Weights = DEFAULT_WEIGHTS,
    top_n: int = ranking.DEFAULT_TOP_N,
) -> Outcome:
    """Report the top-ranked addresses with their full score breakdown."""
    top_addresses = ranking.top_nodes(
        scoring.score_addresses(_compute_features(spark, source), weights), top_n
    )
    return publish_records(top_addresses, output, "the top nodes")


def _compute_features(spark: SparkSession, source: Source) -> DataFrame:
    return features.address_features(read_transfers(spark, source, ANALYSIS_COLUMNS))


@with_scratch_cleanup
def graph_edges(spark: SparkSession, source: Source, output: str) -> Outcome:
    """Publish the transfer graph as a table of weighted, directed edges."""
    return publish_table(
        flows.graph_edges(read_transfers(spark, source)), output, "the edges"
    )


@with_scratch_cleanup
def repair_transfers(spark: SparkSession, source: Source, output: str) -> Outcome:
    """Publish the transfers as a table, with spellings normalized and missing chains and chain ids filled in."""
    return publish_table(
        repair.repair_transfers(read_transfers(spark, source)),
        output,
        "the cleaned transfers",
    )
