"""Entry point for running streaming jobs on a landing directory."""

from pyspark.sql import DataFrame, SparkSession

from transferlens.jobs.outcome import Outcome, with_scratch_cleanup, report_result
from transferlens.streaming import activity, csv_ingest, deliveries, patterns
from transferlens.streaming.inputs import FILES_PER_BATCH

STREAM_JOBS = {
    "csv_ingest": csv_ingest.CsvIngest,
    "feed_upsert": deliveries.FeedUpsert,
    "late_deliveries": deliveries.LateDeliveries,
    "sender_stats": activity.SenderStats,
    "chain_volume": activity.ChainVolume,
    "address_features": activity.AddressFeatures,
    "top_nodes": activity.TopNodes,
    "sender_sessions": patterns.SenderSessions,
    "round_trips": patterns.RoundTrips,
    "watched_addresses": patterns.WatchedAddresses,
}


@with_scratch_cleanup
def stream(
    spark: SparkSession,
    job: str,
    landing: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    lookups: DataFrame | None = None,
) -> Outcome:
    """Run a streaming job on a landing directory, resuming from its last checkpoint.

    Without a trigger ``interval``, the job processes the available files and returns. ``lookups`` is
    required for ``watched_addresses`` and rejected for all other jobs.
    """
    job_class = STREAM_JOBS[job]
    if (job_class is patterns.WatchedAddresses) != (lookups is not None):
        raise ValueError("Give lookups to the job watched_addresses, and to no other")
    runner = (
        job_class(spark, output)
        if lookups is None
        else job_class(spark, output, lookups)
    )
    runner.start(
        runner.open_landing(landing, files_per_batch), interval
    ).awaitTermination()
    return report_result(runner.result(), output, f"Caught up with {landing}")
