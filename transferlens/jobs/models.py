"""Jobs that train a model and publish its ``predictions`` and its ``quality`` metrics on held-out data."""

from pyspark.sql import DataFrame, SparkSession

from transferlens.functions.time import Day
from transferlens.jobs.analyses import publish_table
from transferlens.jobs.outcome import Outcome, with_scratch_cleanup, report_result
from transferlens.learning import classifiers, new_payees, returning_senders
from transferlens.learning.training import Predictions
from transferlens.sources.json_records import export_records
from transferlens.sources.tables import Source, read_transfers


@with_scratch_cleanup
def classify_bots(
    spark: SparkSession,
    source: Source,
    output: str,
    labels: DataFrame,
    holdout_from: Day,
) -> Outcome:
    """Train on analyst labels and predict the probability that each address is a bot."""
    return _publish(
        classifiers.bot_classifier(read_transfers(spark, source), labels, holdout_from),
        output,
    )


@with_scratch_cleanup
def classify_kinds(
    spark: SparkSession,
    source: Source,
    output: str,
    labels: DataFrame,
    holdout_from: Day,
) -> Outcome:
    """Train on analyst labels and predict the owner type of each address."""
    return _publish(
        classifiers.address_kind_classifier(
            read_transfers(spark, source), labels, holdout_from
        ),
        output,
    )


@with_scratch_cleanup
def forecast_senders(
    spark: SparkSession, source: Source, output: str, start: Day
) -> Outcome:
    """Predict which senders will send again in the week beginning on ``start``."""
    return _publish(
        returning_senders.next_week_senders(read_transfers(spark, source), start),
        output,
    )


@with_scratch_cleanup
def forecast_payees(
    spark: SparkSession, source: Source, output: str, start: Day
) -> Outcome:
    """Predict each sender's new payees on or after ``start``."""
    return _publish(
        new_payees.next_counterparties(read_transfers(spark, source), start), output
    )


def _publish(predictions: Predictions, output: str) -> Outcome:
    published = publish_table(
        predictions.rows, f"{output}/predictions", "the predictions"
    )
    metrics = export_records(predictions.quality, f"{output}/quality").rows.first()
    summary = ", ".join(f"{name}={value}" for name, value in metrics.asDict().items())
    return report_result(published.rows, output, f"Held-out quality: {summary}")
