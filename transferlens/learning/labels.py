"""Reduce analyst labels, which may be duplicated or conflicting, to at most one label per address."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


def get_unanimous_labels(labels: DataFrame) -> DataFrame:
    """Return ``label`` and ``last_labeled_on`` for each address whose non-null labels all agree."""
    label_summary = labels.groupBy("address").agg(
        F.min("label").alias("label"),
        expr("min(label) = max(label) AS agreed"),
        F.max("labeled_on").alias("last_labeled_on"),
    )
    return label_summary.where("agreed").drop("agreed")
