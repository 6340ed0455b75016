"""Data quality checks for duplicates and other defects that distort searches and scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from transferlens.functions.time import transfer_date
from transferlens.functions.transfers import address_chain, all_not_null, is_valid
from transferlens.schema import CHAIN_COLUMNS, TRANSFER_COLUMNS


def deduplicate_transfers(transfers: DataFrame) -> DataFrame:
    """Deduplicate transfers, recording each row's number of occurrences in ``copies``.

    All twelve columns are compared, because one transaction hash can cover many different transfers.
    """
    return transfers.groupBy(*TRANSFER_COLUMNS).agg(count("*").alias("copies"))


def transfer_quality_report(transfers: DataFrame) -> DataFrame:
    """Count the rows that fail each data quality check, per UTC day. A row can fail several checks."""

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")).otherwise(0))

    from_chain_mismatch = address_chain("fromAddress") != col("fromChain")
    to_chain_mismatch = address_chain("toAddress") != col("toChain")
    return (
        deduplicate_transfers(transfers)
        .groupBy(transfer_date().alias("date"))
        .agg(
            F.sum("copies").alias("row_count"),
            count_rows_where(~is_valid()).alias("invalid_rows"),
            F.sum(col("copies") - 1).alias("repeated_rows"),
            count_rows_where(~all_not_null(*CHAIN_COLUMNS)).alias("missing_chain_rows"),
            count_rows_where(from_chain_mismatch | to_chain_mismatch).alias(
                "chain_mismatch_rows"
            ),
            count_rows_where(col("fromAddress") == col("toAddress")).alias(
                "self_transfer_rows"
            ),
        )
    )
