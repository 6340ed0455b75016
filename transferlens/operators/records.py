"""Conform transfer DataFrames to the public record schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, unix_millis
from pyspark.sql.types import DataType, StringType, TimestampNTZType, TimestampType

from transferlens.functions.csv_text import parse_amount, parse_timestamp
from transferlens.functions.time import transfer_date
from transferlens.functions.transfers import is_valid
from transferlens.schema import (
    CORE_COLUMNS,
    REQUIRED_FIELDS,
    TRANSFER_TYPES,
    MissingColumnsError,
)

_TEXT_PARSERS = {"amount": parse_amount, "timestamp": parse_timestamp}


def conform_to_schema(
    df: DataFrame,
    required_cols: Sequence[str] = CORE_COLUMNS,
    source: str = "The input",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the twelve transfer columns in their declared types and order, followed by ``date``.

    Missing columns are added as null, except those in ``required_cols``, which raise ``MissingColumnsError``.
    Values that cannot be cast become null. Extra columns are dropped unless listed in ``keep``.
    """
    input_types = {field.name: field.dataType for field in df.schema}
    missing_cols = [name for name in required_cols if name not in input_types]
    if missing_cols:
        raise MissingColumnsError(source, missing_cols)
    typed_cols = (
        (
            name
            if input_types.get(name) == target_type
            else _cast_column(name, input_types.get(name)).alias(name)
        )
        for name, target_type in TRANSFER_TYPES.items()
    )
    return df.select(*keep, *typed_cols).withColumn("date", transfer_date())


def _cast_column(name: str, input_type: DataType | None) -> Column:
    if input_type is None:
        return lit(None).cast(TRANSFER_TYPES[name])
    if isinstance(input_type, StringType) and name in _TEXT_PARSERS:
        return _TEXT_PARSERS[name](col(name))
    if name == "timestamp" and isinstance(input_type, TimestampType):
        return unix_millis(name)
    if name == "timestamp" and isinstance(input_type, TimestampNTZType):
        return expr(
            "unix_date(CAST(timestamp AS date)) * 86400000L + hour(timestamp) * 3600000"
            " + minute(timestamp) * 60000 + CAST(extract(SECOND FROM timestamp) * 1000 AS long)"
        )
    return col(name).try_cast(TRANSFER_TYPES[name])


def transfer_records(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Conform ``df`` and add ``is_valid``, which is false when the hash, an address or the amount is null."""
    return conform_to_schema(df, REQUIRED_FIELDS, keep=keep).withColumn(
        "is_valid", is_valid()
    )


def with_date(transfers: DataFrame) -> DataFrame:
    """Add the UTC day as ``date``, unless the column already exists."""
    return (
        transfers
        if "date" in transfers.columns
        else transfers.withColumn("date", transfer_date())
    )


def explode_endpoints(transfers: DataFrame) -> DataFrame:
    """Explode each transfer into one row per non-null endpoint, adding ``address``, ``peer`` and ``outgoing``."""
    exploded = transfers.selectExpr("*", "explode(array(true, false)) AS outgoing")
    endpoints = exploded.selectExpr(
        "*",
        "if(outgoing, fromAddress, toAddress) AS address",
        "if(outgoing, toAddress, fromAddress) AS peer",
    )
    return endpoints.where("address IS NOT NULL")
