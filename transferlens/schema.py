"""Input table schemas and column groups shared across the library."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


TRANSFER_TYPES = {
    "txhash": StringType(),
    "fromAddress": StringType(),
    "toAddress": StringType(),
    "amount": DoubleType(),
    "timestamp": LongType(),
    "type": StringType(),
    "denom": StringType(),
    "dpDenom": StringType(),
    "fromChain": StringType(),
    "fromChainId": StringType(),
    "toChain": StringType(),
    "toChainId": StringType(),
}
TRANSFER_COLUMNS = tuple(TRANSFER_TYPES)

# Common values of the ``type`` column. Models use their proportions; other values are allowed.
TRANSFER_KINDS = ("send", "multisend", "swap", "contract", "bridge")

# A record is the public representation of a transfer: the stored columns plus the UTC date.
RECORD_COLUMNS = (*TRANSFER_COLUMNS, "date")

# A record is valid when none of these fields is null.
REQUIRED_FIELDS = ("txhash", "fromAddress", "toAddress", "amount")

# Columns that must be present in an input for search and ranking.
CORE_COLUMNS = (*REQUIRED_FIELDS, "timestamp")

# Chain searches and cross-chain features also require the chain columns.
CHAIN_COLUMNS = ("fromChain", "toChain")
ANALYSIS_COLUMNS = (*CORE_COLUMNS, *CHAIN_COLUMNS)

# Natural key shared by all versions of a transfer in a feed.
IDENTITY_COLUMNS = ("txhash", "fromAddress", "toAddress")

FEATURE_TYPES = {
    "sent_tx_count": LongType(),
    "total_sent": DoubleType(),
    "recv_tx_count": LongType(),
    "total_received": DoubleType(),
    "hour_entropy": DoubleType(),
    "active_days_count": LongType(),
    "counterparty_count_sent": LongType(),
    "counterparty_count_recv": LongType(),
    "external_sent_tx_count": LongType(),
    "external_sent_tx_amount": DoubleType(),
    "external_recv_tx_count": LongType(),
    "external_recv_tx_amount": DoubleType(),
}
FEATURE_COLUMNS = tuple(FEATURE_TYPES)

TRANSFER_SCHEMA = build_schema(**TRANSFER_TYPES)
RECORD_SCHEMA = build_schema(**TRANSFER_TYPES, date=DateType())
LOADED_RECORD_SCHEMA = build_schema(
    file_name=StringType(), **TRANSFER_TYPES, date=DateType()
)
FEED_SCHEMA = build_schema(
    delivery_id=LongType(),
    received_at=TimestampType(),
    removed=BooleanType(),
    **TRANSFER_TYPES,
)

TABLE_SCHEMAS = {
    "transfers": TRANSFER_SCHEMA,
    "transfer_feed": FEED_SCHEMA,
    "transfer_csv_lines": build_schema(
        file_name=StringType(), line_no=LongType(), line=StringType()
    ),
    "node_requests": build_schema(
        request_id=LongType(), address=StringType(), requested_at=TimestampType()
    ),
    "search_requests": build_schema(
        request_id=LongType(),
        start_date=DateType(),
        end_date=DateType(),
        chain=StringType(),
        row_limit=IntegerType(),
    ),
    "ranking_requests": build_schema(
        request_id=LongType(),
        start_date=DateType(),
        end_date=DateType(),
        batch_quant_weight=DoubleType(),
        tx_count_weight=DoubleType(),
        tx_amount_weight=DoubleType(),
    ),
    "address_labels": build_schema(
        address=StringType(), label=StringType(), labeled_on=DateType()
    ),
    "token_prices": build_schema(
        denom=StringType(), quoted_at=TimestampType(), price=DoubleType()
    ),
}


def extend_schema(schema: StructType, **column_types: DataType) -> StructType:
    """Return a copy of ``schema`` with the given columns appended."""
    return StructType([*schema.fields, *build_schema(**column_types).fields])


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, source: str, missing: list[str]):
        super().__init__(f"{source} lacks the needed column(s): {', '.join(missing)}")
        self.missing = missing
