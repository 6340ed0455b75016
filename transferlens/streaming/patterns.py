"""Pattern detection on a transfer stream: sender sessions, round trips and watchlist alerts."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_and,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    timestamp_millis,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, DoubleType, LongType, StringType

from transferlens.functions.time import (
    MS_PER_DAY,
    MS_PER_HOUR,
    MS_PER_MINUTE,
    time_bucket,
    transfer_date,
)
from transferlens.functions.transfers import all_not_null, transfer_endpoints
from transferlens.runtime.scratch import Snapshot, materialize, write_snapshot
from transferlens.runtime.session import scoped_settings
from transferlens.scaling.joins import (
    join_lookup,
    broadcast_if_small,
    flag_bloom_filter_matches,
)
from transferlens.scaling.ordering import next_answer
from transferlens.schema import TRANSFER_TYPES, build_schema
from transferlens.sources.stored_tables import (
    DatePartitionedKeyedTable,
    UnpartitionedTable,
)
from transferlens.streaming.job import StreamJob, UpsertJob

SESSION_GAP_MS = 30 * MS_PER_MINUTE
RETURN_HORIZON_MS = MS_PER_HOUR

# Hashes take ten times more space in memory than in shuffle data, so use smaller partitions to count them.
_HASH_COUNT_SETTINGS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "2m"}


class SenderSessions(UpsertJob):
    """Sessionizes transfers by sender; a gap of more than 30 minutes starts a new session.

    Without a watermark, Spark's session windows would rewrite every session in each batch, and they
    send all of a sender's rows to one task. Instead, sessions are split at midnight and partitioned
    by date. Each batch is pre-aggregated to one partial session per sender and 30-minute bucket, then
    merged with the stored sessions for the same senders and dates. This limits a window partition to
    about 100 rows, regardless of sender skew.
    """

    table_type = DatePartitionedKeyedTable
    keys = ("fromAddress", "first_timestamp")
    schema = build_schema(
        fromAddress=StringType(),
        first_timestamp=LongType(),
        last_timestamp=LongType(),
        transfer_count=LongType(),
        total_value=DoubleType(),
        date=DateType(),
    )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.where(all_not_null("fromAddress", "timestamp")).select(
            "fromAddress", "timestamp", "amount"
        )

    def apply(self, batch: DataFrame, tag: str) -> None:
        partials_df = materialize(
            batch.groupBy(
                "fromAddress",
                transfer_date().alias("date"),
                time_bucket(SESSION_GAP_MS),
            )
            .agg(
                F.min("timestamp").alias("first_timestamp"),
                F.max("timestamp").alias("last_timestamp"),
                count("*").alias("transfer_count"),
                F.sum("amount").alias("total_value"),
            )
            .select(*self.schema.names)
        )
        stored_df = self.table.read(
            lambda rows: rows.join(partials_df, ["fromAddress", "date"], "left_semi"),
            _collect_distinct_dates(partials_df),
        )
        combined_df = stored_df.withColumn("stored", lit(True)).union(
            partials_df.withColumn("stored", lit(False))
        )
        self.table.upsert(_merge_sessions(combined_df), tag)

    def result(self) -> DataFrame:
        """Return all sessions, merging those split at midnight. A sender has at most two such parts per day."""
        partials_df = self.table.read().drop("date")
        near_midnight = time_bucket(
            MS_PER_DAY, col("first_timestamp") - SESSION_GAP_MS
        ) < time_bucket(MS_PER_DAY, col("last_timestamp") + SESSION_GAP_MS)
        salted_df = partials_df.withColumn(
            "lane", when(~near_midnight, col("first_timestamp"))
        )
        return (
            _with_session_start(
                salted_df,
                Window.partitionBy("fromAddress", "lane").orderBy("first_timestamp"),
            )
            .groupBy(
                "fromAddress", "lane", col("session_start").alias("first_timestamp")
            )
            .agg(
                F.max("last_timestamp").alias("last_timestamp"),
                F.sum("transfer_count").alias("transfer_count"),
                F.sum("total_value").alias("total_value"),
            )
            .drop("lane")
        )


def _collect_distinct_dates(rows: DataFrame) -> list[dt.date | None]:
    """Collect the distinct dates to the driver. The list is small, with one value per calendar day."""
    return [row.date for row in rows.select("date").distinct().collect()]


def _with_session_start(
    partials_df: DataFrame, ordered_window: WindowSpec
) -> DataFrame:
    """Add ``opens`` (whether the row starts a new session) and ``session_start`` to each partial session."""
    previous_end = F.max("last_timestamp").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = coalesce(
        col("first_timestamp") - previous_end > SESSION_GAP_MS, lit(True)
    )
    return partials_df.withColumn("opens", is_new_session).withColumn(
        "session_start",
        F.max(when(col("opens"), col("first_timestamp"))).over(ordered_window),
    )


def _merge_sessions(partials_df: DataFrame) -> DataFrame:
    """Merge partial sessions, returning new or updated sessions and tombstones for those they supersede."""
    sessionized_df = _with_session_start(
        partials_df,
        Window.partitionBy("fromAddress", "date").orderBy("first_timestamp", "stored"),
    )
    session_window = Window.partitionBy("fromAddress", "date", "session_start")
    merged_df = sessionized_df.withColumns(
        {
            "last_timestamp": F.max("last_timestamp").over(session_window),
            "transfer_count": F.sum("transfer_count").over(session_window),
            "total_value": F.sum("total_value").over(session_window),
            "unchanged": bool_and("stored").over(session_window),
            "deleted": expr("stored AND first_timestamp > session_start"),
        }
    )
    return merged_df.where("NOT unchanged AND (opens OR deleted)")


class RoundTrips(UpsertJob):
    """Detects transfers whose exact amount is returned directly to the sender within an hour.

    A return may arrive before the original transfer, so every distinct transfer is stored with the
    timestamp of its earliest known return. Each batch reads only the date partitions within an hour
    of its transfers and re-evaluates stored transfers with the same addresses and amount.

    A transfer that is the only one on its route that day cannot be a duplicate or part of a round
    trip. Such transfers are identified by counting route hashes and are stored without matching.
    """

    table_type = DatePartitionedKeyedTable
    route = ("fromAddress", "toAddress", "denom", "amount")
    keys = (*route, "timestamp")
    schema = build_schema(
        **{name: TRANSFER_TYPES[name] for name in keys},
        return_timestamp=LongType(),
        date=DateType(),
    )

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            stream.select(*self.keys)
            .dropna()
            .where("amount > 0 AND fromAddress != toAddress")
        )

    def apply(self, batch: DataFrame, tag: str) -> None:
        new_df = materialize(batch).withColumn("date", transfer_date())
        stored_df = self.table.read_dates(
            _collect_distinct_dates(_explode_candidate_dates(new_df))
        ).withColumn("stored", lit(True))
        combined_df = stored_df.unionByName(new_df, allowMissingColumns=True)
        candidate_keys = _find_candidate_route_days(combined_df)
        flagged_df = flag_bloom_filter_matches(
            combined_df.withColumn("route_day", _route_day()),
            candidate_keys,
            ["route_day"],
            "shared",
        )
        stored_candidates_df = join_lookup(
            flagged_df.where("stored AND shared"),
            candidate_keys.rows,
            ["route_day"],
            "left_semi",
        )
        incoming_df = flagged_df.where("stored IS NULL")

        candidates_df = (
            self.table.current(stored_candidates_df)
            .withColumn("stored", lit(True))
            .unionByName(incoming_df.where("shared"), allowMissingColumns=True)
            .groupBy(*self.keys)
            .agg(
                F.min("return_timestamp").alias("known_return"),
                F.max("stored").alias("stored"),
            )
        )
        matched_df = next_answer(
            _with_reversed_transfers(candidates_df),
            self.route,
            col("opposite"),
            RETURN_HORIZON_MS,
        )
        updated_df = matched_df.withColumns(
            {
                "return_timestamp": least("known_return", "answered_at"),
                "date": transfer_date(),
            }
        )
        changed_df = updated_df.where(
            "stored IS NULL OR NOT return_timestamp <=> known_return"
        )
        self.table.upsert(
            changed_df.unionByName(
                incoming_df.where("NOT shared"), allowMissingColumns=True
            ),
            tag,
        )

    def result(self) -> DataFrame:
        return self.table.read(
            lambda df: df.where("return_timestamp IS NOT NULL")
        ).drop("date")


def _explode_candidate_dates(transfers_df: DataFrame) -> DataFrame:
    """Explode each transfer into one row per ``date`` within an hour of its timestamp."""
    boundary_dates = (
        transfer_date(col("timestamp") + offset)
        for offset in (-RETURN_HORIZON_MS, RETURN_HORIZON_MS)
    )
    return transfers_df.withColumn(
        "date", explode(array_distinct(array(*boundary_dates)))
    )


def _route_day() -> Column:
    """Return a direction-independent hash of a transfer's route and ``date``."""
    address_cols = ("fromAddress", "toAddress")
    return xxhash64(
        least(*address_cols), greatest(*address_cols), "denom", "amount", "date"
    )


def _find_candidate_route_days(transfers_df: DataFrame) -> Snapshot:
    """Find ``route_day`` keys shared by a new transfer and at least one other, across their candidate dates.

    Hash collisions can only add false positives.
    """
    counts_df = (
        _explode_candidate_dates(transfers_df)
        .groupBy(_route_day().alias("route_day"))
        .agg(count("*").alias("moves"), count("stored").alias("stored"))
    )
    with scoped_settings(transfers_df.sparkSession, _HASH_COUNT_SETTINGS):
        return write_snapshot(
            counts_df.where("moves > 1 AND moves > stored").select("route_day")
        )


def _with_reversed_transfers(transfers_df: DataFrame) -> DataFrame:
    """Return each transfer plus a copy with its addresses swapped and ``opposite`` set to true."""
    other_cols = (
        name
        for name in transfers_df.columns
        if name not in ("fromAddress", "toAddress")
    )
    stack_expr = "stack(2, fromAddress, toAddress, false, toAddress, fromAddress, true)"
    return transfers_df.selectExpr(
        f"{stack_expr} AS (fromAddress, toAddress, opposite)", *other_cols
    )


class WatchedAddresses(StreamJob):
    """Appends an alert for each transfer involving an address at or after that address's first lookup."""

    schema = build_schema(
        watched_address=StringType(), direction=StringType(), **TRANSFER_TYPES
    )

    def __init__(self, spark: SparkSession, folder: str, lookups: DataFrame):
        super().__init__(spark, folder)
        self.alerts = UnpartitionedTable(spark, f"{self.folder}/alerts", self.schema)
        self.watch_list = broadcast_if_small(
            lookups.groupBy(col("address").alias("watched_address")).agg(
                F.min("requested_at").alias("since")
            )
        )

    def store(self, batch: DataFrame, tag: str) -> None:
        if self.alerts.newest(tag):
            return
        direction_expr = "if(fromAddress = toAddress, 'self', if(fromAddress = watched_address, 'out', 'in'))"
        alerts_df = (
            batch.withColumn("watched_address", explode(transfer_endpoints()))
            .join(self.watch_list, "watched_address")
            .where(timestamp_millis("timestamp") >= col("since"))
            .withColumn("direction", expr(direction_expr))
        )
        self.alerts.append(alerts_df, tag)

    def result(self) -> DataFrame:
        return self.alerts.read()
