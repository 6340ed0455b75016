"""A feature store that is updated incrementally, without reprocessing historical transfers."""

from pyspark.sql import DataFrame, SparkSession

from transferlens.functions.time import Day
from transferlens.jobs.outcome import Outcome, with_scratch_cleanup, report_result
from transferlens.operators import running_features as running
from transferlens.operators.feed import get_active_transfers, get_latest_deliveries
from transferlens.operators.profiles import distinct_addresses
from transferlens.operators.search import filter_date_from
from transferlens.runtime.scratch import write_snapshot
from transferlens.scaling.joins import join_lookup
from transferlens.schema import (
    ANALYSIS_COLUMNS,
    IDENTITY_COLUMNS,
    TRANSFER_TYPES,
    build_schema,
)
from transferlens.sources.stored_tables import KeyedTable, UnpartitionedTable
from transferlens.sources.tables import Source, read_transfers

_IDENTITY_SCHEMA = build_schema(
    **{name: TRANSFER_TYPES[name] for name in IDENTITY_COLUMNS}
)


class FeatureStore:
    """Three tables in one directory, committed together in numbered updates.

    ``totals`` holds the features as additive aggregates. ``sightings`` holds the distinct-count keys
    (pairs and sending days) seen so far, and ``applied`` the transfers added by refreshes. Writing
    ``totals`` last commits an update. Its rows in the other two tables are ignored until then, so an
    interrupted update has no effect.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._totals = KeyedTable(
            spark, f"{path}/totals", running.TOTALS_SCHEMA, ["address"]
        )
        self._sightings = UnpartitionedTable(
            spark, f"{path}/sightings", running.DISTINCT_KEY_SCHEMA
        )
        self._applied = UnpartitionedTable(spark, f"{path}/applied", _IDENTITY_SCHEMA)

    def is_built(self) -> bool:
        return self._totals.newest() is not None

    def features(self) -> DataFrame:
        return running.features_from_totals(self._totals.read())

    def build(self, history: DataFrame) -> None:
        """Populate an empty store from historical transfers."""
        if self.is_built():
            raise FileExistsError(f"{self.path} already holds a feature store")
        self._add(history)

    def refresh(self, transfers: DataFrame) -> int:
        """Add the transfers not applied by an earlier refresh and return their count. Expects one row per identity."""
        if not self.is_built():
            raise FileNotFoundError(f"No feature store has been built in {self.path}")
        new_transfers = write_snapshot(self._not_listed(transfers, self._applied))
        if new_transfers.row_count:
            self._applied.append(new_transfers.rows, self._update_tag())
            self._add(new_transfers.rows)
        new_transfers.discard()
        return new_transfers.row_count

    def _add(self, transfers: DataFrame) -> None:
        tag = self._update_tag()
        self._sightings.append(
            self._not_listed(
                running.extract_distinct_count_keys(transfers).distinct(),
                self._sightings,
            ),
            tag,
        )
        increments = running.feature_totals(
            transfers, self._sightings.read_versions([self._sightings.newest(tag)])
        )
        affected_addresses = distinct_addresses(transfers)
        existing_totals = self._totals.read(
            lambda totals: totals.join(affected_addresses, "address", "left_semi")
        )
        self._totals.upsert(
            running.merge_totals(existing_totals, increments)
            if self.is_built()
            else increments
        )

    def _update_tag(self) -> str:
        return str(self._totals.next_number())

    def _not_listed(self, rows: DataFrame, table: UnpartitionedTable) -> DataFrame:
        """Return the rows that no committed update has written to ``table``."""
        next_update = self._totals.next_number()
        latest_attempts = {
            int(version.tag): version for version in table.live_versions()
        }
        committed_versions = [
            version
            for update, version in latest_attempts.items()
            if update < next_update
        ]
        if not committed_versions:
            return rows
        keys = table.schema.names
        # Semi-join the large table to the incoming keys first, which avoids shuffling it when there are few keys.
        existing_keys = join_lookup(
            table.read_versions(committed_versions),
            rows.select(*keys),
            keys,
            "left_semi",
        )
        return join_lookup(rows, existing_keys, keys, "left_anti")


@with_scratch_cleanup
def build_features(spark: SparkSession, source: Source, output: str) -> Outcome:
    """Build the feature store from historical transfers, including the state needed for incremental refreshes."""
    store = FeatureStore(spark, output)
    if store.is_built():
        return report_result(
            store.features(),
            output,
            "The feature store is already built and was left as it is",
        )
    store.build(read_transfers(spark, source, ANALYSIS_COLUMNS))
    return report_result(store.features(), output, "Built the feature store")


@with_scratch_cleanup
def refresh_features(
    spark: SparkSession, feed: DataFrame, output: str, start: Day
) -> Outcome:
    """Add the feed's transfers on or after ``start``, the first day after the history, to the feature store.

    Each transfer is applied once, using its latest version at that time. Later corrections require a rebuild.
    """
    store = FeatureStore(spark, output)
    added_count = store.refresh(
        filter_date_from(get_active_transfers(get_latest_deliveries(feed)), start)
    )
    return report_result(
        store.features(), output, f"Added {added_count} transfers to the feature store"
    )
