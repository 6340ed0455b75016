"""Test that sketch estimates stay within their documented error bounds."""

import pytest

from tests.builders import MONDAY_MS, make_dataframe, transfer
from tests.comparison import connect_duckdb
from transferlens.functions.time import MS_PER_DAY
from transferlens.jobs.storage import summarise_activity
from transferlens.operators import sketches
from transferlens.plans import estimates
from transferlens.plans.sql_parts import DATE_SQL


@pytest.fixture(params=["awkward_data", "large_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_counts(data_dir: str, sql: str, key_length: int = 1) -> dict:
    with connect_duckdb(data_dir) as connection:
        return index_by_key(connection.sql(sql).fetchall(), key_length)


def index_by_key(rows, key_length: int = 1) -> dict:
    return {row[:key_length]: row[key_length:] for row in rows}


def assert_close(actual: dict, expected: dict, rel_tol: float, abs_tol: int) -> None:
    assert actual.keys() == expected.keys()
    for key, counts in expected.items():
        for estimate, count in zip(actual[key], counts, strict=True):
            assert abs(estimate - count) <= (
                max(rel_tol * count, abs_tol) if count else 0
            ), key


def test_approx_counterparties(spark, data_dir):
    sql = """
        SELECT address, count(DISTINCT peer) FILTER (sent), count(DISTINCT peer) FILTER (NOT sent), count(DISTINCT peer)
        FROM (SELECT fromAddress, toAddress, true FROM transfers
              UNION ALL SELECT toAddress, fromAddress, false FROM transfers) AS ends(address, peer, sent)
        WHERE address IS NOT NULL GROUP BY address"""
    assert_close(
        index_by_key(estimates.approx_counterparties(spark, data_dir).collect()),
        query_exact_counts(data_dir, sql),
        0.05,
        1,
    )


def test_approx_active_addresses(spark, data_dir):
    sql = f"""
        WITH visits AS (
            FROM (SELECT fromChain AS chain, fromAddress AS address, {DATE_SQL} AS day FROM transfers
                  UNION SELECT toChain, toAddress, {DATE_SQL} FROM transfers)
            WHERE COLUMNS(*) IS NOT NULL)
        SELECT chain, date, count(DISTINCT address) FILTER (day = date),
               count(DISTINCT address) FILTER (day > date - 7), count(DISTINCT address)
        FROM (SELECT DISTINCT chain, day AS date FROM visits) JOIN visits USING (chain)
        WHERE day BETWEEN date - 29 AND date GROUP BY chain, date"""
    actual = index_by_key(
        estimates.approx_active_addresses(spark, data_dir).collect(), 2
    )
    assert_close(actual, query_exact_counts(data_dir, sql, 2), 0.05, 2)


def test_stored_sketches_merge_overlapping_inputs_without_double_counting(
    spark, tmp_path
):
    def make_transfers(*sender_ids):
        return make_dataframe(
            spark,
            [
                transfer(f"x.{n}", None, timestamp=MONDAY_MS + n % 2 * MS_PER_DAY)
                for n in sender_ids
            ],
        )

    summarise_activity(spark, make_transfers(0, 1, 2), str(tmp_path))
    daily_activity = (
        summarise_activity(spark, make_transfers(2, 4), str(tmp_path))
        .rows.orderBy("date")
        .collect()
    )
    assert [(row.active_day, row.active_week) for row in daily_activity] == [
        (3, 3),
        (1, 4),
    ]
    active_since_tuesday = sketches.active_addresses_between(
        sketches.activity_sketches(make_transfers(0, 1, 3)), "2024-01-09", "2024-01-31"
    )
    assert tuple(active_since_tuesday.first()) == ("x", 2)


def test_approx_amount_quantiles(spark, data_dir):
    amounts = query_exact_counts(
        data_dir,
        "SELECT denom, list(amount) FROM transfers WHERE amount IS NOT NULL GROUP BY denom",
    )
    actual = index_by_key(estimates.approx_amount_quantiles(spark, data_dir).collect())
    assert actual.keys() == amounts.keys()
    for denom, (values,) in amounts.items():
        count, min_amount, max_amount, *quantile_estimates = actual[denom]
        assert (count, min_amount, max_amount) == (
            len(values),
            min(values),
            max(values),
        )
        for estimate, quantile in zip(
            quantile_estimates, (0.5, 0.9, 0.99), strict=True
        ):
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.001) * count + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.001) * count - 1
            )


def test_finds_hubs_when_cardinality_exceeds_sketch_capacity(spark):
    # For n < 50, address n sends 10 * n of the 300,000 rows; all other senders appear once.
    sender_expr = "if(id % 100 < 50 AND id DIV 100 < 10 * (id % 100), string(id % 100), concat('once.', id))"
    ids_df = spark.range(0, 300_000, numPartitions=3)
    transfers = ids_df.selectExpr(
        f"{sender_expr} AS fromAddress", "string(NULL) AS toAddress"
    )
    hubs = {
        int(row.address): row
        for row in sketches.approx_hub_addresses(transfers).collect()
    }
    assert set(range(30, 50)) <= hubs.keys() <= set(range(24, 50))
    for address_id, row in hubs.items():
        assert (row.role, row.role_rows) == ("sender", 300_000)
        assert abs(row.estimated_rows - 10 * address_id) <= 30


def test_approx_hub_addresses(spark, data_dir):
    sql = """
        SELECT role, address, count(*), sum(count(*)) OVER (PARTITION BY role)
        FROM (SELECT 'sender', fromAddress FROM transfers
              UNION ALL SELECT 'receiver', toAddress FROM transfers) AS ends(role, address)
        WHERE address IS NOT NULL GROUP BY role, address"""
    exact_counts = query_exact_counts(data_dir, sql, 2)
    actual = index_by_key(estimates.approx_hub_addresses(spark, data_dir).collect(), 2)
    assert {
        key
        for key, (row_count, total) in exact_counts.items()
        if row_count >= 0.001 * total
    } <= actual.keys()
    for key, (estimate, role_rows) in actual.items():
        row_count, total = exact_counts[key]
        assert (
            role_rows == total
            and row_count >= 0.0008 * total
            and abs(estimate - row_count) <= 0.0001 * total
        )


def test_approx_two_hop_reach(spark, data_dir):
    sql = """
        WITH hops AS (FROM (SELECT DISTINCT fromAddress AS src, toAddress AS dst FROM transfers)
                      WHERE COLUMNS(*) IS NOT NULL)
        SELECT src, count(*) FILTER (direct), count(DISTINCT dst)
        FROM (SELECT *, true AS direct FROM hops
              UNION ALL SELECT one.src, two.dst, false FROM hops AS one JOIN hops AS two ON one.dst = two.src)
        GROUP BY src"""
    actual = index_by_key(estimates.approx_two_hop_reach(spark, data_dir).collect())
    expected = query_exact_counts(data_dir, sql)
    assert all(
        actual[key][0] == direct_count for key, (direct_count, _) in expected.items()
    )
    assert_close(actual, expected, 0.1, 2)
