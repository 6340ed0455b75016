"""Test data builders. All addresses, hashes and malformed lines are synthetic."""

import csv
import datetime as dt
import io
import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from transferlens.functions.time import MS_PER_DAY, MS_PER_HOUR, day_start_ms
from transferlens.plans.standing import TARGET_ADDRESS, TARGET_CHAIN
from transferlens.schema import TABLE_SCHEMAS, TRANSFER_COLUMNS, TRANSFER_SCHEMA

MONDAY_MS = day_start_ms("2024-01-08")


def transfer(sender: str | None, receiver: str | None, **fields) -> dict:
    """Build a transfer record. Defaults to 1 token on chain x at ``MONDAY_MS``; ``fields`` overrides any column."""
    defaults = {
        "txhash": "HASH",
        "amount": 1.0,
        "timestamp": MONDAY_MS,
        "denom": "ux",
        "fromChain": "x",
        "toChain": "x",
    }
    return (
        dict.fromkeys(TRANSFER_COLUMNS)
        | defaults
        | {"fromAddress": sender, "toAddress": receiver}
        | fields
    )


def ms_to_datetime(ms: float) -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=dt.UTC) + dt.timedelta(
        microseconds=int(ms * 1000)
    )


def make_delivery(
    delivery_id: int, received_ms: float, record: dict, removed: bool | None = False
) -> dict:
    return {
        "delivery_id": delivery_id,
        "received_at": ms_to_datetime(received_ms),
        "removed": removed,
        **record,
    }


def make_arrow_table(
    rows: Iterable[dict], schema: StructType = TRANSFER_SCHEMA
) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = TRANSFER_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_dataset(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write a Parquet dataset and return its path. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


_ADDRESSES = [
    *(
        f"{chain}.{number}"
        for chain in ("velmora", TARGET_CHAIN, "wub")
        for number in range(6)
    ),
    *(
        None,
        "",
        "nodot",
        ".leading",
        "two.dots.here",
        "WUB.1",
        " wub.1",
        "wub.한글",
        "wub.\U0001f600",
        "wub.￮",
    ),
]
_CHAINS = [
    "velmora",
    "velmora",
    TARGET_CHAIN,
    TARGET_CHAIN,
    f"{TARGET_CHAIN} ",
    "",
    None,
]
_DENOMS = ["ux", "ux", "ux", "uy", "UX", "", None]
_DAY_OFFSETS = [-7, -1, 0, 0, 0, 1, 6, 7, 15, 16, 27, 28, 30, 35, 49]
_TIME_OFFSETS_MS = [
    0,
    1,
    MS_PER_HOUR // 2,
    MS_PER_HOUR // 2 + 1,
    MS_PER_HOUR,
    MS_PER_HOUR + 1,
    5 * MS_PER_HOUR,
    MS_PER_DAY - 1,
]
_DATES = [
    None,
    None,
    dt.date(2024, 1, 7),
    dt.date(2024, 1, 8),
    dt.date(2024, 1, 14),
    dt.date(2030, 1, 1),
]


def make_edge_case_transfers(count: int, seed: int = 0) -> list[dict]:
    """Generate transfers with nulls, duplicates, ties, boundary timestamps and skew (a third share one sender)."""
    rng = random.Random(seed)

    def make_random_transfer() -> dict:
        typical_timestamp = (
            MONDAY_MS
            + rng.choice(_DAY_OFFSETS) * MS_PER_DAY
            + rng.choice(_TIME_OFFSETS_MS)
        )
        return transfer(
            TARGET_ADDRESS if rng.random() < 1 / 3 else rng.choice(_ADDRESSES),
            TARGET_ADDRESS if rng.random() < 1 / 4 else rng.choice(_ADDRESSES),
            txhash=rng.choice(
                [None, "", "12E45", "abc", "ABC", f"{rng.getrandbits(40):010X}"]
            ),
            amount=rng.choice(
                [None, 0.0, 1.0, 1.0, 1.0, 2.5, 0.0078125, rng.randrange(1, 4000) / 8]
            ),
            timestamp=rng.choices(
                [typical_timestamp, None, 0, day_start_ms("4999-12-31")], [90, 6, 2, 2]
            )[0],
            type=rng.choice(["send", "swap", "bridge", None]),
            denom=rng.choice(_DENOMS),
            dpDenom=rng.choice(["X", "with, comma", None]),
            fromChain=rng.choice(_CHAINS),
            toChain=rng.choice(_CHAINS),
        )

    rows = [make_random_transfer() for _ in range(count)]
    rows += [
        transfer(f"twin.{n}", f"shop.{k}")
        for n, size in enumerate((7, 7, 7, 10, 11))
        for k in range(size)
    ]
    rows += [
        transfer(*pair, timestamp=MONDAY_MS + offset_ms)
        for pair in ("ab", "ba")
        for offset_ms in _TIME_OFFSETS_MS
    ]
    rows += [dict.fromkeys(TRANSFER_COLUMNS), *rng.choices(rows, k=count // 10)]
    rng.shuffle(rows)
    return rows


def make_edge_case_feed(history: list[dict], seed: int = 0) -> list[dict]:
    """Generate a change feed of transfer inserts, updates and deletes, with ties and duplicate deliveries."""
    rng = random.Random(seed)
    records = make_edge_case_transfers(60, seed + 1) + rng.choices(history, k=30)
    updates = [
        row | {"timestamp": MONDAY_MS + 36 * MS_PER_DAY, "amount": 9.0}
        for row in rng.choices(records, k=50)
    ]
    rows = [
        make_delivery(
            delivery_id,
            MONDAY_MS + rng.choice(_TIME_OFFSETS_MS) + 0.5,
            record,
            rng.choice([False, False, None, True]),
        )
        for delivery_id, record in enumerate(records + updates)
    ]
    rows += rng.choices(rows, k=30)
    rng.shuffle(rows)
    return rows


def make_edge_case_exports(seed: int = 0) -> dict[str, list[str]]:
    """Generate CSV export lines, keyed by file name, with varying headers and synthetic malformed records."""
    rng = random.Random(seed)
    layouts = {
        "plain.csv": (list(TRANSFER_COLUMNS), csv.QUOTE_MINIMAL),
        "quoted.csv": (["height", *reversed(TRANSFER_COLUMNS), "memo"], csv.QUOTE_ALL),
        "sparse.csv": (
            ["amount", "toAddress", "fromAddress", "txhash", "timestamp", "fee"],
            csv.QUOTE_MINIMAL,
        ),
    }
    dirty_fields = [
        *(
            {"amount": text}
            for text in (
                "1.25E+03",
                " 7 ",
                "+.5",
                "n/a",
                "NaN",
                "1,250.5",
                "1e999",
                "1d",
            )
        ),
        *({"timestamp": text} for text in (" 12 ", "-5", "yesterday", "1" * 15, "1.0")),
    ]
    exports = {"header_only.csv": [",".join(TRANSFER_COLUMNS)]}
    for name, (columns, quoting) in layouts.items():
        rows = make_edge_case_transfers(30, rng.getrandbits(16))
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer, columns, extrasaction="ignore", quoting=quoting, lineterminator="\n"
        )
        writer.writeheader()
        writer.writerows({"height": 2**31 - 1, "memo": "a, b"} | row for row in rows)
        writer.writerows(
            transfer("wub.1", "wub.2") | override
            for override in dirty_fields
            if name != "sparse.csv"
        )
        lines = buffer.getvalue().splitlines()
        exports[name] = [
            *lines,
            "",
            "   ",
            "cut,off",
            ",,,",
            f"{lines[1]},surplus,fields",
        ]
    return exports


def make_archive_rows(exports: dict[str, list[str]]) -> list[dict]:
    return [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, lines in exports.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table."""
    rng = random.Random(seed)
    transfers = make_edge_case_transfers(600, seed)
    addresses = [
        TARGET_ADDRESS,
        "never.seen",
        *(address for address in _ADDRESSES if address is not None),
    ]

    def random_timestamp() -> dt.datetime:
        return ms_to_datetime(
            MONDAY_MS
            + rng.choice(_DAY_OFFSETS) * MS_PER_DAY
            + rng.choice(_TIME_OFFSETS_MS)
            + rng.choice([0, 0, 0.5])
        )

    def random_date_range() -> dict:
        return {"start_date": rng.choice(_DATES), "end_date": rng.choice(_DATES)}

    weight_columns = ("batch_quant_weight", "tx_count_weight", "tx_amount_weight")
    limits = [None, -1, 0, 1, 7, 50, 2**31 - 1]
    return {
        "transfers": transfers,
        "transfer_feed": make_edge_case_feed(transfers, seed),
        "transfer_csv_lines": [
            *make_archive_rows(make_edge_case_exports(seed)),
            {"file_name": "no_header.csv", "line_no": 2, "line": "HASH,wub.1,wub.2,1"},
        ],
        "node_requests": [
            {
                "request_id": n,
                "address": rng.choice([TARGET_ADDRESS, rng.choice(addresses)]),
                "requested_at": random_timestamp(),
            }
            for n in range(40)
        ],
        "search_requests": [
            {
                "request_id": n,
                **random_date_range(),
                "chain": rng.choice(_CHAINS),
                "row_limit": rng.choice(limits),
            }
            for n in range(80)
        ],
        "ranking_requests": [
            {
                "request_id": n,
                **random_date_range(),
                **{
                    name: rng.choice([None, 0.0, -20.0, 150.0])
                    for name in weight_columns
                },
            }
            for n in range(20)
        ],
        "address_labels": [
            {
                "address": address,
                "label": rng.choice(["bot", "bot", "person", "person", "Bot", None]),
                "labeled_on": rng.choice(
                    [dt.date(2024, 2, 29)] * 3 + [dt.date(2024, 3, 1)]
                ),
            }
            for address in addresses + rng.choices(addresses, k=8)
        ],
        "token_prices": [
            {
                "denom": denom,
                "quoted_at": random_timestamp(),
                "price": rng.choice([None, 0.0, n / 4]),
            }
            for n, denom in enumerate(["ux", "uy", ""] * 50)
        ],
    }
