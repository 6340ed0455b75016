"""Test reading transfers from each input format and writing outputs that tolerate interruption."""

import datetime as dt
import gzip
import json
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import substring_index
from pyspark.sql.types import LongType, StringType

from tests.builders import (
    MONDAY_MS,
    make_archive_rows,
    make_arrow_table,
    make_edge_case_exports,
    make_edge_case_transfers,
    make_dataframe,
    transfer,
)
from tests.comparison import assert_same_rows, get_final_plan
from tests.interruptions import stop_before_commit
from transferlens.functions.time import MS_PER_DAY
from transferlens.operators.records import conform_to_schema, transfer_records
from transferlens.operators.search import filter_date_from
from transferlens.runtime import scratch
from transferlens.runtime.session import scoped_settings
from transferlens.schema import (
    RECORD_COLUMNS,
    TABLE_SCHEMAS,
    MissingColumnsError,
    build_schema,
)
from transferlens.sources.csv_exports import CsvExports, read_transfer_csv
from transferlens.sources.json_records import read_records, export_records
from transferlens.sources.stored_tables import (
    DatePartitionedTable,
    KeyedTable,
    UnpartitionedTable,
)
from transferlens.sources.tables import UnknownFormatError, read_transfers

CORE_HEADER = "txhash,fromAddress,toAddress,amount,timestamp"


def test_csv_files_use_their_own_header_when_split_across_partitions(spark, tmp_path):
    exports = make_edge_case_exports()
    for name, lines in exports.items():
        (tmp_path / name).write_text("\r\n".join(lines), encoding="utf-8")
    archive = CsvExports.from_lines(
        make_dataframe(
            spark, make_archive_rows(exports), TABLE_SCHEMAS["transfer_csv_lines"]
        )
    )
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        records = CsvExports.from_files(spark, str(tmp_path)).records()
        assert_same_rows(
            records.withColumn("file_name", substring_index("file_name", "/", -1)),
            archive.records(),
        )


def test_csv_parsing_preserves_field_text(spark, tmp_path):
    # Synthetic lines with unusual but valid quoting.
    lines = [CORE_HEADER, '12E45," a, ""b"" ",c\\d,"1.5e1", 7 ', '#1,"",x,NaN,1.0']
    (tmp_path / "odd name.csv.gz").write_bytes(
        gzip.compress("\n".join(lines).encode("utf-8-sig"))
    )
    assert [
        tuple(row[:5]) for row in read_transfers(spark, str(tmp_path)).collect()
    ] == [
        ("12E45", ' a, "b" ', "c\\d", 15.0, 7),
        ("#1", None, "x", None, None),
    ]


def test_inferred_csv_types_are_cast_to_declared_schema(spark, tmp_path):
    (tmp_path / "iso.csv").write_text(
        f"{CORE_HEADER}\nAB,x.a,x.b,3,2024-01-08T00:00:00Z\n"
    )
    row = read_transfer_csv(spark, str(tmp_path), infer_schema=True).first()
    assert (row.amount, row.timestamp, row.date) == (
        3.0,
        MONDAY_MS,
        dt.date(2024, 1, 8),
    )


def test_missing_columns_error_names_columns_and_source(spark, tmp_path):
    (tmp_path / "whole.csv").write_text(f"{CORE_HEADER}\n")
    (tmp_path / "undated.csv").write_text("txhash,fromAddress,toAddress,amount\n")
    with pytest.raises(MissingColumnsError, match=r"undated\.csv lacks .*: timestamp"):
        read_transfers(spark, f"{tmp_path}/*.csv")
    with pytest.raises(MissingColumnsError, match="amount, timestamp"):
        read_transfers(spark, make_dataframe(spark, []).drop("amount", "timestamp"))
    with pytest.raises(FileNotFoundError):
        read_transfers(spark, str(tmp_path / "nowhere"))


def test_transfer_records_conforms_schema_and_flags_invalid_rows(spark):
    raw_df = spark.sql(
        """SELECT * FROM VALUES ('extra', 2.50BD, 'x.b', 'x.a', 7, TIMESTAMP_NTZ '2024-01-08 00:00:01.234'),
                                ('extra', NULL, 'x.b', 'x.a', 8, NULL)
           AS (memo, amount, toAddress, fromAddress, txhash, timestamp)"""
    )
    records = transfer_records(raw_df)
    assert records.columns == [*RECORD_COLUMNS, "is_valid"]
    assert [
        (row.txhash, row.amount, row.timestamp, row.denom, row.is_valid)
        for row in records.collect()
    ] == [
        ("7", 2.5, MONDAY_MS + 1234, None, True),
        ("8", None, None, None, False),
    ]


def test_reads_catalog_table_by_name(spark):
    make_dataframe(spark, [transfer("x.a", "x.b")]).createOrReplaceTempView(
        "one_transfer"
    )
    assert read_transfers(spark, "table:one_transfer").first().date == dt.date(
        2024, 1, 8
    )


def test_json_export_preserves_null_fields_and_overwrites_on_rerun(spark, tmp_path):
    export_records(
        conform_to_schema(make_dataframe(spark, make_edge_case_transfers(20))),
        str(tmp_path),
    )
    export = export_records(
        conform_to_schema(make_dataframe(spark, [transfer("x.a", None)])), str(tmp_path)
    )
    (line,) = [
        line
        for part in Path(export.path).glob("*.json")
        for line in part.read_text().splitlines()
    ]
    assert json.loads(line) == transfer("x.a", None) | {"date": "2024-01-08"}
    assert read_records(spark, str(tmp_path), export.rows.schema).count() == 1


def test_export_reruns_keep_stable_path_without_duplicates(spark, tmp_path):
    assert {
        export_records(spark.range(count), str(tmp_path)).path for count in (5, 4, 3)
    } == {f"{tmp_path}/current"}
    assert spark.read.json(f"{tmp_path}/current").count() == 3
    assert spark.read.json(str(tmp_path), recursiveFileLookup=True).count() == 3
    assert len(list(tmp_path.glob("_earlier/*"))) == 2


def test_uncommitted_write_is_ignored_and_unrelated_files_are_preserved(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("kept")
    export = export_records(spark.range(3), str(tmp_path))
    with stop_before_commit(tmp_path.name):
        export_records(spark.range(5), str(tmp_path))
    assert read_records(spark, str(tmp_path), export.rows.schema).count() == 3
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_export_does_not_overwrite_unrelated_directory(spark, tmp_path):
    (tmp_path / "current").mkdir()
    with pytest.raises(FileExistsError):
        export_records(spark.range(3), str(tmp_path))


def test_format_can_be_specified_for_unknown_file_extension(spark, tmp_path):
    path = tmp_path / "export.txt"
    path.write_text(f"{CORE_HEADER}\nAB,x.a,x.b,3,7\n")
    assert read_transfers(spark, f"csv:{path}").first().amount == 3.0
    assert read_transfers(spark, str(path), file_format="csv").first().amount == 3.0
    with pytest.raises(UnknownFormatError, match="export.txt is unknown; put csv:"):
        read_transfers(spark, str(path))
    pq.write_table(make_arrow_table([transfer("x.a", "x.b")]), tmp_path / "000000_0")
    assert read_transfers(spark, f"{tmp_path}/000000_0").count() == 1


def test_exported_transfers_can_be_read_back(spark, tmp_path):
    records = conform_to_schema(make_dataframe(spark, make_edge_case_transfers(50)))
    export_records(records, str(tmp_path))
    assert_same_rows(read_transfers(spark, str(tmp_path)), records)


def test_replace_dates_overwrites_and_clears_individual_partitions(spark, tmp_path):
    def make_transfers(txhash, *day_offsets):
        timestamps = (
            None if day is None else MONDAY_MS + day * MS_PER_DAY for day in day_offsets
        )
        return conform_to_schema(
            make_dataframe(
                spark,
                [
                    transfer("x.a", "x.b", txhash=txhash, timestamp=ts)
                    for ts in timestamps
                ],
            )
        )

    table = DatePartitionedTable(spark, str(tmp_path))
    table.replace(make_transfers("OLD", 0, 1, 2, None))
    table.replace_dates(
        make_transfers("NEW", 1), [dt.date(2024, 1, 9), dt.date(2024, 1, 10), None]
    )
    stored_df = read_transfers(spark, str(tmp_path))
    assert sorted((row.date.day, row.txhash) for row in stored_df.collect()) == [
        (8, "OLD"),
        (9, "NEW"),
    ]
    assert "PartitionFilters: [isnotnull(date" in get_final_plan(
        filter_date_from(stored_df, "2024-01-09")
    )


def test_replacing_all_partitions_does_not_restore_previous_version(spark, tmp_path):
    old_df, new_df = (
        conform_to_schema(make_dataframe(spark, [transfer("x.a", "x.b", timestamp=ts)]))
        for ts in (0, MONDAY_MS)
    )
    DatePartitionedTable(spark, str(tmp_path)).replace(old_df)
    table = DatePartitionedTable(spark, str(tmp_path))
    table.replace(new_df)
    for _ in range(3):
        table.replace_dates(new_df, [dt.date(2024, 1, 8)])
    assert_same_rows(read_transfers(spark, str(tmp_path)), new_df)


def test_read_transfers_reads_all_appends_but_rejects_keyed_tables(spark, tmp_path):
    df = make_dataframe(spark, [transfer("x.a", "x.b")])
    append_table = UnpartitionedTable(spark, str(tmp_path / "appended"), df.schema)
    append_table.append(df)
    append_table.append(df)
    assert read_transfers(spark, append_table.path).count() == 2
    keyed_table = KeyedTable(spark, str(tmp_path / "upserted"), df.schema, ["txhash"])
    keyed_table.upsert(df)
    with pytest.raises(ValueError, match="KeyedTable"):
        read_transfers(spark, keyed_table.path)


def test_keyed_table_compacts_and_deletes_only_its_own_versions(spark, tmp_path):
    def open_table():
        return KeyedTable(
            spark,
            str(tmp_path),
            build_schema(key=StringType(), value=LongType()),
            ["key"],
            max_patches=2,
        )

    def make_change(key, value, deleted=False):
        return spark.range(1).selectExpr(
            f"CAST({key} AS string) AS key",
            f"{value}L AS value",
            f"{deleted} AS deleted",
        )

    open_table().upsert(make_change("'first'", 0), "earlier_run")
    table = open_table()
    table.upsert(make_change("'gone'", 1))
    table.upsert(make_change("'gone'", 1, deleted=True))
    for value in range(5):
        table.upsert(make_change("NULL", value))
    assert dict(open_table().read().collect()) == {"first": 0, None: 4}
    assert len(table.live_versions()) <= 3
    assert len(list(tmp_path.iterdir())) < 8
    assert table.newest("earlier_run")


def test_snapshots_are_written_to_configured_checkpoint_dir(spark):
    snapshot = scratch.write_snapshot(spark.range(3))
    assert snapshot.row_count == 3
    assert Path(snapshot.folder.path).parent == Path(
        spark.conf.get(scratch.CHECKPOINT_DIR_KEY)
    )
    snapshot.discard()
    assert not Path(snapshot.folder.path).exists()


def test_scratch_scope_deletes_its_snapshots_unless_retained(spark):
    preexisting = scratch.write_snapshot(spark.range(1))
    with scratch.scratch_scope():
        with scratch.scratch_scope() as inner_scope:
            temporary = scratch.write_snapshot(spark.range(1))
            retained = inner_scope.keep(scratch.write_snapshot(spark.range(1)))
        assert (
            not Path(temporary.folder.path).exists()
            and Path(retained.folder.path).exists()
        )
    assert (
        not Path(retained.folder.path).exists()
        and Path(preexisting.folder.path).exists()
    )


def test_repeated_replace_retains_two_versions(spark, tmp_path):
    table = UnpartitionedTable(spark, str(tmp_path), spark.range(0).schema)
    for count in range(5):
        table.replace(spark.range(count))
    assert (table.read().count(), len(list(tmp_path.iterdir()))) == (4, 2)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
