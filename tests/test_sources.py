"""Tests for reading invoice lines across formats and schemas, and for round-tripping results."""

from datetime import datetime

import pytest

from patronage.errors import InputError, PatronageError
from patronage.operators import skew
from patronage.plans.base import CustomerBase
from patronage.plans.valuation import mapped_source_clv
from patronage.runtime import iter_row_chunks, get_shared_dir, create_local_df
from patronage.settings import STANDARD_MODELS, ColumnMapping, Settings
from patronage.sources import batch_table, slots
from patronage.sources.batch_table import BatchTable
from patronage.sources.export_records import parse_records
from patronage.sources.model_files import load_models, save_models
from patronage.sources.output import Output
from patronage.sources.readers import read_invoice_lines
from patronage.sources.schemas import INVOICE_LINES
from tests.comparison import assert_same_rows, get_physical_plan
from tests.outages import outage_before_writing

HEADER = "InvoiceNo,Quantity,InvoiceDate,UnitPrice,Customer ID\n"
KEY_VALUE_SCHEMA = "key string, value int"


@pytest.fixture
def output(spark, tmp_path):
    return Output(spark, str(tmp_path))


@pytest.fixture
def lines(spark, awkward):
    return read_invoice_lines(spark, awkward)


def assert_identical(actual_df, expected_df):
    assert actual_df.dtypes == expected_df.dtypes
    assert (
        actual_df.exceptAll(expected_df)
        .union(expected_df.exceptAll(actual_df))
        .collect()
        == []
    )


def test_csv_round_trip_preserves_ids_text_and_microseconds(spark, lines, output):
    output.write_csv("invoice_lines.csv", lines)
    assert_identical(output.read_csv("invoice_lines.csv", lines.schema), lines)
    assert_identical(read_invoice_lines(spark, output.folder), lines)


def test_reads_lines_from_orc_and_catalog_table(spark, lines, output):
    lines.write.orc(output.path("sales.orc"))
    lines.createOrReplaceTempView("sales")
    assert_identical(read_invoice_lines(spark, output.path("sales.orc")), lines)
    assert_identical(
        read_invoice_lines(spark, "sales", Settings(source_format="table")), lines
    )


@pytest.mark.parametrize("source_format", [None, "flat_csv"])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_spreadsheet_export_without_column_mapping(
    spark, tmp_path, line_end, source_format
):
    path = tmp_path / "sales.csv"
    path.write_text(f"{HEADER}5,6,12/1/2010 8:26,2.55,007\n6,,,1,\n", newline=line_end)
    lines = read_invoice_lines(spark, str(path), Settings(source_format=source_format))
    assert lines.collect() == [
        ("5", None, None, 6.0, datetime(2010, 12, 1, 8, 26), 2.55, "007", None),
        ("6", None, None, None, None, 1.0, None, None),
    ]


def test_unparseable_date_raises(spark, tmp_path):
    (tmp_path / "sales.csv").write_text(f"{HEADER}5,6,yesterday,2.55,007\n")
    with pytest.raises(Exception, match="unreadable invoice_date: yesterday"):
        read_invoice_lines(spark, str(tmp_path / "sales.csv")).collect()


@pytest.mark.parametrize("name", ["nowhere", "nothing.parquet", "nothing.csv"])
def test_missing_input_error_includes_name(spark, tmp_path, name):
    with pytest.raises(InputError, match=name):
        read_invoice_lines(spark, str(tmp_path / name))


@pytest.mark.parametrize(
    ("columns", "message"),
    [
        ({"invoice_no": "o_orderkey"}, "missing or unmapped: quantity"),
        ({"colour": "o_orderkey"}, "unknown columns: colour"),
        (dict.fromkeys(INVOICE_LINES, "no_such_column"), "does not fit"),
    ],
)
def test_invalid_column_mapping_raises_descriptive_error(
    spark, awkward, columns, message
):
    with pytest.raises(InputError, match=message):
        mapped_source_clv(spark, awkward, Settings(mapping=ColumnMapping(columns)))


# The malformed records below are intentional test data.
@pytest.mark.parametrize(
    ("template", "status", "fields"),
    [
        ("1,A,x,{},,1,7,", "ok", ["", '""', "-0", "007.50", '"3"']),
        (
            "1,A,x,{},,1,7,",
            "bad_number",
            ["+1", "1.", ".5", "1e3", " 1", "٣", '"1\n"', "Infinity"],
        ),
        (
            "1,A,x,1,{},1,7,",
            "ok",
            ["2/29/2024 0:00", "03/07/2024 09:05", "2024-03-10 02:30:00"],
        ),
        (
            "1,A,x,1,{},1,7,",
            "bad_date",
            ["2024-03-07", "2024-3-7 09:05:00", "2024-03-07 24:00:00"],
        ),
        ("1,A,x,1,{},1,7,", "bad_date", ["2/29/2023 0:00", "3/7/24 9:05"]),
        ("1,A,{},1,,1,7,", "ok", ['"' + 'a"",\n' * 200_000 + '"', '""""', "\\"]),
        (
            "1,A,{},1,,1,7,",
            "bad_shape",
            ['"a"b', ' "a"', '"a\\"b"', "a,b", "a\nb", '"' * 100_001],
        ),
    ],
)
def test_export_record_status(spark, template, status, fields):
    records = create_local_df(
        spark, [(template.format(field),) for field in fields], "raw_text string"
    )
    assert [row.status for row in parse_records(records).collect()] == [status] * len(
        fields
    )


def test_models_round_trip_and_truncated_file_is_rejected(spark, tmp_path):
    path = tmp_path / "models.json"
    save_models(spark, str(path), STANDARD_MODELS)
    assert load_models(spark, str(path)) == STANDARD_MODELS
    (tmp_path / "torn.json").write_text(path.read_text()[:40])
    with pytest.raises(InputError, match="positive parameters"):
        load_models(spark, str(tmp_path / "torn.json"))


@pytest.mark.parametrize("broadcast_rows", [100, 0])
def test_batch_table_applies_each_batch_once_and_compacts(
    spark, output, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(batch_table, "PARTS_PER_MERGE", 2)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    table = BatchTable(output, "it's a table", KEY_VALUE_SCHEMA, ["key"])
    for batch, rows in [
        (1, [("a", 1), (None, 1)]),
        (2, [("b", 2), (None, 2)]),
        (1, [("b", 9)]),
        (5, [("a", 3), (None, 3)]),
    ]:
        table.upsert(batch, create_local_df(spark, rows, KEY_VALUE_SCHEMA))
    reopened = BatchTable.open(
        Output(spark.newSession(), output.folder), "it's a table"
    )
    assert reopened.next_batch == 6
    assert_same_rows(
        reopened.current(),
        create_local_df(spark, [("a", 3), ("b", 2), (None, 3)], KEY_VALUE_SCHEMA),
    )
    assert not [entry for entry in spark.catalog.listTables() if not entry.isTemporary]


def test_compaction_preserves_rows_limits_write_amplification_and_skips_history(
    spark, output, monkeypatch
):
    monkeypatch.setattr(batch_table, "PARTS_PER_MERGE", 5)
    table = BatchTable(output, "numbers", "id bigint")
    table.append(0, spark.range(-10_000, 0))
    for batch in range(30):
        table.append(
            batch + 1, spark.range(10 * batch, 10 * batch + 10, numPartitions=1)
        )
    assert sorted(row.id for row in table.rows().collect()) == list(range(-10_000, 300))
    assert table.last_rows().count() == 10
    on_disk_df = spark.read.parquet(output.path("numbers"), recursiveFileLookup=True)
    assert on_disk_df.filter("id < 0").count() == 10_000
    assert on_disk_df.filter("id >= 0").count() < 3 * 300
    assert len({file.rpartition("/")[0] for file in table.rows().inputFiles()}) < 10


@pytest.mark.parametrize("listed_slots", [10, 2])
def test_lookup_returns_latest_rows_for_requested_keys_only(
    spark, output, monkeypatch, listed_slots
):
    monkeypatch.setattr(slots, "MAX_LISTED_SLOTS", listed_slots)
    table = BatchTable(output, "pairs", KEY_VALUE_SCHEMA, ["key"])
    for batch, keys in enumerate([["a", "b", "c", None], ["a", "c"]]):
        table.upsert(
            batch,
            create_local_df(spark, [(key, batch) for key in keys], KEY_VALUE_SCHEMA),
        )
    lookup_keys = create_local_df(spark, zip(["a", "a", "z", None]), "key string")
    assert_same_rows(
        table.current(near=lookup_keys),
        create_local_df(spark, [("a", 1), (None, 0)], KEY_VALUE_SCHEMA),
    )


def test_uncommitted_batch_is_not_visible(spark, output, tmp_path):
    with outage_before_writing("_commit"):
        BatchTable(output, "pairs", KEY_VALUE_SCHEMA).append(
            0, create_local_df(spark, [("a", 1)], KEY_VALUE_SCHEMA)
        )
    table = BatchTable(output, "pairs", KEY_VALUE_SCHEMA)
    assert table.rows().collect() == []
    table.append(0, create_local_df(spark, [("a", 2)], KEY_VALUE_SCHEMA))
    # Simulate a partial write with an intentionally truncated commit file.
    (tmp_path / "pairs" / "_commit_0.json").write_text('{"commit": 2, "ba')
    assert BatchTable.open(output, "pairs").rows().collect() == [("a", 2)]


def test_csv_lines_are_parsed_only_once(spark, lines, output):
    output.write_csv("invoice_lines.csv", lines)
    summary = CustomerBase.read(spark, output.folder, Settings()).summary()
    assert "FileScan parquet" in get_physical_plan(
        summary
    ) and "FileScan csv" not in get_physical_plan(summary)


def test_iter_row_chunks_respects_chunk_size(spark):
    chunks = list(iter_row_chunks(spark.range(10), 4))
    assert [len(chunk) for chunk in chunks] == [4, 4, 2]


def test_cluster_without_checkpoint_dir_raises(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(PatronageError, match="spark.checkpoint.dir"):
        get_shared_dir(spark)
