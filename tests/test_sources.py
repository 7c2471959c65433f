"""Tests for the CSV folder and export line sources. The malformed files and lines are synthetic."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from submart.schemas import CUSTOMERS, ENTITIES
from submart.sinks.tables import TableSet
from submart.sources.csv_folders import (
    read_csv_folders,
    read_csv_table,
    write_csv_folders,
)
from submart.sources.export_lines import QUARANTINE, export_files_ingest, read_ingested
from submart.sources.raw import read_raw
from tests.comparing import assert_rows, assert_tables_equal
from tests.sources import deliver, write_source

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    '"',
    '""',
    '"quoted"',
    ",",
    "\\",
    '\\"',
    "#note",
    "null",
    "\\N",
    "\ufeffmark",
    "岚𝒜",
    "\n",
    "\r",
    "a\r\nb",
    "\t",
    "a\x00b",
    " padded ",
    "customer_id",
    "x" * 50_000,
]


def test_csv_round_trip_is_lossless(spark, tmp_path):
    tables = {
        entity.raw_table: [
            (text,) * len(entity.columns) for text in EDGE_CASE_STRINGS * 2
        ]
        for entity in ENTITIES
    }
    tables[CUSTOMERS.raw_table].append(CUSTOMERS.columns)
    raw_tables = read_raw(spark, write_source(tmp_path / "source", **tables))
    folder = str(tmp_path / "csv")
    write_csv_folders(raw_tables, folder)
    csv_tables = read_csv_folders(spark, folder)
    for entity in ENTITIES:
        assert_tables_equal(csv_tables[entity], raw_tables[entity])


@pytest.mark.parametrize(
    ("splittable", "name"), [(False, "Ash,\nElm"), (True, "Ash, Elm")]
)
def test_reads_lf_and_crlf_line_endings(spark, tmp_path, splittable, name):
    (tmp_path / CUSTOMERS.raw_table).mkdir()
    lines = [",".join(CUSTOMERS.columns), f'K1,"{name}",,2025-01-01', 'K2,Oak,"",', ""]
    for filename, line_ending in (("unix.csv", "\n"), ("windows.csv", "\r\n")):
        (tmp_path / CUSTOMERS.raw_table / filename).write_bytes(
            line_ending.join(lines).encode()
        )
    df = read_csv_table(spark, str(tmp_path), CUSTOMERS, splittable)
    assert_rows(df, [("K1", name, None, "2025-01-01"), ("K2", "Oak", "", None)] * 2)


def test_missing_csv_folder_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_csv_folders(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("customer_id,country,company_name,signup_date\nK1,a,b,c\n", "header"),
        ("customer_id,company_name,country\nK1,a,b\n", "header"),
        ("customer_id,company_name,country,signup_date\nK1,a\n", "Malformed"),
    ],
    ids=["swapped columns", "missing column", "short record"],
)
def test_csv_schema_mismatch_raises(spark, tmp_path, text, complaint):
    (tmp_path / CUSTOMERS.raw_table).mkdir()
    (tmp_path / CUSTOMERS.raw_table / "part.csv").write_text(text)
    with pytest.raises(Py4JJavaError, match=complaint):
        read_csv_table(spark, str(tmp_path), CUSTOMERS).select("customer_id").collect()


def test_repeated_ingestion_appends_only_new_lines(spark, tmp_path, target):
    first_batch = [
        (1, "a.csv", "customers", 'K1,"Ash, ""Elm""",,""'),
        (2, "a.csv", "customers", "K2;Oak"),
    ]
    second_batch = [
        (3, "b.csv", "transactions", "t1,A,2025-01-01,Failed"),
        (4, "b.csv", "invoices", "i1"),
    ]
    source = write_source(tmp_path / "source", raw_export_lines=first_batch)
    export_files_ingest(spark, source, target)
    deliver(source, "raw_export_lines", second_batch)
    assert export_files_ingest(spark, source, target).count() == 4

    raw_tables = read_ingested(spark, target)
    assert_rows(raw_tables.customers, [("K1", 'Ash, "Elm"', None, "")])
    assert_rows(raw_tables.subscriptions, [])
    assert_rows(raw_tables.transactions, [("t1", "A", "2025-01-01", "Failed")])
    assert_rows(
        TableSet(spark, target).read(QUARANTINE),
        [(*first_batch[1], "field_count"), (*second_batch[1], "unknown_entity")],
    )
