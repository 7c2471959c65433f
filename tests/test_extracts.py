"""Tests for the BI extract, month-end snapshot backfill and reload with quarantine."""

from datetime import date

import pytest

from submart.operators.joins import ROWS_PER_SALT_BUCKET
from submart.plans.extracts import (
    MANIFEST,
    SNAPSHOTS,
    bi_extract_publish,
    mart_month_end_backfill,
    get_recent_month_ends,
)
from submart.plans.quarantine import get_quarantine_table_name, reload_with_quarantine
from submart.reports.lifetime_value import ltv_cash
from submart.schemas import CUSTOMERS, TRANSACTIONS
from submart.sinks.tables import TableSet
from tests.comparing import assert_rows, assert_tables_equal
from tests.crashes import Crash, crashing
from tests.small_business import AS_OF, with_extra_rows
from tests.sources import write_source


def test_republishing_extract_removes_stale_months(spark, small_source, target):
    bi_extract_publish(spark, small_source, target, date(2025, 8, 31))
    bi_extract_publish(spark, small_source, target, AS_OF)
    tables = TableSet(spark, target)
    assert_tables_equal(tables.read("ltv"), ltv_cash(spark, small_source, AS_OF))
    manifest = tables.read(MANIFEST).collect()
    assert max(
        entry.month_start for entry in manifest if entry.dataset == "ltv"
    ) == date(2025, 4, 1)
    for entry in manifest:
        assert spark.read.parquet(entry.folder).count() == entry.row_count


def test_month_ends_are_on_or_before_as_of_date():
    assert get_recent_month_ends(date(2024, 3, 31), 2) == [
        date(2024, 2, 29),
        date(2024, 3, 31),
    ]
    assert get_recent_month_ends(date(2024, 2, 28), 2) == [
        date(2023, 12, 31),
        date(2024, 1, 31),
    ]


def test_backfill_resumes_after_crash_and_recomputes_single_snapshot(
    spark, small_source, target
):
    with crashing(at_release=2), pytest.raises(Crash):
        mart_month_end_backfill(spark, small_source, target, AS_OF, months=3)
    (committed_path,) = TableSet(spark, target).locations(SNAPSHOTS)

    snapshots_df = mart_month_end_backfill(spark, small_source, target, AS_OF, months=3)
    assert_rows(
        snapshots_df.filter("sub_id = 'B'").drop("sub_id", "company_name", "country"),
        [(date(2025, 2, 28), 25, 1), (date(2025, 3, 31), 56, 2)],
    )
    paths = TableSet(spark, target).locations(SNAPSHOTS)
    assert paths[0] == committed_path

    recomputed_df = mart_month_end_backfill(
        spark, small_source, target, date(2025, 2, 28), months=1, redo=True
    )
    assert [path in paths for path in TableSet(spark, target).locations(SNAPSHOTS)] == [
        True,
        False,
        True,
    ]
    assert_tables_equal(
        recomputed_df, snapshots_df.filter("snapshot_date = '2025-02-28'")
    )
    assert_tables_equal(TableSet(spark, target).read(SNAPSHOTS), snapshots_df)


def test_quarantine_preserves_raw_rows_and_is_overwritten_on_rerun(
    spark, tmp_path, small_source, target
):
    # Deliberately invalid rows.
    invalid_date_row = (" K4", "Fern ", None, "31.12.2024")
    conflicting_row = ("K3 ", "Loud Harbour", None, None)
    null_id_row = (None, "B", "2025-04-03", "Failed")
    raw_tables = with_extra_rows(
        raw_customers=[invalid_date_row, conflicting_row],
        raw_transactions=[null_id_row],
    )
    reload_with_quarantine(
        spark, write_source(tmp_path / "source", **raw_tables), target
    )
    tables = TableSet(spark, target)
    assert_rows(tables.read(CUSTOMERS.name).select("customer_id"), [("K1",), ("K2",)])
    assert_rows(
        tables.read(get_quarantine_table_name(TRANSACTIONS)),
        [(*null_id_row, "bad_key", "tx_id")],
    )
    assert_rows(
        tables.read(get_quarantine_table_name(CUSTOMERS)),
        [
            (*invalid_date_row, "bad_value", "signup_date"),
            (*conflicting_row, "bad_key", "customer_id"),
            ("K3", "Quiet Harbour", None, "2025-03-31", "bad_key", "customer_id"),
        ],
    )

    reload_with_quarantine(spark, small_source, target)
    tables = TableSet(spark, target)
    assert (
        tables.read(CUSTOMERS.name).count(),
        tables.read(get_quarantine_table_name(CUSTOMERS)).count(),
    ) == (3, 0)


def test_rows_with_skewed_id_are_quarantined_exactly_once(
    spark, tmp_path, large_table_plans
):
    row_count = 3 * ROWS_PER_SALT_BUCKET
    source = write_source(
        tmp_path,
        **with_extra_rows(
            raw_transactions=[("n/a", f"S{n}", None, None) for n in range(row_count)]
        ),
    )
    assert_rows(
        reload_with_quarantine(spark, source)
        .filter("entity = 'transactions'")
        .drop("entity"),
        [("bad_value", 0), ("duplicate", 1), ("bad_key", row_count), ("loaded", 10)],
    )
