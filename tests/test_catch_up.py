"""Tests that each incremental load matches a full recompute over the data received so far."""

from datetime import date

import pytest

from submart.plans.audit import audit_reports
from submart.plans.catch_up import run_incremental_load, warehouse_catch_up
from submart.plans.loads import LoadPlan, load
from submart.plans.warehouse import CLEAN_TABLES, Warehouse
from submart.quality.issues import ISSUE_LOG, LOG_COLUMNS, find_issues
from submart.schemas import ENTITIES
from submart.sources.raw import read_raw
from tests import awkward
from tests.comparing import assert_rows, assert_tables_equal, run_reference_query
from tests.crashes import Crash, crashing
from tests.sources import IncrementalSource, parse_utc_timestamp, write_source

MERGE_QUERIES = (
    "merge_customer_changes",
    "merge_subscription_changes",
    "merged_transactions",
)


def assert_matches_full_recompute(warehouse: Warehouse, source: str) -> None:
    for df, query_name in zip(warehouse.read_all(*CLEAN_TABLES), MERGE_QUERIES):
        assert_tables_equal(
            df, run_reference_query(query_name, source).select(df.columns)
        )
    assert_tables_equal(
        warehouse.published().read("feed_quarantine"),
        run_reference_query("feed_quarantine", source),
    )
    assert_tables_equal(
        warehouse.read(ISSUE_LOG).select(*LOG_COLUMNS),
        find_issues(warehouse.tables()).select(*LOG_COLUMNS),
    )
    assert_rows(audit_reports(warehouse).select("status").distinct(), [("PASS",)])


def test_incremental_load_handles_late_files_pending_rows_crash_and_rerun(
    spark, tmp_path
):
    tables = awkward.tables(seed=3)
    warehouse = Warehouse(spark)
    incremental_source = IncrementalSource(tmp_path / "source", tables)
    feed_dates = sorted(row[1].date() for row in tables["raw_transaction_feed"])
    cutoff_date = feed_dates[len(feed_dates) // 2]
    feed_tables = {entity.delivery_table for entity in ENTITIES}
    tables_at_cutoff = tables | {
        name: [row for row in tables[name] if row[1].date() <= cutoff_date]
        for name in feed_tables
    }
    assert tables_at_cutoff != tables
    load(
        warehouse,
        read_raw(spark, incremental_source.source),
        LoadPlan(strict=False, derived=()),
    )

    incremental_source.deliver(1)
    run_incremental_load(warehouse, incremental_source.source, cutoff_date)
    incremental_source.deliver(2)
    with pytest.raises(Crash), crashing(at_release=3):
        run_incremental_load(warehouse, incremental_source.source, cutoff_date)
    for _ in range(2):
        run_incremental_load(warehouse, incremental_source.source, cutoff_date)
        assert warehouse.published().release == 3
    assert_matches_full_recompute(
        warehouse, write_source(tmp_path / "so far", **tables_at_cutoff)
    )

    run_incremental_load(
        warehouse, incremental_source.source, cutoff_date, everything=True
    )
    assert_matches_full_recompute(warehouse, incremental_source.source)


def test_price_change_applies_retroactively_once_loaded(spark, tmp_path):
    sub_fields = ("A", "K1", "Monthly", "2026-06-01", None)
    source = write_source(
        tmp_path,
        raw_customers=[("K1", None, None, "2026-06-01")],
        raw_subscriptions=[(*sub_fields, "10")],
        raw_subscription_changes=[
            (1, parse_utc_timestamp("2026-11-01"), "update", *sub_fields, "20")
        ],
        raw_transaction_feed=[
            (
                1,
                parse_utc_timestamp("2026-08-31T23:59"),
                "t1",
                "A",
                "2026-07-01",
                "Success",
            )
        ],
    )
    august = date(2026, 8, 31)
    september = date(2026, 9, 30)
    assert_rows(
        warehouse_catch_up(spark, source, months=2).filter("object IN ('mrr', 'ltv')"),
        [
            (august, "mrr", 3, 30),
            (august, "ltv", 3, 10),
            (september, "mrr", 4, 80),
            (september, "ltv", 4, 20),
        ],
    )
