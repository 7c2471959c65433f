"""Test that incremental loads match a full recomputation regardless of batching, arrival order or replays."""

from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from submart.cleaning.ledger import Ledger
from submart.cleaning.tables import CleanTables
from submart.functions.money import Basis
from submart.incremental.arrivals import take_new_deliveries
from submart.incremental.history import customer_history, subscription_history
from submart.incremental.records import (
    merge_customer_changes,
    merge_subscription_changes,
    rejects_table_name,
)
from submart.incremental.refresh import (
    LTV,
    MART,
    dq_issue_changes,
    ltv_late_payment_refresh,
    mart_incremental_refresh,
)
from submart.incremental.restatement import mrr_restatement
from submart.incremental.transactions import FEED_QUARANTINE, merge_transaction_feed
from submart.periods import DELIVERY_DAY, EXTRACT_DAY
from submart.reports.lifetime_value import compute_lifetime_value
from submart.reports.mart import build_sales_mart
from submart.schemas import CUSTOMERS
from submart.sinks.tables import TableSet
from tests.comparing import assert_rows, assert_tables_equal, run_reference_query
from tests.small_business import with_extra_rows
from tests.sources import deliver, parse_utc_timestamp, write_source


@pytest.fixture
def run_piecemeal(spark, instalments, target) -> Callable:
    """Run a job on a third of the batches, then on all of them, then assert that a rerun writes no rows."""

    def count_written_rows() -> int:
        return sum(
            pq.read_metadata(file).num_rows for file in Path(target).rglob("*.parquet")
        )

    def run(job: Callable) -> DataFrame:
        for batch_count in (1, 2, 0):
            instalments.deliver(batch_count)
            previous_count = count_written_rows()
            result_df = job(spark, instalments.source, target)
        assert count_written_rows() == previous_count
        return result_df

    return run


def build_reference_ledger(spark, source: str, *query_names: str) -> Ledger:
    return Ledger.of(
        CleanTables(
            *(
                spark.createDataFrame(run_reference_query(name, source))
                for name in query_names
            )
        )
    )


@pytest.mark.parametrize(
    "job",
    [
        merge_customer_changes,
        merge_subscription_changes,
        customer_history,
        subscription_history,
    ],
)
def test_cdc_merges_and_scd2_histories_match_reference(run_piecemeal, instalments, job):
    assert_tables_equal(
        run_piecemeal(job), run_reference_query(job.__name__, instalments.source)
    )


def test_reads_only_new_and_overwritten_files(spark, tmp_path, target):
    def ingest_change_ids() -> list[int]:
        tables = TableSet(spark, target)
        with tables.next_release():
            return sorted(
                row.change_id
                for row in take_new_deliveries(tables, source, CUSTOMERS).collect()
            )

    changes = [
        (n, parse_utc_timestamp("2026-07-01"), "delete", "K1", None, None, None)
        for n in range(3)
    ]
    source = write_source(tmp_path / "a source", raw_customer_changes=changes[:1])
    assert ingest_change_ids() == [0]
    deliver(source, "raw_customer_changes", changes[1:])
    assert (ingest_change_ids(), ingest_change_ids()) == ([1, 2], [])
    changes_dir = Path(source) / "raw_customer_changes.parquet"
    pq.write_table(pq.read_table(changes_dir), changes_dir / "part-000.parquet")
    assert (ingest_change_ids(), ingest_change_ids()) == ([0, 1, 2], [])


def test_transaction_merge_matches_reference(spark, run_piecemeal, instalments, target):
    rerun_df = run_piecemeal(merge_transaction_feed)
    assert_tables_equal(
        rerun_df.drop("action"),
        run_reference_query("merged_transactions", instalments.source),
    )
    assert_rows(rerun_df.select("action").distinct(), [("kept",)])
    assert_tables_equal(
        TableSet(spark, target).read(FEED_QUARANTINE),
        run_reference_query("feed_quarantine", instalments.source),
    )


def test_transaction_merge_finds_partitions_for_boundary_and_null_dates(
    spark, tmp_path
):
    tx_dates = ["0001-01-01", "1582-10-10", "9999-12-31", None]
    source = write_source(
        tmp_path,
        raw_transactions=[("t2", "A", tx_date, "Success") for tx_date in tx_dates],
        raw_transaction_feed=[
            (n, parse_utc_timestamp("2026-07-01"), "t1", "A", tx_date, "Success")
            for n, tx_date in enumerate(tx_dates)
        ],
    )
    assert_rows(
        merge_transaction_feed(spark, source).select("tx_id", "action"),
        [("t1", "replaced")] * len(tx_dates),
    )


def test_mrr_restatement_matches_full_recomputation(spark, run_piecemeal, instalments):
    rerun_df = run_piecemeal(mrr_restatement)
    expected_df = spark.createDataFrame(
        run_reference_query("mrr_restatement", instalments.source)
    )
    assert_tables_equal(
        *(
            df.select("month_start", "mrr_after").filter("mrr_after <> 0")
            for df in (rerun_df, expected_df)
        )
    )
    assert_rows(rerun_df.select("difference").distinct(), [(0,)])


def test_mart_refresh_matches_full_recomputation(
    spark, run_piecemeal, instalments, target
):
    assert run_piecemeal(mart_incremental_refresh).isEmpty()
    query_names = (
        "merge_customer_changes",
        "merge_subscription_changes",
        "merged_transactions",
    )
    expected_df = build_sales_mart(
        build_reference_ledger(spark, instalments.source, *query_names), DELIVERY_DAY
    )
    assert_tables_equal(TableSet(spark, target).read(MART), expected_df)


def test_ltv_refresh_matches_full_recomputation(
    spark, run_piecemeal, instalments, target
):
    assert run_piecemeal(ltv_late_payment_refresh).isEmpty()
    query_names = ("clean_customers", "clean_subscriptions", "merged_transactions")
    expected_df = compute_lifetime_value(
        build_reference_ledger(spark, instalments.source, *query_names),
        Basis.CASH,
        EXTRACT_DAY,
    )
    assert_tables_equal(TableSet(spark, target).read(LTV), expected_df)


def test_late_arriving_update_does_not_restore_deleted_customer(
    spark, tmp_path, target
):
    delete_event = (
        2,
        parse_utc_timestamp("2026-07-02"),
        "delete",
        "K1",
        None,
        None,
        None,
    )
    null_key_event = (
        3,
        parse_utc_timestamp("2026-07-03"),
        "update",
        None,
        "Nobody",
        None,
        None,
    )
    source = write_source(
        tmp_path / "source",
        **with_extra_rows(raw_customer_changes=[delete_event, null_key_event])
    )
    merge_customer_changes(spark, source, target)
    deliver(
        source,
        "raw_customer_changes",
        [(9, parse_utc_timestamp("2026-07-01"), "update", "K1", "Kestrel", None, None)],
    )
    assert_rows(
        merge_customer_changes(spark, source, target).select("customer_id"),
        [("K2",), ("K3",)],
    )
    assert_rows(
        TableSet(spark, target).read(rejects_table_name(CUSTOMERS)), [null_key_event]
    )


def test_resolved_issue_stays_in_history_and_can_reopen(spark, tmp_path, target):
    def refresh_issue_states() -> DataFrame:
        return (
            dq_issue_changes(spark, source, target)
            .filter("sub_id IN ('D', 'E')")
            .select("sub_id", "state")
        )

    insert_event = (
        1,
        parse_utc_timestamp("2026-07-01"),
        "insert",
        "K9",
        "Found at Last",
        None,
        None,
    )
    source = write_source(
        tmp_path / "source", **with_extra_rows(raw_customer_changes=[insert_event])
    )
    for _ in range(2):
        assert_rows(refresh_issue_states(), [("D", "resolved"), ("E", "open")])
    deliver(
        source,
        "raw_customer_changes",
        [(2, parse_utc_timestamp("2026-07-02"), "delete", "K9", None, None, None)],
    )
    assert_rows(refresh_issue_states(), [("D", "new"), ("E", "open")])
