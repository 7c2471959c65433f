"""Tests for warehouse loads: validation, reader isolation and file layout."""

from datetime import date

import pytest

from submart.cleaning.ledger import Ledger
from submart.plans.checks import run_checks
from submart.plans.drills import interrupt_load, reload_stops_on_bad_delivery
from submart.plans.listings import (
    LISTING_ORDER,
    listing_of,
    transactions_ordered_listing,
)
from submart.plans.loads import REBUILD, RELOAD, dm_sales_performance, load
from submart.plans.warehouse import (
    KEPT_TRANSACTIONS,
    LTV,
    MART,
    MRR,
    PUBLIC_NAMES,
    VIEW_SOURCES,
    Warehouse,
    get_release_table_name,
)
from submart.quality import acceptance
from submart.quality.blockers import LoadValidationError
from submart.quality.issues import ISSUE_LOG
from submart.reports.mart import DURATION, PAYMENTS, build_sales_mart
from submart.sinks.errors import InvalidTargetError
from submart.sources.raw import read_raw
from tests.comparing import (
    assert_rows,
    assert_tables_equal,
    read_in_file_order,
    get_query_plan,
    rows_of,
)
from tests.small_business import AS_OF, with_extra_rows
from tests.sources import create_dataframe, write_source

EXTRA_PAYMENT = ("pay-700", "F", "2025-02-02", "Success")

# Deliberately invalid rows that a strict load must reject, each paired with the blocker it must report.
DATA_QUALITY_CASES = [
    (("K4", "Late", "Norland", ""), ("customers", "signup_date", "bad_date", "", 1)),
    (
        (" K1", "Kestrel Press", "Norland", "2024-12-20"),
        ("customers", "customer_id", "repeated_key", "K1", 2),
    ),
    (
        ("G", "K1", "Monthly", None, None, "1,200"),
        ("subscriptions", "amount", "bad_amount", "1,200", 1),
    ),
    (
        (None, "K1", "Monthly", None, None, None),
        ("subscriptions", "sub_id", "null_key", None, 1),
    ),
    (
        ("9" * 19, "A", None, "Failed"),
        ("transactions", "tx_id", "number_too_large", "9" * 19, 1),
    ),
    (
        ("pay-100", "F", None, "Failed"),
        ("transactions", "tx_id", "repeated_key", "pay-100", 2),
    ),
]


@pytest.fixture
def raw_with(spark, tmp_path_factory):
    return lambda **extra_rows: read_raw(
        spark,
        write_source(
            tmp_path_factory.mktemp("source"), **with_extra_rows(**extra_rows)
        ),
    )


@pytest.fixture(scope="module")
def in_service(spark, small_source) -> Warehouse:
    """A loaded warehouse shared by tests that must leave it unchanged."""
    warehouse = Warehouse(spark)
    load(warehouse, read_raw(spark, small_source), RELOAD, AS_OF)
    return warehouse


def count_payments(warehouse: Warehouse, sub_id: str) -> int:
    """Return a subscription's payment count by querying the public mart view with SQL."""
    query = (
        f"SELECT {PAYMENTS} FROM {warehouse.schema.qualified(MART)} WHERE sub_id = ?"
    )
    return warehouse.spark.sql(query, [sub_id]).first()[0]


def assert_warehouse_unchanged(warehouse: Warehouse) -> None:
    table_names = {
        table.name
        for table in warehouse.spark.catalog.listTables(warehouse.schema.name)
    }
    assert table_names == {
        *PUBLIC_NAMES,
        *(get_release_table_name(name, 1) for name in VIEW_SOURCES),
    }
    assert warehouse.published().release == 1
    assert count_payments(warehouse, "F") == 1


@pytest.mark.parametrize(
    ("row", "blocker"),
    DATA_QUALITY_CASES,
    ids=["-".join(blocker[1:3]) for _, blocker in DATA_QUALITY_CASES],
)
def test_strict_load_reports_blocker_and_leaves_warehouse_unchanged(
    in_service, raw_with, row, blocker
):
    with pytest.raises(
        LoadValidationError, match=f"{blocker[0]}.{blocker[1]}"
    ) as exc_info:
        load(in_service, raw_with(**{f"raw_{blocker[0]}": [row]}), RELOAD, AS_OF)
    assert exc_info.value.blockers == [blocker]
    assert_warehouse_unchanged(in_service)


@pytest.mark.parametrize("after", ["customers", LTV])
def test_interrupted_load_preserves_previous_release(in_service, raw_with, after):
    superseded_before = in_service.published().superseded()
    interrupt_load(in_service, raw_with(raw_transactions=[EXTRA_PAYMENT]), AS_OF, after)
    assert len(in_service.published().superseded()) > len(superseded_before)
    assert_warehouse_unchanged(in_service)


def test_reads_and_checks_leave_warehouse_unchanged(spark, in_service, empty_source):
    assert dm_sales_performance(spark, empty_source, in_service.target).count() == 6
    assert run_checks(in_service, probe="B")[-1] == (
        acceptance.OVERALL,
        acceptance.FAIL,
        "5 of 6 checks passed",
    )
    assert_warehouse_unchanged(in_service)


def test_rejects_schema_owned_by_another_target(spark, in_service, target):
    with pytest.raises(InvalidTargetError, match="Name another schema"):
        Warehouse(spark, target, in_service.schema.name)


def test_reading_empty_target_raises(spark, target):
    with pytest.raises(InvalidTargetError, match="No warehouse"):
        Warehouse(spark, target).read(MART)


def test_mart_view_matches_dataframe_report(spark, awkward_source, target):
    view_df = dm_sales_performance(spark, awkward_source, target, AS_OF)
    assert_tables_equal(
        view_df, build_sales_mart(Ledger.of(Warehouse(spark, target).tables()), AS_OF)
    )


def test_mart_view_joins_transactions_without_shuffling_them(
    in_service, large_table_plans
):
    plan = get_query_plan(in_service.read(MART))
    assert "hashpartitioning(customer_id" in plan
    assert "hashpartitioning(sub_id" not in plan


def test_table_union_is_correct_with_default_spark_settings(
    spark, in_service, settings
):
    settings({"spark.sql.unionOutputPartitioning": "true"})
    schema = in_service.schema.name
    ids_df = spark.sql(
        f"SELECT sub_id FROM {schema}.subscriptions UNION SELECT sub_id FROM {schema}.transactions_clean"
    )
    assert_rows(ids_df, [(sub_id,) for sub_id in "ABCDEFZ"])


def test_reload_with_more_buckets_preserves_tables_and_refreshes_view(
    spark, target, raw_with, monkeypatch
):
    warehouse = Warehouse(spark, target)
    other_warehouse = Warehouse(spark, target, "another_catalog_entry")
    load(warehouse, raw_with(), RELOAD, AS_OF)
    ((initial_created_at,),) = rows_of(
        other_warehouse.read(ISSUE_LOG).select("created_at").distinct()
    )
    spark.sql(
        f"ALTER TABLE {warehouse.schema.qualified(KEPT_TRANSACTIONS)} SET TBLPROPERTIES (steward = 'finance')"
    )

    monkeypatch.setattr("submart.plans.loads.ROWS_PER_BUCKET", 2)
    load(warehouse, raw_with(raw_transactions=[EXTRA_PAYMENT]), RELOAD)
    assert (
        warehouse.schema.describe(get_release_table_name(KEPT_TRANSACTIONS, 2))[
            "num_buckets"
        ]
        == 8
    )
    assert warehouse.schema.properties(KEPT_TRANSACTIONS) == {"steward": "finance"}
    assert count_payments(warehouse, "F") == 2
    ((created_at, issue_count),) = rows_of(
        other_warehouse.read(ISSUE_LOG).groupBy("created_at").count()
    )
    assert created_at > initial_created_at
    assert issue_count == 5
    open_subscription_df = warehouse.read(MART).filter("sub_id = 'B'")
    assert_rows(
        open_subscription_df.selectExpr(f"date_sub(current_date(), {DURATION})"),
        [(date(2025, 2, 3),)],
    )


def test_only_rebuild_replaces_incompatible_tables_and_keeps_their_files(
    spark, tmp_path, target, raw_with
):
    warehouse = Warehouse(spark, target)
    old_table_path = str(tmp_path / "old")
    warehouse.schema.create(warehouse.target)
    spark.range(3).write.saveAsTable(
        warehouse.schema.qualified("customers"), path=old_table_path
    )
    spark.sql(f"CREATE VIEW {warehouse.schema.qualified(MART)} AS SELECT 1 AS one")
    with pytest.raises(InvalidTargetError, match="exists with other columns"):
        load(warehouse, raw_with(), RELOAD, AS_OF)
    assert warehouse.published().release == 0

    load(
        warehouse,
        raw_with(raw_transactions=[("9" * 30, *EXTRA_PAYMENT[1:])]),
        REBUILD,
        AS_OF,
    )
    assert warehouse.read("customers").columns == [
        "customer_id",
        "company_name",
        "country",
        "signup_date",
    ]
    assert count_payments(warehouse, "F") == 2
    assert spark.read.parquet(old_table_path).count() == 3


def test_managed_table_is_never_dropped(spark, target):
    schema = Warehouse(spark, target).schema
    schema.create(target)
    spark.range(3).write.saveAsTable(schema.qualified("customers"))
    with pytest.raises(InvalidTargetError, match="managed table"):
        schema.drop("customers")
    assert spark.table(schema.qualified("customers")).count() == 3


def test_rebuild_writes_sorted_reports_and_listings(
    spark, sample_source, large_table_plans
):
    warehouse = Warehouse(spark)
    load(warehouse, read_raw(spark, sample_source), REBUILD, AS_OF)
    tables = warehouse.published()
    for name, sort_columns in LISTING_ORDER.items():
        rows = read_in_file_order(
            tables.read(name if name in (MRR, LTV) else listing_of(name)), *sort_columns
        )
        assert len(rows) == warehouse.read(name).count()
        assert rows == sorted(
            rows, key=lambda row: [(value is None, value) for value in row]
        )


def test_ordered_listing_is_sorted_by_position_across_files(
    spark, awkward_source, large_table_plans
):
    listing_df = transactions_ordered_listing(spark, awkward_source)
    assert len(listing_df.inputFiles()) > 1
    assert read_in_file_order(listing_df, "position") == [
        (n + 1,) for n in range(listing_df.count())
    ]


def test_valid_batches_are_loaded(spark, tmp_path):
    source = write_source(
        tmp_path, **with_extra_rows(raw_transaction_feed=[(1, None, *EXTRA_PAYMENT)])
    )
    assert_rows(
        reload_stops_on_bad_delivery(spark, source),
        [(1, "loaded", 3, 6, 10, 5), (2, "loaded", 3, 6, 11, 5)],
    )


def test_each_acceptance_check_can_fail(spark, in_service):
    subscriptions_df, transactions_df, issues_df, mart_df, mrr_df = in_service.read_all(
        "subscriptions", KEPT_TRANSACTIONS, ISSUE_LOG, MART, MRR
    )
    checks = [
        acceptance.check_no_duplicates(transactions_df.union(transactions_df)),
        acceptance.check_all_issue_types(issues_df.limit(0)),
        acceptance.check_one_row_per_subscription(mart_df.union(mart_df)),
        acceptance.check_mrr_month_matches(mrr_df, 7),
        acceptance.check_probe_payments(mart_df, subscriptions_df.limit(0)),
        acceptance.check_ltv_non_decreasing(
            create_dataframe(
                spark, [(0, 5), (5, 4)], "previous_ltv int, cumulative_ltv int"
            )
        ),
    ]
    expected_details = [
        "10 duplicate (sub_id,tx_date,status) groups",
        "none",
        "rows=12 distinct_sub_id=6",
    ]
    expected_details += [
        "months with mrr=7: 0",
        None,
        "decrease found",
        "0 of 6 checks passed",
    ]
    assert_rows(
        acceptance.report(checks).drop("check_name"),
        [(acceptance.FAIL, detail) for detail in expected_details],
    )
