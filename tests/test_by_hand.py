"""Tests for business rules against hand-calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest

from submart.cleaning.tables import (
    clean_customers,
    transactions_clean,
    transactions_clean_lexical,
)
from submart.incremental.history import subscription_change_digest
from submart.plans.checks import qa_report
from submart.plans.loads import dm_sales_performance
from submart.quality.audits import ltv_spend_reconciliation, qa_mrr_contribution
from submart.quality.issues import dq_issues
from submart.reports.billing import arrears_ageing, deferred_revenue
from submart.reports.lifetime_value import ltv_cash, ltv_equivalent
from submart.reports.revenue import mrr_monthly
from tests.comparing import assert_rows, rows_of
from tests.small_business import AS_OF
from tests.sources import parse_utc_timestamp, write_source


def month(year_month: str) -> date:
    return date.fromisoformat(f"{year_month}-01")


def test_customers_are_trimmed_and_cast(spark, small_source):
    assert_rows(
        clean_customers(spark, small_source),
        [
            ("K1", "Kestrel Press", "Norland", date(2024, 12, 20)),
            ("K2", "Marrow & Vine", "Sudria", date(2025, 2, 3)),
            ("K3", "Quiet Harbour", None, date(2025, 3, 31)),
        ],
    )


@pytest.mark.parametrize(
    ("query", "kept"),
    [(transactions_clean, "pay-99"), (transactions_clean_lexical, "pay-210")],
)
def test_numeric_and_lexical_id_ordering_keep_different_duplicates(
    spark, small_source, query, kept
):
    ids = [tx_id for tx_id, *_ in rows_of(query(spark, small_source))]
    assert len(ids) == 10
    assert {"pay-99", "pay-210"} & set(ids) == {kept}


def test_logs_data_quality_issues(spark, small_source):
    assert_rows(
        dq_issues(spark, small_source),
        [
            (
                "subscription_end_before_start",
                "C",
                None,
                None,
                "end_date 2025-03-05 < start_date 2025-03-20",
            ),
            (
                "subscription_end_before_start",
                "E",
                None,
                None,
                "end_date 2025-01-10 < start_date 2025-02-10",
            ),
            (
                "subscription_missing_customer",
                "D",
                "K9",
                None,
                "customer_id not in customers",
            ),
            (
                "tx_missing_subscription",
                "Z",
                None,
                "pay-500",
                "sub_id not in subscriptions",
            ),
            (
                "tx_outside_subscription_period",
                "C",
                None,
                "pay-330",
                "tx_date 2025-03-20 outside sub period",
            ),
        ],
    )


def test_mart_counts_successful_payments_in_period_regardless_of_as_of_date(
    spark, small_source
):
    assert_rows(
        dm_sales_performance(spark, small_source, as_of=AS_OF),
        [
            ("A", "Kestrel Press", "Norland", 364, 1),
            ("B", "Marrow & Vine", "Sudria", 66, 3),
            ("C", "Marrow & Vine", "Sudria", -15, 0),
            ("D", None, None, 27, 0),
            ("E", "Kestrel Press", "Norland", -31, 0),
            ("F", "Kestrel Press", "Norland", 364, 1),
        ],
    )


def test_mrr_does_not_prorate_partial_months(spark, small_source):
    expected = {
        "2024-11": "83.3333",
        "2024-12": "83.3333",
        "2025-01": "195.8333",
        "2025-02": "241.3433",
        "2025-03": "258.8433",
        "2025-04": "228.8433",
        **{f"2025-{month_num:02d}": "183.3333" for month_num in range(5, 12)},
        "2025-12": "100",
    }
    assert_rows(
        mrr_monthly(spark, small_source, AS_OF),
        [(month(m), Decimal(mrr)) for m, mrr in expected.items()],
    )


def test_annual_plan_mrr_is_summed_before_rounding(spark, tmp_path):
    annual_rows = [
        (f"S{n}", "K1", "Annual", "2025-01-01", "2025-01-31", "100") for n in range(12)
    ]
    null_price_rows = [("S99", "K1", "Monthly", "2025-03-01", "2025-03-31", None)]
    source = write_source(tmp_path, raw_subscriptions=annual_rows + null_price_rows)
    assert_rows(
        mrr_monthly(spark, source),
        [(month("2025-01"), Decimal(100)), (month("2025-03"), None)],
    )


@pytest.mark.parametrize(
    ("query", "annual"), [(ltv_cash, "1200"), (ltv_equivalent, "100")]
)
def test_ltv_spans_signup_month_to_as_of_month(spark, small_source, query, annual):
    expected = [
        ("K1", "2024-12", "0", "0"),
        ("K1", "2025-01", annual, annual),
        *(("K1", f"2025-0{month_num}", "0", annual) for month_num in (2, 3, 4)),
        ("K2", "2025-02", "45.51", "45.51"),
        ("K2", "2025-03", "75.51", "121.02"),
        ("K2", "2025-04", "0", "121.02"),
        ("K3", "2025-03", "0", "0"),
        ("K3", "2025-04", "0", "0"),
    ]
    assert_rows(
        query(spark, small_source, AS_OF).drop("company_name"),
        [
            (customer_id, month(m), Decimal(spend), Decimal(ltv))
            for customer_id, m, spend, ltv in expected
        ],
    )


def test_ltv_reconciliation_accounts_for_every_payment(spark, small_source):
    assert_rows(
        ltv_spend_reconciliation(spark, small_source, AS_OF)
        .groupBy("bucket")
        .sum("payments", "spend"),
        [
            ("in_ltv", 4, Decimal("1321.02")),
            ("before_signup", 1, Decimal(1000)),
            ("after_as_of", 1, Decimal("45.51")),
            ("no_subscription", 1, Decimal(0)),
        ],
    )


def test_annual_term_starting_mid_month_is_recognised_in_thirteen_months(
    spark, small_source
):
    assert_rows(
        qa_mrr_contribution(spark, small_source, AS_OF).select(
            "sub_id", "months", "excess", "status"
        ),
        [("A", 13, Decimal("83.3333"), "FAIL"), ("F", 12, Decimal(0), "PASS")],
    )


def test_arrears_start_at_first_unpaid_due_date(spark, small_source):
    assert_rows(
        arrears_ageing(spark, small_source, AS_OF),
        [("B", "K2", date(2025, 3, 6), 7, "0-30", 1, Decimal("45.51"))],
    )


def test_annual_payments_are_recognised_evenly_over_twelve_months(spark, small_source):
    expected = {
        "2024-11": ("0", "1000", "83.3333", "916.6667"),
        "2024-12": ("916.6667", "0", "83.3333", "833.3333"),
        "2025-01": ("833.3333", "1200", "183.3333", "1850"),
        "2025-02": ("1850", "0", "183.3333", "1666.6667"),
        "2025-03": ("1666.6667", "0", "183.3333", "1483.3333"),
        "2025-04": ("1483.3333", "0", "183.3333", "1300"),
    }
    rows = [
        (month(m), *map(Decimal, amounts), 0, Decimal(closing))
        for m, (*amounts, closing) in expected.items()
    ]
    assert_rows(deferred_revenue(spark, small_source, AS_OF), rows)


def test_payment_after_missed_months_settles_only_oldest_invoice(spark, tmp_path):
    source = write_source(
        tmp_path,
        raw_subscriptions=[("M", "K1", "Monthly", "2025-01-01", None, "100")],
        raw_transactions=[("t1", "M", "2025-05-02", "Success")],
    )
    expected_row = ("M", "K1", date(2025, 5, 2), 134, "over 90", 5, 500)
    assert_rows(arrears_ageing(spark, source, date(2025, 6, 15)), [expected_row])


def test_refund_releases_remaining_deferred_revenue(spark, tmp_path):
    source = write_source(
        tmp_path,
        raw_subscriptions=[
            ("X", "K1", "Annual", None, None, "1200"),
            ("Y", "K1", "Annual", None, None, "120"),
        ],
        raw_transactions=[
            ("t1", "X", "2025-01-01", "Success"),
            ("t2", "X", "2025-01-20", "Refunded"),
            ("t3", "Y", "2025-01-02", "Refunded"),  # before any payment
            ("t4", "Y", "2025-01-05", "Success"),
            ("t5", "Y", "2025-03-01", "Refunded"),
            ("t6", "Y", "2025-04-01", "Refunded"),  # second refund of the same payment
        ],
    )
    expected = [
        (0, 1320, 10, 1200, 110),
        (110, 0, 10, 0, 100),
        (100, 0, 0, 100, 0),
        (0, 0, 0, 0, 0),
    ]
    assert_rows(
        deferred_revenue(spark, source, AS_OF),
        [(date(2025, n, 1), *row) for n, row in enumerate(expected, 1)],
    )


def test_fixed_term_ended_early_is_classified_as_cancelled(spark, tmp_path):
    sub_fields = ("F", "K1", "Annual", "2026-01-01")
    source = write_source(
        tmp_path,
        raw_subscriptions=[(*sub_fields, "2026-12-31", "1200")],
        raw_subscription_changes=[
            (
                1,
                parse_utc_timestamp("2026-07-01"),
                "update",
                *sub_fields,
                "2026-07-02",
                "1200",
            ),
            (
                2,
                parse_utc_timestamp("2026-07-02"),
                "update",
                *sub_fields,
                "2026-10-31",
                "1200",
            ),
        ],
    )
    expected = [
        (date(2026, 7, 1), "cancelled", 1, 0),
        (date(2026, 7, 2), "extended", 1, 0),
    ]
    assert_rows(subscription_change_digest(spark, source), expected)


def test_acceptance_report(spark, small_source):
    issue_types = (
        "subscription_end_before_start,subscription_missing_customer,"
        "tx_missing_subscription,tx_outside_subscription_period"
    )
    assert_rows(
        qa_report(spark, small_source, as_of=AS_OF),
        [
            (
                "no_duplicates_tx_clean",
                "PASS",
                "0 duplicate (sub_id,tx_date,status) groups",
            ),
            ("dq_issues_all_four_types", "PASS", issue_types),
            ("dm_one_row_per_sub_id", "PASS", "rows=6 distinct_sub_id=6"),
            ("mrr_s1_annual_100_per_month", "PASS", "months with mrr=100: 1"),
            (
                "s1_total_success_excludes_failed_refunded",
                "PASS",
                "s1 total_successful_payments=1",
            ),
            ("cumulative_ltv_non_decreasing", "PASS", "OK"),
            ("OVERALL", "PASS", "6 of 6 checks passed"),
        ],
    )
