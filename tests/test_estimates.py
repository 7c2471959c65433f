"""Tests for sketch-based estimates against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import pytest

from submart.functions.months import date_to_month_index
from submart.reports.estimates import (
    PAYER_SKETCHES,
    QUANTILES,
    approx_heavy_subscriptions,
    approx_ltv_quantiles,
    approx_paying_customers,
    estimate_payers_between,
)
from submart.sinks.tables import TableSet
from tests.comparing import assert_tables_equal, rows_of, run_reference_query


@pytest.fixture(params=["awkward", "large"])
def source(request) -> str:
    """Return the source path. The large source has more keys than the sketches can represent exactly."""
    return request.getfixturevalue(f"{request.param}_source")


def test_paying_customer_estimates_are_within_five_percent(spark, source, target):
    def expected_payer_count(start_month: int, end_month: int):
        count = len(
            set().union(
                *(
                    payers[month]
                    for month in payers
                    if start_month <= month <= end_month
                )
            )
        )
        return pytest.approx(count, rel=0.05, abs=2)

    payers = defaultdict(set)
    payments = run_reference_query("priced_payments", source)
    for month, customer_id in rows_of(
        payments.select(["month_start", "customer_id"]).drop_null()
    ):
        payers[date_to_month_index(month)].add(customer_id)
    estimates = rows_of(approx_paying_customers(spark, source, target))
    assert {date_to_month_index(month): counts for month, *counts in estimates} == {
        month: [
            expected_payer_count(month, month),
            expected_payer_count(month - 11, month),
        ]
        for month in payers
    }
    start_date = date(2025, 11, 15)
    end_date = date(2026, 3, 2)
    ((range_estimate,),) = rows_of(
        estimate_payers_between(
            TableSet(spark, target).read(PAYER_SKETCHES), start_date, end_date
        )
    )
    assert range_estimate == expected_payer_count(
        date_to_month_index(start_date), date_to_month_index(end_date)
    )


def test_paying_customer_estimates_are_independent_of_partitioning(
    spark, large_source, large_table_plans, settings
):
    baseline = approx_paying_customers(spark, large_source).toArrow()
    settings({"spark.sql.shuffle.partitions": "5"})
    assert_tables_equal(approx_paying_customers(spark, large_source), baseline)


def test_quantiles_are_observed_values_within_one_percent_rank_error(spark, source):
    ltvs_by_country = defaultdict(list)
    for country, ltv in rows_of(
        run_reference_query("customer_values", source)
        .select(["country", "ltv"])
        .sort_by("ltv")
    ):
        ltvs_by_country[country].append(ltv)
    estimates = rows_of(approx_ltv_quantiles(spark, source))
    assert Counter(row[:2] for row in estimates) == Counter(
        (country, len(ltvs)) for country, ltvs in ltvs_by_country.items()
    )
    for country, num_customers, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip(QUANTILES.values(), quantiles, strict=True):
            assert estimate in ltvs_by_country[country]
            assert (
                bisect_left(ltvs_by_country[country], estimate)
                <= (probability + 0.01) * num_customers
            )
            assert (
                bisect_right(ltvs_by_country[country], estimate)
                >= (probability - 0.01) * num_customers
            )


def test_finds_all_heavy_hitters_and_excludes_infrequent_subscriptions(spark, source):
    tx_counts = Counter(
        run_reference_query("typed_transactions", source)["sub_id"]
        .drop_null()
        .to_pylist()
    )
    total = tx_counts.total()
    heavy_hitters = rows_of(approx_heavy_subscriptions(spark, source))
    assert {
        sub_id for sub_id, count in tx_counts.items() if count >= 0.001 * total
    } <= {row[0] for row in heavy_hitters}
    for sub_id, estimate, total_rows in heavy_hitters:
        assert total_rows == total
        assert tx_counts[sub_id] >= 0.0005 * total >= abs(estimate - tx_counts[sub_id])


@pytest.mark.parametrize(
    "query", [approx_paying_customers, approx_ltv_quantiles, approx_heavy_subscriptions]
)
def test_empty_input_returns_no_rows(spark, empty_source, query):
    assert query(spark, empty_source).collect() == []
