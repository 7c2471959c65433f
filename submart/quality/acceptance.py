"""The six acceptance checks on a loaded warehouse. Each gives one row; a failure is a row, not an error."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_sort,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    format_string,
    grouping,
    lit,
    size,
    when,
)

from submart.functions.money import is_annual
from submart.operators.joins import union_by_name
from submart.quality.issues import ISSUE_TYPES
from submart.schemas import PAYMENT_ORDER

PASS, FAIL, OVERALL = "PASS", "FAIL", "OVERALL"

# The checks' names and the wording of their details, which monitoring matches on.
NO_DUPLICATES = (
    "no_duplicates_tx_clean",
    "%d duplicate (sub_id,tx_date,status) groups",
)
ALL_ISSUE_TYPES = ("dq_issues_all_four_types", "%s")
ONE_ROW_PER_SUBSCRIPTION = ("dm_one_row_per_sub_id", "rows=%d distinct_sub_id=%d")
MRR_MONTH_MATCHES = ("mrr_s1_annual_100_per_month", "months with mrr=%s: %d")
PROBE_PAYMENTS = (
    "s1_total_success_excludes_failed_refunded",
    "s1 total_successful_payments=%d",
)
LTV_NON_DECREASING = ("cumulative_ltv_non_decreasing", "%s")


def check_no_duplicates(transactions: DataFrame) -> DataFrame:
    repeated = transactions.groupBy(*PAYMENT_ORDER).count().filter(col("count") > 1)
    return _build_check_result(repeated, NO_DUPLICATES, count("*") == 0, count("*"))


def check_all_issue_types(
    issues: DataFrame, required: Sequence[str] = ISSUE_TYPES
) -> DataFrame:
    """Shows that every rule of the quality log fires, so it passes only on data with all four faults."""
    present = array_sort(collect_set("issue_type"))
    complete = size(array_except(lit(list(required)), present)) == 0
    listed = when(size(present) > 0, array_join(present, ",")).otherwise("none")
    return _build_check_result(
        issues.select("issue_type").distinct(), ALL_ISSUE_TYPES, complete, listed
    )


def check_one_row_per_subscription(mart: DataFrame) -> DataFrame:
    rows = count("*")
    ids = count_distinct("sub_id")
    return _build_check_result(mart, ONE_ROW_PER_SUBSCRIPTION, rows == ids, rows, ids)


def check_mrr_month_matches(mrr: DataFrame, value: int = 100) -> DataFrame:
    """Whether some month's total is `value`: the twelfth of a known annual plan, on acceptance data."""
    months = count_if(col("mrr") == value)
    return _build_check_result(
        mrr, MRR_MONTH_MATCHES, months > 0, lit(str(value)), months
    )


def check_probe_payments(
    mart: DataFrame,
    subscriptions: DataFrame,
    probe: str | None = None,
    expected: int = 1,
) -> DataFrame:
    """Whether the mart counts `expected` payments for `probe`: by default the first annual subscription."""
    if probe is None:
        (probe,) = subscriptions.filter(is_annual()).agg(F.min("sub_id")).first()
    # As a constant, the id narrows the view's scans to one bucket.
    probed = mart.filter(col("sub_id") == lit(probe))
    payments = F.max("total_successful_payments")
    return _build_check_result(probed, PROBE_PAYMENTS, payments == expected, payments)


def check_ltv_non_decreasing(steps: DataFrame) -> DataFrame:
    """Takes months with their `cumulative_ltv` and `previous_ltv`. Those without a payment need not be among them."""
    steady = count_if(col("cumulative_ltv") < col("previous_ltv")) == 0
    return _build_check_result(
        steps,
        LTV_NON_DECREASING,
        steady,
        when(steady, "OK").otherwise("decrease found"),
    )


def report(checks: Sequence[DataFrame]) -> DataFrame:
    """The checks' rows and an overall verdict. A rollup gives both, so that no check runs twice."""
    overall = grouping("check_name") == 1
    passed = count_if(col("status") == PASS)
    tally = format_string(f"%d of {len(checks)} checks passed", passed)
    return (
        union_by_name(checks)
        .rollup("check_name")
        .agg(
            when(passed == count("*"), PASS).otherwise(FAIL).alias("status"),
            when(overall, tally).otherwise(F.max("details")).alias("details"),
        )
        .fillna({"check_name": OVERALL})
    )


def _build_check_result(
    rows: DataFrame, check: tuple[str, str], holds: Column, *figures: Column
) -> DataFrame:
    """Aggregate `rows` into one report row. The details are null if the first figure is."""
    name, wording = check
    return rows.agg(
        lit(name).alias("check_name"),
        when(holds, PASS).otherwise(FAIL).alias("status"),
        when(figures[0].isNotNull(), format_string(wording, *figures)).alias("details"),
    )
