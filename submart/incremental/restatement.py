"""Restate stored monthly recurring revenue (MRR) from subscription changes, including months already reported."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from submart.cleaning.tables import clean_subscriptions
from submart.functions.money import zero_if_null, to_money
from submart.functions.months import first_day_of_month, date_to_month_index
from submart.incremental.arrivals import take_new_deliveries
from submart.incremental.records import (
    drop_deleted,
    read_current_records,
    merge_changes,
    seed_records,
)
from submart.operators.compare import join_snapshots
from submart.operators.joins import union_by_name
from submart.operators.spans import compute_monthly_totals
from submart.periods import EXTRACT_DAY
from submart.reports.revenue import SPAN_MEASURES, get_active_spans
from submart.schemas import SUBSCRIPTIONS
from submart.sinks.tables import TableSet

REVENUE = "monthly_revenue"


def open_revenue(stored: TableSet, source: str, as_of: date) -> None:
    """Seed an empty target from the extract, and recompute revenue when the as-of month changes.

    Open subscriptions extend through `as_of`, so the stored totals are only valid for one as-of month.
    """
    if SUBSCRIPTIONS.name not in stored:
        seed_records(stored, clean_subscriptions(stored.spark, source), SUBSCRIPTIONS)
    if stored.notes.get("month") != f"{as_of:%Y-%m}":
        _write_revenue(
            stored,
            get_active_spans(read_current_records(stored, SUBSCRIPTIONS), as_of),
            as_of,
        )
        stored.publish(month=f"{as_of:%Y-%m}")


def restate_revenue(stored: TableSet, changes: DataFrame, as_of: date) -> None:
    """Merge subscription changes, reversing the revenue of the previous versions and adding that of the new ones."""
    applied = merge_changes(stored, changes, SUBSCRIPTIONS)
    if applied.isEmpty():
        return
    new_spans = get_active_spans(drop_deleted(applied, SUBSCRIPTIONS), as_of)
    old_spans = get_active_spans(
        drop_deleted(applied.select("previous.*"), SUBSCRIPTIONS), as_of
    )
    reversals = old_spans.withColumns({name: -col(name) for name in SPAN_MEASURES})
    reported_spans = stored.read(REVENUE).withColumns(
        {"first_month": col("month"), "last_month": col("month")}
    )
    _write_revenue(stored, union_by_name([reported_spans, new_spans, reversals]), as_of)


def _write_revenue(stored: TableSet, spans: DataFrame, as_of: date) -> None:
    monthly_totals = compute_monthly_totals(
        spans, [], SPAN_MEASURES, through=date_to_month_index(as_of)
    )
    report_columns = {
        "month_start": first_day_of_month("month"),
        "mrr": to_money("units"),
    }
    stored.write(
        REVENUE,
        monthly_totals.filter(col("subscriptions") > 0).withColumns(report_columns),
    )


def mrr_restatement(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = EXTRACT_DAY,
) -> DataFrame:
    """Restate the stored MRR from the change log and return each month's value before and after."""
    stored = TableSet(spark, target, job="mrr_restatement")
    open_revenue(stored, source, as_of)
    reported_revenue = stored.read(REVENUE)
    with stored.next_release():
        restate_revenue(
            stored, take_new_deliveries(stored, source, SUBSCRIPTIONS), as_of
        )
    before = zero_if_null("before.units")
    after = zero_if_null("after.units")
    return join_snapshots(
        reported_revenue, stored.read(REVENUE), ["month_start"]
    ).select(
        "month_start",
        to_money(before).alias("mrr_before"),
        to_money(after).alias("mrr_after"),
        to_money(after - before).alias("difference"),
    )
