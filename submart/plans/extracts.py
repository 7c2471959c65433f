"""Exports for BI tools: the current extract and month-end snapshots of the sales mart."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit

from submart.cleaning.ledger import Ledger, read_ledger
from submart.functions.money import MONEY_TYPE, Basis, zero_if_null
from submart.functions.months import month_end, date_to_month_index
from submart.operators.joins import union_by_name
from submart.periods import EXTRACT_DAY
from submart.reports.lifetime_value import compute_lifetime_value
from submart.reports.mart import PAYMENTS, build_mart_snapshot, build_sales_mart
from submart.reports.revenue import compute_mrr
from submart.runtime import run_concurrently, disposable_steps, materialize
from submart.sinks.tables import TableSet

MANIFEST = "manifest"
SNAPSHOTS = "mart_snapshots"
SNAPSHOT_DATE = "snapshot_date"


def write_extract(stored: TableSet, ledger: Ledger, as_of: date) -> DataFrame:
    """Replace the extract and return its manifest: the row count and control total read back from each `folder`.

    The manifest is written last, and the target's latest release file points to it. Consumers that start
    from that file never see a partial extract or a stale month from an earlier one.
    """
    mart, mrr, ltv = run_concurrently(
        stored.spark,
        lambda: stored.write("mart", build_sales_mart(ledger, as_of)),
        lambda: stored.write("mrr", compute_mrr(ledger.subscriptions, as_of)),
        lambda: stored.write(
            "ltv",
            compute_lifetime_value(ledger, Basis.CASH, as_of),
            partition_by=["month_start"],
        ),
    )

    def build_manifest_columns(
        dataset: str, total_column: str, *subfolder: Column
    ) -> list[Column]:
        return [
            lit(dataset).alias("dataset"),
            count("*").alias("row_count"),
            zero_if_null(F.sum(total_column)).cast(MONEY_TYPE).alias("total"),
            concat(lit(*stored.locations(dataset)), *subfolder).alias("folder"),
        ]

    partition_path = concat(lit("/month_start="), col("month_start").cast("string"))
    entries = [
        mart.agg(*build_manifest_columns("mart", PAYMENTS)),
        mrr.agg(*build_manifest_columns("mrr", "mrr")),
        ltv.groupBy("month_start").agg(
            *build_manifest_columns("ltv", "cumulative_ltv", partition_path)
        ),
    ]
    manifest = union_by_name(entries).select(
        "dataset", "month_start", "row_count", "total", "folder"
    )
    return stored.write(MANIFEST, manifest.repartition(1))


def get_recent_month_ends(as_of: date, months: int) -> list[date]:
    """Return the latest `months` month-end dates on or before `as_of`."""
    last_month = date_to_month_index(as_of) - (
        month_end(date_to_month_index(as_of)) > as_of
    )
    return [
        month_end(month) for month in range(last_month - months + 1, last_month + 1)
    ]


def backfill_snapshots(
    stored: TableSet, ledger: Ledger, snapshot_dates: Sequence[date], redo: bool = False
) -> None:
    """Write a point-in-time mart snapshot for each date that has none, or for every date if `redo` is set.

    All dates share a single scan of the payments. Each snapshot is published separately, so an
    interrupted run keeps the snapshots it completed.
    """
    pending_dates = [
        day
        for day in snapshot_dates
        if redo or day.isoformat() not in stored.notes.get(SNAPSHOTS, [])
    ]
    if not pending_dates:
        return
    histories = materialize(ledger.with_customers())
    for day in pending_dates:
        snapshot = build_mart_snapshot(histories, day).select(
            lit(day).alias(SNAPSHOT_DATE), "*"
        )
        stored.write_partition(SNAPSHOTS, snapshot, SNAPSHOT_DATE, day.isoformat())
        stored.publish(
            **{SNAPSHOTS: sorted({*stored.notes.get(SNAPSHOTS, []), day.isoformat()})}
        )


def bi_extract_publish(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = EXTRACT_DAY,
) -> DataFrame:
    """Export the mart, recurring revenue and lifetime value for dashboards; return their row counts and totals.

    Lifetime value is partitioned by month, with one manifest row per partition.
    """
    stored = TableSet(spark, target, job="bi_extract_publish")
    with stored.next_release():
        return write_extract(
            stored, read_ledger(spark, source).materialized(), as_of
        ).drop("folder")


def mart_month_end_backfill(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = EXTRACT_DAY,
    months: int = 6,
    redo: bool = False,
) -> DataFrame:
    """Backfill sales mart snapshots for recent month ends so that historical reports do not change.

    A snapshot includes subscriptions started on or before its date, with durations and payments cut off at that date.
    Existing snapshots are skipped unless `redo` is set.
    """
    stored = TableSet(spark, target, job="mart_month_end_backfill")
    snapshot_dates = get_recent_month_ends(as_of, months)
    with disposable_steps(spark):
        backfill_snapshots(stored, read_ledger(spark, source), snapshot_dates, redo)
    return stored.read(SNAPSHOTS).filter(col(SNAPSHOT_DATE).isin(snapshot_dates))
