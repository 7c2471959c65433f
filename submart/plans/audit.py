"""Reconcile the warehouse's stored reports against reports recomputed from its current tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, lit, when

from submart.cleaning.ledger import Ledger
from submart.functions.money import MONEY_TYPE, zero_if_null
from submart.operators.compare import join_snapshots
from submart.plans.warehouse import LTV, MRR, Warehouse
from submart.quality.acceptance import FAIL, PASS
from submart.reports.lifetime_value import LTV_KEY, compute_lifetime_value
from submart.reports.revenue import compute_mrr


def audit_reports(warehouse: Warehouse) -> DataFrame:
    """Count missing, surplus, differing and equal stored rows per report and month, with stored and recomputed totals.

    Reports are recomputed using the as-of date and basis of the last load. The audit is read-only.
    """
    tables, (as_of, basis) = warehouse.tables(), warehouse.reporting_terms()
    mrr, ltv = warehouse.read_all(MRR, LTV)
    mrr_audit = _reconcile_by_month(
        MRR, mrr, compute_mrr(tables.subscriptions, as_of), ["month_start"], "mrr"
    )
    ltv_audit = _reconcile_by_month(
        LTV,
        ltv,
        compute_lifetime_value(Ledger.of(tables), basis, as_of),
        LTV_KEY,
        "cumulative_ltv",
    )
    return mrr_audit.union(ltv_audit)


def _reconcile_by_month(
    report: str,
    stored_df: DataFrame,
    recomputed_df: DataFrame,
    keys: Sequence[str],
    metric_col: str,
) -> DataFrame:
    old, new = col("before"), col("after")
    return (
        join_snapshots(stored_df, recomputed_df, keys)
        .groupBy(lit(report).alias("report"), "month_start")
        .agg(
            count_if(old.isNull()).alias("missing_rows"),
            count_if(new.isNull()).alias("surplus_rows"),
            count_if(old != new).alias("differing_rows"),
            count_if(old == new).alias("equal_rows"),
            zero_if_null(F.sum(old[metric_col])).cast(MONEY_TYPE).alias("stored_total"),
            zero_if_null(F.sum(new[metric_col])).cast(MONEY_TYPE).alias("fresh_total"),
            when(bool_and(old.eqNullSafe(new)), PASS).otherwise(FAIL).alias("status"),
        )
    )
