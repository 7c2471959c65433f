"""Run acceptance checks on a warehouse, standalone or immediately after a rebuild."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession

from submart.cleaning.ledger import Ledger
from submart.periods import EXTRACT_DAY
from submart.plans.loads import REBUILD, LoadPlan, load_if_empty, try_load
from submart.plans.warehouse import KEPT_TRANSACTIONS, MART, Warehouse
from submart.quality import acceptance
from submart.quality.audits import find_ltv_decreases
from submart.quality.issues import ISSUE_LOG, find_issues
from submart.reports.revenue import compute_mrr
from submart.runtime import run_concurrently, create_literal_df
from submart.sources.raw import RawTables, read_raw

log = logging.getLogger(__name__)

# The acceptance report should describe invalid input rather than fail on it.
ACCEPTANCE_LOAD = LoadPlan(strict=False, derived=(ISSUE_LOG,))


def build_acceptance_report(
    warehouse: Warehouse, probe: str | None = None, as_of: date | None = None
) -> DataFrame:
    """Return the six acceptance check results and the overall status for the published warehouse.

    `as_of` defaults to the last load's reporting date. MRR and LTV are recomputed from the tables with annual payments
    valued at one twelfth, regardless of what the load stored. The issue log is also computed if the load wrote none.
    """
    tables = warehouse.tables()
    mart = warehouse.read(MART)
    as_of = as_of or warehouse.reporting_terms()[0]
    issues = (
        warehouse.read(ISSUE_LOG)
        if ISSUE_LOG in warehouse.published()
        else find_issues(tables)
    )
    checks = run_concurrently(
        warehouse.spark,
        lambda: acceptance.check_no_duplicates(tables.transactions),
        lambda: acceptance.check_all_issue_types(issues),
        lambda: acceptance.check_one_row_per_subscription(mart),
        lambda: acceptance.check_mrr_month_matches(
            compute_mrr(tables.subscriptions, as_of)
        ),
        lambda: acceptance.check_probe_payments(mart, tables.subscriptions, probe),
        lambda: acceptance.check_ltv_non_decreasing(
            find_ltv_decreases(Ledger.of(tables), as_of)
        ),
    )
    report = acceptance.report(checks)
    with warehouse.within_buckets():
        return create_literal_df(warehouse.spark, report.collect(), report.schema)


def run_checks(warehouse: Warehouse, probe: str | None = None) -> list[Row]:
    """Log and return the seven acceptance report rows, with the overall status last."""
    report = build_acceptance_report(warehouse, probe).collect()
    report.sort(key=lambda row: (row.check_name == acceptance.OVERALL, row.check_name))
    for row in report:
        log.info("%s | %s | %s", *row)
    return report


@dataclass(frozen=True)
class RebuildResult:
    """Result of a rebuild and its checks. `report` is empty if the rebuild was aborted."""

    transactions: int = 0
    report: tuple[Row, ...] = ()

    @property
    def exit_status(self) -> int:
        """1 if the rebuild was aborted, otherwise 0. A failed check is a data quality finding, not a job failure."""
        return 0 if self.report else 1

    def steps(self) -> list[tuple[str, str, int]]:
        if not self.report:
            return [
                ("rebuild", "stopped", 0),
                ("checks", "skipped", 0),
                ("exit", "error", self.exit_status),
            ]
        *checks, overall = self.report
        return [
            ("rebuild", "done", self.transactions),
            (
                "checks",
                overall.status,
                sum(check.status == acceptance.PASS for check in checks),
            ),
            ("exit", "ok", self.exit_status),
        ]


def rebuild_with_checks(
    warehouse: Warehouse, raw: RawTables, as_of: date | None, probe: str | None = None
) -> RebuildResult:
    if not try_load(warehouse, raw, REBUILD, as_of):
        return RebuildResult()
    return RebuildResult(
        warehouse.read(KEPT_TRANSACTIONS).count(), tuple(run_checks(warehouse, probe))
    )


def qa_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Return six PASS/FAIL checks and an overall status for the warehouse. An empty target is loaded first.

    Three of the checks assume a known acceptance dataset: they expect all four quality issue types, a
    month with revenue of exactly 100, and one payment for the first annual subscription.
    """
    warehouse = Warehouse(spark, target)
    load_if_empty(warehouse, source, ACCEPTANCE_LOAD, as_of)
    return build_acceptance_report(warehouse, as_of=as_of)


def rebuild_and_check(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = EXTRACT_DAY,
) -> DataFrame:
    """Rebuild the warehouse, run the checks if the rebuild succeeds, and return the outcome of each step.

    The `number` column holds the deduplicated transaction count, the checks passed and the exit status, respectively.
    """
    result = rebuild_with_checks(
        Warehouse(spark, target), read_raw(spark, source), as_of
    )
    return create_literal_df(
        spark, result.steps(), "step string, outcome string, number bigint"
    )
