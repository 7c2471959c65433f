"""Load the warehouse from the raw tables.

A load validates its input, stages all output and then publishes it atomically. An aborted or crashed load
therefore leaves the previous release available to readers and can safely be rerun.
"""

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from submart.cleaning.ledger import Ledger
from submart.cleaning.rows import typed
from submart.cleaning.tables import (
    CleanTables,
    clean_records,
    dedupe_transactions,
    first_transactions,
)
from submart.functions.ids import IdOrder
from submart.functions.money import Basis
from submart.operators.dedupe import preaggregate_hot_keys
from submart.operators.joins import find_hot_keys
from submart.periods import EXTRACT_DAY
from submart.plans.listings import in_listing_order, listing_of
from submart.plans.sorted_copies import LAYOUT_OPTIMIZED, write_sorted_copies
from submart.plans.warehouse import (
    HOT_CUSTOMERS,
    DERIVED_TABLES,
    KEPT_TRANSACTIONS,
    LTV,
    MART,
    MRR,
    SUMMARY_COLUMNS,
    DraftRelease,
    Warehouse,
)
from submart.quality.blockers import (
    LoadValidationError,
    InputStats,
    inspect_input,
    stop_on_clashing_ids,
)
from submart.quality.issues import ISSUE_LOG, find_issues, build_issue_log
from submart.reports.lifetime_value import compute_lifetime_value
from submart.reports.mart import build_sales_mart
from submart.reports.revenue import compute_mrr
from submart.runtime import run_concurrently, create_literal_df
from submart.schemas import CUSTOMERS, SUBSCRIPTIONS, TRANSACTIONS
from submart.sinks.catalog import within_buckets
from submart.sinks.tables import TableSet
from submart.sources.raw import RawTables, read_raw

log = logging.getLogger(__name__)

# The number of transactions one task can sort in memory, and the largest power-of-two bucket count that Spark
# allows by default.
ROWS_PER_BUCKET = 2_000_000
MAX_BUCKETS = 2**16

# DataFrame builders by table name. Each query plan is built in its writer thread so that none blocks the others.
FrameBuilders = dict[str, Callable[[], DataFrame]]


@dataclass(frozen=True)
class LoadPlan:
    """Configuration for a warehouse load.

    `strict` fails on unparseable values and duplicate keys, which a lenient load cleans up instead.
    `from_scratch` drops and recreates the catalog's tables and view, and also writes the listings.
    `derived` lists the tables to store in addition to the three clean tables and the mart.
    """

    id_order: IdOrder = IdOrder.NUMBER
    basis: Basis = Basis.CASH
    strict: bool = True
    from_scratch: bool = False
    derived: tuple[str, ...] = DERIVED_TABLES


RELOAD = LoadPlan()
REBUILD = LoadPlan(IdOrder.TEXT, Basis.EQUIVALENT, from_scratch=True)


def load(
    warehouse: Warehouse,
    raw: RawTables,
    plan: LoadPlan = RELOAD,
    as_of: date | None = None,
    on_written: Callable[[str], None] | None = None,
) -> None:
    """Run a full load, raising `LoadValidationError` on invalid input. The reporting date `as_of` defaults to today.

    An optimized lookup layout is preserved. `on_written` is called with each table's name as soon as
    its files are complete.
    """
    draft = start_draft(
        warehouse, inspect_input(raw, plan.id_order, plan.strict), plan.from_scratch
    )
    complete_draft(
        draft, _get_clean_table_builders(draft, raw, plan), plan, as_of, on_written
    )


def start_draft(
    warehouse: Warehouse,
    input_stats: InputStats,
    recreate: bool = False,
    stored: TableSet | None = None,
) -> DraftRelease:
    """Create a draft release with enough buckets for the data volume and the cluster's parallelism.

    The bucket count is rounded up to a power of two so that it rarely changes between loads.
    """
    min_buckets = max(
        input_stats.transactions / ROWS_PER_BUCKET,
        warehouse.spark.sparkContext.defaultParallelism,
    )
    return DraftRelease(
        warehouse,
        min(2 ** math.ceil(math.log2(min_buckets)), MAX_BUCKETS),
        input_stats.busy,
        recreate,
        stored,
    )


def complete_draft(
    draft: DraftRelease,
    clean_builders: FrameBuilders,
    plan: LoadPlan,
    as_of: date | None,
    on_written: Callable[[str], None] | None = None,
) -> None:
    """Write the three clean tables and the plan's derived tables, then publish them atomically.

    The transactions must already be partitioned as `DraftRelease.deal` partitions them.
    """
    spark = draft.stored.spark
    report_date = as_of or date.today()

    def write_table(name: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        written_df = draft.write(name, build_df(), dealt=name == KEPT_TRANSACTIONS)
        log.info("Wrote %s", name)
        if on_written:
            on_written(name)
        return written_df

    def write_tables(
        builders: FrameBuilders, *checks: Callable[[], None]
    ) -> dict[str, DataFrame]:
        write_tasks = (
            partial(write_table, name, build_df) for name, build_df in builders.items()
        )
        return dict(zip(builders, run_concurrently(spark, *write_tasks, *checks)))

    with within_buckets(spark, even=not draft.busy):
        tables = CleanTables(*write_tables(clean_builders).values())
        # Transaction ids can only be checked for uniqueness after deduplication has chosen which ones to keep.
        checks = (
            [partial(stop_on_clashing_ids, tables.transactions, TRANSACTIONS)]
            if plan.strict
            else []
        )
        derived_tables = write_tables(
            _get_derived_table_builders(
                tables, plan, report_date, uneven=bool(draft.busy)
            ),
            *checks,
        )
        if plan.from_scratch:
            write_tables(
                _get_listing_builders(tables, derived_tables[ISSUE_LOG], report_date)
            )
    if draft.stored.notes.get(LAYOUT_OPTIMIZED):
        write_sorted_copies(draft.stored)
    draft.publish(as_of, report_date, plan.basis)


def _get_clean_table_builders(
    draft: DraftRelease, raw: RawTables, plan: LoadPlan
) -> FrameBuilders:
    # A strict load has already validated id uniqueness, so customers and subscriptions only need type casting.
    transform = typed if plan.strict else clean_records
    return {
        CUSTOMERS.name: lambda: transform(raw.customers, CUSTOMERS),
        SUBSCRIPTIONS.name: lambda: transform(raw.subscriptions, SUBSCRIPTIONS),
        KEPT_TRANSACTIONS: lambda: _deduplicate_transactions(
            draft, raw.transactions, plan.id_order
        ),
    }


def _deduplicate_transactions(
    draft: DraftRelease, raw_df: DataFrame, order: IdOrder
) -> DataFrame:
    """Deduplicate in the task that writes each bucket, so that deduplication and bucketing share one shuffle."""

    def repartition_by_bucket(df: DataFrame) -> DataFrame:
        preaggregated_df = preaggregate_hot_keys(
            df, col("sub_id"), partial(first_transactions, order=order), draft.buckets
        )
        return draft.deal(KEPT_TRANSACTIONS, preaggregated_df)

    return dedupe_transactions(
        raw_df.select(*TRANSACTIONS.columns), order, repartition_by_bucket
    )


def _get_derived_table_builders(
    tables: CleanTables, plan: LoadPlan, as_of: date, uneven: bool
) -> FrameBuilders:
    builders = {
        HOT_CUSTOMERS: lambda: find_hot_keys(tables.subscriptions, ["customer_id"]),
        ISSUE_LOG: lambda: build_issue_log(find_issues(tables, salted=uneven)),
        MRR: lambda: in_listing_order(MRR, compute_mrr(tables.subscriptions, as_of)),
        LTV: lambda: compute_lifetime_value(
            Ledger.of(tables), plan.basis, as_of, ordered=True
        ),
    }
    return {name: builders[name] for name in (HOT_CUSTOMERS, *plan.derived)}


def _get_listing_builders(
    tables: CleanTables, issues: DataFrame, as_of: date
) -> FrameBuilders:
    source_dfs = {
        KEPT_TRANSACTIONS: tables.transactions,
        ISSUE_LOG: issues,
        MART: build_sales_mart(Ledger.of(tables), as_of),
    }
    return {
        listing_of(name): partial(in_listing_order, name, df)
        for name, df in source_dfs.items()
    }


def try_load(
    warehouse: Warehouse, raw: RawTables, plan: LoadPlan, as_of: date | None
) -> bool:
    """Run a load and return whether the input passed validation. Validation errors are logged."""
    try:
        load(warehouse, raw, plan, as_of)
    except LoadValidationError as error:
        log.error("%s", error)
        return False
    return True


def load_if_empty(
    warehouse: Warehouse, source: str, plan: LoadPlan, as_of: date | None
) -> None:
    """Run an initial load unless the target already has a warehouse. `as_of` defaults to the extract date."""
    if not warehouse.is_loaded():
        load(warehouse, read_raw(warehouse.spark, source), plan, as_of or EXTRACT_DAY)


def load_and_summarize(
    warehouse: Warehouse, raw: RawTables, plan: LoadPlan, as_of: date | None
) -> DataFrame:
    """Run a load and summarize the published objects, or return a single 'stopped' row if validation fails."""
    if try_load(warehouse, raw, plan, as_of):
        return warehouse.summary()
    return create_literal_df(warehouse.spark, [("stopped", 0, 0)], SUMMARY_COLUMNS)


def warehouse_reload(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = EXTRACT_DAY,
) -> DataFrame:
    """Run the production load, deduplicating transactions by numeric id order and valuing payments in full.

    The result has a row count and a control total for each published object, for reconciling with the source. If a
    column is missing, a value cannot be cast or an id is null or duplicated, nothing is replaced and the only row is
    'stopped'.
    """
    return load_and_summarize(
        Warehouse(spark, target), read_raw(spark, source), RELOAD, as_of
    )


def warehouse_rebuild(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = EXTRACT_DAY,
) -> DataFrame:
    """Rebuild from scratch, deduplicating by lexicographic id order and valuing annual payments at one twelfth.

    This recreates the catalog entries and also writes sorted listings. Validation matches the production load,
    except that the numeric part of a transaction id may have any length.
    """
    return load_and_summarize(
        Warehouse(spark, target), read_raw(spark, source), REBUILD, as_of
    )


def dm_sales_performance(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Read the sales mart through its view, with one row per subscription. An empty target is loaded first.

    Each row has the customer's name and country, the duration in days, and the number of successful payments from the
    first day through the last. Refunds are not subtracted. Without `as_of`, durations are those computed by the view.
    """
    warehouse = Warehouse(spark, target)
    load_if_empty(warehouse, source, LoadPlan(strict=False, derived=()), as_of)
    return warehouse.mart(as_of) if as_of else warehouse.read(MART)
