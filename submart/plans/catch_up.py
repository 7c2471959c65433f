"""Incrementally update the whole warehouse from the change logs and the transaction feed, between full extracts.

A run reads the stored tables and the new files, but not the extract. Price and owner changes apply retroactively,
so it recomputes the issue log and the reports and publishes a complete release, as a full load does. Between runs,
the jobs in `incremental` keep individual tables current by processing only the changes.

Incremental state is stored in the same release: processed files, rows dated after the run date, and the latest
change for each record. The next full load starts from a new extract and discards this state.
"""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit, struct, when

from submart.cleaning.tables import dedupe_transactions, first_transactions
from submart.functions.ids import id_sort_key
from submart.functions.instants import utc_day
from submart.incremental.arrivals import take_new_deliveries
from submart.incremental.records import (
    CHANGE_ORDER,
    drop_deleted,
    rejects_table_name,
    parse_changes,
)
from submart.incremental.transactions import FEED_QUARANTINE, has_unparseable_date
from submart.operators.dedupe import get_latest_records
from submart.operators.joins import null_safe_join, union_by_name
from submart.periods import DELIVERY_DAY
from submart.plans.extracts import get_recent_month_ends
from submart.plans.listings import LISTING_ORDER, listing_of
from submart.plans.loads import LoadPlan, complete_draft, load_if_empty, start_draft
from submart.plans.warehouse import KEPT_TRANSACTIONS, DraftRelease, Warehouse
from submart.quality.blockers import inspect_input
from submart.runtime import run_concurrently
from submart.schemas import (
    CUSTOMERS,
    ENTITIES,
    PAYMENT_KEY,
    SUBSCRIPTIONS,
    TRANSACTIONS,
    Entity,
)
from submart.sinks.catalog import TASK_COLUMN
from submart.sinks.tables import TableSet
from submart.sources.raw import RawTables

LENIENT_LOAD = LoadPlan(strict=False)


def run_incremental_load(
    warehouse: Warehouse,
    source: str,
    as_of: date | None = None,
    everything: bool = False,
) -> None:
    """Apply new deliveries through the UTC date `as_of` (default: today), or all of them if `everything` is set.

    Invalid values never fail the run: changes with a null id and deliveries with an unparseable date are quarantined.
    Rerunning for the same date without new input publishes nothing.
    """
    spark = warehouse.spark
    run_date = as_of or date.today()
    tables, stored, (last_report_date, basis) = (
        warehouse.tables(),
        warehouse.published(),
        warehouse.reporting_terms(),
    )
    ingest_tasks = (
        partial(
            _consume_due_deliveries,
            stored,
            source,
            entity,
            date.max if everything else run_date,
        )
        for entity in ENTITIES
    )
    customers, subscriptions, feed = due_dfs = run_concurrently(spark, *ingest_tasks)
    is_current = run_date == last_report_date and all(
        name in stored for name in LENIENT_LOAD.derived
    )
    if is_current and all(df.isEmpty() for df in due_dfs):
        return

    all_transactions = union_by_name(
        [df.select("sub_id", "status") for df in (tables.transactions, feed)]
    )
    input_stats = inspect_input(
        RawTables(customers, subscriptions, all_transactions),
        LENIENT_LOAD.id_order,
        strict=False,
    )
    stored.forget(*map(listing_of, LISTING_ORDER))
    draft = start_draft(warehouse, input_stats, stored=stored)
    merge_builders = {
        CUSTOMERS.name: partial(
            _merge_records, stored, tables.customers, customers, CUSTOMERS
        ),
        SUBSCRIPTIONS.name: partial(
            _merge_records, stored, tables.subscriptions, subscriptions, SUBSCRIPTIONS
        ),
        KEPT_TRANSACTIONS: partial(
            _merge_transactions, draft, tables.transactions, feed
        ),
    }
    complete_draft(draft, merge_builders, replace(LENIENT_LOAD, basis=basis), as_of)


def _consume_due_deliveries(
    stored: TableSet, source: str, entity: Entity, day: date
) -> DataFrame:
    """Return new and pending rows dated on or before `day`, and store later rows for a future run."""
    pending_table = f"{entity.delivery_table}_waiting"
    deliveries = union_by_name(
        [
            take_new_deliveries(stored, source, entity),
            *_read_if_exists(stored, pending_table),
        ]
    )
    is_due = utc_day("received_at" if entity is TRANSACTIONS else "changed_at") <= day
    stored.write(pending_table, deliveries.filter(~is_due))
    return deliveries.filter(is_due)


def _merge_records(
    stored: TableSet, records: DataFrame, changes: DataFrame, entity: Entity
) -> DataFrame:
    state_table = f"{entity.name}_deciding_changes"
    key = entity.id_column
    stored.upsert(
        rejects_table_name(entity),
        changes.filter(col(key).isNull()).distinct(),
        key=["change_id"],
    )
    candidates = union_by_name(
        [parse_changes(changes, entity), *_read_if_exists(stored, state_table)]
    )
    latest_changes = stored.write(
        state_table, get_latest_records(candidates, [key], CHANGE_ORDER)
    )
    return records.join(latest_changes, key, "left_anti").unionByName(
        drop_deleted(latest_changes, entity)
    )


def _merge_transactions(
    draft: DraftRelease, kept: DataFrame, feed: DataFrame
) -> DataFrame:
    """Merge the feed into the stored transactions, which are shuffled only if their buckets change or are skewed."""
    draft.stored.upsert(
        FEED_QUARANTINE, feed.filter(has_unparseable_date()), key=["delivery_id"]
    )
    incoming_df = dedupe_transactions(feed.filter(~has_unparseable_date()))
    if not draft.keeps_buckets():
        return first_transactions(
            draft.deal(KEPT_TRANSACTIONS, kept.unionByName(incoming_df)),
            within=[TASK_COLUMN],
        )

    # A bucketed join cannot match null keys, so deduplicate stored rows with a null sub_id with the incoming rows.
    sub_id_is_null = col("sub_id").isNull()
    tx_id = col("tx_id")
    old = col("old")
    new = col("new")
    candidates = first_transactions(
        incoming_df.unionByName(kept.filter(sub_id_is_null)).repartition(
            draft.buckets, "sub_id"
        )
    )
    joined_df = null_safe_join(
        kept.filter(~sub_id_is_null).select(*PAYMENT_KEY, struct(tx_id).alias("old")),
        candidates.select(*PAYMENT_KEY, id_sort_key(tx_id).alias("new")).hint(
            "shuffle_hash"
        ),
        PAYMENT_KEY,
        "full",
        plain=["sub_id"],
    )
    min_sort_key = least(new, when(old.isNotNull(), id_sort_key(old["tx_id"])))
    first_tx_id = when(new.isNull(), old["tx_id"]).otherwise(min_sort_key["tx_id"])
    return joined_df.withColumn("tx_id", first_tx_id).select(*TRANSACTIONS.columns)


def _read_if_exists(stored: TableSet, table_name: str) -> list[DataFrame]:
    return [stored.read(table_name)] if table_name in stored else []


def warehouse_catch_up(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DELIVERY_DAY,
    months: int = 3,
) -> DataFrame:
    """Load incrementally at recent month ends and `as_of`; return each object's row count and total after each run.

    An empty target is loaded from the extract first, and month ends it has already reached are skipped. The final run
    applies all remaining deliveries.
    """
    warehouse = Warehouse(spark, target)
    summaries = []
    load_if_empty(warehouse, source, replace(LENIENT_LOAD, derived=()), None)
    last_report_date, _ = warehouse.reporting_terms()
    for run_date in [
        *(
            month_end
            for month_end in get_recent_month_ends(as_of, months)
            if last_report_date < month_end < as_of
        ),
        as_of,
    ]:
        run_incremental_load(warehouse, source, run_date, everything=run_date == as_of)
        summaries.append(warehouse.summary().select(lit(run_date).alias("as_of"), "*"))
    return union_by_name(summaries)
