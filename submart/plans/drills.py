"""Pre-release drills for a scratch target: switching load modes, crash recovery, invalid input and a new session."""

import contextlib
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from submart.operators.joins import null_safe_join, union_by_name
from submart.periods import DELIVERY_DAY, EXTRACT_DAY
from submart.plans.checks import run_checks
from submart.plans.layout import optimize_layout, look_up
from submart.plans.loads import REBUILD, RELOAD, load, load_and_summarize, try_load
from submart.plans.warehouse import CLEAN_TABLES, KEPT_TRANSACTIONS, MART, Warehouse
from submart.quality.blockers import LoadValidationError
from submart.quality.issues import ISSUE_LOG
from submart.reports.mart import DURATION, PAYMENTS
from submart.runtime import create_literal_df, materialize
from submart.schemas import PAYMENT_KEY, PAYMENT_ORDER
from submart.sources.raw import RawTables, read_raw, read_raw_with_deliveries

# A representative lookup of each type, as (layout name, filter condition).
SAMPLE_LOOKUPS = {
    "customer": ("customer", "customer_id = 'CU-1000000'"),
    "period": (
        "period",
        "start_date BETWEEN '2026-01-01' AND '2026-01-31' AND end_date <= '2026-06-30'",
    ),
    "subscription_status": (
        "subscription_status",
        "sub_id = 'SB-10000000' AND status = 'Success'",
    ),
    "date": ("payment_date", "tx_date BETWEEN '2026-06-01' AND '2026-06-30'"),
    "issue_type": ("issue_type", "issue_type = 'tx_missing_subscription'"),
}


class InjectedLoadError(Exception):
    """Raised by a drill to simulate a load failure."""


def interrupt_load(
    warehouse: Warehouse, raw: RawTables, as_of: date, fail_after: str
) -> None:
    """Start the production load and inject a failure once the table `fail_after` has been written."""

    def inject_failure(table_name: str) -> None:
        if table_name == fail_after:
            raise InjectedLoadError(table_name)

    with contextlib.suppress(InjectedLoadError, LoadValidationError):
        load(warehouse, raw, RELOAD, as_of, on_written=inject_failure)


def find_changed_ids(rebuilt_df: DataFrame, reloaded_df: DataFrame) -> DataFrame:
    """Return payments whose `tx_id` differs between the two loads.

    Rows with a null `sub_id` are joined separately so that the rest can use a bucketed join.
    """
    join_inputs = rebuilt_df.withColumnRenamed(
        "tx_id", "rebuild_tx_id"
    ), reloaded_df.withColumnRenamed("tx_id", "reload_tx_id")
    non_null_key_df = null_safe_join(
        *join_inputs, PAYMENT_ORDER, "inner", plain=["sub_id"]
    )
    null_key_df = null_safe_join(
        *(df.filter(col("sub_id").isNull()).drop("sub_id") for df in join_inputs),
        PAYMENT_ORDER[1:],
        "inner",
    )
    matched_df = union_by_name([non_null_key_df, null_key_df])
    changed_df = matched_df.filter(
        ~col("rebuild_tx_id").eqNullSafe(col("reload_tx_id"))
    )
    return changed_df.select(*PAYMENT_KEY, "rebuild_tx_id", "reload_tx_id")


def reload_over_rebuild(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = EXTRACT_DAY,
) -> DataFrame:
    """Rebuild, reload and check the warehouse; return the payments for which the two loads keep different ids.

    The result is empty if either load rejects the input.
    """
    warehouse = Warehouse(spark, target)
    raw = read_raw(spark, source)
    if try_load(warehouse, raw, REBUILD, as_of):
        rebuilt_df = warehouse.tables().transactions
        if try_load(warehouse, raw, RELOAD, as_of):
            run_checks(warehouse)
            with warehouse.within_buckets():
                return materialize(
                    find_changed_ids(rebuilt_df, warehouse.tables().transactions)
                )
    result_schema = "sub_id string, tx_date date, status string, rebuild_tx_id string, reload_tx_id string"
    return create_literal_df(spark, [], result_schema)


def reload_restart_after_stop(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = EXTRACT_DAY,
    fail_after: str = KEPT_TRANSACTIONS,
) -> DataFrame:
    """Interrupt the production load between writes, rerun it, and summarize the resulting warehouse."""
    warehouse = Warehouse(spark, target)
    raw = read_raw(spark, source)
    interrupt_load(warehouse, raw, as_of, fail_after)
    return load_and_summarize(Warehouse(spark, warehouse.target), raw, RELOAD, as_of)


def reload_stops_on_bad_delivery(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = EXTRACT_DAY,
) -> DataFrame:
    """Load the extract, then the extract with its deliveries; return the published row counts after each attempt."""
    warehouse, attempts = Warehouse(spark, target), []
    for attempt, read_source in enumerate(
        (read_raw, read_raw_with_deliveries), start=1
    ):
        succeeded = try_load(warehouse, read_source(spark, source), RELOAD, as_of)
        published = warehouse.published()
        counts = (
            published.read(name).count() if name in published else 0
            for name in (*CLEAN_TABLES, ISSUE_LOG)
        )
        attempts.append((attempt, "loaded" if succeeded else "stopped", *counts))
    counts_schema = (
        "customers bigint, subscriptions bigint, transactions bigint, issues bigint"
    )
    return create_literal_df(
        spark, attempts, f"attempt int, outcome string, {counts_schema}"
    )


def lookups_after_reload(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = EXTRACT_DAY,
    look_ups: Mapping[str, tuple[str, str]] = SAMPLE_LOOKUPS,
) -> DataFrame:
    """Rebuild, optimize the layout and reload; return each lookup's matches from the refreshed sorted files.

    The result is empty if either load rejects the input.
    """
    warehouse = Warehouse(spark, target)
    raw = read_raw(spark, source)
    results = [
        create_literal_df(spark, [], "lookup string, sub_id string, tx_id string")
    ]
    if try_load(warehouse, raw, REBUILD, as_of):
        optimize_layout(warehouse)
        if try_load(warehouse, raw, RELOAD, as_of):
            results += [
                look_up(warehouse, *query).withColumn("lookup", lit(name))
                for name, query in look_ups.items()
            ]
    return union_by_name(results).select(*results[0].columns)


def warehouse_reopen(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = EXTRACT_DAY,
    today: date | None = DELIVERY_DAY,
    schema: str = "dwh",
) -> DataFrame:
    """Reload, drop the catalog entries, and query the mart by name, simulating a new session given only the target.

    Open subscriptions run until `today`, the query date. The result is empty if the load rejects the input. The
    drill releases the schema afterwards so that it can be rerun on another target.
    """
    loader = Warehouse(spark, target)
    if not try_load(loader, read_raw(spark, source), RELOAD, as_of):
        result_schema = f"sub_id string, company_name string, country string, {DURATION} int, {PAYMENTS} bigint"
        return create_literal_df(spark, [], result_schema)
    loader.close()
    reader = Warehouse(spark, loader.target, schema)
    was_registered = bool(reader.schema.describe(MART))
    reader.open(today)
    mart = spark.table(f"{schema}.{MART}")
    if not was_registered:
        reader.close()
    return mart
