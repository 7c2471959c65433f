"""SCD Type 2 history of customers and subscriptions, and point-in-time spend by country."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, trunc, unix_micros, when

from submart.cleaning.tables import clean_customers, clean_records, clean_subscriptions
from submart.functions.instants import MIN_INSTANT, utc_day
from submart.functions.money import (
    is_annual,
    monthly_units,
    zero_if_null,
    price_units,
    to_money,
)
from submart.incremental.arrivals import take_new_deliveries
from submart.incremental.records import parse_changes
from submart.operators.as_of import as_of_join
from submart.operators.compare import diff_snapshots, join_snapshots
from submart.operators.dedupe import get_latest_records
from submart.operators.joins import union_by_name
from submart.operators.versions import build_scd2_history
from submart.reports.payments import get_first_arrivals
from submart.runtime import run_concurrently, materialize
from submart.schemas import CUSTOMERS, SUBSCRIPTIONS, TRANSACTIONS, Entity
from submart.sinks.tables import TableSet
from submart.sources.raw import read_deliveries, read_extract

HISTORY, EVENTS = "history", "events"


def seed_history(stored: TableSet, records: DataFrame, entity: Entity) -> None:
    null_timestamp = lit(None).cast("timestamp")
    first_versions = records.select(
        entity.id_column,
        lit(1).alias("version"),
        *entity.value_columns,
        null_timestamp.alias("valid_from"),
        null_timestamp.alias("valid_to"),
    )
    stored.write(
        HISTORY, first_versions, key=[entity.id_column, "version"], by_key=True
    )


def record_changes(stored: TableSet, changes: DataFrame, entity: Entity) -> None:
    """Rebuild the version history of the records affected by `changes`.

    All events are stored, including no-ops: a late-arriving earlier event can turn a no-op into a real change.
    """
    key = entity.id_column
    values = struct(*entity.value_columns)
    event_key = [key, "changed_at"]
    incoming_events = parse_changes(changes, entity).select(
        *event_key,
        "change_id",
        when(~col("deleted"), values).alias("state"),
        lit(False).alias("known"),
    )
    existing_events = (
        [stored.read_matching(EVENTS, incoming_events, [key])]
        if EVENTS in stored
        else []
    )
    all_events = union_by_name([incoming_events, *existing_events]).fillna(
        {"known": True}
    )
    events, old_history = run_concurrently(
        stored.spark,
        lambda: materialize(
            get_latest_records(all_events, event_key, ["change_id", "known"])
        ),
        lambda: materialize(stored.read_matching(HISTORY, incoming_events, [key])),
    )
    baseline = old_history.filter(col("valid_from").isNull()).select(
        key, values.alias("state")
    )
    new_history = build_scd2_history(
        union_by_name([events.select(*event_key, "state"), baseline]), key
    )
    run_concurrently(
        stored.spark,
        lambda: stored.upsert(
            EVENTS, events.filter(~col("known")).drop("known"), event_key, by_key=True
        ),
        lambda: stored.apply(
            HISTORY, diff_snapshots(old_history, new_history, [key, "version"])
        ),
    )


def summarize_changes(history: DataFrame) -> DataFrame:
    """Aggregate subscription changes by day and kind.

    A change closes one version, opens the next, or both. It is classified by the first matching rule.
    """

    def get_versions_at(boundary_column: str) -> DataFrame:
        columns = {
            "at": col(boundary_column),
            "annual": is_annual(),
            "units": zero_if_null(monthly_units()),
        }
        return (
            history.dropna(subset=boundary_column)
            .withColumns(columns)
            .select("sub_id", "end_date", *columns)
        )

    before, after = col("before"), col("after")
    old_end = before["end_date"]
    new_end = after["end_date"]
    kind = (
        when(before.isNull(), "created")
        .when(after.isNull(), "deleted")
        .when(
            (old_end.isNull() & new_end.isNotNull()) | (new_end < old_end), "cancelled"
        )
        .when(old_end.isNotNull() & new_end.isNull(), "reopened")
        .when(new_end > old_end, "extended")
        .when(before["annual"] != after["annual"], "plan_changed")
        .when(before["units"] != after["units"], "repriced")
        .otherwise("corrected")
    )
    price_change = zero_if_null(after["units"]) - zero_if_null(before["units"])
    return (
        join_snapshots(
            get_versions_at("valid_to"), get_versions_at("valid_from"), ["sub_id", "at"]
        )
        .groupBy(utc_day("at").alias("change_date"), kind.alias("kind"))
        .agg(
            count("*").alias("changes"),
            to_money(F.sum(price_change)).alias("monthly_price_change"),
        )
    )


def spend_by_country_then(
    feed: DataFrame,
    subscriptions: DataFrame,
    customers: DataFrame,
    customer_changes: DataFrame,
) -> DataFrame:
    payments = (
        get_first_arrivals(feed)
        .join(subscriptions, "sub_id")
        .withColumns({"at": unix_micros("received_at"), "units": price_units()})
        .select("customer_id", "at", "sub_id", "tx_date", "units")
    )
    changes = parse_changes(customer_changes, CUSTOMERS).select(
        "customer_id",
        unix_micros("changed_at").alias("at"),
        "change_id",
        when(~col("deleted"), col("country")).alias("country"),
    )
    countries = union_by_name(
        [
            changes,
            customers.select("customer_id", lit(MIN_INSTANT).alias("at"), "country"),
        ]
    )
    events = countries.withColumn("event", struct("change_id", "country"))
    return (
        as_of_join(payments, events, "customer_id")
        .groupBy("event.country", trunc("tx_date", "month").alias("month_start"))
        .agg(
            count("*").alias("payments"),
            to_money(zero_if_null(F.sum("units"))).alias("spend"),
        )
    )


def _build_history(
    spark: SparkSession, source: str, target: str | None, entity: Entity
) -> DataFrame:
    stored = TableSet(spark, target, job=f"the history of {entity.name}")
    with stored.next_release():
        if HISTORY not in stored:
            seed_history(
                stored,
                clean_records(read_extract(spark, source, entity), entity),
                entity,
            )
        record_changes(stored, take_new_deliveries(stored, source, entity), entity)
    return stored.read(HISTORY)


def subscription_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Store and return every version of each subscription with its validity interval.

    The extract row is the first version and has a null `valid_from`. A no-op change opens no version,
    and a delete only closes one. Timestamp ties are broken by the highest `change_id`.
    """
    return _build_history(spark, source, target, SUBSCRIPTIONS)


def customer_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Store and return every version of each customer, for point-in-time reporting of names and countries."""
    return _build_history(spark, source, target, CUSTOMERS)


def subscription_change_digest(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Summarize created, cancelled, repriced and otherwise changed subscriptions by day, excluding no-op updates.

    A subscription is cancelled when its end date is first set or moved earlier. The stored history is refreshed
    first, and the target may be shared with `subscription_history`.
    """
    return summarize_changes(subscription_history(spark, source, target))


def spend_by_country_at_payment(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate feed payments by month and by the customer's country as of each payment's first arrival."""
    return spend_by_country_then(
        read_deliveries(spark, source, TRANSACTIONS),
        clean_subscriptions(spark, source),
        clean_customers(spark, source),
        read_deliveries(spark, source, CUSTOMERS),
    )
