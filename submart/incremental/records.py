"""Merge change logs (CDC) into the stored customers and subscriptions.

Each stored record tracks the last change applied to it, and deleted records are retained as tombstones.
This prevents a late-arriving older change from overwriting a newer one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, trim

from submart.cleaning.rows import typed
from submart.cleaning.tables import clean_records
from submart.incremental.arrivals import take_new_deliveries
from submart.operators.dedupe import get_latest_records
from submart.operators.joins import union_by_name
from submart.runtime import run_concurrently
from submart.schemas import CUSTOMERS, DELETE, SUBSCRIPTIONS, Entity
from submart.sinks.tables import TableSet
from submart.sources.raw import read_extract

CHANGE_ORDER = ("changed_at", "change_id")


def parse_changes(changes: DataFrame, entity: Entity) -> DataFrame:
    """Return the typed entity columns, ordering columns and `deleted` flag of each change with a non-null id."""
    return (
        typed(changes, entity)
        .dropna(subset=entity.id_column)
        .select(*entity.columns, *CHANGE_ORDER, (trim("op") == DELETE).alias("deleted"))
    )


def to_baseline_changes(records: DataFrame) -> DataFrame:
    """Convert clean records to baseline changes that sort before any real change."""
    return records.withColumns(
        {
            "changed_at": lit(None).cast("timestamp"),
            "change_id": lit(None).cast("bigint"),
            "deleted": lit(False),
        }
    )


def drop_deleted(records: DataFrame, entity: Entity) -> DataFrame:
    return records.filter(~col("deleted")).select(*entity.columns)


def apply_change_log(
    records: DataFrame, changes: DataFrame, entity: Entity
) -> DataFrame:
    """Apply a change log to clean records as a full recompute, without writing any tables."""
    versions = union_by_name(
        [to_baseline_changes(records), parse_changes(changes, entity)]
    )
    return drop_deleted(
        get_latest_records(versions, [entity.id_column], CHANGE_ORDER), entity
    )


def seed_records(stored: TableSet, records: DataFrame, entity: Entity) -> None:
    stored.write(
        entity.name, to_baseline_changes(records), key=[entity.id_column], by_key=True
    )


def read_current_records(stored: TableSet, entity: Entity) -> DataFrame:
    return drop_deleted(stored.read(entity.name), entity)


def read_current_records_by_id(
    stored: TableSet, entity: Entity, ids: DataFrame
) -> DataFrame:
    """Read the current records matching `ids`, scanning only their partitions."""
    return drop_deleted(
        stored.read_matching(entity.name, ids, [entity.id_column]), entity
    )


def rejects_table_name(entity: Entity) -> str:
    return f"{entity.name}_rejected_changes"


def merge_changes(stored: TableSet, changes: DataFrame, entity: Entity) -> DataFrame:
    """Upsert changes that are newer than the stored records, and write those with a null id to the rejects table.

    Returns the applied changes, each with the stored row that it replaced as `previous`.
    """
    key = [entity.id_column]
    latest_changes = get_latest_records(
        parse_changes(changes, entity), key, CHANGE_ORDER
    )
    existing = stored.read_matching(entity.name, latest_changes, key)
    previous_order = struct(
        *(col("previous")[name].alias(name) for name in CHANGE_ORDER)
    )
    joined = latest_changes.join(
        existing.select(*key, struct("*").alias("previous")), key, "left"
    )
    applied, _ = run_concurrently(
        stored.spark,
        lambda: stored.upsert(
            entity.name, joined.filter(struct(*CHANGE_ORDER) > previous_order)
        ),
        lambda: stored.upsert(
            rejects_table_name(entity),
            changes.filter(col(*key).isNull()).distinct(),
            key=["change_id"],
        ),
    )
    return applied


def _merged(
    spark: SparkSession, source: str, target: str | None, entity: Entity
) -> DataFrame:
    stored = TableSet(spark, target, job=f"the merge of {entity.name}")
    with stored.next_release():
        if entity.name not in stored:
            seed_records(
                stored,
                clean_records(read_extract(spark, source, entity), entity),
                entity,
            )
        merge_changes(stored, take_new_deliveries(stored, source, entity), entity)
    current_records = stored.read(entity.name).filter(~col("deleted"))
    return current_records.select(
        *entity.columns, col("change_id").alias("last_change_id")
    )


def merge_customer_changes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply the change log to the stored customers and return them with their `last_change_id`.

    The latest change per customer wins: a delete removes the row, and any other change upserts the full row.
    Changes with a null id go to the rejects table.
    """
    return _merged(spark, source, target, CUSTOMERS)


def merge_subscription_changes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply the change log to the stored subscriptions and return them with their `last_change_id`."""
    return _merged(spark, source, target, SUBSCRIPTIONS)
