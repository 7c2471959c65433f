"""Load without failing on invalid data: quarantine rows the strict load would reject, and reconcile row counts."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from submart.cleaning.rows import first_unparseable_column, typed, cast_raw_column
from submart.functions.ids import id_sort_key
from submart.operators.dedupe import find_key_violations, preaggregate_hot_keys
from submart.operators.joins import find_hot_keys, salted_join, union_by_name
from submart.runtime import run_concurrently, create_literal_df, materialize
from submart.schemas import ENTITIES, PAYMENT_KEY, TRANSACTIONS, Entity
from submart.sinks.tables import TableSet
from submart.sources.raw import RawTables, read_raw_with_deliveries

BAD_VALUE, DUPLICATE, BAD_KEY, LOADED = OUTCOMES = (
    "bad_value",
    "duplicate",
    "bad_key",
    "loaded",
)
LOAD_RECONCILIATION = "load_account"

# A row takes about 300 bytes during the sort, including its cast values and sort key.
ROWS_PER_TASK = 500_000


def get_quarantine_table_name(entity: Entity) -> str:
    return f"{entity.name}_quarantine"


def deduplicate_raw_rows(raw: DataFrame, entity: Entity) -> DataFrame:
    """Return one unmodified raw row per group of parseable duplicates, with the group size as `copies`.

    Rows are repartitioned into bounded-size partitions before their cast values are added and they are sorted.
    """
    dedupe_columns = PAYMENT_KEY if entity is TRANSACTIONS else entity.columns
    sort_keys = [id_sort_key(col("tx_id"))] if entity is TRANSACTIONS else []

    def aggregate_duplicates(df: DataFrame) -> DataFrame:
        return (
            df.select(
                *(cast_raw_column(entity, name).alias(name) for name in dedupe_columns),
                struct(*sort_keys, *entity.columns).alias("row"),
                "copies",
            )
            .groupBy(*dedupe_columns)
            .agg(F.min("row").alias("row"), F.sum("copies").alias("copies"))
            .select(
                *(col("row")[name].alias(name) for name in entity.columns), "copies"
            )
        )

    num_partitions = max(
        math.ceil(raw.count() / ROWS_PER_TASK),
        raw.sparkSession.sparkContext.defaultParallelism,
    )
    parseable_df = raw.filter(first_unparseable_column(entity).isNull()).select(
        *entity.columns, lit(1).alias("copies")
    )
    partition_key = cast_raw_column(entity, dedupe_columns[0])
    return aggregate_duplicates(
        preaggregate_hot_keys(
            parseable_df,
            partition_key,
            aggregate_duplicates,
            num_partitions,
            count_in=raw,
        ).repartition(num_partitions, partition_key)
    )


def load_entity(stored: TableSet, raw: DataFrame, entity: Entity) -> DataFrame:
    """Overwrite the entity's table and quarantine table, and return row counts by outcome."""
    unparseable_column = first_unparseable_column(entity)
    deduped_df = materialize(deduplicate_raw_rows(raw, entity))
    deduped_df = deduped_df.withColumn("key", cast_raw_column(entity, entity.id_column))
    non_null_key_df = deduped_df.filter(col("key").isNotNull())
    null_key_df = deduped_df.filter(col("key").isNull())
    duplicate_keys = materialize(find_key_violations(non_null_key_df, "key"))
    # A placeholder id may account for a large share of all rows and skew the join.
    hot_keys = find_hot_keys(duplicate_keys, ["key"], weight="row_count")
    join_duplicate_keys = partial(
        salted_join,
        non_null_key_df,
        duplicate_keys,
        ["key"],
        spread_by=entity.columns,
        busy=hot_keys,
    )

    bad_values = raw.withColumns(
        {"reason": lit(BAD_VALUE), "column_name": unparseable_column}
    )
    bad_keys = null_key_df.unionByName(join_duplicate_keys(how="left_semi")).select(
        *entity.columns,
        lit(BAD_KEY).alias("reason"),
        lit(entity.id_column).alias("column_name"),
    )
    valid_df = typed(
        join_duplicate_keys(how="left_anti").select(*entity.columns), entity
    )
    loaded_df, quarantined_df = run_concurrently(
        stored.spark,
        lambda: stored.write(entity.name, valid_df),
        lambda: stored.write(
            get_quarantine_table_name(entity),
            bad_values.dropna(subset="column_name").union(bad_keys),
        ),
    )
    counts = [
        loaded_df.select(lit(LOADED).alias("outcome"), lit(1).alias("rows")),
        quarantined_df.select(col("reason").alias("outcome"), lit(1).alias("rows")),
        deduped_df.select(
            lit(DUPLICATE).alias("outcome"), (col("copies") - 1).alias("rows")
        ),
        create_literal_df(
            stored.spark,
            [(outcome, 0) for outcome in OUTCOMES],
            "outcome string, rows bigint",
        ),
    ]
    return union_by_name(counts).withColumn("entity", lit(entity.name))


def load_with_quarantine(stored: TableSet, raw: RawTables) -> DataFrame:
    with stored.next_release():
        counts = run_concurrently(
            stored.spark, *(partial(load_entity, stored, raw[e], e) for e in ENTITIES)
        )
        reconciliation = (
            union_by_name(counts)
            .groupBy("entity", "outcome")
            .agg(F.sum("rows").alias("row_count"))
        )
        return stored.write(LOAD_RECONCILIATION, reconciliation)


def reload_with_quarantine(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the extract and its deliveries; return each entity's loaded, duplicate and quarantined row counts.

    Rows with unparseable values are quarantined first. The rest are deduplicated, and any remaining rows with a null
    or non-unique id are also quarantined. Quarantined rows keep their raw values.
    """
    stored = TableSet(spark, target, job="reload_with_quarantine")
    return load_with_quarantine(stored, read_raw_with_deliveries(spark, source))
