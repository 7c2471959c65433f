"""Running aggregates over a whole table or a hot key, without shuffling it into a single partition.

Rows are range-partitioned into ranges of roughly equal size, regardless of skew. Each range is processed independently
and then combined with the totals of the preceding ranges. Only those totals, one row per range, are broadcast.
The ranges are always materialized, because their sampled boundaries would change on recomputation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from submart.runtime import materialize

RANGE_ID_COLUMN = "_range"


def with_range_id(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add `RANGE_ID_COLUMN`, a range partition ID that increases with `order`. Tied rows share a range."""
    return materialize(
        df.repartitionByRange(*order).withColumn(RANGE_ID_COLUMN, spark_partition_id())
    )


def repartition_by_range_id(ranged_df: DataFrame) -> DataFrame:
    """Repartition by range ID for per-range windows. Hashing the IDs would distribute ranges unevenly across tasks."""
    return ranged_df.repartitionById(
        int(ranged_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        RANGE_ID_COLUMN,
    )


def with_preceding_extreme(
    df: DataFrame,
    key: str,
    order: Sequence[Column | str],
    value: Column,
    highest: bool = True,
) -> DataFrame:
    """Add `best_before`: the maximum non-null `value` in the key's preceding rows, or the minimum if not `highest`.

    Ties in `order` are broken arbitrarily. A row with a null key has no preceding rows.
    """
    agg_fn, combine_fn, key_order = (
        (F.max, greatest, asc(key)) if highest else (F.min, least, desc(key))
    )
    # The struct compares by key first, so it outranks those of all preceding keys and one carry-over per range suffices.
    candidate = when(value.isNotNull(), struct(key, value.alias("value")))
    ranged_df = with_range_id(df, [key_order, *order])
    preceding_ranges = Window.orderBy(RANGE_ID_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover_df = (
        ranged_df.groupBy(RANGE_ID_COLUMN)
        .agg(agg_fn(candidate).alias("_best"))
        .select(
            RANGE_ID_COLUMN, agg_fn("_best").over(preceding_ranges).alias("_carried")
        )
    )
    preceding_rows = (
        Window.partitionBy(key, RANGE_ID_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    extreme = col("_winner")
    return (
        repartition_by_range_id(ranged_df)
        .join(broadcast(carryover_df), RANGE_ID_COLUMN)
        .withColumn(
            "_winner",
            combine_fn(agg_fn(candidate).over(preceding_rows), col("_carried")),
        )
        .select(
            *df.columns,
            when(extreme[key] == col(key), extreme["value"]).alias("best_before")
        )
    )


def with_global_row_number(
    df: DataFrame, order: Sequence[Column], running: str | None = None
) -> DataFrame:
    """Add `position`, the 1-based row number by `order`, and `row_total`, the row count. `order` must have no ties.

    If `running` names a column, also add its `running_total` and `grand_total`. The result is sorted, partition by
    partition.
    """
    ranged_df = with_range_id(df, order)
    range_totals = ranged_df.groupBy(RANGE_ID_COLUMN).agg(
        count("*").alias("_rows"), F.sum(running or lit(0)).alias("_amount")
    )
    preceding_ranges = Window.orderBy(RANGE_ID_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    all_ranges = preceding_ranges.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = range_totals.select(
        RANGE_ID_COLUMN,
        coalesce(F.sum("_rows").over(preceding_ranges), lit(0)).alias("_rows_before"),
        coalesce(F.sum("_amount").over(preceding_ranges), lit(0)).alias(
            "_amount_before"
        ),
        F.sum("_rows").over(all_ranges).alias("row_total"),
        F.sum("_amount").over(all_ranges).alias("grand_total"),
    )
    running_window = (
        Window.partitionBy(RANGE_ID_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    added_cols = [
        (col("_rows_before") + row_number().over(running_window)).alias("position"),
        "row_total",
    ]
    if running:
        running_total = col("_amount_before") + F.sum(running).over(running_window)
        added_cols += [running_total.alias("running_total"), "grand_total"]
    return (
        repartition_by_range_id(ranged_df)
        .join(broadcast(offsets), RANGE_ID_COLUMN)
        .select(*df.columns, *added_cols)
    )
