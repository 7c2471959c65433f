"""Deduplicate rows by key. Duplicates are partially aggregated before the shuffle to avoid skewed partitions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from submart.operators.joins import MAX_HOT_KEYS

# A key with at least this many rows is hot. Counts are estimated by sampling one in KEY_SAMPLE_INTERVAL rows.
HOT_KEY_MIN_ROWS = 20_000
KEY_SAMPLE_INTERVAL = 1000


def deduplicate_dropping_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Return one row for each non-null key whose rows are identical. Keys with conflicting rows are dropped."""
    values = struct(*(name for name in df.columns if name != key))
    return (
        df.filter(col(key).isNotNull())
        .select(key, values.alias("_values"))
        .groupBy(key)
        .agg(F.min("_values").alias("_lowest"), F.max("_values").alias("_highest"))
        .filter(col("_lowest") == col("_highest"))
        .select(key, "_lowest.*")
    )


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key according to `order`. Null keys are treated as equal."""
    other_cols = [name for name in df.columns if name not in keys and name not in order]
    return (
        df.select(*keys, struct(*order, *other_cols).alias("_row"))
        .groupBy(*keys)
        .agg(F.max("_row").alias("_row"))
        .select(*keys, "_row.*")
        .select(*df.columns)
    )


def preaggregate_hot_keys(
    df: DataFrame,
    key: Column,
    agg_fn: Callable[[DataFrame], DataFrame],
    num_partitions: int,
    count_in: DataFrame | None = None,
) -> DataFrame:
    """Pre-aggregate the rows of hot keys with `agg_fn`, so `df` can be shuffled and aggregated by `key` without skew.

    Intended for string aggregates, for which Spark uses sort-based aggregation. Applied directly to a scan, that
    sorts every input split in full, with little benefit when most rows are unique. The choice of hot keys does not
    affect the final result. Pass `count_in` to detect them in a DataFrame that is cheaper to evaluate.
    """
    key_hash, count = xxhash64(key), col("count")
    counts = (
        (df if count_in is None else count_in)
        .sample(1 / KEY_SAMPLE_INTERVAL, seed=0)
        .groupBy(key_hash)
        .count()
    )
    hot_keys = (
        counts.filter(count * KEY_SAMPLE_INTERVAL >= HOT_KEY_MIN_ROWS)
        .orderBy(count.desc())
        .take(MAX_HOT_KEYS)
    )
    if not hot_keys:
        return df
    is_hot_key = key_hash.isin([value for value, _ in hot_keys])
    partition_id = pmod(F.hash(*df.columns, spark_partition_id()), lit(num_partitions))
    hot_df = (
        df.filter(is_hot_key)
        .withColumn("_task", partition_id)
        .repartitionById(num_partitions, col("_task"))
        .drop("_task")
    )
    return df.filter(~is_hot_key).unionByName(agg_fn(hot_df))


def may_violate_key(df: DataFrame, key: str) -> bool:
    """Return False if `key` is definitely a valid primary key. Only hashes are shuffled, regardless of value length."""
    hashes = df.select(when(col(key).isNotNull(), xxhash64(key)).alias(key))
    return find_key_violations(hashes, key).count() > 0


def find_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return the `key` values that violate a primary key constraint (null or duplicate), with their `row_count`."""
    return (
        df.groupBy(key)
        .agg(F.count("*").alias("row_count"))
        .filter(col(key).isNull() | (col("row_count") > 1))
    )
