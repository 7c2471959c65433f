"""Joins beyond plain `DataFrame.join`: salted joins for hot keys, and null-safe joins by column name."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

# At most this many keys are salted, which bounds the broadcast size. Any other key is less frequent than all
# of them and so accounts for under a thousandth of the rows.
MAX_HOT_KEYS = 1000
ROWS_PER_SALT_BUCKET = 1000
MAX_SALT_BUCKETS = 4096


def find_hot_keys(
    facts: DataFrame, on: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return the most frequent join keys, each with its number of salt buckets (`slices`).

    If `facts` is pre-aggregated, `weight` names the column that holds the row counts.
    """
    row_count = col("_rows")
    return (
        facts.dropna(subset=list(on))
        .groupBy(*on)
        .agg(F.sum(weight or lit(1)).alias("_rows"))
        .filter(row_count > ROWS_PER_SALT_BUCKET)
        .orderBy(row_count.desc(), *on)
        .limit(MAX_HOT_KEYS)
        .select(
            *on,
            least(ceil(row_count / ROWS_PER_SALT_BUCKET), lit(MAX_SALT_BUCKETS)).alias(
                "slices"
            ),
        )
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    busy: DataFrame | None = None,
) -> DataFrame:
    """Run `facts.join(lookup, on, how)` with salting to avoid skew. Supports inner, left, semi and anti joins.

    Rows with a hot or null key are salted with a hash of the `spread_by` columns; only the lookup rows
    of hot keys are replicated. Adaptive query execution cannot do this when the lookup side comes
    directly from an aggregation, as every cleaned table does. `busy` accepts a `find_hot_keys` result
    computed more cheaply than by counting `facts`; the choice of hot keys does not affect the result.
    """
    on = list(on)
    busy = broadcast(find_hot_keys(facts, on) if busy is None else busy)
    num_buckets = coalesce("slices", lit(1))
    has_null_key = reduce(lambda acc, key: acc | col(key).isNull(), on, lit(False))
    salt = pmod(
        xxhash64(*spread_by),
        when(has_null_key, MAX_SALT_BUCKETS).otherwise(num_buckets),
    )
    salted_facts = facts.join(busy, on, "left").withColumn("_slice", salt)
    salted_lookup = lookup.join(busy, on, "left").withColumn(
        "_slice", explode(sequence(lit(0), num_buckets - 1))
    )
    return (
        salted_facts.drop("slices")
        .join(salted_lookup.drop("slices"), [*on, "_slice"], how)
        .drop("_slice")
    )


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    plain: Sequence[str] = (),
) -> DataFrame:
    """Run `left.join(right, on, how)`, treating null keys as equal.

    Keys in `plain` use standard equality, where null never matches. Spark can use table bucketing only for such keys.
    """
    aliases = {key: f"_right_{key}" for key in on}
    conditions = [
        col(key) == col(alias) if key in plain else col(key).eqNullSafe(col(alias))
        for key, alias in aliases.items()
    ]
    joined_df = left.join(right.withColumnsRenamed(aliases), conditions, how)
    if how in ("right", "full"):
        joined_df = joined_df.withColumns(
            {key: coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined_df.drop(*aliases.values())


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
