"""Compare two snapshots of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from submart.operators.joins import null_safe_join

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"


def join_snapshots(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join two snapshots into `before` and `after` row structs, each null where the key is absent."""
    return null_safe_join(
        before.select(*keys, struct(*after.columns).alias("before")),
        after.select(*keys, struct(*after.columns).alias("after")),
        keys,
        "full",
    )


def diff_snapshots(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return inserted, updated and deleted rows with an `action` column. Deleted rows keep their old values."""
    old, new = col("before"), col("after")
    action = when(old.isNull(), INSERTED).when(new.isNull(), DELETED).otherwise(UPDATED)
    return (
        join_snapshots(before, after, keys)
        .filter(~old.eqNullSafe(new))
        .select(coalesce(new, old).alias("row"), action.alias("action"))
        .select("row.*", "action")
    )
