"""As-of join: look up the latest event for a key at a given timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when, xxhash64

from submart.operators.joins import union_by_name
from submart.operators.ordering import with_preceding_extreme


def as_of_join(probes: DataFrame, events: DataFrame, key: str) -> DataFrame:
    """Add to each probe row the latest `event` for its key at or before its timestamp, or null if there is none.

    Both inputs need `key` and the timestamp `at`; null keys never match. `events` also needs `event`, and the
    greatest value breaks timestamp ties. The inputs are unioned into one timeline to avoid a pairwise join. A row
    hash is the final sort key, so even rows with the same key and timestamp can be split across tasks.
    """
    timeline = union_by_name(
        [
            events.select(key, "at", "event", lit(False).alias("_is_probe")),
            probes.withColumn("_is_probe", lit(True)),
        ]
    )
    event_struct = when(~col("_is_probe"), struct("at", "event"))
    filled_df = with_preceding_extreme(
        timeline, key, ["at", "_is_probe", xxhash64(*timeline.columns)], event_struct
    )
    return filled_df.filter("_is_probe").select(*probes.columns, "best_before.event")
