"""Group overlapping or nearby intervals into sessions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if


def sessionize_intervals(
    intervals: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Add `run`, the 1-based session number per key, and `gap`, the distance from the latest end of earlier intervals.

    Intervals have the integer bounds `first` and `last`. An interval continues a session if it starts at
    most `max_gap` after the end of any earlier one. Each key is one window partition, so callers
    should first aggregate a key's rows to one interval per day or time slot.
    """
    key_window = Window.partitionBy(*keys).orderBy("first", "last")
    max_previous_end = F.max("last").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = col("gap").isNull() | (col("gap") > max_gap)
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return intervals.withColumn("gap", col("first") - max_previous_end).withColumn(
        "run", count_if(is_session_start).over(running_window)
    )
