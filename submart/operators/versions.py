"""Build a type 2 slowly changing dimension (SCD2) history, with numbered versions and validity periods, from events.

One key may have a large share of all events, so events are range-partitioned and compared within each range.
A window over one summary row per range then resolves each range's initial state and the next change after it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    lag,
    last,
    lead,
    row_number,
    when,
)

from submart.operators.ordering import RANGE_ID_COLUMN, with_range_id


def build_scd2_history(events: DataFrame, key: str) -> DataFrame:
    """Return each key's history with a 1-based `version`, the state fields, `valid_from` and `valid_to`.

    Each event has a `changed_at`, unique within its key and null for an unbounded start, and a `state` struct,
    null for a deletion. An event that repeats the previous state does not create a version.
    """
    changes = _detect_changes_within_ranges(events, key)
    return (
        changes.join(
            _resolve_range_boundaries(changes.filter("leads"), key),
            [key, RANGE_ID_COLUMN],
        )
        .filter(col("state").isNotNull() & (col("lead_changes") | ~col("leads")))
        .select(
            key,
            (col("opened_by_lead") + col("opened_in_range"))
            .cast("int")
            .alias("version"),
            "state.*",
            col("changed_at").alias("valid_from"),
            coalesce("next_in_range", "next_later").alias("valid_to"),
        )
    )


def _detect_changes_within_ranges(events: DataFrame, key: str) -> DataFrame:
    """Return the first event per key and range (flagged `leads`), even if unchanged, and the state changes after it."""
    changed_at = col("changed_at")
    state = col("state")
    is_first = col("leads")
    range_window = Window.partitionBy(key, RANGE_ID_COLUMN).orderBy(changed_at)
    full_range_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    version_count = count_if(~is_first & state.isNotNull())
    return (
        with_range_id(events, [key, changed_at])
        .withColumns(
            {
                "leads": row_number().over(range_window) == 1,
                "earlier": lag(state).over(range_window),
            }
        )
        .filter(is_first | ~state.eqNullSafe(col("earlier")))
        .withColumns(
            {
                "opened_in_range": version_count.over(range_window),
                "next_in_range": lead(changed_at).over(range_window),
                "closing_state": last(state).over(full_range_window),
                "opens_in_range": version_count.over(full_range_window),
            }
        )
    )


def _resolve_range_boundaries(first_events: DataFrame, key: str) -> DataFrame:
    """Resolve state changes across range boundaries.

    For each key and range, return whether its first event is a change, the version count up to and including
    that event, and the timestamp of the first change in later ranges.
    """
    state = col("state")
    first_is_change = col("lead_changes")
    key_window = Window.partitionBy(key).orderBy(RANGE_ID_COLUMN)
    following_ranges = (
        Window.partitionBy(key)
        .orderBy(desc(RANGE_ID_COLUMN))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    version_count = col("opens_in_range") + (first_is_change & state.isNotNull()).cast(
        "int"
    )
    first_change_at = when(first_is_change, col("changed_at")).otherwise(
        col("next_in_range")
    )
    return first_events.withColumn(
        "lead_changes", ~state.eqNullSafe(lag("closing_state").over(key_window))
    ).select(
        key,
        RANGE_ID_COLUMN,
        first_is_change,
        (F.sum(version_count).over(key_window) - col("opens_in_range")).alias(
            "opened_by_lead"
        ),
        F.min(first_change_at).over(following_ranges).alias("next_later"),
    )
