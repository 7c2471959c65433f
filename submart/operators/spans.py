"""Aggregate spans of months without exploding each span into one row per month.

A span is a row with `first_month` and `last_month` (inclusive month indices) and some measures.
It contributes a positive delta in its first month and a negative delta after its last. The deltas are
summed before the shuffle, so a window sees at most one row per calendar month, however many spans
its key has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lead, least, lit, struct

from submart.functions.months import explode_months


def aggregate_spans(
    spans: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return each key's totals as consecutive spans within which they are constant.

    Gaps appear as spans with zero totals. So does the period after the last span, with a null `last_month`.
    """
    start_delta = struct(col("first_month"), *measures)
    end_delta = struct(
        (col("last_month") + 1).alias("first_month"),
        *((-col(name)).alias(name) for name in measures),
    )
    deltas = (
        spans.select(*keys, inline(array(start_delta, end_delta)))
        .groupBy(*keys, "first_month")
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in measures))
    )
    key_window = Window.partitionBy(*keys).orderBy("first_month")
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return deltas.select(
        *keys,
        "first_month",
        (lead("first_month").over(key_window) - 1).alias("last_month"),
        *(F.sum(name).over(running_window).alias(name) for name in measures),
    )


def compute_monthly_totals(
    spans: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    through: int | None = None,
) -> DataFrame:
    """Return totals per key and `month`, without gaps, from the key's first month to `through` or its last month."""
    end_month = (
        col("last_month") if through is None else least("last_month", lit(through))
    )
    return aggregate_spans(spans, keys, measures).select(
        *keys, explode_months("first_month", end_month).alias("month"), *measures
    )
