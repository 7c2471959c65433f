"""Sorted copies of warehouse tables that speed up lookups through data skipping.

Files have no indexes, but Parquet stores min/max column statistics per row group, and Spark skips the groups
that a filter excludes. Each lookup therefore gets data sorted by its filter columns. Transactions are already bucketed
and sorted for lookups by subscription; the other sort orders are stored as copies to preserve bucketed joins.
"""

import math
from dataclasses import dataclass
from functools import partial

from submart.plans.warehouse import BUCKET_ORDER, KEPT_TRANSACTIONS
from submart.quality.issues import ISSUE_LOG
from submart.runtime import run_concurrently
from submart.schemas import SUBSCRIPTIONS
from submart.sinks.tables import TableSet

# One task sorts each file, and its rows take about ten times their on-disk size in memory.
FILE_BYTES = 16 * 2**20
ROW_GROUP_BYTES = 16 * 2**20
MIN_FILES = 8

# Once this metadata flag is set on a warehouse, every load also writes the sorted copies.
LAYOUT_OPTIMIZED = "arranged"


@dataclass(frozen=True)
class Layout:
    """`table` holds the rows of `source` sorted by `order`. Trailing sort columns split up a skewed leading key."""

    source: str
    table: str
    order: tuple[str, ...]


LAYOUTS = {
    "customer": Layout(
        SUBSCRIPTIONS.name, "subscriptions_by_customer", ("customer_id", "sub_id")
    ),
    "period": Layout(
        SUBSCRIPTIONS.name,
        "subscriptions_by_period",
        ("start_date", "end_date", "sub_id"),
    ),
    "subscription_status": Layout(
        KEPT_TRANSACTIONS, KEPT_TRANSACTIONS, BUCKET_ORDER[KEPT_TRANSACTIONS]
    ),
    "payment_date": Layout(
        KEPT_TRANSACTIONS, "transactions_by_date", ("tx_date", "sub_id", "status")
    ),
    "issue_type": Layout(
        ISSUE_LOG, ISSUE_LOG, ("issue_type", "sub_id", "tx_id", "details")
    ),
}


def write_sorted_copies(stored: TableSet) -> None:
    """Add the sorted copies and the sorted issue log to the next release."""
    parallelism = stored.spark.sparkContext.defaultParallelism

    def write_layout(layout: Layout) -> None:
        num_files = max(
            MIN_FILES, parallelism, math.ceil(stored.size(layout.source) / FILE_BYTES)
        )
        partitioned_df = stored.read(layout.source).repartitionByRange(
            num_files, *layout.order
        )
        options = {"parquet.block.size": str(ROW_GROUP_BYTES)}
        stored.write(
            layout.table,
            partitioned_df.sortWithinPartitions(*layout.order),
            options=options,
        )

    layouts_to_write = [
        layout
        for layout in LAYOUTS.values()
        if layout.table not in BUCKET_ORDER and layout.source in stored
    ]
    run_concurrently(
        stored.spark, *(partial(write_layout, layout) for layout in layouts_to_write)
    )
    stored.notes[LAYOUT_OPTIMIZED] = True
