"""Optimize the warehouse's file layout for data skipping, and run lookups against it."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, input_file_name, lit

from submart.functions.money import zero_if_null
from submart.operators.joins import union_by_name
from submart.periods import EXTRACT_DAY
from submart.plans.loads import LoadPlan, load_if_empty
from submart.plans.sorted_copies import LAYOUTS, Layout, write_sorted_copies
from submart.plans.warehouse import BUCKET_ORDER, Warehouse, get_release_table_name
from submart.quality.issues import ISSUE_LOG, find_issues, build_issue_log
from submart.sinks.tables import TableSet


def optimize_layout(warehouse: Warehouse) -> None:
    """Publish the sorted issue log and the sorted table copies. Every subsequent load refreshes them."""
    stored = warehouse.published()
    if ISSUE_LOG not in stored:
        stored.write(ISSUE_LOG, build_issue_log(find_issues(warehouse.tables())))
    write_sorted_copies(stored)
    stored.publish()
    warehouse.register()


def look_up(
    warehouse: Warehouse, layout_name: str, condition: Column | str
) -> DataFrame:
    """Return rows matching `condition` from the layout's sorted copy, falling back to its source table."""
    stored = warehouse.published()
    layout = LAYOUTS[layout_name]
    if layout.table != layout.source and layout.table in stored:
        return stored.read(layout.table).filter(condition)
    table_name = (
        get_release_table_name(layout.source, stored.release)
        if layout.source in BUCKET_ORDER
        else layout.source
    )
    return warehouse.read(table_name).filter(condition)


def build_layout_report(stored: TableSet) -> DataFrame:
    """Compute statistics from each layout's files, including the average number of files per key."""

    def compute_stats(layout_name: str, layout: Layout) -> DataFrame:
        df = stored.read(layout.table)
        key = layout.order[0]
        key_stats = (
            df.groupBy(key, input_file_name())
            .count()
            .groupBy(key)
            .agg(F.sum("count").alias("rows"), count("*").alias("files"))
        )
        return key_stats.agg(
            lit(layout_name).alias("lookup"),
            lit(layout.table).alias("table_name"),
            lit(",".join(layout.order)).alias("sorted_by"),
            zero_if_null(F.sum("rows")).alias("row_count"),
            count("*").alias("keys"),
            lit(len(df.inputFiles())).alias("files"),
            avg("files").alias("files_per_key"),
        )

    return union_by_name(
        [compute_stats(name, layout) for name, layout in LAYOUTS.items()]
    )


def warehouse_lookup_layout(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = EXTRACT_DAY,
) -> DataFrame:
    """Optimize the file layout for the five lookups and return its statistics. An empty target is loaded first."""
    warehouse = Warehouse(spark, target)
    load_if_empty(
        warehouse, source, LoadPlan(strict=False, derived=(ISSUE_LOG,)), as_of
    )
    optimize_layout(warehouse)
    return build_layout_report(warehouse.published())
