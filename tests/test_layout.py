"""Test that lookups return the same rows as a full scan, from a small subset of the files."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import input_file_name

from submart.plans.layout import (
    LAYOUTS,
    build_layout_report,
    look_up,
    warehouse_lookup_layout,
)
from submart.plans.loads import LoadPlan, load
from submart.plans.warehouse import KEPT_TRANSACTIONS, Warehouse
from submart.quality.issues import ISSUE_LOG
from submart.sources.raw import read_raw
from tests.comparing import assert_tables_equal, get_query_plan, run_reference_query

FILTER_CONDITIONS = {
    "customer": "customer_id = 'CU-7'",
    "period": "start_date BETWEEN '2025-08-01' AND '2025-08-31' AND end_date >= '2025-09-01'",
    "subscription_status": "sub_id = 'SB-7' AND status = 'Success'",
    "payment_date": "tx_date BETWEEN '2026-03-01' AND '2026-03-10'",
    "issue_type": "issue_type = 'subscription_end_before_start'",
}
REFERENCE_QUERY_BY_TABLE = {
    "subscriptions": "clean_subscriptions",
    KEPT_TRANSACTIONS: "transactions_clean",
    ISSUE_LOG: "dq_issues",
}


@pytest.fixture(scope="module", params=["arranged last", "reloaded since"])
def arranged(request, spark, awkward_source, small_source) -> Warehouse:
    warehouse = Warehouse(spark)
    if request.param == "arranged last":
        warehouse_lookup_layout(spark, awkward_source, warehouse.target)
    else:
        warehouse_lookup_layout(spark, small_source, warehouse.target)
        load(warehouse, read_raw(spark, awkward_source), LoadPlan(strict=False))
    return warehouse


@pytest.mark.parametrize("by", LAYOUTS)
def test_layout_preserves_all_source_rows(arranged, awkward_source, by):
    expected = run_reference_query(
        REFERENCE_QUERY_BY_TABLE[LAYOUTS[by].source], awkward_source
    )
    assert_tables_equal(look_up(arranged, by, "true").drop("created_at"), expected)


@pytest.mark.parametrize("by", LAYOUTS)
def test_lookup_results_span_at_most_two_files(arranged, by):
    result_df = look_up(arranged, by, FILTER_CONDITIONS[by])
    assert_tables_equal(
        result_df,
        arranged.published().read(LAYOUTS[by].source).filter(FILTER_CONDITIONS[by]),
    )
    assert (
        1
        <= result_df.select(input_file_name()).distinct().count()
        <= 2
        < len(result_df.inputFiles())
    )
    assert "PushedFilters: []" not in get_query_plan(result_df)


def test_subscription_lookup_prunes_to_one_bucket(arranged):
    def count_scan_tasks(condition: str) -> int:
        return look_up(
            arranged, "subscription_status", condition
        ).rdd.getNumPartitions()

    assert (
        count_scan_tasks("status = 'Success'")
        == arranged.published().notes["buckets"]
        > 1
    )
    assert count_scan_tasks(FILTER_CONDITIONS["subscription_status"]) == 1


@pytest.mark.parametrize(
    "by",
    [name for name, layout in LAYOUTS.items() if layout.table != KEPT_TRANSACTIONS],
)
def test_parquet_min_max_statistics_are_ordered_across_files(arranged, by):
    bounds = []
    for file in sorted(arranged.published().read(LAYOUTS[by].table).inputFiles()):
        footer = pq.read_metadata(file)
        statistics = (
            footer.row_group(0)
            .column(footer.schema.names.index(LAYOUTS[by].order[0]))
            .statistics
        )
        bounds += [statistics.min, statistics.max] if statistics.has_min_max else []
    assert len(bounds) > 8
    assert bounds == sorted(bounds)


def test_layout_report_matches_file_contents(arranged):
    tables = arranged.published()
    report = {row.lookup: row for row in build_layout_report(tables).collect()}
    assert report.keys() == LAYOUTS.keys()
    for by, layout in LAYOUTS.items():
        keys_per_file = [
            pq.read_table(file)[layout.order[0]].to_pylist()
            for file in tables.read(layout.table).inputFiles()
        ]
        row, key_count = report[by], len(set().union(*keys_per_file))
        assert (row.row_count, row.keys, row.files) == (
            sum(map(len, keys_per_file)),
            key_count,
            len(keys_per_file),
        )
        assert row.files_per_key == pytest.approx(
            sum(len(set(keys)) for keys in keys_per_file) / key_count
        )
