"""Test that loads minimize transaction shuffles and keep task size bounded as the table grows."""

import json
from collections import defaultdict
from collections.abc import Callable, Iterator
from datetime import date

import pytest
from pyspark.sql.functions import col

from submart.functions.money import bigint_to_money, to_money
from submart.plans.catch_up import run_incremental_load
from submart.plans.checks import run_checks
from submart.plans.drills import reload_over_rebuild
from submart.plans.loads import REBUILD, RELOAD, LoadPlan, load
from submart.plans.quarantine import reload_with_quarantine
from submart.plans.warehouse import KEPT_TRANSACTIONS, Warehouse
from submart.schemas import TRANSACTIONS
from submart.sinks.catalog import within_buckets
from submart.sources.raw import read_raw
from tests.comparing import assert_tables_equal, run_reference_query
from tests.sources import parse_utc_timestamp, write_source
from tests.test_scale import event_log

PAYMENTS, AS_OF = 20_000, date(2025, 2, 28)
TABLES_ONLY = LoadPlan(strict=False, derived=())


@pytest.fixture(scope="module")
def payments_source(tmp_path_factory) -> str:
    """Write 20 synthetic payments per subscription, plus a few duplicates with and without null key columns."""
    payments = [
        (f"t{100 + n}", f"S{n // 20}", f"2025-01-{10 + n % 20}", "Success")
        for n in range(PAYMENTS)
    ]
    dedup_keys = [
        ("S1", "2025-01-01", "Failed"),
        (None, "2025-01-01", "Success"),
        ("S2", None, None),
        (None, None, None),
    ]
    duplicates = [
        (f"{prefix}{number}", *key)
        for prefix, key in zip("abcd", dedup_keys)
        for number in (9, 10)
    ]
    feed = [
        *zip(("e8", "f8", "g99", None), dedup_keys),
        (None, ("S3", None, None)),
        ("h1", ("", None, None)),
    ]
    return write_source(
        tmp_path_factory.mktemp("payments"),
        raw_customers=[("K1", "Kestrel Press", "Norland", "2025-01-01")],
        raw_subscriptions=[
            (f"S{n}", "K1", "Annual", "2025-01-01", None, "1")
            for n in range(PAYMENTS // 20)
        ],
        raw_transactions=payments + duplicates,
        raw_transaction_feed=[
            (n, parse_utc_timestamp("2025-02-01"), tx_id, *key)
            for n, (tx_id, key) in enumerate(feed)
        ],
    )


@pytest.fixture
def events_of(spark, tmp_path_factory, large_table_plans):
    def capture_events(job: Callable[[], object]) -> list[dict]:
        log_dir = tmp_path_factory.mktemp("events")
        with event_log(spark, log_dir):
            job()
        return list(map(json.loads, (log_dir / "events").read_bytes().splitlines()))

    return capture_events


def get_full_shuffle_row_counts(events: list[dict]) -> list[list[int]]:
    """Return per-task row counts for each stage that reads at least `PAYMENTS` shuffle records."""
    row_counts_by_stage = defaultdict(list)
    for event in events:
        if "Task Metrics" in event:
            row_counts_by_stage[event["Stage ID"]].append(
                event["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
            )
    return [
        row_counts
        for row_counts in row_counts_by_stage.values()
        if sum(row_counts) >= PAYMENTS
    ]


@pytest.mark.parametrize(
    ("rows_per_bucket", "shuffles"), [(PAYMENTS, 0), (PAYMENTS // 6, 1)]
)
def test_incremental_load_shuffles_stored_transactions_only_when_rebucketing(
    spark, payments_source, events_of, monkeypatch, rows_per_bucket, shuffles
):
    warehouse = Warehouse(spark)
    load(warehouse, read_raw(spark, payments_source), TABLES_ONLY, AS_OF)
    monkeypatch.setattr("submart.plans.loads.ROWS_PER_BUCKET", rows_per_bucket)
    assert (
        len(
            get_full_shuffle_row_counts(
                events_of(
                    lambda: run_incremental_load(warehouse, payments_source, AS_OF)
                )
            )
        )
        == shuffles
    )
    transactions_df = warehouse.read(KEPT_TRANSACTIONS)
    assert_tables_equal(
        transactions_df,
        run_reference_query("merged_transactions", payments_source).select(
            TRANSACTIONS.columns
        ),
    )
    assert len(transactions_df.inputFiles()) == warehouse.published().notes["buckets"]


@pytest.mark.parametrize("around", [0, 119 * 10**15, -119 * 10**15])
def test_bigint_to_money_matches_decimal_conversion(spark, around):
    units_df = spark.range(around - 1300, around + 1300)
    assert_tables_equal(
        *(
            units_df.select("id", convert(col("id")).alias("money"))
            for convert in (bigint_to_money, to_money)
        )
    )


def test_load_shuffles_transactions_once(spark, payments_source, events_of):
    warehouse = Warehouse(spark)
    raw = read_raw(spark, payments_source)
    assert (
        len(
            get_full_shuffle_row_counts(
                events_of(lambda: load(warehouse, raw, TABLES_ONLY, AS_OF))
            )
        )
        == 1
    )
    assert_tables_equal(
        warehouse.read(KEPT_TRANSACTIONS),
        run_reference_query("transactions_clean", payments_source),
    )


@pytest.fixture(scope="module")
def retries_source(tmp_path_factory) -> str:
    """Write skewed synthetic data with many retries of two payments, one of which has a null `sub_id`."""
    retries = [
        (f"t{n}", sub_id, "2025-01-10", "Failed")
        for n, sub_id in enumerate(["S0", None] * 2 * PAYMENTS, 9)
    ]
    unique_payments = [
        (f"u{n}", f"S{n}", "2025-01-10", "Success") for n in range(PAYMENTS)
    ]
    return write_source(
        tmp_path_factory.mktemp("retries"), raw_transactions=retries + unique_payments
    )


def test_load_distributes_skewed_retries_across_tasks(
    spark, retries_source, events_of, monkeypatch
):
    monkeypatch.setattr("submart.plans.loads.ROWS_PER_BUCKET", PAYMENTS // 2)
    warehouse = Warehouse(spark)
    raw = read_raw(spark, retries_source)
    shuffle_row_counts = get_full_shuffle_row_counts(
        events_of(lambda: load(warehouse, raw, TABLES_ONLY, AS_OF))
    )
    assert max(map(max, shuffle_row_counts)) <= PAYMENTS // 2
    assert_tables_equal(
        warehouse.read(KEPT_TRANSACTIONS),
        run_reference_query("transactions_clean", retries_source),
    )


def test_load_comparison_adds_no_transaction_shuffles(
    spark, payments_source, events_of
):
    warehouse = Warehouse(spark)
    raw = read_raw(spark, payments_source)
    expected = run_reference_query("reload_over_rebuild", payments_source)
    assert expected.num_rows == 4
    load_events = events_of(
        lambda: [load(warehouse, raw, plan, AS_OF) for plan in (REBUILD, RELOAD)]
    )
    comparison_events = events_of(
        lambda: assert_tables_equal(
            reload_over_rebuild(spark, payments_source), expected
        )
    )
    assert len(get_full_shuffle_row_counts(comparison_events)) == len(
        get_full_shuffle_row_counts(load_events)
    )


def iter_plan_nodes(plan: dict) -> Iterator[str]:
    yield plan["simpleString"]
    for child in plan["children"]:
        yield from iter_plan_nodes(child)


def test_checks_aggregate_transactions_using_stored_sort_order(
    spark, payments_source, events_of
):
    warehouse = Warehouse(spark)
    original_conf = spark.conf.getAll
    load(warehouse, read_raw(spark, payments_source), RELOAD, AS_OF)
    events = events_of(lambda: run_checks(warehouse))
    plans = {
        event["executionId"]: event["sparkPlanInfo"]
        for event in events
        if "sparkPlanInfo" in event
    }
    nodes = [node for plan in plans.values() for node in iter_plan_nodes(plan)]
    aggregate_operators = {
        node.partition("(")[0]
        for node in nodes
        if "Aggregate(" in node and "tx_date" in node
    }
    assert aggregate_operators == {"SortAggregate"}
    assert not [node for node in nodes if node.startswith("Sort [sub_id")]
    assert spark.conf.getAll == original_conf


def get_rows_per_sort_task(events: list[dict]) -> list[int]:
    stages = (event["Stage Info"] for event in events if "Stage Info" in event)
    sort_stage_ids = {
        stage["Stage ID"]
        for stage in stages
        if "SortAggregate" in str(stage["RDD Info"])
    }
    task_metrics = (
        event["Task Metrics"]
        for event in events
        if "Task Metrics" in event and event["Stage ID"] in sort_stage_ids
    )
    return [
        m["Input Metrics"]["Records Read"]
        + m["Shuffle Read Metrics"]["Total Records Read"]
        for m in task_metrics
    ]


def test_quarantine_does_not_sort_entire_input_file_in_one_task(
    spark, payments_source, events_of, monkeypatch
):
    monkeypatch.setattr("submart.plans.quarantine.ROWS_PER_TASK", PAYMENTS // 10)
    events = events_of(lambda: reload_with_quarantine(spark, payments_source))
    assert max(get_rows_per_sort_task(events)) < PAYMENTS // 5


def test_quarantine_counts_all_skewed_retries(spark, retries_source, large_table_plans):
    assert_tables_equal(
        reload_with_quarantine(spark, retries_source),
        run_reference_query("reload_with_quarantine", retries_source),
    )


def test_overlapping_loads_restore_session_config(spark):
    original_conf = spark.conf.getAll
    contexts = [within_buckets(spark, even=True) for _ in range(2)]
    for context in contexts:
        context.__enter__()
    for context in contexts:
        context.__exit__(None, None, None)
    assert spark.conf.getAll == original_conf
