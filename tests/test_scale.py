"""Scalability tests: queries use few shuffles, which stay balanced when a hot key has a third of the rows."""

import json
import random
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from submart.cleaning.tables import clean_customers, clean_subscriptions
from submart.operators.as_of import as_of_join
from submart.queries import QUERIES
from submart.reports.tenure import renewal_chains
from tests.comparing import (
    assert_rows,
    assert_tables_equal,
    get_query_plan,
    run_reference_query,
)
from tests.sources import parse_utc_timestamp, write_source

PARTITIONS = 32

KEY_GROUPING_QUERIES = [
    "transactions_clean",
    "duplicate_transaction_audit",
    "dq_monthly_scorecard",
    "refund_matching",
    "ltv_cash",
    "monthly_spend",
    "sales_performance_by_country",
    "mrr_by_country_plan",
    "mrr_movements",
    "subscription_overlaps",
    "renewal_outcomes",
    "renewal_chains",
    "customer_active_spells",
    "duplicate_customer_clusters",
    "spend_by_country_at_payment",
    "dm_sales_performance",
]
TRANSACTION_JOIN_QUERIES = [
    "dq_issues",
    "dq_monthly_scorecard",
    "dq_tx_outside_period",
    "dq_issue_changes",
    "payment_outcomes_monthly",
    "stream_dq_alerts",
    "warehouse_reload",
]


@pytest.fixture(scope="module")
def skewed_source(tmp_path_factory) -> str:
    """Synthetic tables in which one company name, one customer and one subscription each have a third of the rows."""
    rng, count = random.Random(5), 60_000

    def generate_skewed_id(prefix: str) -> str:
        return f"{prefix}-{0 if rng.random() < 1 / 3 else rng.randrange(count)}"

    def generate_date(min_date: date, range_days: int = 200) -> date:
        return min_date + timedelta(rng.randrange(range_days))

    company_names = [
        "Unnamed Company" if n % 3 == 0 else rng.randbytes(5).hex()
        for n in range(count)
    ]
    start_dates = [generate_date(date(2025, 1, 1)) for _ in range(count)]
    transactions = [
        (
            rng.randbytes(6).hex(),
            generate_skewed_id("SB"),
            str(generate_date(date(2025, 1, 1))),
            rng.choice(["Success", "Refunded"]),
        )
        for _ in range(2 * count)
    ]
    return write_source(
        tmp_path_factory.mktemp("skewed"),
        raw_customers=[
            (f"CU-{n}", name, "Norland", "2025-01-01")
            for n, name in enumerate(company_names)
        ],
        raw_subscriptions=[
            (
                f"SB-{n}",
                generate_skewed_id("CU"),
                "Monthly",
                str(start),
                str(generate_date(start, 60)),
                str(rng.randrange(999)),
            )
            for n, start in enumerate(start_dates)
        ],
        raw_transactions=transactions,
        raw_transaction_feed=[
            (n, parse_utc_timestamp("2026-07-01") + timedelta(minutes=n), *row)
            for n, row in enumerate(transactions)
        ],
    )


@pytest.fixture(scope="module")
def declines_source(tmp_path_factory) -> str:
    """Synthetic declined transactions with unique messages: a third share one sub_id and a third have a null sub_id."""
    rng, count = random.Random(6), 40_000
    sub_ids = [sub_id for n in range(count) for sub_id in ("SB-0", None, f"SB-{n}")]
    declines = [
        (
            rng.randbytes(8).hex(),
            sub_id,
            f"2025-01-{rng.randint(10, 30)}",
            f"Declined {rng.randbytes(8).hex()}",
        )
        for sub_id in sub_ids
    ]
    return write_source(
        tmp_path_factory.mktemp("declines"),
        raw_subscriptions=[
            (f"SB-{n}", f"CU-{n}", "Monthly", "2025-01-20", None, "1")
            for n in range(count)
        ],
        raw_transactions=declines,
        raw_transaction_feed=[
            (n, parse_utc_timestamp("2026-07-01"), *row)
            for n, row in enumerate(declines)
        ],
    )


def iter_shuffle_partition_sizes(node) -> Iterator[list[int]]:
    """Yield the partition sizes in bytes for each shuffle in an executed plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from iter_shuffle_partition_sizes(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        if node.nodeName() == "ShuffleQueryStage" and node.mapStats().isDefined():
            yield list(node.mapStats().get().bytesByPartitionId())
        yield from iter_shuffle_partition_sizes(node.plan())
    for index in range(node.children().size()):
        yield from iter_shuffle_partition_sizes(node.children().apply(index))


def measure_max_partition_skew(df: DataFrame) -> float:
    """Run the query and return the highest max-to-mean partition size ratio, ignoring small shuffles."""
    df.toArrow()
    shuffles = iter_shuffle_partition_sizes(df._jdf.queryExecution().executedPlan())
    return max(
        max(sizes) * PARTITIONS / sum(sizes)
        for sizes in shuffles
        if sum(sizes) > 200_000
    )


@contextmanager
def event_log(spark, folder: Path) -> Iterator[None]:
    """Write the Spark event log to `folder` while the context is active."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()


def measure_max_stage_skew(folder: Path) -> float:
    """Return the highest shuffle-read row skew among an event log's large stages, including writes and streams."""
    task_rows_by_stage = defaultdict(list)
    for event in map(json.loads, (folder / "events").read_bytes().splitlines()):
        if "Task Metrics" in event:
            task_rows_by_stage[event["Stage ID"]].append(
                event["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
            )
    return max(
        max(counts) * min(len(counts), PARTITIONS) / sum(counts)
        for counts in task_rows_by_stage.values()
        if sum(counts) > 10_000
    )


@pytest.fixture
def many_partitions(settings, large_table_plans):
    settings({"spark.sql.shuffle.partitions": str(PARTITIONS)})


def test_unsalted_join_is_skewed(spark, skewed_source, many_partitions):
    joined_df = clean_subscriptions(spark, skewed_source).join(
        clean_customers(spark, skewed_source), "customer_id"
    )
    assert measure_max_partition_skew(joined_df) > 7


@pytest.mark.parametrize("name", KEY_GROUPING_QUERIES)
def test_shuffles_stay_balanced(spark, skewed_source, many_partitions, name):
    assert measure_max_partition_skew(QUERIES[name](spark, skewed_source)) < 3


@pytest.mark.parametrize(
    "name",
    ["dm_sales_performance", "monthly_spend", "renewal_chains", "stream_dq_alerts"],
)
def test_salting_preserves_results(spark, skewed_source, large_table_plans, name):
    assert_tables_equal(
        QUERIES[name](spark, skewed_source), run_reference_query(name, skewed_source)
    )


@pytest.mark.parametrize("name", TRANSACTION_JOIN_QUERIES)
def test_declined_transactions_do_not_skew_stages(
    spark, declines_source, many_partitions, monkeypatch, tmp_path, name
):
    monkeypatch.setattr("submart.plans.loads.ROWS_PER_BUCKET", 2000)
    with event_log(spark, tmp_path):
        assert_tables_equal(
            QUERIES[name](spark, declines_source),
            run_reference_query(name, declines_source),
        )
    assert measure_max_stage_skew(tmp_path) < 3


def test_as_of_join_balances_hot_key_at_single_timestamp(spark, many_partitions):
    is_hot_key = col("id") % 3 == 0
    df = spark.range(90_000).withColumns(
        {name: when(is_hot_key, 0).otherwise(col("id")) for name in ("key", "at")}
    )
    assert (
        measure_max_partition_skew(
            as_of_join(df, df.withColumnRenamed("id", "event"), "key")
        )
        < 3
    )


@pytest.mark.parametrize(
    ("name", "count"),
    [
        ("transactions_clean", 1),
        ("failed_payment_recovery", 1),
        ("qa_success_count", 2),
        ("missed_billing_months", 2),
    ],
)
def test_each_table_is_shuffled_once(
    spark, sample_source, large_table_plans, name, count
):
    assert (
        get_query_plan(QUERIES[name](spark, sample_source)).count("Exchange") == count
    )


@pytest.mark.parametrize(
    "name",
    ["ltv_cash", "customer_summary", "dq_monthly_scorecard", "daily_failure_spikes"],
)
def test_unused_tx_id_column_is_pruned(spark, sample_source, name):
    assert "tx_id" not in get_query_plan(QUERIES[name](spark, sample_source))


def test_long_renewal_chain_is_fully_resolved(spark, tmp_path):
    days = [date(1990, 1, 1) + timedelta(n) for n in range(10_000)]
    subscriptions = [
        (f"S{n}", "K1", "Monthly", str(day), str(day), "1")
        for n, day in enumerate(days)
    ]
    assert_rows(
        renewal_chains(spark, write_source(tmp_path, raw_subscriptions=subscriptions)),
        [
            (f"S{n}", f"S{n - 1}" if n else None, "S0", n, days[0])
            for n in range(len(days))
        ],
    )
