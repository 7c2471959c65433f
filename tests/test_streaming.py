"""Tests that streaming results are independent of batch boundaries and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from submart.incremental.transactions import FEED_QUARANTINE
from submart.queries import QUERIES
from submart.sinks.tables import TableSet
from submart.streaming.feed import stream_dq_alerts, stream_transactions_clean
from submart.streaming.runner import ROCKSDB_STATE_STORE_SETTINGS, TriggerConfig
from submart.streaming.totals import stream_customer_spend, stream_mrr
from tests.comparing import assert_rows, assert_tables_equal, run_reference_query
from tests.crashes import crashing
from tests.sources import parse_utc_timestamp, local_path, write_source

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)
LAST_OF_SEPTEMBER = date(2026, 9, 30)
FIRST_OF_OCTOBER = date(2026, 10, 1)
STREAMING_QUERIES = [name for name in QUERIES if name.startswith("stream_")]


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_stream_recovers_from_crashes_before_and_after_publish(
    spark, instalments, target, name
):
    def run_query():
        return QUERIES[name](spark, instalments.source, target, pace=ONE_FILE_PER_BATCH)

    instalments.deliver(1)
    run_query()
    instalments.deliver(2)
    for after_publishing in (True, False):
        with crashing(TableSet(spark, target).release + 1, after_publishing):
            with pytest.raises(StreamingQueryException, match="Crash"):
                run_query()
    assert_tables_equal(run_query(), run_reference_query(name, instalments.source))
    assert not spark.streams.active


def test_batch_replay_does_not_duplicate_alerts(spark, instalments, target):
    instalments.deliver(2)
    stream_dq_alerts(spark, instalments.source, target, ONE_FILE_PER_BATCH)
    # Delete the checkpoint's last commit file to simulate a crash during that batch.
    commits_folder = local_path(target) / "_checkpoints" / "dq_alerts" / "commits"
    (commits_folder / "1").unlink()
    (commits_folder / ".1.crc").unlink()
    instalments.deliver(1)
    alerts_df = stream_dq_alerts(spark, instalments.source, target, ONE_FILE_PER_BATCH)
    assert_tables_equal(
        alerts_df, run_reference_query("stream_dq_alerts", instalments.source)
    )


def test_malformed_records_are_quarantined_exactly_once(spark, instalments, target):
    settings_before = [
        spark.conf.get(name, None) for name in ROCKSDB_STATE_STORE_SETTINGS
    ]
    for num_batches in (1, 2):
        instalments.deliver(num_batches)
        stream_transactions_clean(spark, instalments.source, target)
    assert_tables_equal(
        spark.read.parquet(f"{target}/{FEED_QUARANTINE}"),
        run_reference_query("feed_quarantine", instalments.source),
    )
    assert [
        spark.conf.get(name, None) for name in ROCKSDB_STATE_STORE_SETTINGS
    ] == settings_before


@pytest.mark.parametrize("query", [stream_transactions_clean, stream_dq_alerts])
def test_stream_without_input_files_returns_empty_result(spark, tmp_path, query):
    for table in ("raw_transaction_feed", "raw_subscriptions"):
        (tmp_path / f"{table}.parquet").mkdir()
    assert query(spark, str(tmp_path)).isEmpty()


@pytest.fixture
def across_a_month_end(tmp_path) -> str:
    """A subscription with an August payment in the extract, and September and October payments only in the feed."""
    payments = [
        (f"t{month}", "A", f"2026-{month:02d}-01", "Success") for month in (8, 9, 10)
    ]
    return write_source(
        tmp_path / "source",
        raw_customers=[("K1", None, None, "2026-08-01")],
        raw_subscriptions=[("A", "K1", "Monthly", "2026-08-01", None, "10")],
        raw_transactions=payments[:1],
        raw_transaction_feed=[
            (n, parse_utc_timestamp("2026-09-30"), *row)
            for n, row in enumerate(payments)
        ],
    )


EXPECTED_OCTOBER_ROWS = {
    stream_customer_spend: [("K1", 2, 20, 30)],
    stream_mrr: [(date(2026, month, 1), 1, 10) for month in (8, 9, 10)],
}


@pytest.mark.parametrize("query", EXPECTED_OCTOBER_ROWS)
def test_restart_across_month_boundary_loses_no_data(
    spark, across_a_month_end, target, query
):
    query(spark, across_a_month_end, target, LAST_OF_SEPTEMBER)
    assert_rows(
        query(spark, across_a_month_end, target, FIRST_OF_OCTOBER),
        EXPECTED_OCTOBER_ROWS[query],
    )


@pytest.mark.parametrize("query", EXPECTED_OCTOBER_ROWS)
def test_running_stream_updates_on_date_change_without_new_input(
    spark, across_a_month_end, target, query
):
    def await_release(release: int) -> None:
        deadline = time.monotonic() + 120
        while TableSet(spark, target).release < release and not future.done():
            assert time.monotonic() < deadline
            time.sleep(0.2)

    today = LAST_OF_SEPTEMBER
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            query,
            spark,
            across_a_month_end,
            target,
            lambda: today,
            TriggerConfig(every="1 second"),
        )
        try:
            await_release(2)
            today = FIRST_OF_OCTOBER
            await_release(3)
        finally:
            for stream in spark.streams.active:
                stream.stop()
    assert_rows(future.result(), EXPECTED_OCTOBER_ROWS[query])
