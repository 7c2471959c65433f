"""Detect temporal patterns in each subscription's deliveries: retry bursts and failure recoveries.

Spark's session windows and stream-stream joins would require a watermark, and would send a hot subscription
to a single task or join its rows pairwise. Instead, each batch recomputes the stored rows it can affect.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    least,
    lit,
    timestamp_micros,
    trim,
    unix_micros,
    when,
)

from submart.functions.instants import MICROS_PER_HOUR, MICROS_PER_MINUTE, slot
from submart.functions.statuses import has_status
from submart.operators.as_of import as_of_join
from submart.operators.compare import diff_snapshots
from submart.operators.intervals import sessionize_intervals
from submart.operators.joins import union_by_name
from submart.runtime import materialize
from submart.schemas import FAILED, SUCCESS, TRANSACTIONS
from submart.sinks.tables import TableSet
from submart.streaming.runner import TriggerConfig, StreamJob

BURSTS = "bursts"
OUTCOMES = "failure_outcomes"
SUCCESSES = "successes"
BURST_KEY = ("sub_id", "first_received_at")
OUTCOME_KEY = ("sub_id", "delivery_id")
BURST_GAP = 30 * MICROS_PER_MINUTE
RECOVERY_WINDOW = 72 * MICROS_PER_HOUR


def filter_deliveries_with_sub_id(feed: DataFrame) -> DataFrame:
    trimmed_columns = {"sub_id": trim("sub_id"), "status": trim("status")}
    return (
        feed.select("delivery_id", "received_at", "sub_id", "status")
        .withColumns(trimmed_columns)
        .dropna(subset="sub_id")
    )


def get_batch_time_bounds(
    batch_df: DataFrame, start_column: str, end_column: str, margin_micros: int
) -> tuple[Column, Column]:
    """Return the batch's time bounds, widened by `margin_micros`, as literals to allow predicate pushdown."""
    earliest, latest = batch_df.agg(
        unix_micros(F.min(start_column)), unix_micros(F.max(end_column))
    ).first()
    return timestamp_micros(lit((earliest or 0) - margin_micros)), timestamp_micros(
        lit((latest or 0) + margin_micros)
    )


def merge_bursts(partial_bursts: DataFrame) -> DataFrame:
    """Merge partial bursts that overlap or are within `BURST_GAP` of each other."""
    bounds = {
        "first": unix_micros("first_received_at"),
        "last": unix_micros("last_received_at"),
    }
    return (
        sessionize_intervals(partial_bursts.withColumns(bounds), ["sub_id"], BURST_GAP)
        .groupBy("sub_id", "run")
        .agg(
            F.min("first_received_at").alias("first_received_at"),
            F.max("last_received_at").alias("last_received_at"),
            F.sum("deliveries").alias("deliveries"),
            F.sum("failures").alias("failures"),
        )
        .drop("run")
    )


def add_to_bursts(stored: TableSet, deliveries: DataFrame) -> None:
    """Merge deliveries into the stored bursts, keeping single-delivery sessions since late data may extend them.

    Deliveries in the same `BURST_GAP`-wide time bucket always share a session, so they are pre-aggregated.
    """
    partial_bursts = (
        deliveries.groupBy(
            "sub_id", slot(unix_micros("received_at"), BURST_GAP).alias("slot")
        )
        .agg(
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            count("*").alias("deliveries"),
            count_if(has_status(FAILED)).alias("failures"),
        )
        .drop("slot")
    )
    partial_bursts = materialize(partial_bursts, stored.spark)
    if BURSTS not in stored:
        stored.write(BURSTS, merge_bursts(partial_bursts), key=BURST_KEY, by_key=True)
        return
    since, until = get_batch_time_bounds(
        partial_bursts, "first_received_at", "last_received_at", BURST_GAP
    )
    candidate_bursts = stored.read_matching(BURSTS, partial_bursts, ["sub_id"]).filter(
        (col("last_received_at") >= since) & (col("first_received_at") <= until)
    )
    candidate_bursts = materialize(candidate_bursts)
    stored.apply(
        BURSTS,
        diff_snapshots(
            candidate_bursts,
            merge_bursts(union_by_name([partial_bursts, candidate_bursts])),
            BURST_KEY,
        ),
    )


def with_recovery(failures: DataFrame, successes: DataFrame) -> DataFrame:
    """Add `recovered_at`: the first success strictly after each failure, if within `RECOVERY_WINDOW`.

    Negating the timestamps makes the as-of join look forward; the one-microsecond offset excludes ties.
    """
    probes = failures.withColumn("at", -(unix_micros("failed_at") + 1))
    events = successes.withColumns(
        {"at": -unix_micros("received_at"), "event": col("received_at")}
    )
    is_within_window = (
        unix_micros("event") - unix_micros("failed_at") <= RECOVERY_WINDOW
    )
    return as_of_join(probes, events, "sub_id").select(
        *failures.columns, when(is_within_window, col("event")).alias("recovered_at")
    )


def add_to_outcomes(stored: TableSet, deliveries: DataFrame) -> None:
    """Compute outcomes for the batch's failures and re-evaluate stored failures that its successes could recover."""
    batch_df = materialize(deliveries, stored.spark)
    successes = (
        batch_df.filter(has_status(SUCCESS)).select("sub_id", "received_at").distinct()
    )
    failures = batch_df.filter(has_status(FAILED)).select(
        "delivery_id", "sub_id", col("received_at").alias("failed_at")
    )
    stored.upsert(SUCCESSES, successes, key=successes.columns, by_key=True)
    if OUTCOMES not in stored:
        stored.write(
            OUTCOMES,
            with_recovery(failures, stored.read(SUCCESSES)),
            key=OUTCOME_KEY,
            by_key=True,
        )
        return
    since, until = get_batch_time_bounds(
        batch_df, "received_at", "received_at", RECOVERY_WINDOW
    )
    candidate_successes = stored.read_matching(SUCCESSES, batch_df, ["sub_id"]).filter(
        col("received_at").between(since, until)
    )
    candidate_failures = stored.read_matching(OUTCOMES, successes, ["sub_id"]).filter(
        col("failed_at").between(since, until)
    )
    existing_outcomes = candidate_failures.withColumnsRenamed(
        {"recovered_at": "known"}
    ).withColumn("stored", lit(True))
    outcomes = with_recovery(
        union_by_name([failures, existing_outcomes]), candidate_successes
    )
    # New successes can only make a recovery earlier, so update a stored outcome only with a first or earlier recovery.
    has_earlier_recovery = ~least("recovered_at", "known").eqNullSafe(col("known"))
    stored.upsert(
        OUTCOMES,
        outcomes.filter(col("stored").isNull() | has_earlier_recovery).drop(
            "known", "stored"
        ),
    )


def stream_retry_bursts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Find bursts of two or more deliveries for one subscription, each within 30 minutes of the previous one.

    A late delivery can extend a stored burst or merge two bursts.
    """
    job = StreamJob(spark, "stream_retry_bursts", source, target, pace)
    job.apply_batches(
        BURSTS,
        filter_deliveries_with_sub_id(job.deliveries(TRANSACTIONS)),
        add_to_bursts,
    )
    job.finish()
    return job.stored.read(BURSTS).filter(col("deliveries") > 1)


def stream_failure_recovery(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Match each failed delivery to its subscription's next successful one, if within 72 hours.

    A failure is stored immediately with a null `recovered_at`, and is updated when a recovery arrives.
    """
    job = StreamJob(spark, "stream_failure_recovery", source, target, pace)
    attempts = filter_deliveries_with_sub_id(job.deliveries(TRANSACTIONS)).filter(
        has_status(SUCCESS, FAILED)
    )
    job.apply_batches(OUTCOMES, attempts, add_to_outcomes)
    job.finish()
    return job.stored.read(OUTCOMES)
