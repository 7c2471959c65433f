"""Run streaming queries that write to stored tables with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from submart.runtime import changed_settings, create_literal_df
from submart.schemas import Entity
from submart.sinks.tables import TableSet
from submart.sources.raw import stream_deliveries

ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A fixed date, or a callable such as `date.today` for long-running streams.
ReportingDay = date | Callable[[], date]

_query_start_lock = Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """By default a job processes the available data and stops. With `every` (e.g. '1 minute') it keeps running."""

    files_per_batch: int | None = None
    every: str | None = None


class StreamJob:
    """Manages the streaming queries that maintain the target of the job `name`."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        source: str,
        target: str | None,
        pace: TriggerConfig,
    ):
        self.stored = TableSet(spark, target, job=name)
        self.source = source
        self.pace = pace
        self.as_of: date | None = None
        self._queries: list[StreamingQuery] = []
        self._if_idle: list[Callable[[], None]] = []
        self._catch_up: Callable[[], None] = lambda: None
        self._writing = Lock()

    def follow_calendar(
        self, as_of: ReportingDay, advance_tables: Callable[[date], None]
    ) -> None:
        """Call `advance_tables` with the `as_of` date immediately, before each batch, and while idle."""

        def refresh_as_of() -> None:
            self.as_of = as_of() if callable(as_of) else as_of
            advance_tables(self.as_of)

        self._catch_up = refresh_as_of
        refresh_as_of()

    def deliveries(self, entity: Entity) -> DataFrame:
        return stream_deliveries(
            self.stored.spark, self.source, entity, self.pace.files_per_batch
        )

    def append_to_log(self, name: str, stream_df: DataFrame) -> None:
        """Append the stream to a Parquet file sink, whose own commit log hides uncommitted batches."""
        self._start(
            name,
            stream_df.writeStream.format("parquet").option(
                "path", self.stored.folder.path(name)
            ),
        )

    def apply_batches(
        self,
        name: str,
        stream_df: DataFrame,
        write_batch: Callable[[TableSet, DataFrame], object],
    ) -> None:
        """Write each micro-batch of new or updated rows with `write_batch`, then publish the tables.

        The release records the batch id, so a batch that Spark replays after a crash is skipped.
        """
        stored = self.stored
        progress_key = f"{name}_batch"

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            with self._writing:
                self._catch_up()
                try:
                    with stored.next_release(**{progress_key: batch_id}):
                        write_batch(stored, batch_df)
                except BaseException:
                    # Prevent a month rollover from publishing the failed batch's partial writes.
                    self._catch_up = lambda: None
                    raise

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id > stored.notes.get(progress_key, -1):
                commit_batch(batch_df, batch_id)
            else:
                # A stateful query commits its state only if the batch is computed.
                batch_df.write.format("noop").mode("append").save()

        def create_tables() -> None:
            if progress_key not in stored.notes:
                commit_batch(create_literal_df(stored.spark, [], stream_df.schema), -1)

        self._start(
            name, stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
        )
        self._if_idle.append(create_tables)

    def finish(self) -> None:
        """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
        try:
            while self._queries:
                self._queries = [
                    query for query in self._queries if not query.awaitTermination(1)
                ]
                with self._writing:
                    self._catch_up()
        finally:
            for query in self._queries:
                query.stop()
        for create_tables in self._if_idle:
            create_tables()

    def _start(self, name: str, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self.pace.every}
            if self.pace.every
            else {"availableNow": True}
        )
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", self.stored.folder.path(f"_checkpoints/{name}")
        )
        # A query copies the session's settings when it starts.
        with _query_start_lock, changed_settings(
            self.stored.spark, ROCKSDB_STATE_STORE_SETTINGS
        ):
            self._queries.append(writer.start())
