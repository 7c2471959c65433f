"""DataFrame transformations shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from submart.operators.joins import salted_join
from submart.runtime import changed_settings, materialize

# A Python worker needs about 30x its batch size in memory. This limit applies unless the session sets its own.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"
# Shuffle files are never read again after materialization, so they can be deleted before garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
BROADCAST_ROWS = 200_000
SLICES_PER_PARTITION = 8


def text_or_empty(column: str = "text") -> Column:
    return coalesce(F.col(column), lit(""))


def row_key() -> Column:
    """Build a document key that tolerates null or duplicate ids. Only rows with the same id and text share a key."""
    return struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def row_hash(df: DataFrame) -> Column:
    """Hash all columns. Spark cannot hash maps, so columns that contain them are cast to strings first."""
    typed_cols = ((struct("*")[name], dtype) for name, dtype in df.dtypes)
    return xxhash64(
        *(col.cast("string") if "map<" in dtype else col for col, dtype in typed_cols)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` to the shared directory and clean up its shuffle files."""
    with changed_settings(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def with_arrow_column(
    df: DataFrame, name: str, return_type: str, func: Callable, *inputs: Column | str
) -> DataFrame:
    """Add or replace a column by applying `func` as an Arrow UDF. The other columns stay in the JVM."""
    _limit_batch_size(df.sparkSession)
    # Mark the UDF nondeterministic, or the optimizer would re-evaluate it in every filter and field that uses it.
    udf = arrow_udf(lambda *arrays: func(*arrays), return_type).asNondeterministic()
    return df.withColumn(name, udf(*inputs))


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Stream each partition through `func` in non-empty Arrow batches of bounded size."""
    _limit_batch_size(df.sparkSession)
    return df.mapInArrow(
        lambda batches: func(batch for batch in batches if batch.num_rows), schema
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str,
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join a narrow, materialized lookup table. Broadcast it if its row count is small, otherwise use a salted join."""
    if lookup.count() <= BROADCAST_ROWS:
        return facts.join(broadcast(lookup), on, how)
    return salted_join(facts, lookup, [on], spread_by, how)


def assign_block(num_blocks: Column | str, *key_cols: str) -> Column:
    """Assign each row to one of `num_blocks` blocks by hashing `key_cols`."""
    return pmod(xxhash64(*key_cols), num_blocks)


def explode_blocks(num_blocks: Column | str) -> Column:
    """Generate all block ids, to replicate a row to every block."""
    last_block = (
        F.col(num_blocks) if isinstance(num_blocks, str) else num_blocks
    ).cast("long") - 1
    return explode(sequence(lit(0), last_block))


def with_group_row_number(df: DataFrame, by: str, order: Column) -> DataFrame:
    """Add `number`, a consecutive 0-based row number within each `by` group. The number of groups must be bounded.

    `order` is a 64-bit row hash. Each group is split by hash range into a number of slices proportional to its size,
    and the slices are numbered in parallel. The broadcast tables have a few rows per group and shuffle partition.
    `df` is scanned three times.
    """
    target_slices = SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    fraction = F.col("count") / F.sum("count").over(Window.partitionBy())
    groups = (
        df.groupBy(by)
        .count()
        .select(by, ceil(fraction * target_slices).alias("_slices"))
    )
    sliced = df.join(broadcast(groups), by).withColumn(
        "_slice", floor(order / 2.0**64 * F.col("_slices"))
    )
    cum_count = F.sum("count").over(Window.partitionBy(by).orderBy("_slice"))
    offsets = (
        sliced.groupBy(by, "_slice")
        .count()
        .select(by, "_slice", (cum_count - F.col("count")).alias("_before"))
    )
    row_number = (
        F.col("_before")
        + F.row_number().over(Window.partitionBy(by, "_slice").orderBy(order))
        - 1
    )
    return sliced.join(broadcast(offsets), [by, "_slice"]).select(
        *df.columns, row_number.alias("number")
    )


def unpack_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the fields of the `row` struct followed by `extra_cols`, which replace fields of the same name.

    Operators wrap pass-through input columns in this struct to avoid name collisions with their own columns.
    """
    fields = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(*(F.col("row")[name].alias(name) for name in fields), *extra_cols)


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `row_key` is marked `kept` in `decisions`, deduplicated by that key."""
    dedup_window = Window.partitionBy("row_key").orderBy("others")
    return (
        docs.select(row_key().alias("row_key"), struct("*").alias("row"))
        .withColumn("others", F.col("row").dropFields("text").cast("string"))
        .withColumn("repeat", F.row_number().over(dedup_window))
        .filter(F.col("repeat") == 1)
        .join(decisions.filter("kept").select("row_key"), "row_key", "left_semi")
        .select("row.*")
    )


def record_batch(**columns: Sequence) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns)


def _limit_batch_size(spark: SparkSession) -> None:
    spark.conf.set(
        BATCH_BYTES_SETTING, spark.conf.get(BATCH_BYTES_SETTING, BATCH_BYTES)
    )
