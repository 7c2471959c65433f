"""Balanced shard assignment using longest-processing-time (LPT) scheduling.

Groups are assigned, largest first, to the least loaded shard. Groups of equal size are interchangeable, so the heap
only needs the group count per size: n bytes yield fewer than sqrt(2n) distinct sizes. Scheduling produces a quota per
size and shard, and the quotas are filled in parallel. The resulting loads match those of sequential assignment.
"""

import heapq
from collections import Counter
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    lit,
    octet_length,
    row_number,
    sha2,
    struct,
    unhex,
)

from submart.llm.frames import (
    map_partitions,
    record_batch,
    row_hash,
    stored,
    text_or_empty,
    unpack_row,
    with_group_row_number,
)
from submart.operators.joins import find_hot_keys, salted_join
from submart.operators.ordering import RANGE_ID_COLUMN, with_range_id


def text_size() -> Column:
    """Return the size of a text in a shard: its UTF-8 byte length plus one separator byte."""
    return octet_length(text_or_empty()).cast("long") + 1


def text_group_key() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def assign_shards(
    df: DataFrame, shards: int, group: Column | None = None, size: Column | None = None
) -> DataFrame:
    """Add or replace zero-based `shard` and `slot`. A shard's slots are consecutive, in deterministic shuffled order.

    Rows with the same `group` share a shard. By default, rows are grouped by `text` (null is treated as empty) and
    `size` is `text_size`. A null size counts as 0 and null group keys form one group. Shard loads differ by at most
    the size of the largest group. Ties go to the lowest shard id. Every row gets a slot, including duplicates, and
    other columns are preserved.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    members = stored(
        df.select(
            struct("*").alias("row"),
            struct((text_group_key() if group is None else group).alias("value")).alias(
                "group"
            ),
            greatest(
                (text_size() if size is None else size).cast("long"), lit(0)
            ).alias("size"),
            row_hash(df).alias("row_hash"),
        )
    )
    totals = members.groupBy("group").agg(
        F.sum("size").alias("size"), F.count("*").alias("members")
    )
    groups = with_range_id(totals, [desc("size"), "group"])
    hot_keys = find_hot_keys(groups, ["group"], weight="members")
    assigned = salted_join(
        members,
        _assign_groups_to_shards(groups, shards),
        ["group"],
        ["row_hash"],
        "inner",
        hot_keys,
    )
    numbered = with_group_row_number(
        stored(assigned.select("row", "row_hash", "shard")), "shard", col("row_hash")
    )
    return unpack_row(numbered.withColumnRenamed("number", "slot"), "shard", "slot")


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of `assign_shards` to a new directory, partitioned by shard and sorted by slot."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)


def deal(heap: list[tuple[int, int]], size: int, count: int) -> Counter[int]:
    """Assign each of `count` equal-sized groups to the least loaded shard and return the group count per shard.

    `heap` holds (load, shard) pairs and is updated in place.
    """
    groups_per_shard: Counter[int] = Counter()
    if size == 0:
        return Counter({heap[0][1]: count})
    while count:
        # Round-robin over shards within one group of the minimum load, until they reach the next load or groups run out.
        least_loaded = [heapq.heappop(heap)]
        while (
            heap
            and len(least_loaded) < count
            and heap[0] < (least_loaded[0][0] + size, least_loaded[0][1])
        ):
            least_loaded.append(heapq.heappop(heap))
        rounds = count // len(least_loaded)
        if heap:
            rounds = min(rounds, max(1, (heap[0][0] - least_loaded[-1][0]) // size))
        for load, shard in least_loaded:
            heapq.heappush(heap, (load + rounds * size, shard))
            groups_per_shard[shard] += rounds
        count -= rounds * len(least_loaded)
    return groups_per_shard


def _assign_groups_to_shards(groups: DataFrame, shards: int) -> DataFrame:
    """Map each `group` to a `shard`. Groups are numbered per range to avoid skew on very common sizes."""
    range_counts = groups.groupBy(RANGE_ID_COLUMN, "size").count()
    size_counts = (
        range_counts.groupBy("size")
        .agg(F.sum("count").alias("count"))
        .repartition(1)
        .sortWithinPartitions(desc("size"))
    )
    quotas = map_partitions(
        size_counts,
        partial(_plan_shard_assignments, shards),
        "size long, quotas array<struct<shard:int,last:long>>",
    )
    range_offset = F.sum("count").over(
        Window.partitionBy("size").orderBy(RANGE_ID_COLUMN)
    ) - col("count")
    rank_in_range = row_number().over(
        Window.partitionBy(RANGE_ID_COLUMN, "size").orderBy("group")
    )
    open_quotas = F.filter(
        "quotas", lambda quota: quota["last"] >= col("before") + col("in_cell")
    )
    return (
        groups.withColumn("in_cell", rank_in_range)
        .join(
            range_counts.withColumn("before", range_offset).join(quotas, "size"),
            [RANGE_ID_COLUMN, "size"],
        )
        .select("group", open_quotas[0]["shard"].alias("shard"))
    )


def _plan_shard_assignments(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the quotas for each group size as (shard, rank of the last group assigned to it) pairs."""
    heap = [(0, shard) for shard in range(shards)]
    quotas_type = pa.list_(pa.struct({"shard": pa.int32(), "last": pa.int64()}))
    for batch in batches:
        quotas = []
        for size, count in zip(batch["size"].to_pylist(), batch["count"].to_pylist()):
            last = 0
            quotas.append(
                [
                    (shard, last := last + num_groups)
                    for shard, num_groups in deal(heap, size, count).items()
                ]
            )
        yield record_batch(size=batch["size"], quotas=pa.array(quotas, quotas_type))
