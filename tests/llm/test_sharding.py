"""Tests that shard loads match sequential greedy assignment and that each group stays in one shard."""

import heapq
import random
import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import coalesce, col, lit

from submart.llm.queries import balanced_shards
from submart.llm.sharding import assign_shards, deal, write_shards
from tests.comparing import assert_rows, assert_tables_equal, rows_of
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.sources import create_dataframe


def reference_shard_loads(sizes, num_shards: int) -> list[int]:
    heap = [(0, shard) for shard in range(num_shards)]
    for size in sorted(sizes, reverse=True):
        heapq.heapreplace(heap, (heap[0][0] + size, heap[0][1]))
    return [load for load, _ in sorted(heap, key=lambda entry: entry[1])]


def assert_scheduled(rows: list[tuple], num_shards: int) -> None:
    """Check (group, size, shard, slot) rows for expected shard loads, one shard per group and contiguous slots."""
    group_sizes, loads = Counter(), [0] * num_shards
    for group, size, shard, _ in rows:
        group_sizes[group] += size
        loads[shard] += size
    assert loads == reference_shard_loads(group_sizes.values(), num_shards)
    assert len({(group, shard) for group, _, shard, _ in rows}) == len(group_sizes)
    for shard in range(num_shards):
        slots = sorted(row[3] for row in rows if row[2] == shard)
        assert slots == list(range(len(slots)))


def get_assignments_by_text(sharded_df) -> list[tuple]:
    assignments = rows_of(sharded_df.select(coalesce("text", lit("")), "shard", "slot"))
    return [
        (text, len(text.encode()) + 1, shard, slot) for text, shard, slot in assignments
    ]


def test_batch_assignment_by_size_matches_sequential_assignment():
    rng = random.Random(1)
    for _ in range(2000):
        num_shards = rng.randint(1, 7)
        counts = {
            rng.choice([0, 1, 2, 3, 7, 50, 51, 999]): rng.choice([1, 2, 5, 90])
            for _ in range(5)
        }
        heap = [(0, shard) for shard in range(num_shards)]
        loads = [0] * num_shards
        for size in sorted(counts, reverse=True):
            for shard, num_groups in deal(heap, size, counts[size]).items():
                loads[shard] += num_groups * size
        assert loads == reference_shard_loads(Counter(counts).elements(), num_shards)


def test_sharding_skewed_data_is_independent_of_partitioning(spark, settings):
    texts = [
        generate_text(0, 3),
        *(f"{n:05d}" for n in range(900)),
        *(generate_text(n, n % 40) for n in range(900)),
    ]
    docs = create_documents_df(spark, enumerate(texts + texts[:1] * 900))
    sharded_df = assign_shards(docs, 5)
    assert_scheduled(get_assignments_by_text(sharded_df), 5)
    baseline = sharded_df.toArrow()
    settings(
        {
            "spark.sql.shuffle.partitions": "13",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rerun_df = assign_shards(docs, 5)
    assert_scheduled(get_assignments_by_text(rerun_df), 5)
    assert_tables_equal(rerun_df, baseline)


def test_edge_case_rows_are_assigned_and_written_in_slot_order(spark, target):
    sharded_df = assign_shards(create_documents_df(spark, EDGE_CASE_ROWS), 3)
    assert_scheduled(get_assignments_by_text(sharded_df), 3)
    assert_rows(
        sharded_df.select("doc_id", "text", "size"),
        [(*row, "other") for row in EDGE_CASE_ROWS],
    )
    write_shards(sharded_df, target)
    for shard_dir in Path(target).glob("shard=*"):
        slots = pq.read_table(shard_dir)["slot"].to_pylist()
        assert slots == list(range(len(slots)))
    assert spark.read.parquet(target).count() == len(EDGE_CASE_ROWS)
    assert assign_shards(create_documents_df(spark, []), 3).collect() == []


def test_custom_group_and_size_columns_with_nulls(spark):
    df = create_dataframe(
        spark,
        [("a", 5), ("a", None), (None, 4), (None, 4), ("b", 0), ("c", 6)],
        "site string, cost int",
    )
    sharded_df = assign_shards(df, 2, col("site"), col("cost"))
    assert_scheduled(rows_of(sharded_df.fillna(0)), 2)


def test_report_matches_reference_on_sample_data(spark, sample_source):
    texts = dict(
        rows_of(
            pq.read_table(
                f"{sample_source}/documents.parquet", columns=["doc_id", "text"]
            )
        )
    )
    report = balanced_shards(spark, sample_source).collect()
    assert_scheduled(
        [(texts[row.doc_id], row.size, row.shard, row.slot) for row in report], 8
    )
    assert sorted(
        (row.doc_id, row.size, row.text_crc32, row.law, row.grown_shard)
        for row in report
    ) == [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in sorted(texts.items())
    ]
