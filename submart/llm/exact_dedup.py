"""Sort-based exact deduplication that compares full texts, so hash collisions cannot cause false matches.

Normalised texts are range-partitioned on sampled splitters, each partition is sorted externally, and every text is
compared in full with its neighbour. A splitter consists of a text's prefix, hash and id, so it stays small regardless
of text length and can divide texts with a common prefix or a large group of duplicates across partitions. Runs at
partition boundaries are then compared with each other, again by full text.
"""

from collections.abc import Iterator
from hashlib import sha256
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc_nulls_last,
    first,
    lower,
    monotonically_increasing_id,
    row_number,
    substring,
    when,
    xxhash64,
)

from submart.llm.frames import (
    filter_kept_documents,
    map_partitions,
    record_batch,
    row_key,
    stored,
    text_or_empty,
    with_arrow_column,
)

SPLITTER_BYTES = 32

Keep = Literal["smallest", "largest"]

_RUN_MEMBERS = "row_key struct<doc_id:long,text_hash:long>, run long, leads boolean, digest binary, edge binary"


def find_exact_duplicates(docs: DataFrame, keep: Keep = "smallest") -> DataFrame:
    """Group rows with identical `text` after ASCII lowercasing, and mark the smallest or largest `doc_id` as kept.

    Returns one row per input row: doc_id, keep_id, group_size, kept, text_sha256 (of the normalised text) and row_key.
    Null text is treated as empty, and texts of any length are compared in full. Exactly one row per group is kept, even
    if its id is duplicated; a null id is kept only if the group has no non-null id. Other columns are ignored.
    """
    sort_order = {"smallest": asc_nulls_last, "largest": desc_nulls_last}[keep]
    texts = docs.select(row_key().alias("row_key"), text_or_empty().alias("content"))
    sorted_texts = (
        with_arrow_column(
            texts,
            "content",
            "binary",
            lambda text: pc.ascii_lower(text).cast(pa.binary()),
            "content",
        )
        .withColumns(
            {
                "head": substring("content", 1, SPLITTER_BYTES),
                "hash": xxhash64("content"),
            }
        )
        .repartitionByRange("head", "hash", "row_key")
        .sortWithinPartitions(
            "head", "hash", "content", sort_order("row_key.doc_id"), "row_key"
        )
        .withColumn("place", monotonically_increasing_id())
    )
    members = stored(map_partitions(sorted_texts, _label_duplicate_runs, _RUN_MEMBERS))

    is_start = col("leads")
    runs = members.groupBy("run").agg(
        count("*").alias("size"),
        F.max(when(is_start, col("row_key.doc_id"))).alias("leader"),
        F.max(when(is_start, col("row_key.text_hash"))).alias("leader_hash"),
    )
    group_window = Window.partitionBy(coalesce("first_run", "run")).orderBy(
        sort_order("leader"), "leader_hash", "run"
    )
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    resolved_runs = runs.join(_merge_boundary_runs(members), "run", "left").select(
        "run",
        first("leader").over(unbounded_window).alias("keep_id"),
        F.sum("size").over(unbounded_window).alias("group_size"),
        (row_number().over(group_window) == 1).alias("wins"),
    )
    return members.join(resolved_runs, "run").select(
        "row_key.doc_id",
        "keep_id",
        "group_size",
        (is_start & col("wins")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame, keep: Keep = "smallest") -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, with all columns unchanged."""
    return filter_kept_documents(docs, find_exact_duplicates(docs, keep))


def _label_duplicate_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label each run of equal texts with the `place` of its first row.

    The partition's first and last rows retain their text in `edge`, so that runs can be merged across partitions.
    """
    last_content, last_run_id = None, -1
    batch = next(batches, None)
    while batch is not None:
        next_batch, content = next(batches, None), batch["content"]
        is_start = np.append(
            content[0].as_py() != last_content, pc.not_equal(content[1:], content[:-1])
        ).astype(bool)
        run_ids = np.maximum.accumulate(np.where(is_start, batch["place"], last_run_id))
        boundary_texts = [None] * len(batch)
        if last_content is None:
            boundary_texts[0] = content[0].as_py()
        last_content = content[-1].as_py()
        last_run_id = run_ids[-1]
        if next_batch is None:
            boundary_texts[-1] = last_content
        digests = [sha256(text.as_buffer()).digest() for text in content]
        yield record_batch(
            row_key=batch["row_key"],
            run=run_ids,
            leads=is_start,
            digest=digests,
            edge=pa.array(boundary_texts, pa.binary()),
        )
        batch = next_batch


def _merge_boundary_runs(members: DataFrame) -> DataFrame:
    """Map the first and last run of each partition to `first_run`, the lowest run id with the same text."""
    boundary_rows = members.filter(col("edge").isNotNull())
    return boundary_rows.select(
        "run", F.min("run").over(Window.partitionBy("edge")).alias("first_run")
    ).distinct()
