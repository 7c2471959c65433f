"""Tests for duplicate detection in text span summaries."""

import numpy as np
import pyarrow as pa

from submart.llm.arrays import span_hashes
from submart.llm.frames import record_batch
from submart.llm.stretches import summarize
from tests.llm.corpus import replace_random_words, generate_text

WINDOW = 100


def test_spans_in_different_buckets_stay_distinct_on_hash_collision(monkeypatch):
    """Use 16-bit fingerprints to simulate the collisions that 64-bit fingerprints have across many billions of spans."""

    def truncated_span_hashes(data, starts, lengths):
        return span_hashes(data, starts, lengths) >> np.where(
            lengths >= WINDOW, 48, 0
        ).astype(np.uint64)

    monkeypatch.setattr("submart.llm.stretches.span_hashes", truncated_span_hashes)
    texts = [
        replace_random_words(generate_text(n // 2, 400), n, 12).encode()
        for n in range(200)
    ]
    batch = record_batch(
        doc=np.arange(len(texts)), tie=np.zeros(len(texts), np.int64), bytes=texts
    )
    summaries = [
        row
        for row in pa.Table.from_batches(summarize(WINDOW, iter([batch]))).to_pylist()
        if not row["copy"]
    ]
    assert len({row["print"] for row in summaries}) < len(summaries)
    assert len({(row["route"], row["print"]) for row in summaries}) == len(summaries)
