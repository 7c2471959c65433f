"""Test that sequence packing matches a sequential bin-packing reference and preserves every token."""

import random
import zlib
from collections import Counter, defaultdict
from math import ceil

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from submart.llm.packing import (
    chunk_documents,
    pack_pieces,
    plan_placements,
    build_sequences,
)
from submart.llm.queries import sequence_packing
from submart.llm.tokenization import ID_TYPE
from submart.llm.vocabulary import Vocabulary, get_tokenizer_path
from tests.comparing import assert_rows, rows_of
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, with_clashing_columns
from tests.sources import create_dataframe

VOCABULARY = "byte_bpe_50k.json"


def reference_packing(lengths: list[int], capacity: int) -> list[int]:
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    sequence_lengths = []
    while large_lengths:
        sequence_lengths.append(large_lengths.pop())
        if candidate_lengths := [
            length
            for length in large_lengths
            if length + sequence_lengths[-1] <= capacity
        ]:
            large_lengths.remove(candidate_lengths[-1])
            sequence_lengths[-1] += candidate_lengths[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidate_bins := [
            num_tokens
            for num_tokens in sequence_lengths
            if num_tokens + length <= capacity
        ]:
            sequence_lengths[sequence_lengths.index(max(candidate_bins))] += length
        else:
            sequence_lengths.append(length)
    return sorted(sequence_lengths)


def get_sequence_lengths(placements) -> list[int]:
    """Return sorted sequence lengths from (sequence_id, offset, length) placements, asserting there are no gaps."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


def generate_expected_chunks(rows, capacity: int):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(VOCABULARY))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], ID_TYPE
        )
        ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


def test_placement_plan_matches_sequential_packing():
    rng = random.Random(1)
    for _ in range(500):
        capacity = rng.choice([1, 2, 3, 10, 30, 64])
        lengths = rng.choices(
            [rng.randint(1, capacity) for _ in range(9)] + [1], k=rng.randrange(120)
        )
        placements = [
            (
                sequence_id + n // chunks_per_sequence,
                offset + n % chunks_per_sequence * length,
                length,
            )
            for length, _, num_chunks, chunks_per_sequence, sequence_id, offset in plan_placements(
                Counter(lengths), capacity
            )
            for n in range(num_chunks)
        ]
        assert Counter(length for *_, length in placements) == Counter(lengths)
        assert get_sequence_lengths(placements) == reference_packing(lengths, capacity)


def test_placement_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(2)
    assert (
        len(
            plan_placements(
                {length: rng.randrange(10**9) for length in range(1, 2049)}, 2048
            )
        )
        < 10_000
    )


def test_handles_skewed_chunk_lengths(spark, large_table_plans):
    lengths = [7 if n % 3 == 0 else 1 + n * n % 50 for n in range(1500)]
    chunks = create_dataframe(
        spark, enumerate(lengths), "doc_id long, length long"
    ).selectExpr("*", "map(1, 2) AS `a.map`")
    packed = pack_pieces(with_clashing_columns(chunks), 50)
    assert get_sequence_lengths(
        rows_of(packed.select("sequence_id", "offset", "length"))
    ) == reference_packing(lengths, 50)
    assert_rows(
        packed.select("doc_id", "length", "number"),
        [(*row, "other") for row in enumerate(lengths)],
    )


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    vocabulary = Vocabulary(get_tokenizer_path(VOCABULARY))
    packed = pack_pieces(
        chunk_documents(create_documents_df(spark, EDGE_CASE_ROWS), vocabulary, 128, 0),
        128,
    )
    assert_rows(
        packed.drop("sequence_id", "offset"),
        generate_expected_chunks(EDGE_CASE_ROWS, 128),
    )
    sequences = {row.sequence_id: row.ids for row in build_sequences(packed).collect()}
    assert max(map(len, sequences.values())) == 128 * ID_TYPE.itemsize
    for sequence_id, offset, ids in rows_of(
        packed.select("sequence_id", "offset", "ids")
    ):
        assert sequences[sequence_id][offset * ID_TYPE.itemsize :].startswith(ids)
    assert (
        pack_pieces(
            chunk_documents(create_documents_df(spark, []), vocabulary, 128, 0), 128
        ).collect()
        == []
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_pieces(create_dataframe(spark, [(length,)], "length long"), 10)


def test_report_matches_reference_on_sample_data(spark, sample_source):
    docs = rows_of(
        pq.read_table(f"{sample_source}/documents.parquet", columns=["doc_id", "text"])
    )
    report = sequence_packing(spark, sample_source)
    expected = [
        (*chunk, zlib.crc32(ids))
        for *chunk, ids in generate_expected_chunks(docs, 2048)
    ]
    assert_rows(report.drop("sequence_id", "offset"), expected)
    sequence_lengths = get_sequence_lengths(
        rows_of(report.select("sequence_id", "offset", "length"))
    )
    assert max(sequence_lengths) <= 2048
    assert len(sequence_lengths) <= ceil(sum(sequence_lengths) / 2048) + 1
