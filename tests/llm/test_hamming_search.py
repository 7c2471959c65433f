"""Test that Hamming nearest-neighbour search exactly matches a brute-force reference."""

import random

import pytest

from submart.llm.hamming_search import find_nearest_codes, with_sign_codes
from submart.llm.queries import hamming_neighbours
from tests.comparing import assert_rows, assert_tables_equal
from tests.llm.corpus import run_corpus_reference_query, with_clashing_columns
from tests.sources import create_dataframe


def create_codes_df(spark, rows):
    return with_clashing_columns(
        create_dataframe(spark, rows, "vec_id long, code binary")
    )


def reference_hamming_search(rows, queries, k):
    def get_valid_codes(records):
        return {
            (vec_id, int.from_bytes(code, "little"))
            for vec_id, code in records
            if vec_id is not None and code
        }

    for query_id, query_code in get_valid_codes(queries):
        nearest = sorted(
            ((query_code ^ code).bit_count(), vec_id)
            for vec_id, code in get_valid_codes(rows)
        )
        yield from (
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(nearest[:k], 1)
        )


def test_clustered_and_skewed_codes_across_many_blocks(spark):
    rng = random.Random(1)
    centroids = [rng.getrandbits(72) for _ in range(20)]

    def sample_near_centroid() -> int:
        return rng.choice(centroids) ^ sum(
            1 << bit for bit in rng.sample(range(72), rng.randrange(8))
        )

    rows = [
        (n, (centroids[0] if n % 3 == 0 else sample_near_centroid()).to_bytes(9))
        for n in range(3000)
    ]
    result = find_nearest_codes(
        create_codes_df(spark, rows),
        create_codes_df(spark, rows[::20]),
        7,
        block_rows=500,
    )
    assert_rows(result, reference_hamming_search(rows, rows[::20], 7))


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    rows = [
        (1, b"\x00"),
        (1, b"\x00"),
        (1, b"\x03"),
        (2, None),
        (3, b""),
        (None, b"\x01"),
        (4, b"\x01\x00\x80"),
    ]
    assert_rows(
        find_nearest_codes(
            create_codes_df(spark, rows), create_codes_df(spark, rows), 10
        ),
        reference_hamming_search(rows, rows, 10),
    )


@pytest.mark.parametrize(
    ("rows", "queries"), [([], []), ([], [(1, b"a")]), ([(1, b"a")], [])]
)
def test_empty_input_returns_no_rows(spark, rows, queries):
    assert (
        find_nearest_codes(
            create_codes_df(spark, rows), create_codes_df(spark, queries), 3
        ).collect()
        == []
    )


def test_sign_code_sets_one_bit_per_positive_component(spark):
    vectors = [
        (1, [1.0, -1.0, 0.0, None, float("nan"), 2.0, 0.0, 0.0, 3.0]),
        (2, None),
        (3, []),
    ]
    encoded = with_sign_codes(
        create_dataframe(spark, vectors, "vec_id long, vector array<float>"), "vector"
    )
    assert_rows(encoded.drop("vector"), [(1, b"\x84\x80"), (2, b""), (3, b"")])


def test_report_matches_reference_on_sample_data(spark, sample_source):
    assert_tables_equal(
        hamming_neighbours(spark, sample_source),
        run_corpus_reference_query("hamming_neighbours", sample_source),
    )
