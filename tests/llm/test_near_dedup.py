"""Test near-duplicate connected components against a brute-force pairwise Jaccard reference."""

import random
import re
from itertools import combinations

import pytest

from submart.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from submart.llm.queries import near_dedup
from tests.comparing import assert_rows, assert_tables_equal
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    generate_text,
    run_corpus_reference_query,
)


def get_shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def reference_near_dedup(texts: list[str]) -> list[tuple]:
    shingle_sets, labels = [get_shingles(text) for text in texts], list(
        range(len(texts))
    )
    for i, j in combinations(range(len(texts)), 2):
        min_label, max_label = sorted((labels[i], labels[j]))
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if (
            min_label != max_label
            and overlap
            and 100 * overlap
            >= 75 * (len(shingle_sets[i]) + len(shingle_sets[j]) - overlap)
        ):
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def assert_matches_reference(spark, texts: list[str]) -> None:
    assert_rows(
        find_near_duplicates(create_documents_df(spark, enumerate(texts))).drop(
            "row_key"
        ),
        reference_near_dedup(texts),
    )


def make_numbered_words(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, end))


def test_similarity_threshold_transitive_matches_and_short_texts(spark):
    at_threshold = [
        make_numbered_words(f"a{pair}-", 0, num_words)
        for pair in range(100)
        for num_words in (104, 79)
    ]
    below_threshold = [
        make_numbered_words(f"b{pair}-", 0, num_words)
        for pair in range(100)
        for num_words in (104, 78)
    ]
    chain = [
        make_numbered_words("c", start, start + 104)
        for start in (7 * step % 40 * 12 for step in range(40))
    ]
    short_texts = [
        "a b c",
        "A\tb\n c ",
        "a b",
        "a b c d",
        "É b c",
        "é b c",
        "a b c",
        "",
        " ",
        "x x x x x",
        "x " * 9,
    ]
    assert_matches_reference(
        spark, at_threshold + below_threshold + chain + short_texts
    )


def test_large_candidate_groups_across_partitions_without_broadcast(
    spark, large_table_plans, monkeypatch
):
    monkeypatch.setattr("submart.llm.frames.BROADCAST_ROWS", 0)
    monkeypatch.setattr("submart.llm.link_graph.LINKS_AT_ONCE", 200)
    original = generate_text(1, 200)
    passage = generate_text(2, 150)
    original_variants = [replace_random_words(original, seed, 5) for seed in range(400)]
    shared_passage_texts = [
        f"{passage} {generate_text(1000 + seed, 50)}" for seed in range(400)
    ]
    shared_passage_variants = [
        replace_random_words(text, seed, 5)
        for seed, text in enumerate(shared_passage_texts[:40])
    ]
    assert_matches_reference(
        spark,
        [*original_variants, original, *shared_passage_texts, *shared_passage_variants],
    )


def test_finds_all_near_threshold_matches_in_large_candidate_group(spark, monkeypatch):
    monkeypatch.setattr("submart.llm.crowds.BLOCK_SHINGLES", 40_000)
    rng = random.Random(3)
    words = generate_text(3, 120).split(" ")
    deletions = (set(rng.sample(range(3, 120, 3), 6)) for _ in range(500))
    texts = [
        " ".join(
            word for index, word in enumerate(words) if index not in deleted_indices
        )
        for deleted_indices in deletions
    ]
    expected = reference_near_dedup(texts)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 480
    assert_rows(
        find_near_duplicates(create_documents_df(spark, enumerate(texts))).drop(
            "row_key"
        ),
        expected,
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (7, replace_random_words(LONG_TEXT, 1, 100)),
        (8, generate_text(8, 60).encode().upper().decode()),
    ]
    canonical_ids = {2**62: 7, None: 8}
    expected = [
        (
            doc_id,
            len(get_shingles(text)),
            canonical_ids.get(doc_id, doc_id) if text else doc_id,
        )
        for doc_id, text in rows
    ]
    result = find_near_duplicates(create_documents_df(spark, rows)).drop("row_key")
    assert_rows(
        result,
        [
            (doc_id, num_shingles, canonical_id, doc_id == canonical_id)
            for doc_id, num_shingles, canonical_id in expected
        ],
    )


@pytest.mark.parametrize("count", [0, 6])
def test_drop_near_duplicates_keeps_one_row_per_component_and_preserves_columns(
    spark, count
):
    docs = create_documents_df(
        spark,
        [
            (n // 2, replace_random_words(generate_text(1, 200), n // 2, 1))
            for n in range(count)
        ],
    )
    assert_tables_equal(drop_near_duplicates(docs), docs.filter("doc_id = 0").limit(1))


def test_report_matches_reference_on_sample_data(spark, data_dir):
    source = str(data_dir / "sf0.01")
    assert_tables_equal(
        near_dedup(spark, source), run_corpus_reference_query("near_dedup", source)
    )
