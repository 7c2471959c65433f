"""Tests for substring deduplication against a brute-force reference that stores every window in a set."""

import random
import re

import pytest
from pyspark.sql.functions import array_join, concat_ws, transform

from submart.llm import substring_dedup as operator
from submart.llm.queries import substring_dedup
from submart.llm.substring_dedup import remove_duplicate_substrings
from tests.comparing import assert_rows, assert_tables_equal
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    generate_text,
    run_corpus_reference_query,
)
from tests.sources import create_dataframe


def reference_substring_dedup(rows, window: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = " ".join(
            f"{match.start()}-{match.end()}"
            for match in re.finditer(b"\1+", duplicate_mask)
        )
        results[doc_id, text] = (
            doc_id,
            len(data),
            spans,
            bytes(byte for byte, masked in zip(data, duplicate_mask) if not masked),
        )
    return [results[row] for row in rows]


def assert_matches_reference(spark, rows, window: int = 100, **options) -> None:
    spans = array_join(
        transform("removed", lambda span: concat_ws("-", span.start, span.end)), " "
    )
    result_df = remove_duplicate_substrings(
        create_documents_df(spark, rows), window, **options
    )
    assert_rows(
        result_df.select("doc_id", "n_bytes", spans, "kept"),
        reference_substring_dedup(rows, window),
    )


def test_window_boundaries_periodic_texts_and_near_duplicates(spark):
    base_text = "".join(random.Random(1).choices("abcdefgh", k=3000))
    texts = [
        base_text,
        *(f"<{base_text[7 * length :][:length]}>" for length in range(95, 170)),
    ]
    texts += [
        base_text[:60],
        base_text[60:160],
        "a" * 100,
        "b" * 101,
        "abc" * 400,
        "é" * 300,
        "ê" + "é" * 60,
    ]
    texts += [
        replace_random_words(generate_text(2, 300), seed, 6) for seed in range(20)
    ]
    assert_matches_reference(
        spark, [(n * 37 % 211, text) for n, text in enumerate(texts)]
    )


@pytest.mark.parametrize("window", [8, 100])
def test_splitting_skewed_buckets_preserves_result(
    spark, settings, large_table_plans, monkeypatch, window
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    monkeypatch.setattr("submart.llm.frames.BROADCAST_ROWS", 0)
    rows = [
        (
            n,
            f"{generate_text(n, 25)} {generate_text(-1, 10 if n % 2 else 40)} {generate_text(1000 + n, 25)}",
        )
        for n in range(150)
    ]
    assert_matches_reference(spark, rows + rows[:9], window, bucket_rows=3)


def test_edge_case_rows_and_duplicate_at_large_offset(spark):
    assert_matches_reference(
        spark,
        [*EDGE_CASE_ROWS, (10, LONG_TEXT[400_000:600_000]), (11, generate_text(8, 60))],
    )
    assert_matches_reference(spark, [])


def test_task_retry_with_different_row_order_preserves_result(
    spark, settings, monkeypatch
):
    """Simulate a retry where half of the buckets read summaries from the first attempt and the rest from the second."""
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    rows = [(n, generate_text(n // 2, 60)) for n in range(40)]
    attempts = []
    find_shared_spans = operator._shared_stretches

    def find_shared_spans_across_attempts(summaries):
        attempts.append(summaries)
        return find_shared_spans(
            attempts[0].filter("route < 0").union(attempts[-1].filter("route >= 0"))
        )

    monkeypatch.setattr(
        operator, "_shared_stretches", find_shared_spans_across_attempts
    )
    for attempt_rows in (rows, rows[::2] + rows[1::2]):
        result_df = remove_duplicate_substrings(
            create_dataframe(spark, attempt_rows, "doc_id long, text string").coalesce(
                1
            )
        )
    assert_rows(
        result_df.select("doc_id", "kept"),
        [
            (doc_id, deduped)
            for doc_id, *_, deduped in reference_substring_dedup(rows, 100)
        ],
    )


def test_split_multibyte_character_becomes_replacement_character(spark):
    docs = create_documents_df(spark, [(1, "0123456789é"), (2, "ab0123456789è")])
    assert_rows(
        remove_duplicate_substrings(docs, 8).select("doc_id", "text"),
        [(1, "0123456789é"), (2, "ab�")],
    )


def test_report_matches_reference_on_sample_data(spark, sample_source):
    assert_tables_equal(
        substring_dedup(spark, sample_source),
        run_corpus_reference_query("substring_dedup", sample_source),
    )
