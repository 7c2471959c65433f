"""Test exact deduplication against a reference implementation that groups texts in a dictionary."""

import hashlib
from collections import defaultdict

import pytest

from submart.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from submart.llm.queries import exact_dedup
from tests.comparing import assert_rows, assert_tables_equal
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    run_corpus_reference_query,
)


def reference_exact_dedup(rows, select_keep_id):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    for content, ids in groups.items():
        keep_id = select_keep_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        for index, doc_id in enumerate(ids):
            yield doc_id, keep_id, len(ids), index == ids.index(
                keep_id
            ), hashlib.sha256(content).hexdigest()


@pytest.mark.parametrize(("keep", "best"), [("smallest", min), ("largest", max)])
def test_duplicate_groups_spanning_partitions_and_arrow_batches(
    spark, settings, large_table_plans, keep, best
):
    settings(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    prefix = generate_text(1, 20)
    rows = [
        (n, f"{prefix} {'Common' if n % 3 == 0 else n * n % 211}") for n in range(900)
    ] + [(None, prefix)] * 200
    assert_rows(
        find_exact_duplicates(create_documents_df(spark, rows), keep).drop("row_key"),
        reference_exact_dedup(rows, best),
    )


def test_handles_edge_case_rows_and_trailing_or_non_ascii_differences(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, LONG_TEXT + "."),
        (21, LONG_TEXT),
        (22, "oNE"),
        (23, "é"),
        (24, "É"),
        (25, "one "),
    ]
    assert_rows(
        find_exact_duplicates(create_documents_df(spark, rows)).drop("row_key"),
        reference_exact_dedup(rows, min),
    )


def test_drop_exact_duplicates_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = create_documents_df(
        spark, [(2, "a"), (2, "a"), (3, "A"), (4, None), (5, ""), (None, "b"), (4, "c")]
    )
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(
        deduplicated.select("doc_id", "text"),
        [(2, "a"), (4, None), (None, "b"), (4, "c")],
    )
    assert drop_exact_duplicates(create_documents_df(spark, [])).collect() == []


def test_report_matches_reference_on_sample_data(spark, large_source):
    assert_tables_equal(
        exact_dedup(spark, large_source),
        run_corpus_reference_query("exact_dedup", large_source),
    )
