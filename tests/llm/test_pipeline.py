"""Test that each pipeline stage removes the bad data injected for it. The spam and the credential are synthetic."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

import corpus_pipeline
from submart.llm.frames import stored
from submart.llm.tokenization import ID_TYPE
from submart.llm.vocabulary import get_tokenizer_path
from tests.comparing import rows_of
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    replace_random_words,
    generate_text,
    with_clashing_columns,
)
from tests.sources import create_arrow_table


def write_corpus(output_dir, rows, labels) -> str:
    documents = [
        (doc_id, text, None, "site", len(text) if text else None)
        for doc_id, text in rows
    ]
    tables = {
        "documents": (
            documents,
            "doc_id long, text string, lang string, source string, n_chars long",
        ),
        "labels": (labels, "doc_id long, quality int"),
    }
    for name, (table_rows, schema_ddl) in tables.items():
        pq.write_table(
            create_arrow_table(table_rows, StructType.fromDDL(schema_ddl)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def test_sequences_contain_only_clean_deduplicated_redacted_documents(spark, tmp_path):
    clean_docs = {n: generate_text(n, 80 + 10 * n) for n in range(100)}
    spam_docs = {n: f"WIN!! {n} $$$ " * 30 for n in range(100, 140)}
    injected_docs = {
        200: clean_docs[1],
        201: replace_random_words(clean_docs[2], 1, 1),
        202: f"{generate_text(202, 100)} password=made-up-value",
    }
    labels = [(n, int(n in clean_docs)) for n in range(0, 140, 2)]
    packed = corpus_pipeline.run(
        spark,
        write_corpus(
            tmp_path, (clean_docs | spam_docs | injected_docs).items(), labels
        ),
    )

    tokens_by_doc = {}
    for doc_id, _, chunk in sorted(rows_of(packed.select("doc_id", "piece", "ids"))):
        tokens_by_doc[doc_id] = (
            tokens_by_doc.get(doc_id, []) + np.frombuffer(chunk, ID_TYPE).tolist()
        )
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    clean_docs |= {
        200: clean_docs.pop(1),
        202: f"{generate_text(202, 100)} password=[REDACTED]",
    }
    assert {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    } == clean_docs


def test_cli_writes_sequences_reuses_completed_stages_and_refuses_to_overwrite(
    spark, tmp_path, caplog
):
    texts = [generate_text(n, 300) for n in range(8)]
    options = [
        "--source",
        write_corpus(tmp_path, enumerate(texts), []),
        "--work",
        str(tmp_path / "work"),
    ]
    first_output = str(tmp_path / "first")
    second_output = str(tmp_path / "second")
    for output in (first_output, second_output):
        corpus_pipeline.main([*options, "--output", output])
    with pytest.raises(SystemExit):
        corpus_pipeline.main([*options, "--output", first_output])
    assert sum("from an earlier run" in message for message in caplog.messages) == len(
        corpus_pipeline.STAGES
    )

    first_rows, second_rows = (
        pq.read_table(output).sort_by("sequence_id").to_pylist()
        for output in (first_output, second_output)
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    decoded = {
        doc_id: tokenizer.decode(ids[:-1].tolist())
        for row in first_rows
        for doc_id, ids in zip(
            row["doc_ids"],
            np.split(np.frombuffer(row["ids"], ID_TYPE), row["offsets"][1:]),
        )
    }
    assert decoded == dict(enumerate(texts))
    assert second_rows == first_rows


@pytest.mark.parametrize(
    ("rows", "kept"),
    [(EDGE_CASE_ROWS, [12, 9, 9, 9]), ([], [0] * 4)],
    ids=["odd rows", "no rows"],
)
def test_filter_stages_preserve_schema(spark, tmp_path, rows, kept):
    source = write_corpus(tmp_path, rows, [])
    docs = stored(
        with_clashing_columns(spark.read.parquet(f"{source}/documents.parquet"))
    )
    expected_dtypes, (*filter_stages, (_, pack)) = docs.dtypes, corpus_pipeline.STAGES
    for (_, stage), expected_count in zip(filter_stages, kept, strict=True):
        docs = stored(stage(spark, docs, source))
        assert (docs.dtypes, docs.count()) == (expected_dtypes, expected_count)
    assert pack(spark, docs, source).filter("piece = 0").count() == kept[-1]
