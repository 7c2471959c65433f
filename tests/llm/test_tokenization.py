"""Tests that encoding and decoding exactly match the tokenizers library."""

import hashlib
import json
import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from submart.llm.queries import bpe_round_trip
from submart.llm.tokenization import ID_TYPE, decode, encode
from submart.llm.vocabulary import Vocabulary, get_tokenizer_path
from tests.comparing import assert_rows
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df
from tests.sources import create_dataframe

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    "a",
    "Z",
    "the",
    "ing",
    "é",
    "É",
    "e\u0301",
    "ß",
    "İ",
    "ΑΣ",
    "Да",
    "漢",
    "😀",
    "×",
    "²",
    "1",
    "23",
    "'",
    "'s",
    "'ll",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\u00a0",
    "\u2028",
    "\u3000",
    "\x1c",
    "\x85",
    "\x00",
    "!",
    "...",
    "_",
    "|",
    "<|",
    "<|endoftext|>",
    "<|startoftext|>",
    "x" * 95,
    "ab" * 70,
]


@pytest.fixture(scope="module", params=[WORDS, BYTES])
def both(request) -> tuple[Vocabulary, Tokenizer]:
    return Vocabulary(get_tokenizer_path(request.param)), Tokenizer.from_file(
        get_tokenizer_path(request.param)
    )


def assert_matches_reference_tokenizer(tokenizer_pair, texts: list[str]) -> None:
    vocabulary, reference = tokenizer_pair
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected
    assert vocabulary.decode(ids, offsets).to_pylist() == [
        reference.decode(token_ids, False) for token_ids in expected
    ]


def test_mixed_edge_case_fragments_match_reference(both):
    rng = random.Random(1)
    assert_matches_reference_tokenizer(
        both,
        [
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12)))
            for _ in range(3000)
        ],
    )


@settings(deadline=None, max_examples=150, database=None, derandomize=True)
@given(texts=strategies.lists(strategies.text(), max_size=4))
def test_arbitrary_text_matches_reference(both, texts):
    assert_matches_reference_tokenizer(both, texts)


def test_very_long_words_match_reference(both):
    assert_matches_reference_tokenizer(
        both,
        [
            "a" * 30_001,
            "".join(random.Random(2).choices("etaoinsh", k=30_000)),
            " " * 5000,
        ],
    )


def test_edge_case_rows_round_trip(spark):
    vocabulary = Vocabulary(get_tokenizer_path(BYTES))
    result_df = decode(
        encode(create_documents_df(spark, EDGE_CASE_ROWS), vocabulary), vocabulary
    )
    assert_rows(
        result_df.select("doc_id", "decoded", "kept"),
        [(doc_id, text or "", "other") for doc_id, text in EDGE_CASE_ROWS],
    )
    assert (
        decode(encode(create_documents_df(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_decoding_null_unknown_and_truncated_ids_matches_reference(spark):
    reference = Tokenizer.from_file(get_tokenizer_path(BYTES))
    ids = [64, 999_999, *reference.encode("😀").ids[:-1]]
    df = create_dataframe(
        spark, [(None,), (np.array(ids, ID_TYPE).tobytes(),)], "ids binary"
    )
    assert_rows(
        decode(df, Vocabulary(get_tokenizer_path(BYTES))).select("decoded"),
        [("",), (reference.decode(ids),)],
    )


def test_rejects_unsupported_pre_tokenizer(tmp_path):
    config = json.loads(Path(get_tokenizer_path(BYTES)).read_text(encoding="utf-8"))
    config["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "unsplit.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="does not end its words"):
        Vocabulary(str(tmp_path / "unsplit.json"))


def test_report_matches_reference_on_sample_data(spark, sample_source):
    reference = Tokenizer.from_file(get_tokenizer_path(WORDS))
    expected = []
    for doc in pq.read_table(f"{sample_source}/documents.parquet").to_pylist():
        ids = reference.encode(doc["text"], add_special_tokens=False).ids
        contents = (
            np.array(ids, ID_TYPE).tobytes(),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                *(hashlib.sha256(content).hexdigest() for content in contents),
            )
        )
    assert_rows(bpe_round_trip(spark, sample_source), expected)
