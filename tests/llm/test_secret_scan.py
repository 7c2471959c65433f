"""Tests for secret detection and redaction. All credentials here are fake."""

import base64
import hashlib
import random
import re
import string
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from submart.llm.queries import secret_scan
from submart.llm.secret_scan import SecretScanner, find_secrets, redact_secrets
from tests.comparing import assert_rows
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, create_documents_df

RANDOM_KEY = "q8Zr3LxW0vNc7TgYb2KdF5hJ9sPm"


@pytest.fixture(scope="module")
def scanner() -> SecretScanner:
    return SecretScanner()


def scan_text(scanner: SecretScanner, text: str) -> list[tuple[str, int, int]]:
    return [
        (span["kind"], span["start"], span["end"])
        for span in scanner.scan(pa.array([text]))[0].as_py()
    ]


def reference_regex_scan(text: str) -> list[tuple[str, int, int]]:
    rules = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    matches = [
        (kind, match, group, min_len)
        for kind, pattern, group, min_len in rules
        for match in re.finditer(pattern, text)
    ]
    spans = [
        (kind, *match.span())
        for kind, match, group, min_len in matches
        if len(match[group]) >= min_len
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pattern_detection_matches_reference_regexes(scanner):
    fragments = [
        "token",
        "API_Key",
        "ſecret",
        "passwd",
        "=",
        " : ",
        '"',
        " ",
        "x",
        "é𝒜",
    ]
    fragments += ["AKIA", "ABCDEF", "0123abcd" * 2]
    rng = random.Random(1)
    for _ in range(5000):
        text = "".join(rng.choices(fragments, k=10))
        assert [
            span for span in scan_text(scanner, text) if span[0] != "random"
        ] == reference_regex_scan(text)


def test_detects_random_strings_without_known_pattern(scanner):
    rng = random.Random(2)
    keys = [
        base64.b64encode(rng.randbytes(rng.randrange(18, 48))).decode()
        for _ in range(500)
    ]
    assert (
        sum(
            scan_text(scanner, f"é {key} end") == [("random", 2, 2 + len(key))]
            for key in keys
        )
        >= 490
    )


@pytest.mark.parametrize(
    "letters", [string.ascii_lowercase, string.ascii_uppercase], ids=["lower", "upper"]
)
@pytest.mark.parametrize("ending", ["", "7"])
def test_detects_single_case_random_keys(scanner, letters, ending):
    rng = random.Random(3)
    keys = ["".join(rng.choices(letters, k=32)) + ending for _ in range(500)]
    assert (
        sum(
            scan_text(scanner, f"é {key} end") == [("random", 2, 2 + len(key))]
            for key in keys
        )
        >= 475
    )
    assert scanner.redact(pa.array(keys)).to_pylist().count("[REDACTED]") >= 475


@pytest.mark.parametrize(
    "harmless",
    [
        str(uuid.UUID(int=3**80)),
        hashlib.sha1(b"made up").hexdigest().upper(),
        "sha256-" + base64.b64encode(hashlib.sha256(b"made up").digest()).decode(),
        "getUserAccountByIdAndRegionV2",
        "MAX_RETRY_COUNT_FOR_X509_CERTS",
        "usr/lib/x86_64-linux-gnu/libssl3",
        "2026-01-05T101500Z_20260105",
        "Donaudampfschifffahrtsgesellschaft",
        "DONAUDAMPFSCHIFFFAHRTSGESELLSCHAFT",
        "aws-sdk-cpp-s3-crt-v2",
        "-" * 200_000,
    ],
    ids=lambda text: text[:20],
)
def test_ignores_digests_identifiers_and_words(scanner, harmless):
    assert scan_text(scanner, f"see {harmless} here") == []


def test_edge_case_rows_have_no_secrets_and_are_unchanged(spark):
    docs = create_documents_df(spark, EDGE_CASE_ROWS)
    assert_rows(
        find_secrets(docs).selectExpr("doc_id", "size(secrets)"),
        [(doc_id, 0) for doc_id, _ in EDGE_CASE_ROWS],
    )
    assert redact_secrets(docs).columns == docs.columns
    assert_rows(redact_secrets(docs).select("doc_id", "text"), EDGE_CASE_ROWS)
    assert find_secrets(create_documents_df(spark, [])).collect() == []


def test_redacts_each_secret_once_at_end_of_long_text(spark):
    suffix = f" token = \"{'ab12' * 10}\", AKIAMADEUP0123456 or {RANDOM_KEY}."
    redacted_df = redact_secrets(create_documents_df(spark, [(1, LONG_TEXT + suffix)]))
    assert_rows(
        redacted_df.select("text"),
        [(LONG_TEXT + ' token = "[REDACTED]", [REDACTED] or [REDACTED].',)],
    )
    assert find_secrets(redacted_df).first().secrets == []


def test_report_matches_reference_on_sample_data(spark, sample_source):
    expected = []
    for doc in pq.read_table(f"{sample_source}/documents.parquet").to_pylist():
        spans = reference_regex_scan(doc["text"])
        spans_text = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        expected.append(
            (
                doc["doc_id"],
                *counts,
                hashlib.sha256(spans_text.encode()).hexdigest(),
                spans_text,
                0,
            )
        )
    assert_rows(secret_scan(spark, sample_source), expected)
