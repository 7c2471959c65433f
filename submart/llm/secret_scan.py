"""Secret detection using three regex patterns, plus a token-efficiency heuristic for credentials that match none.

A tokenizer encodes natural language at several characters per token, but random strings at little more than one. Long
strings with such a low ratio are reported, unless they match a known non-secret format or consist of words.
"""

import base64
import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame

from submart.llm.frames import text_or_empty, with_arrow_column
from submart.llm.vocabulary import get_tokenizer_path

REDACTION = "[REDACTED]"
RANDOM = "random"

# Maps each kind to (regex, minimum secret length). The last capture group is the secret value.
PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]{12,})", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}

# Allowlist of formats that have low token efficiency but are not secrets.
KNOWN_SHAPES = {
    "hexadecimal digest": r"(0x)?([0-9a-f]{8}){4,}|(0x)?([0-9A-F]{8}){4,}",
    "integrity digest": r"(md5|sha(1|224|256|384|512))-[A-Za-z0-9+/]+=*",
    "UUID": r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    "ULID": r"[0-7][0-9A-HJKMNP-TV-Z]{25}",
    "number or instant": r"[0-9TZ+_-]+",
}

# Identifiers and paths are allowed only if their letters form words. Runs of one or two letters carry no signal.
WORD_SHAPES = {
    "words, in snake or kebab case": r"(([A-Z]?[a-z]++|[A-Z]++)?[0-9]*+([+_-]|$))*+",
    "words in camel case": r"[a-z]*+([A-Z]{1,5}+[a-z]{2,}+[0-9]{0,4}+)++[A-Z]{0,5}",
}
_LETTER_RUN = re.compile(r"[A-Za-z][a-z]{2,}|[A-Z]{3,}(?![a-z])")

# Pre-tokenization regex that the rank files expect, applied before BPE merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

SECRETS_TYPE = "array<struct<kind:string,start:long,end:long,value_start:long>>"
_SECRETS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "value_start": pa.int64(),
        }
    )
)

Span = tuple[str, int, int, int]


class SecretScanner:
    """Detects secrets by regex and by token efficiency.

    The token-efficiency check reports strings of at least `min_chars` characters with at most `max_chars_per_token`.
    `ranks_path` points to a tiktoken rank file. With the default file, random base64 has about 1.3 characters per
    token and prose 2.5 to 4.5.
    """

    def __init__(
        self,
        ranks_path: str | None = None,
        min_chars: int = 20,
        max_chars_per_token: float = 1.9,
    ):
        self._rank_file = Path(
            ranks_path or get_tokenizer_path("byte_bpe_50k.tiktoken")
        ).read_bytes()
        self._max_chars_per_token = max_chars_per_token
        self._patterns = {
            kind: (re.compile(regex, re.ASCII), min_len)
            for kind, (regex, min_len) in PATTERNS.items()
        }
        self._candidate = re.compile(rf"[A-Za-z0-9+/_-]{{{min_chars},}}={{0,2}}")
        self._known = re.compile("|".join(KNOWN_SHAPES.values()))
        self._word_shaped = re.compile("|".join(WORD_SHAPES.values()))
        self._anything = "|".join(
            [*(regex for regex, _ in PATTERNS.values()), self._candidate.pattern]
        )

    def scan(self, texts: pa.Array) -> pa.Array:
        findings = [[] for _ in range(len(texts))]
        for row, text in self._suspects(texts):
            findings[row] = self._spans(text)
        return pa.array(findings, _SECRETS_ARROW_TYPE)

    def redact(self, texts: pa.Array) -> pa.Array:
        redacted = [None] * len(texts)
        for row, text in self._suspects(texts):
            parts, cursor = [], 0
            for start, end in sorted(
                (value_start, end) for _, _, end, value_start in self._spans(text)
            ):
                if start >= cursor:
                    parts += [text[cursor:start], REDACTION]
                cursor = max(cursor, end)
            redacted[row] = "".join([*parts, text[cursor:]])
        return pc.coalesce(pa.array(redacted, texts.type), texts)

    def _suspects(self, texts: pa.Array) -> Iterator[tuple[int, str]]:
        """Yield (row index, text) for texts that match any pattern, using a single regex pass as a prefilter."""
        matches = pc.match_substring_regex(texts, self._anything).fill_null(False)
        return ((row, texts[row].as_py()) for row in np.flatnonzero(matches))

    def _spans(self, text: str) -> list[Span]:
        spans = [
            (kind, match.start(), match.end(), match.start(pattern.groups))
            for kind, (pattern, min_len) in self._patterns.items()
            for match in pattern.finditer(text)
            if len(match[pattern.groups]) >= min_len
        ]
        covered = np.zeros(len(text), bool)
        for _, start, end, _ in spans:
            covered[start:end] = True
        spans += [
            (RANDOM, match.start(), match.end(), match.start())
            for match in self._candidate.finditer(text)
            if not covered[match.start() : match.end()].all()
            and self._is_random(match[0])
        ]
        return sorted(spans, key=lambda span: span[1])

    def _is_random(self, candidate: str) -> bool:
        if self._known.fullmatch(candidate):
            return False
        unknown_parts = [
            part
            for part in candidate.rstrip("=").split("/")
            if not self._known.fullmatch(part)
        ]
        if all(map(self._word_shaped.fullmatch, unknown_parts)):
            # Lowercase first, because the vocabulary contains few uppercase words.
            letter_runs = [
                run.lower()
                for part in unknown_parts
                for run in _LETTER_RUN.findall(part)
            ]
            if not letter_runs or not self._tokenize_badly(letter_runs):
                return False
        return self._tokenize_badly([candidate])

    def _tokenize_badly(self, strings: list[str]) -> bool:
        # BPE merging is quadratic in word length, so tokenize very long strings in chunks.
        chunks = (
            string[start : start + 1024]
            for string in strings
            for start in range(0, len(string), 1024)
        )
        num_tokens = sum(len(self._encoding.encode_ordinary(chunk)) for chunk in chunks)
        return sum(map(len, strings)) <= self._max_chars_per_token * num_tokens

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self._rank_file.splitlines())
        }
        return tiktoken.Encoding(
            "secret-scan",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )


def find_secrets(docs: DataFrame, scanner: SecretScanner | None = None) -> DataFrame:
    """Add or replace `secrets`, an array of the findings in `text` with `kind`, `start`, `end` and `value_start`.

    Offsets are in code points, and `end` is exclusive. For an assignment, `start` points to the key and `value_start`
    to the value. Findings are ordered by start, then by kind. Every row is scanned in full and independently, without
    a shuffle, so duplicate rows get the same findings; a null or empty text has none. Other columns are preserved.
    """
    return with_arrow_column(
        docs,
        "secrets",
        SECRETS_TYPE,
        (scanner or SecretScanner()).scan,
        text_or_empty(),
    )


def redact_secrets(docs: DataFrame, scanner: SecretScanner | None = None) -> DataFrame:
    """Replace each secret value in `text` with `REDACTION`, merging overlapping spans into a single redaction.

    All rows are preserved. Texts without findings, including nulls, and all other columns are unchanged.
    """
    return with_arrow_column(
        docs, "text", "string", (scanner or SecretScanner()).redact, "text"
    )
