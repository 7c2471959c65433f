"""Batch encoding and decoding with a byte-level BPE vocabulary loaded from a tokenizer JSON file."""

import json
import os
import re
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from submart.llm.arrays import (
    ASCII_SPACE,
    to_binary_array,
    build_byte_mask,
    flatten_bytes,
    lengths_to_offsets,
    expand_spans,
)
from submart.llm.merges import MergeTable

# Tokenizer files represent printable Latin-1 bytes as themselves, and other bytes as characters starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}), 0x100)
)

_LETTER = build_byte_mask(string.ascii_letters.encode())
_GRAPHIC = build_byte_mask(bytes(range(0x21, 0x7F)))
_SPACE = build_byte_mask(ASCII_SPACE)
# UTF-8 lead bytes for U+00C0 to U+07FF, a range that contains no whitespace.
_TWO_BYTE_LEAD = build_byte_mask(bytes(range(0xC3, 0xE0)))
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿА-я]+$"
_EMPTY_BPE_MODEL = {"vocab": {}, "merges": []}
_PROBE_TEXT = "It's  Été, O'Neil's x2\t= 1234.5!\n\n Да? no-one\r\n(a_b) "


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a file in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"Pass the path of a vocabulary, or set TOKENIZER_DIR to the folder that holds {filename}."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_CHAR_TO_BYTE).encode("latin-1")


class Vocabulary:
    """BPE encoder and decoder that matches the tokenizers library, without truncation, padding or inserted tokens.

    Special token strings in the text map to their ids. A batch is split into chunks at guaranteed word boundaries,
    and each distinct chunk is encoded once. Most chunks are a single plain word. The rest are split into words by
    the file's own normalizer and pre-tokenizer, whose Unicode tables are part of the vocabulary's definition.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_bytes())
        model = config["model"]
        added_tokens = config["added_tokens"]
        decoder = (config["decoder"] or {}).get("type")
        unsupported = [
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        unsupported += [
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        ]
        if (
            model["type"] != "BPE"
            or any(unsupported)
            or decoder not in (None, "ByteLevel")
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary.")

        ids = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        characters = [
            chr(character) for character in sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
        ]
        self._byte_ids = np.array(
            [ids[character] for character in characters], np.uint32
        )
        self._last_byte_ids = np.array(
            [ids[character + word_suffix] for character in characters], np.uint32
        )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = MergeTable(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        )

        self._special_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        within_special = build_byte_mask(
            "".join(token[1:] for token in self._special_ids).encode()
        )
        self._may_open_chunk = (_SPACE | _GRAPHIC) & ~_LETTER & ~within_special
        tokenizer = Tokenizer.from_str(
            json.dumps(config | {"added_tokens": [], "model": model | _EMPTY_BPE_MODEL})
        )
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        (sample,) = self._split(" A")
        self._keeps_space = sample.startswith(b" ")
        self._keeps_case = sample.endswith(b"A")
        chunks, _ = self._chunks(pa.array([_PROBE_TEXT]))
        if [
            word for chunk in chunks.to_pylist() for word in self._split(chunk.decode())
        ] != self._split(_PROBE_TEXT):
            raise ValueError(f"{path} does not end its words where letters end.")

        id_to_bytes = {
            token_id: _token_to_bytes(token) if decoder else token.encode()
            for token, token_id in ids.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._special_ids.items()
        }
        self._spellings = pa.array(
            [id_to_bytes[token_id] for token_id in range(len(id_to_bytes))],
            pa.large_binary(),
        )
        self._between_tokens = b"" if decoder else b" "

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offset into it. `texts` must not contain nulls."""
        chunks, text_offsets = self._chunks(texts)
        chunks = chunks.dictionary_encode()
        tokens, starts, counts = self._encode_chunks(
            chunks.dictionary.cast(pa.string())
        )
        indices = chunks.indices.to_numpy()
        counts = counts[indices]
        return (
            tokens[expand_spans(starts[indices], counts)],
            lengths_to_offsets(counts)[text_offsets],
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode token ids into texts, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        unknown = np.flatnonzero(ids >= len(self._spellings))
        ids = np.delete(ids, unknown)
        offsets = offsets - np.searchsorted(unknown, offsets)
        tokens = pa.LargeListArray.from_arrays(offsets, self._spellings.take(ids))
        joined = pc.binary_join(
            tokens, pa.scalar(self._between_tokens, pa.large_binary())
        )
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()],
                pa.string(),
            )

    def _chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts after runs of ASCII letters and before whitespace that follows non-whitespace."""
        data, offsets = flatten_bytes(texts)
        candidates = np.flatnonzero(self._may_open_chunk[data[2:]]) + 2
        prev_bytes = data[candidates - 1]
        after_visible = _GRAPHIC[prev_bytes] | _TWO_BYTE_LEAD[data[candidates - 2]]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[candidates] = _LETTER[prev_bytes] | (
            _SPACE[data[candidates]] & after_visible
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)

    def _encode_chunks(
        self, chunks: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, plus each chunk's start offset and token count."""
        is_plain = pc.match_substring_regex(chunks, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        plain = chunks.filter(is_plain)
        plain = plain if self._keeps_space else pc.ascii_ltrim(plain, " ")
        plain = plain if self._keeps_case else pc.utf8_lower(plain)
        pretokenized = [
            self._split(chunk) for chunk in chunks.filter(~is_plain).to_pylist()
        ]
        other_words = [word for words in pretokenized for word in words]

        # Encode each special token as a one-byte placeholder, then substitute its real id.
        special_ids = {
            index: word
            for index, word in enumerate(other_words, len(plain))
            if isinstance(word, int)
        }
        other_bytes = pa.array(
            [b"?" if isinstance(word, int) else word for word in other_words],
            pa.binary(),
        )
        data, offsets = flatten_bytes(
            pa.concat_arrays([plain.cast(pa.binary()), other_bytes])
        )
        symbols = self._byte_ids[data]
        symbols[offsets[1:] - 1] = self._last_byte_ids[data[offsets[1:] - 1]]
        symbols[offsets[list(special_ids)]] = list(special_ids.values())
        tokens, word_offsets = self._merges.apply(symbols, offsets)

        words_per_chunk = np.concatenate(
            [
                np.ones(len(plain), np.int64),
                np.fromiter(map(len, pretokenized), np.int64),
            ]
        )
        chunk_offsets = word_offsets[lengths_to_offsets(words_per_chunk)]
        chunk_idx = (
            np.where(is_plain, np.cumsum(is_plain), len(plain) + np.cumsum(~is_plain))
            - 1
        )
        return tokens, chunk_offsets[chunk_idx], np.diff(chunk_offsets)[chunk_idx]

    def _split(self, text: str) -> list[bytes | int]:
        """Normalize and pre-tokenize a text into words, replacing special tokens with their ids."""
        words: list[bytes | int] = []
        for part in self._special.split(text):
            if part in self._special_ids:
                words.append(self._special_ids[part])
            else:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                words += [
                    _token_to_bytes(word)
                    for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return words
