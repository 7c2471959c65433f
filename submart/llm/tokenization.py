"""Encode text to token ids and decode it back, row by row and without a shuffle.

Each row stores its ids as one binary value of little-endian unsigned 32-bit integers, the format that a trainer
memory-maps. Read them with `numpy.frombuffer(ids, ID_TYPE)`.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import octet_length

from submart.llm.arrays import to_binary_array, flatten_bytes
from submart.llm.frames import text_or_empty, with_arrow_column
from submart.llm.vocabulary import Vocabulary

ID_TYPE = np.dtype("<u4")


def token_count(ids_column: str = "ids") -> Column:
    return (octet_length(ids_column) / ID_TYPE.itemsize).cast("long")


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace `ids` with the token ids of the full `text`. Null or empty text produces no tokens.

    All rows, including duplicates, and all other columns are preserved.
    """

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids, offsets = vocabulary.encode(texts)
        return to_binary_array(ids.astype(ID_TYPE, copy=False), offsets)

    return with_arrow_column(docs, "ids", "binary", encode_batch, text_or_empty())


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace `decoded` with the text decoded from `ids`. Null ids produce an empty string.

    If the vocabulary has no decoder, the raw token strings are joined with spaces.
    """

    def decode_batch(ids: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(ids.fill_null(b""))
        return vocabulary.decode(data.view(ID_TYPE), offsets // ID_TYPE.itemsize)

    return with_arrow_column(encoded, "decoded", "string", decode_batch, "ids")
