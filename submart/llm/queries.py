"""Queries that run each corpus operator with production settings over a full table in a source directory.

The reports contain counts and digests for comparing two runs or two copies of a corpus. Call the operators directly
to get the texts, spans and token ids themselves.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    char_length,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from submart.llm import packing, sharding, tokenization
from submart.llm.exact_dedup import find_exact_duplicates
from submart.llm.frames import text_or_empty
from submart.llm.hamming_search import find_nearest_codes, with_sign_codes
from submart.llm.main_text import extract_main_text
from submart.llm.near_dedup import find_near_duplicates
from submart.llm.quality import QualityClassifier, is_held_out
from submart.llm.secret_scan import PATTERNS, RANDOM, find_secrets
from submart.llm.substring_dedup import remove_duplicate_substrings
from submart.llm.tables import read_table
from submart.llm.vocabulary import Vocabulary, get_tokenizer_path

NEIGHBOURS = 10
QUERY_STRIDE = 100
SHARDS = 8
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
MIN_QUALITY_SCORE = 0.3


def secret_scan(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's secrets: the match count per pattern, and every span as kind:start:end."""

    def filter_by_kind(kind: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"] == kind)

    def format_spans(secrets: Column | str) -> Column:
        return array_join(
            transform(
                secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(read_table(spark, source, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(
            format_spans(F.filter("secrets", lambda secret: secret["kind"] != RANDOM)),
            256,
        ).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
        size(filter_by_kind(RANDOM)).cast("long").alias("n_random"),
    )


def hamming_neighbours(
    spark: SparkSession, source: str, k: int = NEIGHBOURS
) -> DataFrame:
    """For every hundredth embedding, find the `k` nearest of all embeddings by Hamming distance on sign bits."""
    embeddings = read_table(spark, source, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_STRIDE == 0)
    return find_nearest_codes(
        with_sign_codes(embeddings, "embedding"),
        with_sign_codes(queries, "embedding"),
        k,
    )


def balanced_shards(
    spark: SparkSession, source: str, shards: int = SHARDS
) -> DataFrame:
    """Assign each document a shard and slot, co-locating identical texts and balancing shards by byte size."""
    doc_stats = read_table(spark, source, "documents").select(
        "doc_id",
        sharding.text_size().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        sharding.text_group_key().alias("text_group"),
    )
    return sharding.assign_shards(
        doc_stats, shards, col("text_group"), col("size")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def bpe_round_trip(
    spark: SparkSession, source: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    vocabulary = Vocabulary(vocabulary_path or get_tokenizer_path("word_bpe_49k.json"))
    encoded = tokenization.encode(
        read_table(spark, source, "documents").select("doc_id", "text"), vocabulary
    )
    return tokenization.decode(encoded.drop("text"), vocabulary).select(
        "doc_id",
        tokenization.token_count().alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def build_training_pieces(
    docs: DataFrame, vocabulary_path: str | None = None
) -> DataFrame:
    """Tokenize documents and split them into pieces no longer than a training sequence."""
    vocabulary = Vocabulary(vocabulary_path or get_tokenizer_path("byte_bpe_50k.json"))
    return packing.chunk_documents(docs, vocabulary, SEQUENCE_TOKENS, END_OF_DOCUMENT)


def sequence_packing(
    spark: SparkSession, source: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Report the training sequence and offset assigned to each document piece."""
    pieces = build_training_pieces(
        read_table(spark, source, "documents"), vocabulary_path
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def build_quality_classifier(
    spark: SparkSession, docs: DataFrame, source: str
) -> QualityClassifier:
    """Fit a quality classifier on `docs` using the source's labels, excluding those in the holdout set."""
    return QualityClassifier.fit(
        docs, read_table(spark, source, "labels").filter(~is_held_out())
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's quality score, whether it meets the threshold, and whether its label was held out."""
    docs = read_table(spark, source, "documents")
    scored = build_quality_classifier(spark, docs, source).score(docs)
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def page_main_text(spark: SparkSession, source: str) -> DataFrame:
    """Extract each web page's main content, removing boilerplate and blocks repeated across its host."""
    return extract_main_text(read_table(spark, source, "pages")).select(
        "page_id",
        "url",
        "text",
        char_length("text").cast("long").alias("n_chars"),
        "n_repeated_blocks",
    )


def near_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's near-duplicate cluster, using a Jaccard threshold of 0.75 on five-word shingles."""
    return find_near_duplicates(read_table(spark, source, "documents")).drop("row_key")


def exact_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's case-insensitive duplicate group, marking the one with the largest id as kept."""
    return find_exact_duplicates(
        read_table(spark, source, "documents"), keep="largest"
    ).drop("row_key")


def substring_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Report how much of each document duplicates earlier spans of 100+ bytes, with a digest of the remaining text."""
    return remove_duplicate_substrings(read_table(spark, source, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
