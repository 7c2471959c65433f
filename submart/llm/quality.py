"""A document quality classifier that feeds pooled, corpus-trained word vectors into a small calibrated network."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, coalesce, col, crc32, lit, xxhash64

from submart.llm.arrays import to_binary_array, flatten_bytes
from submart.llm.frames import stored, text_or_empty, with_arrow_column
from submart.llm.network import Network, fit_network
from submart.llm.word_vectors import (
    FEATURE_SCALES,
    NUM_FEATURES,
    WordVectors,
    learn_word_vectors,
    pool_word_vectors,
)

MAX_EXAMPLES = 50_000
FOLDS = 5


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout set used for evaluation. Null ids are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % FOLDS == 0, lit(False))


@dataclass(frozen=True)
class QualityClassifier:
    word_vectors: Broadcast[WordVectors]
    network: Network

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        slots: int | None = None,
    ) -> "QualityClassifier":
        """Train word vectors on all `docs`, and the network on those with a `quality` of 0 or 1 in `labels`.

        Features are collected to the driver for at most `max_examples` labelled documents, sampled by id hash. Labels
        with a null id or value are ignored, and multiple labels for one id are averaged. Duplicate documents count as
        one example. With no examples, every score is 0.5.

        The word vectors are broadcast to every worker. Each word gets its own vector, unless `slots` sets a fixed
        number of vectors for all words to share.
        """
        vectors = docs.sparkSession.sparkContext.broadcast(
            learn_word_vectors(docs, slots)
        )
        sample_key = xxhash64("doc_id")
        sampled_labels = (
            labels.filter(col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(avg("quality").alias("label"))
            .join(docs.select("doc_id").distinct(), "doc_id")
            .orderBy(sample_key, "doc_id")
            .limit(max_examples)
        )

        def extract_features(texts: pa.Array) -> pa.Array:
            return to_binary_array(
                pool_word_vectors(vectors.value, texts).ravel(),
                np.arange(len(texts) + 1) * NUM_FEATURES,
            )

        labelled = docs.select("doc_id", text_or_empty().alias("text")).join(
            broadcast(sampled_labels), "doc_id"
        )
        feature_rows = stored(
            with_arrow_column(
                labelled, "features", "binary", extract_features, "text"
            ).drop("text")
        )
        examples = (
            feature_rows.distinct()
            .orderBy(sample_key, "doc_id", "features")
            .limit(max_examples)
            .toArrow()
        )
        features = (
            flatten_bytes(examples["features"].combine_chunks())[0]
            .view(np.float32)
            .reshape(-1, NUM_FEATURES)
        )
        network = fit_network(features, examples["label"].to_numpy(), FEATURE_SCALES)
        # Release the training data, or Arrow's memory pool would retain that memory for the rest of the job.
        del examples, features
        pa.default_memory_pool().release_unused()
        return cls(vectors, network)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace `score`, the probability that a document is high quality, based only on its full `text`.

        A null text is scored as an empty string. All rows and other columns are preserved.
        """
        vectors, network = self.word_vectors, self.network

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                network.probabilities(pool_word_vectors(vectors.value, texts))
            )

        return with_arrow_column(docs, "score", "double", score_batch, text_or_empty())
