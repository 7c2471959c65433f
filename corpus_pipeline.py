"""Build training sequences from a raw corpus: quality filtering, exact and near dedup, secret redaction and packing.

Each stage takes the session, the previous stage's output and the source directory. All stages except the last
preserve the input columns. Every stage returns an empty result for empty input.

Usage: `spark-submit corpus_pipeline.py --source <corpus> --output <new folder> [--work <folder>]`.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, coalesce, col, crc32, struct

from submart.llm.exact_dedup import drop_exact_duplicates
from submart.llm.near_dedup import drop_near_duplicates
from submart.llm.packing import pack_pieces, build_sequences
from submart.llm.queries import (
    MIN_QUALITY_SCORE,
    SEQUENCE_TOKENS,
    build_quality_classifier,
    build_training_pieces,
)
from submart.llm.secret_scan import redact_secrets
from submart.llm.stages import run_stages
from submart.llm.tables import read_table, version_of
from submart.runtime import build_session, disposable_steps, new_intermediate_path
from submart.sinks.files import Folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on `docs` and the source labels, then filter out low-scoring documents.

    Null text is scored as empty text, and duplicate rows get the same score. With no labels, all documents are kept.
    """
    scored_df = build_quality_classifier(spark, docs, sf_dir).score(
        docs.select(struct("*").alias("row"), "text")
    )
    return scored_df.filter(col("score") >= MIN_QUALITY_SCORE).select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id. Ignores ASCII case and treats null as empty."""
    return drop_exact_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Texts with no words are never clustered."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute `n_chars`. Keeps all rows; null text stays null."""
    return redact_secrets(docs).withColumn(
        "n_chars", coalesce(char_length("text"), "n_chars").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a training sequence.

    Null or empty text yields one piece with only the EOS token. `packing.build_sequences` concatenates the pieces.
    """
    pieces_df = build_training_pieces(docs).withColumn("ids_crc32", crc32("ids"))
    return pack_pieces(pieces_df, SEQUENCE_TOKENS).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the source documents, checkpointing each stage's output as Parquet.

    Checkpoints go to `work_dir` if given, otherwise to the shared directory. A rerun with the same `work_dir` skips
    completed stages unless a documents or labels file has changed.
    """
    docs = read_table(spark, sf_dir, "documents")
    version = version_of(spark, sf_dir, "documents", "labels")
    return run_stages(
        STAGES, docs, sf_dir, version, work_dir or new_intermediate_path(spark)
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Write one row per training sequence and log each stage's output row count."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--source", required=True, help="folder of the tables documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the training sequences"
    )
    parser.add_argument(
        "--work",
        help="folder that keeps each stage's result, so that a stopped run can go on",
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not name one"
    )
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("submart.llm").setLevel(logging.INFO)
    spark = build_session(arguments.master)
    if Folder(spark, arguments.output).exists():
        parser.error(f"{arguments.output} exists already")
    with disposable_steps(spark):
        build_sequences(run(spark, arguments.source, arguments.work)).write.parquet(
            arguments.output
        )


if __name__ == "__main__":
    main()
