"""Small synthetic test corpora and DuckDB reference results for the sample corpora."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from submart.crosscheck import build_crosscheck_sql
from tests.sources import create_dataframe

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé qui ro su ta ve wi xo zü".split()

# Column names that the operators use internally or in their output.
CLASHING_COLUMNS = (
    "row row_key content run place group size shard slot number count length node sketch bytes doc tie start bucket "
    "kept score secrets ids decoded features label code id best part host blocks lot repeat others"
).split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition (doc_id, text) DataFrame with extra columns to expose name collisions."""
    return with_clashing_columns(
        create_dataframe(spark, rows, "doc_id long, text string")
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.repartition(3).withColumns(
        {name: lit("other") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def run_corpus_reference_query(name: str, source: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{Path(source) / table}.parquet'"
            )
        return connection.sql(build_crosscheck_sql(name)).to_arrow_table()


LONG_TEXT = generate_text(0, 120_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "One"),
    (5, generate_text(5, 60)),
    (5, generate_text(5, 60)),
    (6, generate_text(6, 60)),
    (6, generate_text(7, 60)),
    (None, generate_text(8, 60)),
    (None, None),
    (-9, "岚𝒜 ΑΣ İ\x00 é"),
    (2**62, LONG_TEXT),
]
