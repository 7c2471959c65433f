"""Read and write the raw layer in a lossless CSV dialect, with one folder `<table>` per raw table.

Null is an empty field, an empty string is "", quotes are escaped by doubling, and quoted fields may span lines.
Files may use LF or CRLF line endings; a file's own line ending is normalized to LF inside quoted fields too.
"""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from submart.runtime import run_concurrently
from submart.schemas import ENTITIES, Entity
from submart.sources.raw import RawTables

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so file size determines read parallelism.
ROWS_PER_FILE = 2_000_000


def write_csv_folders(raw: RawTables, folder: str) -> None:
    """Write the three tables into new folders under `folder`."""

    def write_table(entity: Entity) -> None:
        writer = raw[entity].write.options(
            **CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=ROWS_PER_FILE
        )
        writer.csv(f"{folder}/{entity.raw_table}")

    run_concurrently(
        raw.customers.sparkSession,
        *(partial(write_table, entity) for entity in ENTITIES),
    )


def read_csv_table(
    spark: SparkSession, folder: str, entity: Entity, splittable: bool = False
) -> DataFrame:
    """Read one raw table. A missing folder fails immediately; a bad header or malformed record fails at scan time.

    If there are no multiline fields, set `splittable` to read large files with multiple tasks.
    """
    validation_options = {
        "enforceSchema": False,
        "columnPruning": False,
        "mode": "FAILFAST",
    }
    reader = spark.read.schema(entity.raw_schema).options(
        **CSV_OPTIONS, **validation_options
    )
    # Spark reads any value equal to `nullValue` as null, even if quoted. With a random marker that
    # appears in no file, only an empty field is null and "" stays an empty string.
    return reader.csv(
        f"{folder}/{entity.raw_table}",
        multiLine=not splittable,
        nullValue=uuid.uuid4().hex,
    )


def read_csv_folders(
    spark: SparkSession, folder: str, splittable: bool = False
) -> RawTables:
    return RawTables(
        *(read_csv_table(spark, folder, entity, splittable) for entity in ENTITIES)
    )
