"""Incremental file discovery: read only the files that a target has not yet ingested.

Each job tracks processed files in one of its own tables, so this state is committed together with the job's output.
Files are identified by path, size and modification time, so a replaced file counts as new.
"""

from pyspark.sql import DataFrame

from submart.runtime import create_literal_df
from submart.schemas import Entity
from submart.sinks.tables import TableSet

FILE_IDENTITY = ["path", "length", "modificationTime"]


def claim_new_files(stored: TableSet, source: str, table: str) -> list[str]:
    """Return the paths of the raw table's unprocessed files. The next published release marks them as processed."""
    seen_files_table = f"{table}_seen_files"
    files_df = (
        stored.spark.read.format("binaryFile")
        .load(f"{source}/{table}.parquet")
        .select(*FILE_IDENTITY)
    )
    if seen_files_table in stored:
        files_df = files_df.join(
            stored.read(seen_files_table), FILE_IDENTITY, "left_anti"
        )
    return [
        row.path
        for row in stored.upsert(
            seen_files_table, files_df.hint("rebalance"), key=["path"]
        ).collect()
    ]


def take_new_deliveries(stored: TableSet, source: str, entity: Entity) -> DataFrame:
    """Claim and read the unprocessed files of the entity's change log or feed."""
    if paths := claim_new_files(stored, source, entity.delivery_table):
        return stored.spark.read.schema(entity.delivery_schema).parquet(*paths)
    return create_literal_df(stored.spark, [], entity.delivery_schema).limit(0)
