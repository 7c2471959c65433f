"""Helpers for building DataFrames and source directories from rows."""

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from submart.schemas import ENTITIES, EXPORT_LINES

SCHEMAS = {
    **{entity.raw_table: entity.raw_schema for entity in ENTITIES},
    **{entity.delivery_table: entity.delivery_schema for entity in ENTITIES},
    "raw_export_lines": EXPORT_LINES,
}


def parse_utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def local_path(location: str) -> Path:
    return Path(unquote(urlparse(location).path))


def create_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def create_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(rows, StructType.fromDDL(schema_ddl))
    )


def deliver(source: Path | str, table_name: str, rows: Sequence[tuple]) -> None:
    """Append the rows to a raw table as one new Parquet file."""
    table_dir = Path(source) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_dir.iterdir()))
    pq.write_table(
        create_arrow_table(rows, SCHEMAS[table_name]),
        table_dir / f"part-{part_index:03d}.parquet",
    )


def write_source(source: Path, **tables: Sequence[tuple]) -> str:
    """Write all raw tables to a source directory and return its path. Omitted tables are written empty."""
    assert tables.keys() <= SCHEMAS.keys()
    for table_name in SCHEMAS:
        deliver(source, table_name, tables.get(table_name, []))
    return str(source)


class IncrementalSource:
    """A source directory that starts with the initial extract and receives each change feed in three files."""

    def __init__(self, source: Path, tables: dict[str, Sequence[tuple]]):
        self.source = str(source)
        self._tables = tables
        self._thirds = iter(range(3))
        for table_name in SCHEMAS.keys() - {
            entity.delivery_table for entity in ENTITIES
        }:
            deliver(source, table_name, tables[table_name])

    def deliver(self, num_files: int) -> None:
        for _ in range(num_files):
            batch_index = next(self._thirds)
            for entity in ENTITIES:
                deliver(
                    self.source,
                    entity.delivery_table,
                    self._tables[entity.delivery_table][batch_index::3],
                )
