"""Read the raw layer from Parquet: a source folder with one `<table>.parquet` file or folder per table."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from submart.schemas import (
    CUSTOMERS,
    ENTITIES,
    EXPORT_LINES,
    INSERT,
    SUBSCRIPTIONS,
    TRANSACTIONS,
    Entity,
)

# By default Spark skips files over a week older than the newest one, but late deliveries must never be dropped.
MAX_FILE_AGE = "36500d"

# Spark reads a column missing from a file as null. Load validation reads it as this sentinel instead.
MISSING_COLUMN_SENTINEL = "<no such column in this file>"


@dataclass(frozen=True)
class RawTables:
    """The three string-typed input tables of a load.

    `absent` lists the (entity, column) pairs known to be missing from the source. If individual files may lack a
    column, `marking_gaps` reads an entity's table with `MISSING_COLUMN_SENTINEL` in its place.
    """

    customers: DataFrame
    subscriptions: DataFrame
    transactions: DataFrame
    absent: tuple[tuple[str, str], ...] = ()
    marking_gaps: Callable[[Entity], DataFrame] | None = None

    def __getitem__(self, entity: Entity) -> DataFrame:
        return getattr(self, entity.name)


def read_extract(spark: SparkSession, source: str, entity: Entity) -> DataFrame:
    return spark.read.schema(entity.raw_schema).parquet(
        f"{source}/{entity.raw_table}.parquet"
    )


def _read_marking_missing_columns(
    spark: SparkSession, source: str, entity: Entity
) -> DataFrame:
    """Fill missing columns with the sentinel via EXISTS_DEFAULT, Spark's default for files that predate a column."""
    default_metadata = {"EXISTS_DEFAULT": f"'{MISSING_COLUMN_SENTINEL}'"}
    schema = StructType(
        [
            StructField(field.name, field.dataType, metadata=default_metadata)
            for field in entity.raw_schema
        ]
    )
    return spark.read.schema(schema).parquet(f"{source}/{entity.raw_table}.parquet")


def read_deliveries(spark: SparkSession, source: str, entity: Entity) -> DataFrame:
    """Read the entity's change log or, for transactions, the feed."""
    return spark.read.schema(entity.delivery_schema).parquet(
        f"{source}/{entity.delivery_table}.parquet"
    )


def stream_deliveries(
    spark: SparkSession, source: str, entity: Entity, files_per_batch: int | None = None
) -> DataFrame:
    """Read the same data as `read_deliveries` as a stream of incoming files."""
    reader = spark.readStream.schema(entity.delivery_schema).option(
        "maxFileAge", MAX_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob so the path can be either a single file or a folder.
    return reader.parquet(f"{source}/{{{entity.delivery_table}.parquet}}")


def read_export_lines(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.schema(EXPORT_LINES).parquet(f"{source}/raw_export_lines.parquet")


def read_raw(spark: SparkSession, source: str) -> RawTables:
    tables = (read_extract(spark, source, entity) for entity in ENTITIES)
    return RawTables(
        *tables, marking_gaps=partial(_read_marking_missing_columns, spark, source)
    )


def read_raw_with_deliveries(spark: SparkSession, source: str) -> RawTables:
    """Read the raw tables with all feed rows and change log inserts appended."""

    def read_with_deliveries(entity: Entity) -> DataFrame:
        deliveries = read_deliveries(spark, source, entity)
        if entity is not TRANSACTIONS:
            deliveries = deliveries.filter(col("op") == INSERT)
        return read_extract(spark, source, entity).unionByName(
            deliveries.select(*entity.columns)
        )

    return RawTables(*(read_with_deliveries(entity) for entity in ENTITIES))


def raw_customers(spark: SparkSession, source: str) -> DataFrame:
    """Read the raw customers extract, with all columns as strings."""
    return read_extract(spark, source, CUSTOMERS)


def raw_subscriptions(spark: SparkSession, source: str) -> DataFrame:
    """Read the raw subscriptions extract, with all columns as strings."""
    return read_extract(spark, source, SUBSCRIPTIONS)


def raw_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Read the raw transactions extract, with all columns as strings."""
    return read_extract(spark, source, TRANSACTIONS)
