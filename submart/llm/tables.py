"""Corpus tables, each stored as a `<table>.parquet` file or directory under a source directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from submart.incremental.arrivals import FILE_IDENTITY
from submart.sinks.files import Folder

# A file up to this size often has only one row group, so a single task would process all of it.
ROW_GROUP_BYTES = 128 * 2**20


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a table. If it is a single small file, repartition by its first column to use all cores."""
    table = spark.read.parquet(_table_path(source, name))
    if (
        Folder(spark, source).size(f"{name}.parquet") <= ROW_GROUP_BYTES
        and len(table.inputFiles()) == 1
    ):
        return table.repartition(
            spark.sparkContext.defaultParallelism, table.columns[0]
        )
    return table


def version_of(spark: SparkSession, source: str, *names: str) -> str:
    """Hash the paths, sizes and modification times of the tables' files without opening them."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load([_table_path(source, name) for name in names])
    (combined_hash,) = files.agg(bit_xor(xxhash64(*FILE_IDENTITY))).first()
    return f"{(combined_hash or 0) % 2**64:016x}"


def _table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"
