"""Read the raw layer from `raw_customers`, `raw_subscriptions` and `raw_transactions` in a catalog schema."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit

from submart.schemas import ENTITIES
from submart.sources.raw import RawTables


def read_catalog_tables(spark: SparkSession, schema: str) -> RawTables:
    """Select the expected columns by name and cast them to strings, ignoring extra columns.

    A missing table fails immediately. A missing column is recorded in `absent` and fails a subsequent load.
    """
    tables, absent = [], []
    for entity in ENTITIES:
        df = spark.table(f"{schema}.{entity.raw_table}")
        missing_columns = [
            name for name in entity.columns if name not in map(str.lower, df.columns)
        ]
        aligned_df = df.withColumns({name: lit(None) for name in missing_columns})
        tables.append(
            aligned_df.select(
                *(col(name).cast("string").alias(name) for name in entity.columns)
            )
        )
        absent += [(entity.name, name) for name in missing_columns]
    return RawTables(*tables, absent=tuple(absent))
