"""Register published tables in the SQL catalog. The tables are external, so dropping one does not delete its files."""

import json
import logging
import re
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when
from pyspark.sql.types import StructType

from submart.runtime import changed_settings
from submart.sinks.errors import InvalidTargetError

log = logging.getLogger(__name__)

CATALOG_SETTING = "spark.sql.catalogImplementation"
ALL_KEYS_SETTING = "spark.sql.requireAllClusterKeysForCoPartition"

# Holds the partition id assigned by `BucketSpec.deal`. Including it in a grouping key avoids another shuffle.
TASK_COLUMN = "_task"

_active_contexts: dict[SparkSession, tuple[ExitStack, list[bool]]] = {}
_active_contexts_lock = threading.Lock()


@dataclass(frozen=True)
class BucketSpec:
    """A layout of `count` buckets, hashed on the first column of `order` and sorted by all its columns."""

    count: int
    order: tuple[str, ...]

    @property
    def column(self) -> str:
        return self.order[0]

    @property
    def clause(self) -> str:
        return f"CLUSTERED BY ({self.column}) SORTED BY ({', '.join(self.order)}) INTO {self.count} BUCKETS"

    def deal(self, df: DataFrame, busy: Sequence = ()) -> DataFrame:
        """Repartition to one partition per bucket, spreading the skewed keys in `busy` across all partitions."""
        key = col(self.column)
        is_skewed = when(key.isNull(), None in busy).otherwise(key.isin(*busy))
        partition_id = pmod(
            when(is_skewed, F.hash(*self.order)).otherwise(F.hash(key)), lit(self.count)
        )
        return df.withColumn(TASK_COLUMN, partition_id).repartitionById(
            self.count, col(TASK_COLUMN)
        )


@contextmanager
def within_buckets(spark: SparkSession, even: bool) -> Iterator[None]:
    """Let joins and aggregations in the block reuse the layout of bucketed tables without re-sorting.

    If the buckets are `even` (not skewed), joins on additional columns also reuse the bucketing. With skewed buckets,
    that would defeat salting. Blocks may overlap across threads; the last to exit restores the session's settings.
    """
    settings = {
        "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
        "spark.sql.execution.replaceHashWithSortAgg": "true",
        ALL_KEYS_SETTING: "true",
    }
    with _active_contexts_lock:
        exit_stack, even_flags = _active_contexts.setdefault(spark, (ExitStack(), []))
        if not even_flags:
            exit_stack.enter_context(changed_settings(spark, settings))
        spark.conf.set(ALL_KEYS_SETTING, not (even and all(even_flags)))
        even_flags.append(even)
    try:
        yield
    finally:
        with _active_contexts_lock:
            even_flags.remove(even)
            if not even_flags:
                del _active_contexts[spark]
                exit_stack.close()


class CatalogSchema:
    """A schema (database) in the session's catalog."""

    def __init__(self, spark: SparkSession, name: str):
        if not re.fullmatch(r"[A-Za-z_]\w*", name, re.ASCII):
            raise ValueError(f"Not a plain schema name: {name!r}")
        self.spark, self.name = spark, name

    def qualified(self, table: str) -> str:
        return f"{self.name}.{table}"

    def create(self, location: str) -> None:
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.name} LOCATION {_quote_sql_string(location)}"
        )

    def outlives_session(self) -> bool:
        return self.spark.conf.get(CATALOG_SETTING) != "in-memory"

    def names(self) -> list[str]:
        """List the tables and views in this schema."""
        return [
            row.tableName
            for row in self.spark.sql(f"SHOW TABLES IN {self.name}").collect()
            if not row.isTemporary
        ]

    def describe(self, table: str) -> dict[str, Any]:
        """Return the catalog metadata for a table or view, or an empty dict if it does not exist."""
        if not self.spark.catalog.tableExists(self.qualified(table)):
            return {}
        ((description,),) = self.spark.sql(
            f"DESCRIBE EXTENDED {self.qualified(table)} AS JSON"
        ).collect()
        return json.loads(description)

    def properties(self, table: str) -> dict[str, str]:
        return self.describe(table).get("table_properties", {})

    def refuse_if_managed(self, table: str) -> None:
        if self.describe(table).get("type") == "MANAGED":
            raise InvalidTargetError(
                f"{self.qualified(table)} is a managed table. Rebuild, or use another schema."
            )

    def refuse_other_columns(self, table: str, expected_schema: StructType) -> None:
        name = self.qualified(table)
        actual_columns = [
            (row.col_name, row.data_type)
            for row in self.spark.sql(f"DESCRIBE {name}").collect()
        ]
        if actual_columns != [
            (field.name, field.dataType.simpleString()) for field in expected_schema
        ]:
            raise InvalidTargetError(
                f"{name} exists with other columns. Rebuild to replace it, or use another schema."
            )

    def set_aside_if_managed(self, table: str) -> None:
        """Free the name of a managed table without dropping it."""
        if self.describe(table).get("type") == "MANAGED":
            name = self.qualified(table)
            backup_name = self.qualified(f"{table}_set_aside_{uuid.uuid4().hex[:8]}")
            self.spark.sql(f"ALTER TABLE {name} RENAME TO {backup_name}")
            log.warning(
                "The managed table %s was in the way, and is now %s.", name, backup_name
            )

    def drop(self, table: str) -> None:
        """Drop the view or external table of that name, if there is one. A managed table would lose its files."""
        table_type = self.describe(table).get("type")
        if table_type in ("VIEW", "EXTERNAL"):
            self.spark.sql(
                f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {self.qualified(table)}"
            )
        elif table_type:
            self.refuse_if_managed(table)

    def write_bucketed(
        self, df: DataFrame, location: str, buckets: BucketSpec
    ) -> DataFrame:
        """Write data partitioned by `BucketSpec.deal` and return a bucketed DataFrame that joins without a shuffle.

        Each task writes one file per bucket it has rows for.
        Spark only supports bucketing when saving a table, so a staging table is created and dropped. Its files remain.
        """
        staging_table = self.qualified(f"staged_{uuid.uuid4().hex}")
        writer = df.drop(TASK_COLUMN).write.format("parquet").option("path", location)
        try:
            writer.bucketBy(buckets.count, buckets.column).sortBy(
                *buckets.order
            ).saveAsTable(staging_table)
            return self.spark.table(staging_table)
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {staging_table}")

    def point_table(
        self,
        table: str,
        schema: StructType,
        location: str,
        buckets: BucketSpec | None = None,
    ) -> None:
        """Point the table at `location`, creating the table if it does not exist.

        A table whose bucket count does not match the files is recreated, since it would produce incorrect joins.
        """
        name = self.qualified(table)
        quoted_location = _quote_sql_string(location)
        existing = self.describe(table)
        if existing:
            self.refuse_other_columns(table, schema)
            if existing["type"] == "EXTERNAL" and existing.get("num_buckets") == (
                buckets and buckets.count
            ):
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION {quoted_location}")
                return
            self.drop(table)
        columns_ddl = ", ".join(
            f"{field.name} {field.dataType.simpleString()}" for field in schema
        )
        bucket_clause = buckets.clause if buckets else ""
        self.spark.sql(
            f"CREATE TABLE {name} ({columns_ddl}) USING parquet {bucket_clause} LOCATION {quoted_location}"
        )

    def define_view(self, view: str, query: str, **properties: str) -> None:
        properties_ddl = ", ".join(
            f"{name} = {_quote_sql_string(value)}" for name, value in properties.items()
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(view)} TBLPROPERTIES ({properties_ddl}) AS {query}"
        )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
