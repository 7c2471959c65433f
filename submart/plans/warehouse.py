"""The warehouse: four tables, the sales mart view, and the MRR and LTV tables.

Data files live in one target directory, and a catalog schema exposes the latest release. Subscriptions and
transactions are co-bucketed by subscription, so the view and every report join them without a shuffle.

The view reads release-specific `<table>_release_<n>` tables instead of the public ones, so replacing it switches all
its sources atomically. Only the release tables declare bucketing. The public tables therefore survive a change in
bucket count and avoid a Spark 4.1 bug: grouping a union of two bucketed tables returns incorrect results unless
`spark.sql.unionOutputPartitioning` is disabled.
"""

import hashlib
import re
from collections.abc import Sequence
from contextlib import AbstractContextManager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit

from submart.cleaning.tables import CleanTables
from submart.functions.money import MONEY_TYPE, Basis, zero_if_null
from submart.operators.joins import union_by_name
from submart.quality.issues import ISSUE_LOG
from submart.reports.mart import MART_VIEW_SQL, PAYMENTS
from submart.runtime import create_literal_df
from submart.schemas import CUSTOMERS, PAYMENT_ORDER, SUBSCRIPTIONS
from submart.sinks.catalog import BucketSpec, CatalogSchema, within_buckets
from submart.sinks.errors import InvalidTargetError
from submart.sinks.tables import TableSet

KEPT_TRANSACTIONS = "transactions_clean"
MART = "dm_sales_performance"
MRR = "mrr"
LTV = "ltv"
CLEAN_TABLES = (CUSTOMERS.name, SUBSCRIPTIONS.name, KEPT_TRANSACTIONS)
DERIVED_TABLES = (ISSUE_LOG, MRR, LTV)
PUBLIC_NAMES = (*CLEAN_TABLES, *DERIVED_TABLES, MART)

# The few customers with enough subscriptions to cause skew. The view spreads their rows across several tasks.
HOT_CUSTOMERS = "busy_customers"
VIEW_SOURCES = (*CLEAN_TABLES, HOT_CUSTOMERS)
RELEASE_TABLE_PATTERN = re.compile(rf"(?:{'|'.join(VIEW_SOURCES)})_release_(\d+)")

SUMMARY_COLUMNS = f"object string, row_count bigint, total {MONEY_TYPE}"
BUCKET_ORDER = {SUBSCRIPTIONS.name: ("sub_id",), KEPT_TRANSACTIONS: PAYMENT_ORDER}


def get_release_table_name(name: str, release: int) -> str:
    """Return the release-specific catalog table name that the mart view reads from."""
    return f"{name}_release_{release}"


class Warehouse:
    """A warehouse stored in the `target` directory and exposed to SQL users as `schema`.

    The target defaults to a new scratch directory, and the schema to a name derived from the target path.
    """

    def __init__(
        self, spark: SparkSession, target: str | None = None, schema: str | None = None
    ):
        self.spark = spark
        self.target = TableSet(spark, target).target
        self.schema = CatalogSchema(
            spark,
            schema or f"dwh_{hashlib.sha256(self.target.encode()).hexdigest()[:12]}",
        )
        self._day_of_reading: str | None = None
        registered_target = self.schema.properties(MART).get("target", self.target)
        if registered_target != self.target:
            raise InvalidTargetError(
                f"The schema {self.schema.name} shows the warehouse in {registered_target}. Name another schema."
            )

    def published(self) -> TableSet:
        return TableSet(self.spark, self.target, job="warehouse")

    def is_loaded(self) -> bool:
        return KEPT_TRANSACTIONS in self.published()

    def reporting_terms(self) -> tuple[date, Basis]:
        """Return the reporting date and revenue basis that the last load used for MRR and LTV."""
        metadata = self._loaded().notes
        report_date = metadata.get("reported_on") or metadata["as_of"]
        return date.fromisoformat(report_date) if report_date else date.today(), Basis(
            metadata.get("basis", Basis.CASH)
        )

    def read(self, name: str) -> DataFrame:
        """Read a table or the mart view through the catalog."""
        return self.read_all(name)[0]

    def read_all(self, *names: str) -> list[DataFrame]:
        """Read several tables or views, first registering the latest release if the catalog is stale."""
        self._shown()
        return [self.spark.table(self.schema.qualified(name)) for name in names]

    def tables(self) -> CleanTables:
        """Return the published tables as report inputs, using bucketed reads unless the buckets are skewed."""
        stored = self._shown()
        names = (
            (
                name
                if stored.notes.get("uneven")
                else get_release_table_name(name, stored.release)
            )
            for name in CLEAN_TABLES
        )
        return CleanTables(
            *(self.spark.table(self.schema.qualified(name)) for name in names)
        )

    def within_buckets(self) -> AbstractContextManager[None]:
        """Return a context manager that lets queries use the stored sort order of the published tables."""
        return within_buckets(self.spark, even=not self.published().notes.get("uneven"))

    def mart(self, as_of: date) -> DataFrame:
        """Run the mart query as of the given date without modifying the view."""
        return self.spark.sql(self._mart_query(self._shown(), _to_sql_date(as_of)))

    def open(self, today: date | None = None) -> None:
        """Register the warehouse in the catalog. Open subscriptions run until `today` (default: the query date)."""
        self._day_of_reading = _to_sql_date(today)
        self.register()

    def close(self) -> None:
        """Unregister the warehouse from the catalog without deleting its files."""
        for name in self.schema.names():
            if name in PUBLIC_NAMES or RELEASE_TABLE_PATTERN.fullmatch(name):
                self.schema.drop(name)

    def register(self, recreate: bool = False) -> None:
        """Register the published tables and define the view. With `recreate`, drop and recreate the tables.

        If any step fails, the view still reads one consistent release, and a retry completes the registration.
        """
        stored = self._loaded()
        self.schema.create(self.target)
        existing_names = self.schema.names()
        for name in VIEW_SOURCES:
            bucket_spec = (
                BucketSpec(stored.notes["buckets"], BUCKET_ORDER[name])
                if name in BUCKET_ORDER
                else None
            )
            release_table = get_release_table_name(name, stored.release)
            self.schema.point_table(
                release_table, stored.schema(name), *stored.locations(name), bucket_spec
            )
        for name in filter(stored.__contains__, PUBLIC_NAMES):
            if recreate and name in existing_names:
                self.schema.drop(name)
            self.schema.point_table(name, stored.schema(name), *stored.locations(name))
        query = self._mart_query(
            stored, self._day_of_reading or _to_sql_date(stored.notes["as_of"])
        )
        # Define the view last, so its release property only advances once the whole schema is on that release.
        self.schema.define_view(
            MART, query, target=self.target, release=str(stored.release)
        )
        for release_table in filter(
            None, map(RELEASE_TABLE_PATTERN.fullmatch, existing_names)
        ):
            if int(release_table[1]) < stored.release:
                self.schema.drop(release_table[0])

    def summary(self) -> DataFrame:
        """Return the row count and control total of each published object. Both are 0 before the first load."""
        if not self.is_loaded():
            return create_literal_df(
                self.spark, [(name, 0, 0) for name in PUBLIC_NAMES], SUMMARY_COLUMNS
            )
        control_exprs = {
            CUSTOMERS.name: length("company_name"),
            SUBSCRIPTIONS.name: col("amount"),
            KEPT_TRANSACTIONS: length("tx_id"),
            ISSUE_LOG: length("details"),
            MART: col(PAYMENTS),
            MRR: col("mrr"),
            LTV: col("monthly_spend"),
        }
        summary_df = union_by_name(
            [
                df.agg(
                    lit(name).alias("object"),
                    count("*").alias("row_count"),
                    zero_if_null(F.sum(control_exprs[name]))
                    .cast(MONEY_TYPE)
                    .alias("total"),
                )
                for name, df in zip(control_exprs, self.read_all(*control_exprs))
            ]
        )
        with self.within_buckets():
            return create_literal_df(self.spark, summary_df.collect(), SUMMARY_COLUMNS)

    def _loaded(self) -> TableSet:
        stored = self.published()
        if KEPT_TRANSACTIONS not in stored:
            raise InvalidTargetError(f"No warehouse has been loaded into {self.target}")
        return stored

    def _shown(self) -> TableSet:
        stored = self._loaded()
        if self.schema.properties(MART).get("release") != str(stored.release):
            self.register()
        return stored

    def _mart_query(self, stored: TableSet, today: str) -> str:
        sources = {
            name: self.schema.qualified(get_release_table_name(name, stored.release))
            for name in VIEW_SOURCES
        }
        return MART_VIEW_SQL.format(today=today, **sources)


class DraftRelease:
    """A staged warehouse release, invisible to readers until `publish`. It starts empty, or from `stored` if given.

    A managed table with a conflicting name raises an error, or is renamed if `recreate` is set.
    `busy` lists the hot subscription ids, whose transactions are written across many tasks.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        buckets: int,
        busy: Sequence[str | None] = (),
        recreate: bool = False,
        stored: TableSet | None = None,
    ):
        self._warehouse = warehouse
        self.buckets = buckets
        self.busy = busy
        self._recreate = recreate
        self.stored = stored or warehouse.published()
        if stored is None:
            self.stored.forget(*self.stored)
        schema = warehouse.schema
        schema.create(warehouse.target)
        self._taken_names = [name for name in schema.names() if name in PUBLIC_NAMES]
        for name in self._taken_names:
            (schema.set_aside_if_managed if recreate else schema.refuse_if_managed)(
                name
            )

    def keeps_buckets(self) -> bool:
        """Return whether the published transactions already match this draft's bucketing, one bucket per task."""
        metadata = self.stored.notes
        return (
            not self.busy
            and not metadata.get("uneven")
            and metadata.get("buckets") == self.buckets
        )

    def deal(self, name: str, df: DataFrame) -> DataFrame:
        """Repartition `df` for writing to the named bucketed table."""
        return BucketSpec(self.buckets, BUCKET_ORDER[name]).deal(
            df, self.busy if name == KEPT_TRANSACTIONS else ()
        )

    def write(self, name: str, df: DataFrame, dealt: bool = False) -> DataFrame:
        """Write a table to the draft and return it as stored. Set `dealt` if `df` is already repartitioned."""
        if name not in BUCKET_ORDER:
            return self.stored.write(name, df)
        location = self.stored.reserve(name, df.schema)
        bucket_spec = BucketSpec(self.buckets, BUCKET_ORDER[name])
        return self._warehouse.schema.write_bucketed(
            df if dealt else self.deal(name, df), location, bucket_spec
        )

    def publish(self, as_of: date | None, reported_on: date, basis: Basis) -> None:
        """Publish and register the release. Without `as_of`, the mart measures open subscriptions to the query date.

        Catalog conflicts are checked first, so a draft that fails validation is not published.
        """
        schema = self._warehouse.schema
        for name in self._taken_names:
            if name == MART and schema.describe(MART).get("type") == "EXTERNAL":
                if not self._recreate:
                    raise InvalidTargetError(
                        f"{schema.qualified(MART)} is a table. Rebuild to replace it by the view."
                    )
                schema.drop(MART)
            elif name in self.stored and not self._recreate:
                schema.refuse_other_columns(name, self.stored.schema(name))
        self.stored.publish(
            as_of=as_of and as_of.isoformat(),
            reported_on=reported_on.isoformat(),
            basis=basis.value,
            buckets=self.buckets,
            uneven=bool(self.busy),
        )
        self._warehouse.register(self._recreate)


def _to_sql_date(day: date | str | None) -> str:
    return f"DATE '{day}'" if day else "current_date()"
