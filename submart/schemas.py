"""Definitions of the three CRM entities, their delivery schemas and enumerated column values."""

from dataclasses import dataclass

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONTHLY, ANNUAL = "Monthly", "Annual"
PLAN_TYPES = (MONTHLY, ANNUAL)

SUCCESS = "Success"
FAILED = "Failed"
REFUNDED = "Refunded"
STATUSES = (SUCCESS, FAILED, REFUNDED)

INSERT, DELETE = "insert", "delete"

# Deduplication key: raw transactions that match on these columns are duplicates of one payment attempt.
PAYMENT_KEY = ("sub_id", "tx_date", "status")
# The same columns, in the warehouse's sort order for transactions.
PAYMENT_ORDER = ("sub_id", "status", "tx_date")

CHANGE_ENVELOPE = (
    StructField("change_id", LongType()),
    StructField("changed_at", TimestampType()),
    StructField("op", StringType()),
)
FEED_ENVELOPE = (
    StructField("delivery_id", LongType()),
    StructField("received_at", TimestampType()),
)

EXPORT_LINES = StructType(
    [StructField("line_id", LongType())]
    + [StructField(name, StringType()) for name in ("file_name", "entity", "line")]
)


@dataclass(frozen=True)
class Entity:
    """A CRM record type, ingested as strings from an initial full extract and then incremental deliveries."""

    name: str
    columns: tuple[str, ...]
    delivery_table: str
    envelope: tuple[StructField, ...]
    date_columns: tuple[str, ...] = ()
    amount_columns: tuple[str, ...] = ()
    blank_means_null: tuple[str, ...] = ()
    kept_as_delivered: tuple[str, ...] = ()

    @property
    def id_column(self) -> str:
        return self.columns[0]

    @property
    def value_columns(self) -> tuple[str, ...]:
        return self.columns[1:]

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def raw_schema(self) -> StructType:
        return StructType([StructField(name, StringType()) for name in self.columns])

    @property
    def delivery_schema(self) -> StructType:
        return StructType([*self.envelope, *self.raw_schema])


CUSTOMERS = Entity(
    name="customers",
    columns=("customer_id", "company_name", "country", "signup_date"),
    delivery_table="raw_customer_changes",
    envelope=CHANGE_ENVELOPE,
    date_columns=("signup_date",),
)
SUBSCRIPTIONS = Entity(
    name="subscriptions",
    columns=("sub_id", "customer_id", "plan_type", "start_date", "end_date", "amount"),
    delivery_table="raw_subscription_changes",
    envelope=CHANGE_ENVELOPE,
    date_columns=("start_date", "end_date"),
    amount_columns=("amount",),
    blank_means_null=("end_date",),
)
TRANSACTIONS = Entity(
    name="transactions",
    columns=("tx_id", "sub_id", "tx_date", "status"),
    delivery_table="raw_transaction_feed",
    envelope=FEED_ENVELOPE,
    date_columns=("tx_date",),
    kept_as_delivered=("tx_id",),
)
ENTITIES = (CUSTOMERS, SUBSCRIPTIONS, TRANSACTIONS)
