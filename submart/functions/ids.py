"""Transaction id parsing and the two sort orders that decide which duplicate is kept."""

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    octet_length,
    regexp_replace,
    struct,
    when,
)

MAX_BIGINT = str(2**63 - 1)
NO_NUMBER_RANK = 2**31 - 1


class IdOrder(Enum):
    """Id sort order: NUMBER sorts 'a9' before 'a10', TEXT sorts 'a10' first. Both sort nulls last."""

    NUMBER = "number"
    TEXT = "text"


def id_number(tx_id: Column) -> Column:
    """Concatenate the id's digits and strip leading zeros. Returns a string to stay exact at any length."""
    return regexp_replace(tx_id, "^[^1-9]+|[^0-9]+", "")


def number_too_large(tx_id: Column) -> Column:
    """Check whether the id's numeric value overflows bigint, the type downstream consumers store it as."""
    digits = id_number(tx_id)
    max_digits = len(MAX_BIGINT)
    overflows = (length(digits) > max_digits) | (
        (length(digits) == max_digits) & (digits > MAX_BIGINT)
    )
    return (octet_length(tx_id) >= max_digits) & overflows


def id_sort_key(tx_id: Column) -> Column:
    """Build a struct that sorts ids numerically, then lexicographically. Its `tx_id` field holds the original id.

    Numeric values are compared by digit count, then as strings. Ids without digits sort after those with digits.
    """
    digits = id_number(tx_id)
    has_digits = (digits != "") | tx_id.contains("0")
    return struct(
        when(has_digits, length(digits)).otherwise(NO_NUMBER_RANK).alias("width"),
        tx_id.isNull().alias("missing"),
        digits.alias("number"),
        tx_id.alias("tx_id"),
    )


def first_id(order: IdOrder = IdOrder.NUMBER) -> Column:
    """Return an aggregate expression for the group's lowest `tx_id` under `order`."""
    return (
        F.min("tx_id")
        if order is IdOrder.TEXT
        else F.min(id_sort_key(col("tx_id")))["tx_id"]
    )
