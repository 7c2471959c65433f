"""Repair payment dates that arrive in common non-standard formats."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat_ws,
    get,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    split,
    trim,
    when,
)

from submart.cleaning.rows import is_unparseable
from submart.functions.parsing import parse_date
from submart.schemas import TRANSACTIONS
from submart.sources.raw import read_deliveries

MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

DATE_FORMAT_PATTERNS = {
    "compact": r"^(?<year>\d{4})(?<month>\d\d)(?<day>\d\d)\z",
    "year_first": r"^(?<year>\d{4})/(?<month>\d\d)/(?<day>\d\d)\z",
    "month_first": r"^(?<month>\d\d)/(?<day>\d\d)/(?<year>\d{4})\z",
    "month_name": r"^(?<month>[A-Za-z]{3}) (?<day>\d\d?) (?<year>\d{4})\z",
    "with_time": r"^(?<year>\d{4})-(?<month>\d\d)-(?<day>\d\d) (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z",
}


def repair_dates(feed_df: DataFrame) -> DataFrame:
    """Return the detected format and repaired date of each delivery with an unparseable date. Known formats only."""
    raw_date = trim("tx_date")
    format_name = col("spelling")
    repaired_date = col("repaired_date")
    format_matches = (
        when(raw_date.rlike(pattern), name)
        for name, pattern in DATE_FORMAT_PATTERNS.items()
    )
    normalized_dates = (
        when(
            format_name == name,
            regexp_replace(raw_date, pattern, "${year}-${month}-${day}"),
        )
        for name, pattern in DATE_FORMAT_PATTERNS.items()
    )
    return (
        feed_df.filter(is_unparseable(TRANSACTIONS, "tx_date"))
        .withColumn("spelling", coalesce(*format_matches))
        .withColumn("parts", split(coalesce(*normalized_dates), "-"))
        .withColumn("repaired_date", _build_date(*(get("parts", i) for i in range(3))))
        .select(
            "delivery_id",
            col("tx_date").alias("raw_date"),
            when(repaired_date.isNull(), "unreadable")
            .otherwise(format_name)
            .alias("spelling"),
            repaired_date,
        )
    )


def _build_date(year: Column, month: Column, day: Column) -> Column:
    month_num = when(
        length(month) == 3,
        array_position(lit(list(MONTH_NAMES)), lower(month)).cast("string"),
    )
    return parse_date(
        concat_ws(
            "-", year, lpad(coalesce(month_num, month), 2, "0"), lpad(day, 2, "0")
        )
    )


def repair_date_formats(spark: SparkSession, source: str) -> DataFrame:
    """Return the feed's payment dates that fail strict parsing, along with their repaired values.

    Five formats are supported; slash-separated dates ending in the year are parsed as MM/dd/yyyy. Other formats and
    invalid calendar dates are labeled 'unreadable'.
    """
    return repair_dates(read_deliveries(spark, source, TRANSACTIONS))
