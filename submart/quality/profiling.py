"""Pre-load profiling of the raw layer: column statistics, domain violations and duplicate rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
    trim,
    when,
)

from submart.cleaning.rows import typed
from submart.functions.ids import first_id
from submart.functions.money import zero_if_null
from submart.functions.parsing import normalize_text, parse_date
from submart.operators.joins import union_by_name
from submart.runtime import create_literal_df
from submart.schemas import ENTITIES, PAYMENT_KEY, PLAN_TYPES, STATUSES, TRANSACTIONS
from submart.sources.raw import RawTables, raw_transactions, read_raw

RAW_COLUMNS = tuple((entity, name) for entity in ENTITIES for name in entity.columns)


def unpivot_raw_tables(raw: RawTables) -> DataFrame:
    """Unpivot the raw tables to `column` (an index into RAW_COLUMNS) and `value`, scanning each table once."""
    tables = []
    for entity in ENTITIES:
        column_structs = (
            struct(
                lit(RAW_COLUMNS.index((entity, name))).alias("column"),
                col(name).alias("value"),
            )
            for name in entity.columns
        )
        tables.append(raw[entity].select(inline(array(*column_structs))))
    return union_by_name(tables)


def label_raw_columns(stats_df: DataFrame) -> DataFrame:
    """Replace the `column` index with entity and column names. Columns of an empty table get null statistics."""
    labels = [(i, entity.name, name) for i, (entity, name) in enumerate(RAW_COLUMNS)]
    labels_df = create_literal_df(
        stats_df.sparkSession, labels, "column int, entity string, column_name string"
    )
    return labels_df.join(stats_df, "column", "left").drop("column")


def profile_columns(raw: RawTables) -> DataFrame:
    """Profile each raw column. Pre-aggregating by value parses each date once and spreads a column across tasks."""
    value = col("value")
    text = col("text")
    row_count = col("rows")
    value_counts = (
        unpivot_raw_tables(raw)
        .groupBy("column", trim(value).alias("text"))
        .agg(
            count("*").alias("rows"),
            count_if(value.startswith(" ") | value.endswith(" ")).alias("padded"),
            F.max(length(value)).alias("length"),
        )
    )
    date_column_indexes = [
        i for i, (entity, name) in enumerate(RAW_COLUMNS) if name in entity.date_columns
    ]
    parsed_date = when(col("column").isin(date_column_indexes), parse_date(text))
    count_exprs = {
        "row_count": F.sum(row_count),
        "null_count": F.sum(when(text.isNull(), row_count)),
        "blank_count": F.sum(when(text == "", row_count)),
        "padded_count": F.sum(when(text != "", col("padded"))),
        "distinct_count": count_if(text != ""),
    }
    stats_df = value_counts.groupBy("column").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.max("length").alias("max_length"),
        F.min(parsed_date).alias("min_date"),
        F.max(parsed_date).alias("max_date"),
    )
    return label_raw_columns(stats_df).withColumns(
        {name: zero_if_null(name) for name in count_exprs}
    )


def compute_control_totals(raw: RawTables) -> DataFrame:
    """Compute per-column control totals for comparing two copies and detecting text lost or altered in transfer."""
    value, row_count = col("value"), col("count")
    total_exprs = {
        "row_count": F.sum(row_count),
        "null_count": F.sum(when(value.isNull(), row_count)),
        "empty_count": F.sum(when(value == "", row_count)),
        "distinct_count": count(value),
        "characters": F.sum(length(value) * row_count),
    }
    value_counts = unpivot_raw_tables(raw).groupBy("column", "value").count()
    stats_df = value_counts.groupBy("column").agg(
        *(expr.alias(name) for name, expr in total_exprs.items())
    )
    return label_raw_columns(stats_df).withColumns(
        {name: zero_if_null(name) for name in total_exprs}
    )


def find_domain_violations(
    df: DataFrame, column: str, allowed_values: tuple[str, ...]
) -> DataFrame:
    value = col("value")
    value_counts = df.groupBy(trim(column).alias("value")).agg(
        count("*").alias("row_count")
    )
    normalized_value = normalize_text(value, keep="A-Za-z")
    return value_counts.filter(value.isNull() | ~value.isin(*allowed_values)).select(
        lit(column).alias("column_name"),
        value,
        "row_count",
        (col("row_count") / df.agg(count("*")).scalar()).alias("share"),
        coalesce(
            *(
                when(normalized_value == candidate.lower(), candidate)
                for candidate in allowed_values
            )
        ).alias("suggestion"),
    )


def find_duplicate_groups(raw_df: DataFrame) -> DataFrame:
    """Find duplicate transaction groups. Pre-aggregating by id spreads groups with many ids across tasks."""
    counts_per_id = typed(raw_df, TRANSACTIONS).groupBy(*TRANSACTIONS.columns).count()
    return (
        counts_per_id.groupBy(*PAYMENT_KEY)
        .agg(
            F.sum("count").alias("raw_rows"),
            (F.sum("count") - 1).alias("removed_rows"),
            count("tx_id").alias("distinct_tx_ids"),
            first_id().alias("kept_tx_id"),
        )
        .filter(col("raw_rows") > 1)
    )


def raw_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Report null, blank, padded and distinct counts, maximum length and date range for each raw column."""
    return profile_columns(read_raw(spark, source))


def dq_domain_violations(spark: SparkSession, source: str) -> DataFrame:
    """Report unknown plan types, which are billed as monthly, and unknown statuses, which are ignored.

    An allowed value is suggested when the two differ only in case or non-letter characters.
    """
    raw = read_raw(spark, source)
    plan_violations = find_domain_violations(raw.subscriptions, "plan_type", PLAN_TYPES)
    return plan_violations.unionByName(
        find_domain_violations(raw.transactions, "status", STATUSES)
    )


def duplicate_transaction_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report each group of duplicate raw transactions, with the number of rows the load removes and the id it keeps."""
    return find_duplicate_groups(raw_transactions(spark, source))
