"""Customer account summaries and duplicate account detection."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    overlay,
    sequence,
    when,
    xxhash64,
)

from submart.cleaning.ledger import (
    DAYS_COLUMN_BY_STATUS,
    PAID_DAYS,
    Ledger,
    count_days,
    read_ledger,
)
from submart.cleaning.links import within_period
from submart.cleaning.tables import clean_customers
from submart.functions.money import zero_if_null, price_units, to_money
from submart.functions.parsing import normalize_text
from submart.functions.statuses import COUNT_NAMES
from submart.operators.components import connected_components
from submart.operators.joins import salted_join
from submart.periods import EXTRACT_DAY
from submart.reports.lifetime_value import customer_values
from submart.runtime import materialize
from submart.schemas import STATUSES

MIN_NAME_LENGTH = 8
NAME_KEY = ("country", "name")


def summary(ledger: Ledger, as_of: date) -> DataFrame:
    """Summarize each customer, counting transactions through `as_of`. The ledger must include all three statuses."""
    days_to_date = {
        days_col: F.filter(days_col, lambda day: day <= as_of)
        for days_col in DAYS_COLUMN_BY_STATUS.values()
    }
    totals = (
        ledger.histories()
        .withColumns(days_to_date)
        .withColumns(
            {
                COUNT_NAMES[status]: count_days(days_col)
                for status, days_col in DAYS_COLUMN_BY_STATUS.items()
            }
        )
        .groupBy("customer_id")
        .agg(
            count("*").alias("subscriptions"),
            count_if(within_period(lit(as_of))).alias("running_subscriptions"),
            *(F.sum(name).alias(name) for name in COUNT_NAMES.values()),
            F.max(array_max(PAID_DAYS)).alias("last_success_date"),
            F.sum(col("successes") * price_units()).alias("paid"),
            F.sum(col("refunds") * price_units()).alias("refunded"),
        )
    )
    count_cols = ("subscriptions", "running_subscriptions", *COUNT_NAMES.values())
    return ledger.customers.join(totals, "customer_id", "left").select(
        "customer_id",
        "company_name",
        "country",
        *(zero_if_null(name).alias(name) for name in count_cols),
        "last_success_date",
        to_money(zero_if_null("paid")).alias("gross_spend"),
        to_money(zero_if_null("paid") - zero_if_null("refunded")).alias("net_spend"),
    )


def build_fuzzy_match_edges(names: DataFrame) -> DataFrame:
    """Build edges (a, b) connecting distinct names in the same country with an edit distance of one.

    Each name is expanded into variants: the original and every single-character deletion. Two names differ by an
    insertion if one is a deletion variant of the other, and by a substitution if deleting the same position gives
    the same variant. Matching names are linked to one representative rather than pairwise, and the number of names
    sharing a variant is bounded by the number of possible single edits to it.
    """
    is_original = col("place") == 0
    variants = (
        names.withColumn("place", explode(sequence(lit(0), length("name")))).withColumn(
            "form",
            when(is_original, col("name")).otherwise(
                overlay("name", lit(""), "place", 1)
            ),
        )
        # Hash each variant to 128 bits so that the key size does not depend on name length.
        .withColumns(
            {"high": xxhash64("country", "form"), "low": xxhash64("form", "country")}
        )
    )
    variant_window = Window.partitionBy("high", "low").orderBy("place")
    insertion_match = F.min(when(is_original, col("account"))).over(variant_window)
    substitution_match = F.min("account").over(
        variant_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    return variants.select(
        col("account").alias("a"),
        coalesce(insertion_match, substitution_match).alias("b"),
    )


def find_duplicate_clusters(customers: DataFrame) -> DataFrame:
    """Cluster accounts by fuzzy name match. Names are deduplicated first, so a very common name is a single node."""
    normalized_name = normalize_text("company_name", keep=r"\p{L}\p{Nd}")
    is_matchable = (col("country") != "") & (length(normalized_name) >= MIN_NAME_LENGTH)
    accounts = materialize(
        customers.select(
            "customer_id", "country", when(is_matchable, normalized_name).alias("name")
        )
    )
    distinct_names = materialize(
        accounts.dropna(subset="name")
        .groupBy(*NAME_KEY)
        .agg(F.min("customer_id").alias("account"), count("*").alias("accounts"))
    )
    # Each name explodes into dozens of variants, so use more partitions than the input size suggests.
    edges = build_fuzzy_match_edges(distinct_names.repartition("account"))
    components = connected_components(edges).withColumnRenamed("node", "account")
    clustered = distinct_names.join(components, "account", "left").select(
        *NAME_KEY, "accounts", coalesce("component", "account").alias("cluster_id")
    )
    sizes = clustered.groupBy("cluster_id").agg(F.sum("accounts").alias("cluster_size"))
    duplicates = salted_join(
        clustered,
        sizes.filter(col("cluster_size") > 1),
        ["cluster_id"],
        NAME_KEY,
        "inner",
    )
    return salted_join(
        accounts, duplicates, NAME_KEY, spread_by=["customer_id"]
    ).select(
        "customer_id",
        coalesce("cluster_id", "customer_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def summarize_duplicate_accounts(ledger: Ledger, as_of: date) -> DataFrame:
    ltv = zero_if_null("value")
    return (
        find_duplicate_clusters(ledger.customers)
        .filter(col("cluster_size") > 1)
        .join(customer_values(ledger, as_of), "customer_id", "left")
        .groupBy("cluster_id")
        .agg(
            count("*").alias("accounts"),
            count_if(ltv > 0).alias("paying_accounts"),
            to_money(F.sum(ltv)).alias("ltv"),
            to_money(F.max(ltv)).alias("largest_account_ltv"),
        )
    )


def customer_summary(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DAY
) -> DataFrame:
    """Return one row per customer with subscription counts, payment statistics, and gross and net spend."""
    return summary(read_ledger(spark, source, STATUSES), as_of)


def duplicate_customer_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Assign each account to a cluster of accounts in the same country, linked transitively by fuzzy name matches.

    Names are normalized to lowercase letters and digits and must then have at least eight characters. Two names match
    if their Levenshtein distance is at most one. The cluster id is the lowest customer id in the cluster.
    """
    return find_duplicate_clusters(clean_customers(spark, source))


def company_lifetime_value(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DAY
) -> DataFrame:
    """Return the combined and the largest single-account lifetime value for each company with multiple accounts."""
    return summarize_duplicate_accounts(read_ledger(spark, source), as_of)
