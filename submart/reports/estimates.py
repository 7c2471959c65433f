"""Approximate aggregations using mergeable sketches, for frequently queried metrics that need not be exact."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    trim,
    trunc,
    when,
    xxhash64,
)

from submart.cleaning.ledger import PAID_DAYS, Ledger, read_ledger
from submart.functions.money import zero_if_null, to_money
from submart.functions.months import (
    explode_months,
    first_day_of_month,
    date_to_month_index,
    to_month_index,
)
from submart.periods import EXTRACT_DAY
from submart.reports.lifetime_value import customer_values, is_signed_up
from submart.schemas import TRANSACTIONS
from submart.sinks.tables import TableSet
from submart.sources.raw import raw_transactions, read_deliveries

PAYER_SKETCHES = "payer_sketches"

# 2^15 registers: 32 KB per month, with a standard error of about 0.6%.
SKETCH_PRECISION = 15

# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A heavy hitter has at least 0.1% of the rows; the threshold is set 25% lower. Tracking this many ids bounds
# the count error at 0.011% of the rows, so no heavy hitter is missed and no id with 0.05% or less is included.
HEAVY_HITTER_MIN_SHARE = 0.00075
MAX_TRACKED_IDS = 20_000
MERGE_TASKS = 512


def build_payer_sketches(ledger: Ledger) -> DataFrame:
    """Build a HyperLogLog `sketch` of each month's paying customer ids. Repeat payments do not affect it."""
    return (
        ledger.histories()
        .dropna(subset="customer_id")
        # Hash the id first, because the sketch ignores empty strings.
        .select(xxhash64("customer_id").alias("payer"), explode(PAID_DAYS).alias("day"))
        .dropna(subset="day")
        .groupBy(trunc("day", "month").alias("month_start"))
        .agg(hll_sketch_agg("payer", SKETCH_PRECISION).alias("sketch"))
    )


def estimate_payers_between(sketches: DataFrame, start: date, end: date) -> DataFrame:
    """Estimate the number of distinct payers over an inclusive range of months from the stored sketches."""
    in_range = to_month_index("month_start").between(
        date_to_month_index(start), date_to_month_index(end)
    )
    return sketches.filter(in_range).agg(
        _estimate_cardinality(hll_union_agg("sketch")).alias("paying_customers")
    )


def estimate_trailing_payers(sketches: DataFrame) -> DataFrame:
    sketch_month = to_month_index("month_start")
    return (
        sketches.withColumn("month", explode_months(sketch_month, sketch_month + 11))
        .groupBy("month")
        .agg(
            F.max(
                when(col("month") == sketch_month, _estimate_cardinality("sketch"))
            ).alias("paying_customers"),
            _estimate_cardinality(hll_union_agg("sketch")).alias(
                "paying_customers_12m"
            ),
        )
        .dropna(subset="paying_customers")
        .select(
            first_day_of_month("month").alias("month_start"),
            "paying_customers",
            "paying_customers_12m",
        )
    )


def _estimate_cardinality(sketch: Column | str) -> Column:
    """Estimate the distinct count. The self-union removes dependence on insertion order, so reruns are deterministic."""
    return hll_sketch_estimate(hll_union(sketch, sketch))


def estimate_ltv_quantiles(ledger: Ledger, as_of: date) -> DataFrame:
    """Estimate lifetime value quantiles by country. Customers who signed up but never paid count as zero."""
    quantiles = percentile_approx(
        zero_if_null("value"), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        ledger.customers.filter(is_signed_up(as_of))
        .join(customer_values(ledger, as_of), "customer_id", "left")
        .groupBy("country")
        .agg(count("*").alias("customers"), quantiles.alias("quantiles"))
        .select(
            "country",
            "customers",
            *(
                to_money(col("quantiles")[i]).alias(name)
                for i, name in enumerate(QUANTILES)
            ),
        )
    )


def find_heavy_hitter_subscriptions(transactions: DataFrame) -> DataFrame:
    """Find heavy hitters by merging per-partition frequent-items sketches in two stages, without shuffling rows."""
    partial_sketches = (
        transactions.select(trim("sub_id").alias("sub_id"))
        .dropna()
        .groupBy((spark_partition_id() % MERGE_TASKS).alias("merge_task"))
        .agg(
            call_function(
                "approx_top_k_accumulate", col("sub_id"), lit(MAX_TRACKED_IDS)
            ).alias("sketch"),
            count("*").alias("rows"),
        )
    )
    # Group by a constant so that empty input yields no rows; Spark cannot finalize a merge of zero sketches.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        call_function(
            "approx_top_k_combine", col("sketch"), lit(MAX_TRACKED_IDS)
        ).alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    max_candidates = 2 * int(1 / HEAVY_HITTER_MIN_SHARE)
    top_k = call_function("approx_top_k_estimate", col("sketch"), lit(max_candidates))
    return (
        merged_sketch.select(inline(top_k), "total_rows")
        .filter(col("count") >= HEAVY_HITTER_MIN_SHARE * col("total_rows"))
        .select(
            col("item").alias("sub_id"),
            col("count").alias("estimated_rows"),
            "total_rows",
        )
    )


def approx_paying_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write monthly payer sketches and estimate distinct payers per month and over the trailing twelve months."""
    tables = TableSet(spark, target, job="approx_paying_customers")
    sketches = tables.write(
        PAYER_SKETCHES, build_payer_sketches(read_ledger(spark, source))
    )
    tables.publish()
    return estimate_trailing_payers(sketches)


def approx_ltv_quantiles(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DAY
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of lifetime value for each country."""
    return estimate_ltv_quantiles(read_ledger(spark, source), as_of)


def approx_heavy_subscriptions(spark: SparkSession, source: str) -> DataFrame:
    """Return subscription ids that account for roughly 0.1% or more of all raw and feed transactions."""
    feed = read_deliveries(spark, source, TRANSACTIONS)
    return find_heavy_hitter_subscriptions(
        raw_transactions(spark, source).unionByName(feed.select(*TRANSACTIONS.columns))
    )
