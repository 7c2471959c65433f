"""The data quality issue log. Its four issue types never block a load or drop a row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    explode,
    format_string,
    when,
)

from submart.cleaning.links import (
    join_deliveries_to_subscriptions,
    ends_before_start,
    is_outside_period,
    join_customers,
    join_subscriptions,
)
from submart.cleaning.rows import typed
from submart.cleaning.tables import CleanTables, clean_records, read_clean
from submart.functions.ids import first_id
from submart.functions.months import first_day_of_month, to_month_index
from submart.operators.joins import union_by_name
from submart.schemas import CUSTOMERS, PAYMENT_KEY, SUBSCRIPTIONS, TRANSACTIONS
from submart.sinks.tables import TableSet
from submart.sources.raw import RawTables, read_raw

ISSUE_LOG = "dq_issues"
LOG_COLUMNS = ("issue_type", "sub_id", "customer_id", "tx_id", "details")

# Issue types and detail templates. Downstream consumers of the log depend on these strings.
END_BEFORE_START = "subscription_end_before_start"
MISSING_CUSTOMER = "subscription_missing_customer"
MISSING_SUBSCRIPTION = "tx_missing_subscription"
OUTSIDE_PERIOD = "tx_outside_subscription_period"
DETAIL_TEMPLATES = {
    END_BEFORE_START: ("end_date %s < start_date %s", "end_date", "start_date"),
    MISSING_CUSTOMER: ("customer_id not in customers",),
    MISSING_SUBSCRIPTION: ("sub_id not in subscriptions",),
    OUTSIDE_PERIOD: ("tx_date %s outside sub period", "tx_date"),
}
ISSUE_TYPES = tuple(DETAIL_TEMPLATES)


def details(issue_type: str) -> Column:
    template, *date_columns = DETAIL_TEMPLATES[issue_type]
    return format_string(template, *(col(name).cast("string") for name in date_columns))


def get_subscription_rules() -> dict[str, Column]:
    """Return the rules to evaluate on the output of `join_customers`."""
    return {
        END_BEFORE_START: ends_before_start(),
        MISSING_CUSTOMER: ~col("has_customer"),
    }


def get_transaction_rules() -> dict[str, Column]:
    """Return the rules to evaluate on the output of `join_subscriptions`."""
    return {
        MISSING_SUBSCRIPTION: ~col("has_subscription"),
        OUTSIDE_PERIOD: is_outside_period(),
    }


def find_rule_violations(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Return each row once per rule it violates, with the rule name in `issue_type`."""
    violated_rules = array(*(when(rule, name) for name, rule in rules.items()))
    has_violation = coalesce(*(when(rule, True) for rule in rules.values()))
    return (
        df.filter(has_violation)
        .withColumn("issue_type", explode(violated_rules))
        .dropna(subset="issue_type")
    )


def find_issues(tables: CleanTables, salted: bool = True) -> DataFrame:
    """Return issues with the log columns, plus the `tx_date` and `status` that identify a flagged transaction.

    Both rules for a table share one join. `salted` is passed through to `join_subscriptions`.
    """
    flagged_transactions = find_rule_violations(
        join_subscriptions(tables.transactions, tables.subscriptions, salted),
        get_transaction_rules(),
    )
    return _combine_issues(tables.customers, tables.subscriptions, flagged_transactions)


def find_raw_issues(raw: RawTables) -> DataFrame:
    """Like `find_issues`, for raw tables. No rule depends on `tx_id`, so only flagged transactions are deduplicated."""
    customers, subscriptions = (
        clean_records(raw[entity], entity) for entity in (CUSTOMERS, SUBSCRIPTIONS)
    )
    joined_df = join_deliveries_to_subscriptions(
        typed(raw.transactions, TRANSACTIONS), subscriptions
    )
    flagged_transactions = (
        find_rule_violations(joined_df, get_transaction_rules())
        .groupBy("issue_type", *PAYMENT_KEY)
        .agg(first_id().alias("tx_id"))
    )
    return _combine_issues(customers, subscriptions, flagged_transactions)


def _combine_issues(
    customers: DataFrame, subscriptions: DataFrame, flagged_transactions: DataFrame
) -> DataFrame:
    def build_details_column(*issue_types: str) -> Column:
        messages = (
            when(col("issue_type") == name, details(name)) for name in issue_types
        )
        return coalesce(*messages).alias("details")

    flagged_subscriptions = find_rule_violations(
        join_customers(subscriptions, customers), get_subscription_rules()
    )
    unknown_customer_id = when(
        col("issue_type") == MISSING_CUSTOMER, col("customer_id")
    ).alias("customer_id")
    return union_by_name(
        [
            flagged_subscriptions.select(
                "issue_type",
                "sub_id",
                unknown_customer_id,
                build_details_column(*get_subscription_rules()),
            ),
            flagged_transactions.select(
                "issue_type",
                *TRANSACTIONS.columns,
                build_details_column(*get_transaction_rules())
            ),
        ]
    )


def build_issue_log(issues: DataFrame) -> DataFrame:
    """Select the log columns and add the load timestamp as `created_at`."""
    return issues.select(*LOG_COLUMNS, current_timestamp().alias("created_at"))


def build_monthly_scorecard(tables: CleanTables) -> DataFrame:
    def count_issues_by_month(
        df: DataFrame, date_column: str, rules: dict[str, Column]
    ) -> DataFrame:
        counts = df.groupBy(to_month_index(date_column).alias("month")).agg(
            count("*").alias("checked"),
            *(count_if(rule).alias(name) for name, rule in rules.items())
        )
        return counts.unpivot(
            ["month", "checked"], list(rules), "issue_type", "flagged"
        )

    monthly_counts = union_by_name(
        [
            count_issues_by_month(
                join_customers(tables.subscriptions, tables.customers),
                "start_date",
                get_subscription_rules(),
            ),
            count_issues_by_month(
                join_subscriptions(tables.transactions, tables.subscriptions),
                "tx_date",
                get_transaction_rules(),
            ),
        ]
    )
    return monthly_counts.select(
        "issue_type",
        first_day_of_month("month").alias("month_start"),
        "checked",
        "flagged",
        (col("flagged") / col("checked")).alias("rate"),
    )


def dq_issues(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Overwrite the stored issue log and return one row per issue, without the load timestamp."""
    stored = TableSet(spark, target)
    issue_log = stored.write(
        ISSUE_LOG, build_issue_log(find_raw_issues(read_raw(spark, source)))
    )
    stored.publish()
    return issue_log.select(*LOG_COLUMNS)


def dq_monthly_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Report monthly counts and rates of subscriptions and transactions for each of the four issue types.

    Subscriptions are grouped by start month and transactions by transaction month. Rows without a date are grouped
    under a null month.
    """
    return build_monthly_scorecard(read_clean(spark, source))
