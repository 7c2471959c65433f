"""Predict each customer's spend over the next twelve months.

The prediction is a weighted sum of monetary features: annualized billing of active subscriptions,
split by payment health, and recent payments. It therefore scales with customer size.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, explode, floor, lit, when

from submart.cleaning.ledger import PAID_DAYS, Ledger, read_ledger
from submart.functions.money import (
    UNITS_PER_MAJOR_UNIT,
    is_annual,
    monthly_units,
    price_units,
    to_money,
)
from submart.functions.months import date_to_month_index, to_month_index
from submart.models.snapshots import (
    ATTEMPT_STATUSES,
    Period,
    count_days_between,
    periods_before,
    build_snapshots,
)
from submart.models.store import save_model
from submart.periods import EXTRACT_DAY
from submart.runtime import create_literal_df, materialize

MODEL = "spend_model"
HORIZON_MONTHS = 12
# Sample weight of each training year relative to the following year.
YEARLY_DISCOUNT = 0.5


def _feature_columns() -> dict[str, Column]:
    """Return per-subscription feature expressions in money units, whose sums, unlike doubles, are order-independent."""
    annualized_billing = monthly_units() * 12
    is_annual_plan = is_annual()
    is_active = col("running") & ~col("ended")
    is_at_risk = (col("recent_failures") > 1) | col("overdue")
    return {
        "monthly_billing": when(
            is_active & ~is_annual_plan & ~is_at_risk, annualized_billing
        ),
        "annual_billing": when(
            is_active & is_annual_plan & ~is_at_risk, annualized_billing
        ),
        "troubled_billing": when(is_active & is_at_risk, annualized_billing),
        "recent_pace": when(
            is_active & ~is_annual_plan, price_units() * col("recent_payments") * 4
        ),
        "ended_spend": when(col("ended"), col("past_units")),
    }


def build_training_examples(ledger: Ledger, periods: Sequence[Period]) -> DataFrame:
    """Return features, prior-year spend and in-period spend for each period and customer signed up by its start."""
    day = col("day")
    spend_cols = {
        "past_units": price_units()
        * count_days_between(PAID_DAYS, add_months(day, -HORIZON_MONTHS), day),
        "actual_units": price_units()
        * count_days_between(PAID_DAYS, day, col("until")),
    }
    totals = (
        build_snapshots(ledger, periods)
        .withColumns(spend_cols)
        .groupBy("customer_id", day)
        .agg(
            *(F.sum(name).alias(name) for name in spend_cols),
            *(
                (F.sum(units) / UNITS_PER_MAJOR_UNIT).alias(name)
                for name, units in _feature_columns().items()
            ),
        )
    )
    return (
        ledger.customers.withColumn(
            "day", explode(lit([period.day for period in periods]))
        )
        .filter(col("signup_date") <= day)
        .select("customer_id", day)
        .join(totals, ["customer_id", "day"], "left")
        .fillna(0)
    )


def get_training_periods(ledger: Ledger, as_of: date) -> list[Period]:
    """Return the year ending on `as_of`, then each earlier year with a payment, limited to the valid date range."""
    age = floor(
        (date_to_month_index(as_of) - to_month_index("paid")) / HORIZON_MONTHS
    ).alias("age")
    ages_df = (
        ledger.attempts.select(explode(PAID_DAYS).alias("paid"))
        .select(age)
        .filter("age > 0")
        .distinct()
    )
    period_indices = [0, *sorted(row.age for row in ages_df.collect())]
    periods = periods_before(
        as_of, HORIZON_MONTHS, min(period_indices[-1] + 1, as_of.year - 1)
    )
    return [periods[index] for index in period_indices if index < len(periods)]


def train_spend_model(train_df: DataFrame, cutoff_date: date) -> PipelineModel:
    """Fit a linear regression weighted by recency and inverse customer size.

    Errors grow with customer size, so a large customer such as a reseller would otherwise dominate the fit.
    """
    feature_names = list(_feature_columns())
    customer_size = sum(F.abs(name) for name in feature_names)
    label = col("actual_units") / UNITS_PER_MAJOR_UNIT
    recency_weight = F.pow(
        YEARLY_DISCOUNT,
        (date_to_month_index(cutoff_date) - to_month_index("day")) / HORIZON_MONTHS - 1,
    )
    labelled_df = train_df.filter(customer_size > 0).select(
        *feature_names,
        label.alias("label"),
        (recency_weight / customer_size).alias("weight"),
    )
    # One synthetic customer per feature keeps the fit well-defined on any history. The prior is a
    # coefficient of 1 for the billing features (billing continues) and 0 for the others.
    prior_rows = [
        (
            *(float(name == feature) for name in feature_names),
            float(feature.endswith("billing")),
            1.0,
        )
        for feature in feature_names
    ]
    labelled_df = labelled_df.union(
        create_literal_df(train_df.sparkSession, prior_rows, labelled_df.schema)
    )
    regression = LinearRegression(
        fitIntercept=False, weightCol="weight", solver="normal", regParam=1e-9
    )
    assembler = VectorAssembler(inputCols=feature_names, outputCol="features")
    return Pipeline(stages=[assembler, regression]).fit(labelled_df)


def predict_spend(model: PipelineModel, ledger: Ledger, as_of: date) -> DataFrame:
    """Predict spend in the year after `as_of` for each customer who has signed up by then."""
    return _score_customers(
        model, build_training_examples(ledger, [Period(as_of, as_of)])
    ).drop("actual_spend")


def _score_customers(model: PipelineModel, customers: DataFrame) -> DataFrame:
    return model.transform(customers).select(
        "customer_id",
        to_money("past_units").alias("past_spend"),
        F.round("prediction", 2).alias("predicted_spend"),
        to_money("actual_units").alias("actual_spend"),
    )


def future_spend_prediction(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = EXTRACT_DAY,
) -> DataFrame:
    """Train and save the spend model with a cutoff one year before `as_of`; return predicted and actual spend since.

    The model trains on every complete year before the cutoff, with higher weights for recent years.
    """
    ledger = read_ledger(spark, source, ATTEMPT_STATUSES).materialized()
    periods = get_training_periods(ledger, as_of)
    examples_df = materialize(build_training_examples(ledger, periods))
    is_holdout = col("day") == periods[0].day
    model = train_spend_model(examples_df.filter(~is_holdout), periods[0].day)
    save_model(spark, target, MODEL, model)
    return _score_customers(model, examples_df.filter(is_holdout))
