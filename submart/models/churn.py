"""Churn prediction: logistic regression on whether a customer has no subscription six months later."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count_if, log, log1p, when

from submart.cleaning.ledger import Ledger, read_ledger
from submart.cleaning.links import within_period
from submart.functions.money import is_annual
from submart.models.snapshots import (
    ATTEMPT_STATUSES,
    Period,
    periods_before,
    build_snapshots,
)
from submart.models.store import save_model
from submart.periods import EXTRACT_DAY
from submart.runtime import create_literal_df, materialize

MODEL = "churn_model"
HORIZON_MONTHS = 6
TRAINING_PERIODS = 2


def _feature_columns() -> dict[str, Column]:
    """Return aggregates over a customer's subscriptions. Churn requires all to end, so the lowest-risk one matters."""

    def when_active(value: Column) -> Column:
        return when(col("running"), value.cast("double"))

    active_count = count_if("running")
    return {
        "log_running": log(active_count),
        "single": active_count == 1,
        "prepaid": F.max(when_active(col("months_to_renewal") > HORIZON_MONTHS)),
        "annual_share": avg(when_active(is_annual())),
        "log_tenure": log1p(F.max(when_active(col("months_run")))),
        "log_fewest_failures": log1p(F.min(when_active(col("recent_failures")))),
        "log_mean_failures": log1p(avg(when_active(col("recent_failures")))),
        "overdue_share": avg(when_active(col("overdue"))),
        "ending_share": avg(when_active(col("ended"))),
        "log_ended": log1p(count_if("ended")),
    }


def build_examples(ledger: Ledger, periods: Sequence[Period]) -> DataFrame:
    """Build features and the `churned` label per period for each known customer with an active subscription."""
    features = (
        value.cast("double").alias(name) for name, value in _feature_columns().items()
    )
    churned = count_if(within_period(col("until"))) == 0
    return (
        build_snapshots(ledger, periods)
        .groupBy("customer_id", "day")
        .agg(bool_or("running").alias("running"), *features, churned.alias("churned"))
        .filter("running")
        .join(ledger.customers.select("customer_id"), "customer_id")
    )


def train(training_df: DataFrame) -> PipelineModel:
    feature_names = list(_feature_columns())
    labelled = training_df.select(
        *feature_names, col("churned").cast("double").alias("label")
    )
    # A prior of one retained and one churned customer keeps the fit well defined for any training data.
    prior = create_literal_df(
        training_df.sparkSession,
        [(value,) * (len(feature_names) + 1) for value in (0.0, 1.0)],
        labelled.schema,
    )
    logistic = GeneralizedLinearRegression(
        family="binomial", regParam=1e-4, maxIter=12, predictionCol="score"
    )
    assembler = VectorAssembler(inputCols=feature_names, outputCol="features")
    return Pipeline(stages=[assembler, logistic]).fit(labelled.union(prior))


def score(model: PipelineModel, ledger: Ledger, day: date) -> DataFrame:
    """Return the six-month churn probability for each customer with an active subscription on `day`."""
    return _score_customers(model, build_examples(ledger, [Period(day, day)])).select(
        "customer_id", "score"
    )


def _score_customers(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """Score customers, rounding away floating-point noise from Spark's summation order during training."""
    return model.transform(customers).withColumn("score", F.round("score", 6))


def churn_scores(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = EXTRACT_DAY,
    training_periods: int = TRAINING_PERIODS,
) -> DataFrame:
    """Train and save the churn model at a cut-off six months before `as_of`; return scores and actual outcomes.

    Customers with an active subscription at the cut-off are scored, and count as churned if they have none on `as_of`.
    The classifier is trained on the `training_periods` six-month periods before the cut-off. More periods provide more
    examples, but calibrate the scores to older churn rates.
    """
    periods = periods_before(as_of, HORIZON_MONTHS, 1 + training_periods)
    examples = materialize(
        build_examples(read_ledger(spark, source, ATTEMPT_STATUSES), periods)
    )
    is_holdout = col("day") == periods[0].day
    model = train(examples.filter(~is_holdout))
    save_model(spark, target, MODEL, model)
    return _score_customers(model, examples.filter(is_holdout)).select(
        "customer_id", "score", "churned"
    )
