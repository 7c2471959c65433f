"""Forecast monthly recurring revenue (MRR) per country, six months ahead.

A small country's own trend is mostly noise, so a single regression is fitted on the full history of all countries.
It predicts the change in MRR from a country's current level, which captures shared growth, and from its own
slope over the past year. Growth slows as a business matures, so recent months get higher weights.
"""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lag, lead, posexplode

from submart.cleaning.links import join_customers
from submart.cleaning.tables import clean_customers, clean_subscriptions
from submart.functions.money import UNITS_PER_MAJOR_UNIT, to_money
from submart.functions.months import first_day_of_month, date_to_month_index
from submart.operators.spans import compute_monthly_totals
from submart.periods import EXTRACT_DAY
from submart.reports.revenue import get_active_spans
from submart.runtime import create_literal_df, materialize

HORIZON_MONTHS = 6
SLOPE_MONTHS = 12
HALF_LIFE_MONTHS = 4
FEATURES = ["shared_growth", "own_trend"]


def build_forecast_features(history: DataFrame) -> DataFrame:
    """Return the features and actual value (`later`) for each country, `origin` month and forecast step."""
    country_window = Window.partitionBy("country").orderBy("month")
    level = col("units") / UNITS_PER_MAJOR_UNIT
    slope = (level - lag(level, SLOPE_MONTHS, 0.0).over(country_window)) / SLOPE_MONTHS
    future_units = array(
        *(
            lead("units", offset).over(country_window)
            for offset in range(1, HORIZON_MONTHS + 1)
        )
    )
    months_ahead = col("index") + 1
    features = {
        "shared_growth": col("level") * months_ahead,
        "own_trend": col("slope") * months_ahead,
    }
    return (
        history.withColumns(
            {
                "origin": col("month"),
                "level": level,
                "slope": slope,
                "following": future_units,
            }
        )
        .select(
            "country",
            "origin",
            "level",
            "slope",
            posexplode("following").alias("index", "later"),
        )
        .withColumns({"month": col("origin") + months_ahead, **features})
    )


def backtest(
    subscriptions: DataFrame, customers: DataFrame, as_of: date, half_life: float
) -> DataFrame:
    last_month = date_to_month_index(as_of)
    cutoff_month = last_month - HORIZON_MONTHS
    spans = get_active_spans(join_customers(subscriptions, customers), as_of)
    features_df = materialize(
        build_forecast_features(
            compute_monthly_totals(spans, ["country"], ["units"], through=last_month)
        )
    )

    recency_weight = F.pow(0.5, (cutoff_month - col("month")) / half_life)
    train_df = features_df.filter(col("month") <= cutoff_month).select(
        *FEATURES,
        (col("later") / UNITS_PER_MAJOR_UNIT - col("level")).alias("label"),
        (recency_weight / (1 + F.abs("level"))).alias("weight"),
    )
    # Two synthetic rows keep the fit well-defined on any history. They encode a prior that a country's trend continues.
    prior_df = create_literal_df(
        features_df.sparkSession,
        [(1.0, 0.0, 0.0, 1.0), (0.0, 1.0, 1.0, 1.0)],
        train_df.schema,
    )
    regression = LinearRegression(
        fitIntercept=False, weightCol="weight", solver="normal", regParam=1e-9
    )
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = Pipeline(stages=[assembler, regression]).fit(train_df.union(prior_df))
    return model.transform(features_df.filter(col("origin") == cutoff_month)).select(
        "country",
        first_day_of_month("month").alias("month_start"),
        F.round(col("level") + col("prediction"), 2).alias("forecast_mrr"),
        to_money("later").alias("actual_mrr"),
    )


def mrr_forecast(
    spark: SparkSession,
    source: str,
    as_of: date = EXTRACT_DAY,
    half_life: float = HALF_LIFE_MONTHS,
) -> DataFrame:
    """Return each country's MRR as forecast six months before `as_of`, alongside the actual MRR.

    The model trains on every earlier month, with a sample weight that halves every `half_life` months.
    """
    return backtest(
        clean_subscriptions(spark, source),
        clean_customers(spark, source),
        as_of,
        half_life,
    )
