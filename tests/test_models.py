"""Test model performance on holdout months and the actuals reported alongside predictions."""

from datetime import date

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from submart.cleaning.ledger import read_ledger
from submart.models import churn, segments, spend
from submart.models.forecast import mrr_forecast
from submart.models.snapshots import ATTEMPT_STATUSES
from submart.models.store import load_model
from submart.schemas import ENTITIES
from tests.comparing import assert_tables_equal, rows_of, run_reference_query
from tests.sources import write_source

# Maps each model query to its prediction column and the reference query for its remaining columns.
MODELS = {
    churn.churn_scores: ("score", "churn_outcomes"),
    spend.future_spend_prediction: ("predicted_spend", "spend_outcomes"),
    mrr_forecast: ("forecast_mrr", "forecast_outcomes"),
    segments.customer_segments: ("segment", "payment_profiles"),
}


def write_source_as_of(source: str, cutoff: date, output_dir) -> str:
    """Write a point-in-time copy of the source as of `cutoff`.

    Later signup and end dates are set to null. Subscriptions that start later and
    transactions with a later or null date are dropped.
    """

    def is_after_cutoff(date_str: str | None) -> bool:
        return date_str is not None and date_str.strip() > cutoff.isoformat()

    tables = (
        pq.read_table(f"{source}/{entity.raw_table}.parquet") for entity in ENTITIES
    )
    customers, subscriptions, transactions = map(rows_of, tables)
    return write_source(
        output_dir,
        raw_customers=[
            (*fields, None if is_after_cutoff(signup) else signup)
            for *fields, signup in customers
        ],
        raw_subscriptions=[
            (*fields, start, None if is_after_cutoff(end) else end, amount)
            for *fields, start, end, amount in subscriptions
            if not is_after_cutoff(start)
        ],
        raw_transactions=[
            row
            for row in transactions
            if row[2] is not None and not is_after_cutoff(row[2])
        ],
    )


def total_absolute_error(predicted: pd.Series, actual: pd.Series) -> float:
    return (predicted.astype(float) - actual.astype(float)).abs().sum()


@pytest.mark.parametrize("query", MODELS)
def test_edge_case_input_returns_exact_actuals_and_finite_predictions(
    spark, awkward_source, query
):
    prediction_col, reference_query = MODELS[query]
    result_df = query(spark, awkward_source)
    actuals_df = result_df.drop(prediction_col)
    assert_tables_equal(
        actuals_df,
        run_reference_query(reference_query, awkward_source).select(actuals_df.columns),
    )
    assert np.isfinite(result_df.toArrow()[prediction_col].to_numpy()).all()


@pytest.mark.parametrize("query", MODELS)
def test_empty_input_returns_no_rows(spark, empty_source, query):
    assert query(spark, empty_source).collect() == []


def test_churn_scores_meet_auc_threshold_and_are_calibrated(spark, large_source):
    scores_pdf = churn.churn_scores(spark, large_source).toArrow().to_pandas()
    churned_scores = scores_pdf.score[scores_pdf.churned].to_numpy()
    retained_scores = scores_pdf.score[~scores_pdf.churned].to_numpy()
    auc = (np.sign(churned_scores[:, None] - retained_scores).mean() + 1) / 2
    assert auc > 0.78
    assert scores_pdf.score.between(0, 1).all()
    assert scores_pdf.score.mean() == pytest.approx(scores_pdf.churned.mean(), abs=0.02)


def test_spend_prediction_beats_prior_year_baseline(spark, large_source):
    spend_pdf = spend.future_spend_prediction(spark, large_source).toArrow().to_pandas()
    assert total_absolute_error(
        spend_pdf.predicted_spend, spend_pdf.actual_spend
    ) < 0.9 * total_absolute_error(spend_pdf.past_spend, spend_pdf.actual_spend)


def test_mrr_forecast_beats_last_month_baseline(spark, large_source):
    forecast_pdf = mrr_forecast(spark, large_source).toArrow().to_pandas()
    baseline_pdf = run_reference_query("forecast_outcomes", large_source).to_pandas()
    assert total_absolute_error(
        forecast_pdf.forecast_mrr, forecast_pdf.actual_mrr
    ) < 0.7 * total_absolute_error(baseline_pdf.last_known_mrr, baseline_pdf.actual_mrr)


def test_five_segments_explain_most_variance_and_saved_model_reproduces_them(
    spark, large_source, target
):
    segments_df = segments.customer_segments(spark, large_source, target)
    segments_pdf = segments_df.toArrow().to_pandas()
    failure_rate = (
        segments_pdf.failures / (segments_pdf.successes + segments_pdf.failures)
    ).fillna(0)
    features = pd.concat(
        [
            np.log1p(segments_pdf.successes),
            np.log1p(segments_pdf.spend.astype(float).clip(0)),
            failure_rate,
        ],
        axis=1,
    )
    scaled = (features - features.mean()) / features.std()
    residuals = scaled - scaled.groupby(segments_pdf.segment).transform("mean")
    assert set(segments_pdf.segment) == set(range(5))
    assert (residuals**2).to_numpy().sum() < 0.25 * (scaled**2).to_numpy().sum()

    saved_model = load_model(spark, target, segments.MODEL)
    profiles_df = segments.payment_profiles(
        read_ledger(spark, large_source, ATTEMPT_STATUSES)
    )
    assert_tables_equal(segments.assign_segments(saved_model, profiles_df), segments_df)


def test_customers_with_identical_features_share_one_segment(spark, tmp_path):
    source = write_source(
        tmp_path, raw_customers=[(f"K{n}", None, None, None) for n in range(3)]
    )
    assert (
        rows_of(segments.customer_segments(spark, source).select("segment"))
        == [(0,)] * 3
    )


def test_segments_are_independent_of_partitioning(spark, sample_source, settings):
    expected = segments.customer_segments(spark, sample_source).toArrow()
    settings(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    assert_tables_equal(segments.customer_segments(spark, sample_source), expected)


def test_churn_model_has_no_data_leakage_and_saved_model_reproduces_scores(
    spark, sample_source, tmp_path, target
):
    cutoff = date(2025, 12, 31)
    scores_df = churn.churn_scores(spark, sample_source, target).drop("churned")
    as_of_source = write_source_as_of(sample_source, cutoff, tmp_path / "known")
    assert_tables_equal(
        churn.churn_scores(spark, as_of_source).drop("churned"), scores_df
    )
    saved_model = load_model(spark, target, churn.MODEL)
    assert_tables_equal(
        churn.score(
            saved_model, read_ledger(spark, as_of_source, ATTEMPT_STATUSES), cutoff
        ),
        scores_df,
    )


def test_spend_model_has_no_data_leakage_and_saved_model_reproduces_predictions(
    spark, sample_source, tmp_path, target
):
    cutoff = date(2025, 6, 30)
    predictions_df = spend.future_spend_prediction(spark, sample_source, target).drop(
        "actual_spend"
    )
    as_of_source = write_source_as_of(sample_source, cutoff, tmp_path / "known")
    assert_tables_equal(
        spend.future_spend_prediction(spark, as_of_source).drop("actual_spend"),
        predictions_df,
    )
    saved_model = load_model(spark, target, spend.MODEL)
    assert_tables_equal(
        spend.predict_spend(
            saved_model, read_ledger(spark, as_of_source, ATTEMPT_STATUSES), cutoff
        ),
        predictions_df,
    )


def test_mrr_forecast_has_no_data_leakage(spark, sample_source, tmp_path):
    as_of_source = write_source_as_of(sample_source, date(2025, 12, 31), tmp_path)
    assert_tables_equal(
        *(
            mrr_forecast(spark, source).drop("actual_mrr")
            for source in (as_of_source, sample_source)
        )
    )
