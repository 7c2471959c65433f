"""Registry of queries that can be run by name. Each takes a SparkSession and a source directory."""

from submart.cleaning import date_repair, tables
from submart.incremental import history, records, refresh, restatement, transactions
from submart.models import churn, forecast, segments, spend
from submart.plans import (
    catch_up,
    checks,
    drills,
    extracts,
    layout,
    listings,
    loads,
    quarantine,
)
from submart.quality import alerts, audits, blockers, issues, profiling
from submart.reports import (
    accounts,
    billing,
    estimates,
    lifetime_value,
    mart,
    payments,
    retention,
    revenue,
    tenure,
)
from submart.sources import export_lines, raw
from submart.streaming import feed, patterns, totals

_QUERY_FUNCTIONS = (
    # Raw layer and cleaning
    raw.raw_customers,
    raw.raw_subscriptions,
    raw.raw_transactions,
    export_lines.export_files_ingest,
    date_repair.repair_date_formats,
    tables.clean_customers,
    tables.clean_subscriptions,
    tables.transactions_clean,
    tables.transactions_clean_lexical,
    # Warehouse
    loads.warehouse_reload,
    loads.warehouse_rebuild,
    catch_up.warehouse_catch_up,
    loads.dm_sales_performance,
    checks.qa_report,
    checks.rebuild_and_check,
    listings.transactions_ordered_listing,
    layout.warehouse_lookup_layout,
    quarantine.reload_with_quarantine,
    drills.reload_over_rebuild,
    drills.reload_restart_after_stop,
    drills.reload_stops_on_bad_delivery,
    drills.lookups_after_reload,
    drills.warehouse_reopen,
    extracts.bi_extract_publish,
    extracts.mart_month_end_backfill,
    # Data quality
    issues.dq_issues,
    issues.dq_monthly_scorecard,
    alerts.dq_end_before_start,
    alerts.dq_tx_missing_subscription,
    alerts.dq_subscription_missing_customer,
    alerts.dq_tx_outside_period,
    blockers.load_blockers,
    profiling.raw_column_profile,
    profiling.dq_domain_violations,
    profiling.duplicate_transaction_audit,
    audits.qa_mrr_contribution,
    audits.qa_success_count,
    audits.qa_ltv_decreases,
    audits.ltv_spend_reconciliation,
    audits.mrr_flagged_exposure,
    # Recurring revenue
    revenue.subscription_months,
    revenue.mrr_monthly,
    revenue.mrr_by_country_plan,
    revenue.mrr_trend,
    revenue.revenue_prorated_by_day,
    retention.mrr_movements,
    retention.revenue_retention,
    # Lifetime value
    lifetime_value.ltv_cash,
    lifetime_value.ltv_equivalent,
    lifetime_value.customer_months,
    lifetime_value.monthly_spend,
    lifetime_value.cohort_ltv_curves,
    lifetime_value.top_customers_by_country,
    lifetime_value.ltv_concentration,
    # Customers and subscriptions
    accounts.customer_summary,
    accounts.duplicate_customer_clusters,
    accounts.company_lifetime_value,
    mart.sales_performance_by_country,
    retention.cohort_retention,
    retention.cohort_activation,
    tenure.subscription_overlaps,
    tenure.customer_active_spells,
    tenure.renewal_outcomes,
    tenure.renewal_chains,
    tenure.subscription_survival,
    # Payments and billing
    payments.payment_outcomes_monthly,
    payments.daily_failure_spikes,
    payments.failed_payment_recovery,
    payments.payment_retry_funnel,
    payments.refund_matching,
    payments.payment_arrival_delays,
    billing.missed_billing_months,
    billing.arrears_ageing,
    billing.billing_schedule,
    billing.deferred_revenue,
    # Incremental updates
    records.merge_customer_changes,
    records.merge_subscription_changes,
    transactions.merge_transaction_feed,
    history.customer_history,
    history.subscription_history,
    history.subscription_change_digest,
    history.spend_by_country_at_payment,
    restatement.mrr_restatement,
    refresh.mart_incremental_refresh,
    refresh.ltv_late_payment_refresh,
    refresh.dq_issue_changes,
    # Streaming
    feed.stream_transactions_clean,
    feed.stream_dq_alerts,
    feed.stream_hourly_payment_counts,
    patterns.stream_retry_bursts,
    patterns.stream_failure_recovery,
    totals.stream_mrr,
    totals.stream_customer_spend,
    # Estimates and models
    estimates.approx_paying_customers,
    estimates.approx_ltv_quantiles,
    estimates.approx_heavy_subscriptions,
    churn.churn_scores,
    spend.future_spend_prediction,
    forecast.mrr_forecast,
    segments.customer_segments,
)

QUERIES = {query.__name__: query for query in _QUERY_FUNCTIONS}
