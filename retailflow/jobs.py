"""One entry point per query: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the tables as ``<name>.parquet``
(``retail_export``, ``legacy_export``, ``txn_ledger``). Each job reads what it
needs and returns a lazy DataFrame; nothing is collected to the driver except
small check results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from retailflow.operators import quality
from retailflow.operators.dedup import dedup_transactions as _dedup
from retailflow.operators.repair import (
    category_price_item_lookup as _category_items,
    item_price_lookup as _item_prices,
)
from retailflow.operators.standardize import standardize_fields as _standardize
from retailflow.plans import analytics, baskets, cleaning, estimates, export_checks, exports, insights, publishing, reports
from retailflow.schema import DATA_COLUMNS
from retailflow.session import configure, scratch_path
from retailflow.sources import tables
from retailflow.sources.staging import stage


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return cleaning.ingest_raw_export(tables.export(spark, data_dir))


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return tables.ledger(spark, data_dir)


def _run(spark: SparkSession, data_dir: str) -> cleaning.CleaningRun:
    return cleaning.prepare_cleaning(_raw(spark, data_dir))


# ---- cleaning -----------------------------------------------------------------


def ingest_raw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw export rows, all text, null tokens as nulls."""
    return _raw(spark, data_dir)


def dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows without exact repeats, earliest row per untrimmed id."""
    return _dedup(_raw(spark, data_dir))


def standardize_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row with trimmed, cased text, parsed values and a labelled flag."""
    return _standardize(_raw(spark, data_dir))


def _deduped_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    return _standardize(_dedup(_raw(spark, data_dir)), raw_discount=True)


def item_price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """item -> price learned from the earliest row with both."""
    return _item_prices(_deduped_standardized(spark, data_dir))


def category_price_item_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """(category, price) -> item learned from the earliest row with the pair."""
    return _category_items(_deduped_standardized(spark, data_dir))


def recover_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated rows with prices, totals, quantities and items recovered; none dropped."""
    run = _run(spark, data_dir)
    return run.recovered.select(
        "line_no", "transaction_id", "category", "item", "price_per_unit", "quantity", "total_spent"
    )


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated clean transactions, sorted by date then id; fails on any rule violation."""
    return cleaning.clean_transactions(_raw(spark, data_dir))


def quarantine_rejected_rows(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Every raw row cleaning leaves out, with the reason.

    The rows are kept with all their raw values in ``quarantine_dir`` (a new
    folder under the checkpoint root by default); the result is read from there.
    """
    target = quarantine_dir or scratch_path(spark, "quarantine")
    rejected = cleaning.quarantine_rejected_rows(_run(spark, data_dir), with_raw_values=True)
    rejected.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select("line_no", "transaction_id", "reason")


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in and out of one cleaning run."""
    return cleaning.cleaning_audit(_run(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts per column after parsing and after cleaning."""
    return cleaning.cleaning_null_profile(_run(spark, data_dir))


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of missing values and their share of rows."""
    return quality.missing_patterns(_deduped_standardized(spark, data_dir))


def dependency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items with several prices and category-price pairs with several items."""
    return quality.dependency_violations(_deduped_standardized(spark, data_dir))


def validate_clean_rules(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Table-rule violation counts of the cleaned export, as a report; with ``strict`` any violation raises."""
    checks = cleaning.clean_rule_violations(_run(spark, data_dir).finished)
    if strict:
        quality.assert_no_violations(checks, "validate_clean_rules")
    return checks


def ledger_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published ledger checked against its own table rules, one row per rule."""
    return quality.ledger_rule_violations(_ledger(spark, data_dir))


def duplicate_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids found on several raw rows, with copies and versions."""
    return quality.duplicate_id_report(_raw(spark, data_dir), DATA_COLUMNS)


# ---- standard reports -----------------------------------------------------------


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products with the most revenue."""
    return reports.top_products(_ledger(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, orders and units per month, the partial last month included."""
    return reports.monthly_trend(_ledger(spark, data_dir))


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, orders, mean order value and revenue share per category."""
    return reports.category_share(_ledger(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five customers with the highest lifetime spend."""
    return reports.top_customers(_ledger(spark, data_dir))


def order_value_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean order value over all orders and per sales channel."""
    return reports.order_value_by_channel(_ledger(spark, data_dir))


def bottom_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products with the least revenue among those that sold."""
    return reports.bottom_products(_ledger(spark, data_dir))


def yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and orders per full year with growth over the previous year."""
    return reports.yearly_growth(_ledger(spark, data_dir))


def discount_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, mean order value and mean quantity per discount label."""
    return reports.discount_impact(_ledger(spark, data_dir))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, share of orders and revenue per payment method."""
    return reports.payment_mix(_ledger(spark, data_dir))


# ---- insights and analytics -------------------------------------------------------


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the ledger."""
    return insights.kpi_summary(_ledger(spark, data_dir))


def top_product_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean unit price of the top products against all products."""
    return insights.top_product_price_premium(_ledger(spark, data_dir))


def priciest_item_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest-priced items of each category with their revenue."""
    return insights.priciest_item_per_category(_ledger(spark, data_dir))


def price_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of unit price with revenue and orders across products."""
    return insights.price_correlations(_ledger(spark, data_dir))


def seasonal_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """January (by default) against the other complete months."""
    return insights.seasonal_lift(_ledger(spark, data_dir))


def peak_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue rank of each complete month within its year and overall."""
    return insights.peak_months(_ledger(spark, data_dir))


def customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue share of the top customers against an even split."""
    return insights.customer_concentration(_ledger(spark, data_dir))


def discount_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discounted against undiscounted mean order value and quantity."""
    return insights.discount_lift(_ledger(spark, data_dir))


def channel_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue share per sales channel."""
    return insights.channel_share(_ledger(spark, data_dir))


def product_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """How little the weakest products sell."""
    return insights.product_tail(_ledger(spark, data_dir))


def monthly_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete months with a highlight flag and the mean month."""
    return insights.monthly_baseline(_ledger(spark, data_dir))


def segment_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean order value per channel and per discount flag."""
    return insights.segment_comparison(_ledger(spark, data_dir))


def customer_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's lifetime measures and spend rank."""
    return analytics.customer_lifetime_summary(_ledger(spark, data_dir))


def customer_spend_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's spend decile."""
    return analytics.customer_spend_deciles(_ledger(spark, data_dir))


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product's measures, share and rank."""
    return analytics.product_performance(_ledger(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-selling products within each category."""
    return analytics.top_products_per_category(_ledger(spark, data_dir))


def payment_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment methods within each sales channel."""
    return analytics.payment_by_channel(_ledger(spark, data_dir))


def customer_cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and active customers by first-purchase cohort and month."""
    return analytics.customer_cohort_revenue(_ledger(spark, data_dir))


def new_vs_returning_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and returning customers per month."""
    return analytics.new_vs_returning_customers(_ledger(spark, data_dir))


def discount_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discount and unknown-flag rates per category."""
    return analytics.discount_rate_by_category(_ledger(spark, data_dir))


def monthly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per month and category with the month share."""
    return analytics.monthly_category_revenue(_ledger(spark, data_dir))


def monthly_channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and mean order value per month and channel."""
    return analytics.monthly_channel_revenue(_ledger(spark, data_dir))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, orders, units and customers per day."""
    return analytics.daily_revenue(_ledger(spark, data_dir))


def month_over_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth of each month over the month before."""
    return analytics.month_over_month_growth(_ledger(spark, data_dir))


def same_month_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth of each month over the same month a year earlier."""
    return analytics.same_month_yoy_growth(_ledger(spark, data_dir))


def cumulative_revenue_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue with the year-to-date total."""
    return analytics.cumulative_revenue_by_year(_ledger(spark, data_dir))


def item_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price history of items sold at more than one price."""
    return analytics.item_price_changes(_ledger(spark, data_dir))


def weekday_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, orders and mean order value per day of the week."""
    return analytics.weekday_revenue(_ledger(spark, data_dir))


def customer_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buying customers per month and the share who bought before."""
    return analytics.customer_repeat_rate(_ledger(spark, data_dir))


# ---- raw export checks and the legacy export -----------------------------------------


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows dated more than a week before a sale seen earlier in the file."""
    return exports.late_rows(_raw(spark, data_dir))


def restatement_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales sent again in the export that the ledger already holds, with the columns that change."""
    cleaned = cleaning.clean_transactions(_raw(spark, data_dir), sort=False)
    return exports.restatement_diff(_ledger(spark, data_dir), cleaned)


def export_month_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, orders and revenue of the ledger against the cleaned export."""
    cleaned = cleaning.clean_transactions(_raw(spark, data_dir), sort=False)
    return exports.export_month_reconciliation(_ledger(spark, data_dir), cleaned)


def _legacy_run(spark: SparkSession, data_dir: str) -> cleaning.CleaningRun:
    configure(spark)
    return exports.prepare_legacy_cleaning(cleaning.ingest_raw_export(tables.legacy_export(spark, data_dir)))


def legacy_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table-rule violations of the legacy export after cleaning it by the same rules."""
    return exports.legacy_rule_violations(_legacy_run(spark, data_dir))


def legacy_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts per column of the legacy export after parsing and after cleaning."""
    return cleaning.cleaning_null_profile(_legacy_run(spark, data_dir))


def legacy_valid_rows(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Legacy rows that pass every table rule; the others go to ``quarantine_dir`` with their broken rules."""
    valid, rejected = exports.legacy_valid_rows(_legacy_run(spark, data_dir))
    rejected.write.mode("overwrite").parquet(quarantine_dir or scratch_path(spark, "legacy-quarantine"))
    return valid


def legacy_ledger_backfill(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """The ledger with the legacy export's valid sales added where their id is new."""
    valid = legacy_valid_rows(spark, data_dir, quarantine_dir)
    return exports.legacy_ledger_backfill(_ledger(spark, data_dir), valid)


# ---- publishing ----------------------------------------------------------------------


def publish_clean_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned transactions written as a headed CSV folder and read back under the clean schema."""
    cleaned = cleaning.clean_transactions(_raw(spark, data_dir))
    return publishing.publish_clean_csv(cleaned, out_dir or scratch_path(spark, "clean-csv"))


def load_ledger(spark: SparkSession, data_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Cleaned export validated, published as the ledger table and reconciled."""
    with publishing.cleaned_export(_raw(spark, data_dir)) as cleaned:
        return publishing.load_ledger(cleaned, ledger_path or scratch_path(spark, "ledger"), staged=True, checked=True)


def export_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The nine reports over the ledger saved as CSV folders, with their row counts."""
    return publishing.export_reports(_ledger(spark, data_dir), out_dir or scratch_path(spark, "reports"))


def run_end_to_end(
    spark: SparkSession, data_dir: str, ledger_path: str | None = None, reports_dir: str | None = None
) -> DataFrame:
    """Raw export to published ledger and saved reports in one application."""
    configure(spark)
    return publishing.run_end_to_end(
        tables.export(spark, data_dir),
        ledger_path or scratch_path(spark, "ledger"),
        reports_dir or scratch_path(spark, "reports"),
    )


def incremental_ledger_upsert(spark: SparkSession, data_dir: str, ledger_path: str | None = None) -> DataFrame:
    """The ledger after merging the cleaned export into it by transaction id.

    The merge replaces a table, so the given ledger is first published as a
    working copy at ``ledger_path`` (a new folder by default).
    """
    target = ledger_path or scratch_path(spark, "ledger")
    from retailflow.sources import files

    files.write_ledger(_ledger(spark, data_dir), target)
    with publishing.cleaned_export(_raw(spark, data_dir)) as cleaned:
        return publishing.merge_into_ledger(spark, target, cleaned, staged=True)


def resumable_export_load(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The export loaded in committed batches of consecutive lines, then cleaned whole."""
    configure(spark)
    return publishing.resumable_export_load(
        spark, tables.table_path(data_dir, tables.EXPORT), work_dir or scratch_path(spark, "batched-load")
    )


# A question over the published ledger: revenue and orders per year and channel.
LEDGER_QUESTION_SQL = """
SELECT year, location, ROUND(SUM(total_spent), 2) AS revenue, COUNT(*) AS orders
FROM txn_ledger GROUP BY year, location ORDER BY year, location
"""


def query_ledger_sql(spark: SparkSession, data_dir: str, sql: str = LEDGER_QUESTION_SQL) -> DataFrame:
    """Answer an ad hoc SQL question over the ledger, registered as the view ``txn_ledger``."""
    from retailflow.sources import files

    configure(spark)
    return files.query_table(spark, tables.table_path(data_dir, tables.LEDGER), sql)


# ---- streaming ----------------------------------------------------------------------------


def _export_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    from retailflow.streaming.jobs import export_stream

    configure(spark)
    # As a pattern, the path can be one file or a folder of part files.
    return export_stream(spark, os.path.join(data_dir, f"{tables.EXPORT}.parque[t]"), "*")


def stream_dedup_transactions(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Streaming removal of repeat rows and repeated ids, state kept across batches and restarts."""
    from retailflow.streaming import jobs as streaming

    return streaming.stream_dedup_transactions(_export_stream(spark, data_dir), work_dir or scratch_path(spark, "stream-dedup"))


def stream_clean_transactions(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Streaming cleaning with lookups from earlier lines only; rule breakers quarantined."""
    from retailflow.streaming import jobs as streaming

    return streaming.stream_clean_transactions(_export_stream(spark, data_dir), work_dir or scratch_path(spark, "stream-clean"))


def stream_monthly_revenue(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Monthly revenue kept current as the export streams in."""
    from retailflow.streaming import jobs as streaming

    return streaming.stream_monthly_revenue(_export_stream(spark, data_dir), work_dir or scratch_path(spark, "stream-monthly"))


def stream_daily_channel_revenue(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Daily revenue per channel kept current as the export streams in."""
    from retailflow.streaming import jobs as streaming

    return streaming.stream_daily_channel_revenue(
        _export_stream(spark, data_dir), work_dir or scratch_path(spark, "stream-daily-channel")
    )


def stream_late_rows(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Rows arriving well behind the latest date already seen in the stream."""
    from retailflow.streaming import jobs as streaming

    return streaming.stream_late_rows(_export_stream(spark, data_dir), work_dir or scratch_path(spark, "stream-late"))


def stream_ledger_upsert(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The ledger with streamed clean rows merged in by transaction id."""
    from retailflow.streaming import jobs as streaming

    return streaming.stream_ledger_upsert(
        _export_stream(spark, data_dir), _ledger(spark, data_dir), work_dir or scratch_path(spark, "stream-upsert")
    )


def stream_customer_spend(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running spend and orders per customer as the export streams in."""
    from retailflow.streaming import jobs as streaming

    return streaming.stream_customer_spend(_export_stream(spark, data_dir), work_dir or scratch_path(spark, "stream-customers"))


# ---- estimates and models ---------------------------------------------------------------


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per month."""
    return estimates.approx_distinct_customers_by_month(_ledger(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated order value quantiles per category."""
    return estimates.approx_order_value_quantiles(_ledger(spark, data_dir))


def heavy_hitter_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers holding an outsized share of orders."""
    return estimates.heavy_hitter_customers(_ledger(spark, data_dir))


def sampled_category_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category orders and revenue estimated from a sample."""
    return estimates.sampled_category_estimate(_ledger(spark, data_dir))


def customer_value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers clustered into value segments by recency, frequency and spend."""
    return estimates.customer_value_segments(_ledger(spark, data_dir))


def monthly_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue forecast per category for the coming months."""
    return estimates.monthly_revenue_forecast(_ledger(spark, data_dir))


def discount_effect_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap interval for the discount effect on mean order value."""
    return estimates.discount_effect_interval(_ledger(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past months forecast again, beside what was sold and last year's figure."""
    return estimates.forecast_backtest(_ledger(spark, data_dir))


# ---- trust in an export, baskets and customers to win back -----------------------------------


def recovery_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often hidden values of complete rows are recovered right."""
    run = _run(spark, data_dir)
    result, _ = stage(export_checks.recovery_backtest(run.standardized), "recovery-backtest")
    run.release()
    return result


def export_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and shares per value in the ledger and in the cleaned export."""
    run = _run(spark, data_dir)
    result = export_checks.export_drift(run.finished, _ledger(spark, data_dir))
    run.release()
    return result


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that the same customers buy, with their lift."""
    return baskets.product_affinity(_ledger(spark, data_dir))


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five products per customer that they have not bought yet."""
    return baskets.recommend_products(_ledger(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals and subtotals over five dimensions."""
    return analytics.sales_cube(_ledger(spark, data_dir))


def unusual_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose revenue departs sharply from the four weeks before."""
    return analytics.unusual_sales_days(_ledger(spark, data_dir))


def overdue_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who have stayed away much longer than their habit."""
    return analytics.overdue_customers(_ledger(spark, data_dir))
