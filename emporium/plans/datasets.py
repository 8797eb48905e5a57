"""Every published dataset and report as a function of (spark, raw_folder).

``raw_folder`` holds the nine raw tables as Parquet (``raw_orders.parquet``
and so on).  Datasets that the warehouse stores (the facts) are written to a
fresh location under the session's shared work folder and read back, so the
returned DataFrame is the stored table.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from emporium.operators import approx
from emporium.operators.quality import require_no_errors, run_checks
from emporium.plans import checks, customers, forecast, order_changes, reports
from emporium.plans.warehouse import Warehouse
from emporium.sources.raw import RAW_TABLES, RawTables, read_order_changes
from emporium.sources.store import new_work_location, run_together

CALENDAR_START = dt.date(2021, 1, 1)
CALENDAR_END = dt.date(2024, 1, 1)
# The monthly replay of customer history covers every month start after the order data begins.
REPLAY_FIRST = dt.datetime(2021, 2, 1)
REPLAY_LAST = dt.datetime(2024, 1, 1)
SNAPSHOT_AS_OF = dt.datetime(2024, 1, 1)
FRESHNESS_AS_OF = dt.datetime(2024, 1, 3)


def _w(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse(spark, folder)


# ------------------------------------------------------------ customers


def latest_customer_address(spark: SparkSession, folder: str) -> DataFrame:
    w = _w(spark, folder)
    return customers.latest_customer_address(w.stg_customers, w.stg_orders)


def customers_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """First history run at 2024-01-01, stored under a new location and read back."""
    w = _w(spark, folder)
    store = customers.CustomerHistory(spark, new_work_location(spark, "customers_snapshot"))
    return store.apply(customers.latest_customer_address(w.stg_customers, w.stg_orders), SNAPSHOT_AS_OF)


def customer_history_replay(spark: SparkSession, folder: str) -> DataFrame:
    w = _w(spark, folder)
    return customers.replayed_history(w.stg_customers, w.stg_orders, REPLAY_FIRST, REPLAY_LAST)


def current_customers(spark: SparkSession, folder: str) -> DataFrame:
    return customers.current_customers(customer_history_replay(spark, folder))


def point_in_time_customer_orders(spark: SparkSession, folder: str) -> DataFrame:
    w = _w(spark, folder)
    return customers.point_in_time_orders(w.fct_orders, customer_history_replay(spark, folder))


def customer_relocations(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_relocations(customer_history_replay(spark, folder))


# ------------------------------------------------------------ marts


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar over the span the order data covers, 2021-01-01 up to 2024-01-01."""
    return _w(spark, folder).dim_date(CALENDAR_START, CALENDAR_END)


# ------------------------------------------------------------ reports


def monthly_order_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_order_kpis(_w(spark, folder).order_fact_once)


def seller_performance(spark: SparkSession, folder: str) -> DataFrame:
    w = _w(spark, folder)
    return reports.seller_performance(w.fct_order_items, w.order_fact_once)


def payment_mix_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.payment_mix_by_month(_w(spark, folder).fct_payments)


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    w = _w(spark, folder)
    return reports.customer_cohort_retention(w.stg_customers, w.stg_orders)


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    w = _w(spark, folder)
    return reports.customer_lifetime_value(w.order_fact_once, current_customers(spark, folder))


def review_score_by_delay(spark: SparkSession, folder: str) -> DataFrame:
    return reports.review_score_by_delay(_w(spark, folder).order_fact_once)


def category_review_scores(spark: SparkSession, folder: str) -> DataFrame:
    w = _w(spark, folder)
    return reports.category_review_scores(w.fct_order_items, w.order_fact_once)


def delivery_distance(spark: SparkSession, folder: str) -> DataFrame:
    w = _w(spark, folder)
    return reports.delivery_distance(
        w.stg_order_items, w.stg_orders, w.order_fact_once, w.stg_customers, w.stg_sellers, w.stg_geolocation
    )


def monthly_revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_revenue_by_category(_w(spark, folder).fct_order_items)


def category_running_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_running_revenue(_w(spark, folder).fct_order_items)


def orders_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    w = _w(spark, folder)
    return reports.orders_by_weekday(w.order_fact_once, w.dim_date(CALENDAR_START, CALENDAR_END))


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rfm_segments(_w(spark, folder).order_fact_once)


def late_delivery_by_state(spark: SparkSession, folder: str) -> DataFrame:
    w = _w(spark, folder)
    return reports.late_delivery_by_state(w.order_fact_once, w.stg_customers)


def order_lifecycle_durations(spark: SparkSession, folder: str) -> DataFrame:
    return reports.order_lifecycle_durations(_w(spark, folder).orders_once)


def customer_geo_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    w = _w(spark, folder)
    return reports.customer_geo_enrichment(current_customers(spark, folder), w.stg_geolocation)


def seller_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.seller_monthly_sales(_w(spark, folder).fct_order_items)


def state_shipping_flows(spark: SparkSession, folder: str) -> DataFrame:
    w = _w(spark, folder)
    return reports.state_shipping_flows(w.fct_order_items, w.order_fact_once, w.stg_customers, w.stg_sellers)


def geolocation_coverage(spark: SparkSession, folder: str) -> DataFrame:
    w = _w(spark, folder)
    return reports.geolocation_coverage(w.stg_customers, w.stg_sellers, w.raw.raw_geolocation)


def payment_gaps(spark: SparkSession, folder: str) -> DataFrame:
    w = _w(spark, folder)
    return reports.payment_gaps(w.order_fact_once, w.order_totals)


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products_per_category(_w(spark, folder).fct_order_items)


def untranslated_categories(spark: SparkSession, folder: str) -> DataFrame:
    w = _w(spark, folder)
    return reports.untranslated_categories(w.stg_order_items, w.stg_products, w.stg_category_translation)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return reports.products_bought_together(_w(spark, folder).stg_order_items)


def low_review_words(spark: SparkSession, folder: str) -> DataFrame:
    return reports.low_review_words(_w(spark, folder).stg_order_reviews)


def category_sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per category in the last three months of 2023, forecast at the end of September."""
    sales = reports.monthly_revenue_by_category(_w(spark, folder).fct_order_items)
    return forecast.with_actual_lines(forecast.forecast_lines(sales, "2023-09"), sales)


def order_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """The status versions of every order that changed after the load, stored and read back."""
    history = order_changes.StatusHistory(spark, new_work_location(spark, "order_status_history"))
    history.extend(read_order_changes(spark, folder))
    return history.read()


# ------------------------------------------------------------ approximate reports


def approx_monthly_buyers(spark: SparkSession, folder: str) -> DataFrame:
    w = _w(spark, folder)
    return approx.monthly_distinct_buyers(reports.person_orders(w.stg_customers, w.stg_orders))


def approx_delivery_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.monthly_delivery_quantiles(_w(spark, folder).order_fact_once)


def approx_seller_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    return approx.heavy_hitters(RawTables(spark, folder).raw_order_items, "seller_id", 0.01)


# ------------------------------------------------------------ checks


def raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    r = RawTables(spark, folder)
    return {name: r.table(name) for name in RAW_TABLES}


def source_checks(spark: SparkSession, folder: str) -> DataFrame:
    return run_checks(checks.source_suite(), raw_tables(spark, folder))


def staging_checks(spark: SparkSession, folder: str) -> DataFrame:
    return run_checks(checks.staging_suite(), checks.staged_tables(_w(spark, folder)))


DUPLICATE_KEY_COLUMNS = {
    "raw_orders": "order_id",
    "raw_customers": "customer_id",
    "raw_products": "product_id",
    "raw_sellers": "seller_id",
    "raw_order_reviews": "review_id",
    "raw_category_translation": "product_category_name",
}

REQUIRED_COLUMNS = {
    "raw_orders": ["order_id", "customer_id", "order_purchase_timestamp"],
    "raw_customers": ["customer_id", "customer_unique_id", "customer_state"],
    "raw_order_items": ["order_id", "product_id", "seller_id"],
    "raw_order_payments": ["order_id"],
    "raw_order_reviews": ["review_score"],
}

def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return checks.duplicate_keys(raw_tables(spark, folder), DUPLICATE_KEY_COLUMNS)


def composite_key_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    r = RawTables(spark, folder)
    return checks.composite_key_duplicates(r.raw_order_items, r.raw_order_payments)


def null_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    return checks.null_required_columns(raw_tables(spark, folder), REQUIRED_COLUMNS)


def out_of_domain_values(spark: SparkSession, folder: str) -> DataFrame:
    w = _w(spark, folder)
    return checks.out_of_domain_values(w.stg_orders, w.stg_order_payments, w.stg_order_reviews)


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    return checks.orphan_references(raw_tables(spark, folder))


def negative_amounts(spark: SparkSession, folder: str) -> DataFrame:
    r = RawTables(spark, folder)
    return checks.negative_amounts(r.raw_order_items, r.raw_order_payments)


def delivered_without_date(spark: SparkSession, folder: str) -> DataFrame:
    return checks.delivered_without_date(_w(spark, folder).fct_orders)


def future_orders(spark: SparkSession, folder: str) -> DataFrame:
    return checks.future_orders(_w(spark, folder).fct_orders)


def order_count_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    w = _w(spark, folder)
    return checks.order_count_reconcile(w.raw.raw_orders, w.fct_orders)


def order_totals_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    w = _w(spark, folder)
    return checks.order_totals_reconcile(w.fct_orders, w.fct_order_items)


def conflicting_order_rows(spark: SparkSession, folder: str) -> DataFrame:
    return checks.conflicting_order_rows(RawTables(spark, folder).raw_orders)


def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    return checks.source_freshness(raw_tables(spark, folder), checks.FRESHNESS_COLUMNS, FRESHNESS_AS_OF)


def stored_marts(w: Warehouse, history: DataFrame) -> dict[str, DataFrame]:
    """The seven marts over one warehouse and a customer history, each built and stored once, by table name."""
    marts = {
        "fct_orders": w.fct_orders,
        "fct_order_items": w.fct_order_items,
        "fct_payments": w.fct_payments,
        "dim_customers": w.dim_customers(history),
        "dim_products": w.dim_products,
        "dim_sellers": w.dim_sellers,
        "dim_date": w.dim_date(CALENDAR_START, CALENDAR_END),
    }
    return run_together({name: partial(stored, mart, name) for name, mart in marts.items()})


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written to a new location under the work folder and read back."""
    location = new_work_location(df.sparkSession, name)
    df.write.parquet(location)
    return df.sparkSession.read.parquet(location)


def mart_checks(w: Warehouse, history: DataFrame) -> DataFrame:
    """The mart checks over stored marts; raises :class:`CheckFailed` with the report when any errors."""
    tables = {**stored_marts(w, history), "raw_orders": w.raw.raw_orders}
    return require_no_errors(stored(run_checks(checks.mart_suite(), tables), "mart_checks"))


def check_report(w: Warehouse, history: DataFrame) -> DataFrame:
    """All checks over raw, staged and stored mart tables; raises :class:`CheckFailed` with the report when any errors."""
    raw = {name: w.raw.table(name) for name in RAW_TABLES}
    report = checks.full_check_report(raw, checks.staged_tables(w), stored_marts(w, history))
    return require_no_errors(stored(report, "check_report"))


# ------------------------------------------------------------ models


def low_review_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Chance of a review below three for every delivered order, from a model fitted on the fact."""
    from emporium.plans import review_risk

    return review_risk.low_review_risk(_w(spark, folder).fct_orders)
