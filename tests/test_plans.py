"""Physical plans of the warehouse queries: no Python evaluation and no Cartesian products.

Every transformation should stay inside the JVM, and every join should have an
equality key, so each plan scales with the data rather than with its square.
"""

from __future__ import annotations

import pytest

from emporium.operators import history, quality
from emporium.operators.relational import packed
from emporium.plans import customers, datasets, warehouse

LAZY_QUERIES = [
    warehouse.stg_customers, warehouse.stg_orders, warehouse.stg_order_items, warehouse.stg_order_payments,
    warehouse.stg_order_reviews, warehouse.stg_products, warehouse.stg_sellers, warehouse.stg_category_translation,
    warehouse.stg_geolocation, warehouse.order_totals, warehouse.order_items_enriched, warehouse.dim_products,
    warehouse.dim_sellers,
    datasets.latest_customer_address, datasets.customer_history_replay, datasets.current_customers,
    datasets.point_in_time_customer_orders, datasets.customer_relocations, datasets.dim_date,
    datasets.monthly_order_kpis, datasets.seller_performance, datasets.payment_mix_by_month,
    datasets.customer_cohort_retention, datasets.customer_lifetime_value, datasets.review_score_by_delay,
    datasets.category_review_scores,
    datasets.delivery_distance, datasets.monthly_revenue_by_category, datasets.category_running_revenue,
    datasets.orders_by_weekday, datasets.rfm_segments, datasets.late_delivery_by_state,
    datasets.order_lifecycle_durations, datasets.customer_geo_enrichment, datasets.seller_monthly_sales,
    datasets.state_shipping_flows, datasets.geolocation_coverage, datasets.payment_gaps,
    datasets.top_products_per_category, datasets.untranslated_categories, datasets.approx_monthly_buyers,
    datasets.approx_delivery_quantiles, datasets.approx_seller_heavy_hitters, datasets.source_checks,
    datasets.staging_checks, datasets.duplicate_keys, datasets.composite_key_duplicates,
    datasets.null_required_columns, datasets.out_of_domain_values, datasets.orphan_references,
    datasets.negative_amounts, datasets.delivered_without_date, datasets.future_orders,
    datasets.order_totals_reconcile, datasets.conflicting_order_rows, datasets.source_freshness,
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PAIRING_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=lambda q: q.__name__)
def test_plan_stays_in_the_jvm_without_pairing_joins(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert not any(node in plan for node in PAIRING_NODES), plan


def test_order_fact_reads_only_what_a_projection_needs(spark, sf001):
    """Unused child rollups are dropped and scans read only the columns used."""
    plan = _plan(warehouse.Warehouse(spark, sf001).fct_orders.select("order_id", "item_count"))
    assert "raw_order_reviews" not in plan, plan
    assert "raw_order_payments" not in plan, plan
    orders_scan = [line for line in plan.splitlines() if "raw_orders.parquet" in line]
    assert orders_scan and all("order_status" not in line for line in orders_scan), plan


def test_top_products_limit_each_task_before_the_shuffle(spark, sf001):
    """A category with very many products is cut to its top rows in every task first."""
    plan = _plan(datasets.top_products_per_category(spark, sf001))
    partial = [line for line in plan.splitlines() if "WindowGroupLimit" in line and "Partial" in line]
    assert partial, plan


def test_addresses_meet_orders_by_packed_ids(spark, sf001):
    w = warehouse.Warehouse(spark, sf001)
    plan = customers.latest_customer_address(w.stg_customers, w.stg_orders)._jdf.queryExecution().optimizedPlan().toString()
    assert "unhex(" in plan[plan.index("Join"):], plan


@pytest.fixture
def shuffled_joins(spark):
    """Plans as for large tables: nothing is broadcast, and reused shuffles show before a query runs."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_parents_are_shuffled_once_for_all_their_checks(spark, shuffled_joins):
    tables = {
        "parent": spark.createDataFrame([("p1",), ("p1",), ("p2",), (None,)], "id string"),
        "child": spark.createDataFrame([("p1",), ("gone",), ("gone",), ("lost",), (None,)], "ref string"),
    }
    checks = [
        quality.Check("unique", "parent", "unique", ("id",)),
        quality.Check("known", "child", "relationships", ("ref",), parent=("parent", "id")),
    ]
    report = quality.run_checks(checks, tables)
    assert {r["check_name"]: r["failures"] for r in report.collect()} == {"unique": 1, "known": 3}
    assert "ReusedExchange" in _plan(report)


def test_people_of_a_history_run_are_not_shuffled_again_for_their_versions(spark, sf001, shuffled_joins):
    w = warehouse.Warehouse(spark, sf001)
    people = customers.latest_address_by_packed_id(w.stg_customers, w.stg_orders)
    versions = packed(datasets.customers_snapshot(spark, sf001), customers.PERSON)
    run = history.snapshot(versions, people, [customers.PERSON], customers.ADDRESS, datasets.SNAPSHOT_AS_OF)
    # Orders and customer rows by customer, these by person, and the stored versions.
    assert _plan(run).count("Exchange hashpartitioning") == 4, _plan(run)
