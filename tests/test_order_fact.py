"""The order fact and reports on hand-worked rows.  All ids, people and amounts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import hashlib

from emporium.functions.columns import micros_between
from emporium.operators import quality
from emporium.plans import datasets
from emporium.plans.warehouse import Warehouse, build_order_fact
from emporium.sources.raw import RAW_SCHEMAS, table_path

D = decimal.Decimal


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


ROWS = {
    "raw_orders": [
        ("o1", "c1", " Delivered", at("2023-01-05 10:00"), at("2023-01-05 11:00"), at("2023-01-06"), at("2023-01-12 08:00"), at("2023-01-10")),
        ("o1", "c1", "shipped", at("2023-01-05 10:00"), at("2023-01-05 11:00"), at("2023-01-06"), None, at("2023-01-10")),
        ("o2", "c2", "canceled", at("2023-02-01 23:59"), None, None, None, at("2023-02-20")),
        ("o3", "gone", "delivered", at("2023-02-03 01:00"), None, None, at("2023-02-04 00:00"), at("2023-02-20")),
    ],
    "raw_customers": [("c1", "ana", "01037", "rio", "RJ"), ("c2", "ben", "20000", "bahia", "ba ")],
    "raw_order_items": [
        ("o1", 1, "p1", "s1", at("2023-01-07"), D("10.50"), D("2.00")),
        ("o1", 2, "p1", "s2", at("2023-01-07"), D("5.25"), D("0.00")),
        ("lost", 1, "p2", "s1", at("2023-01-07"), D("9.99"), D("1.00")),
    ],
    "raw_order_payments": [("o1", 1, "credit_card", 3, D("15.00")), ("o1", 2, "voucher", 1, D("2.75"))],
    "raw_order_reviews": [("r1", "o1", 5, None, None, at("2023-01-15"), None), ("r2", "o1", 2, None, "late", at("2023-01-16"), None)],
    "raw_products": [], "raw_sellers": [], "raw_geolocation": [], "raw_category_translation": [],
}


def folder_of(spark, tmp_path, rows=ROWS) -> str:
    for name, content in rows.items():
        spark.createDataFrame(content, RAW_SCHEMAS[name]).write.parquet(table_path(str(tmp_path), name))
    return str(tmp_path)


def test_order_fact_by_hand(spark, tmp_path):
    fact = build_order_fact(spark, folder_of(spark, tmp_path))
    columns = [
        "order_id", "order_key", "customer_unique_id", "customer_order_id", "order_status", "is_delivered", "is_canceled", "order_date",
        "item_count", "items_total", "freight_total", "order_total", "payment_total", "max_installments", "distinct_product_count",
        "distinct_seller_count", "review_score", "days_to_delivery", "delivery_delay_days", "is_delivered_late",
    ]
    o1 = (2, D("15.75"), D("2.00"), D("17.75"), D("17.75"), 3, 1, 2, D("3.50"))
    none = (0, D("0.00"), D("0.00"), D("0.00"), D("0.00"), None, None, None, None)
    k1, k2, k3 = (hashlib.md5(i.encode()).hexdigest() for i in ("o1", "o2", "o3"))
    assert sorted(map(tuple, fact.select(*columns).collect()), key=repr) == sorted([
        ("o1", k1, "ana", "c1", "delivered", True, False, dt.date(2023, 1, 5), *o1, 7, 2, True),
        ("o1", k1, "ana", "c1", "shipped", False, False, dt.date(2023, 1, 5), *o1, None, None, None),
        ("o2", k2, "ben", "c2", "canceled", False, True, dt.date(2023, 2, 1), *none, None, None, None),
        ("o3", k3, None, "gone", "delivered", True, False, dt.date(2023, 2, 3), *none, 1, -16, False),
    ], key=repr)
    once = Warehouse(spark, str(tmp_path)).order_fact_once
    assert sorted(map(tuple, once.select("order_id", "order_status").collect())) == [("o1", "delivered"), ("o2", "canceled"), ("o3", "delivered")]
    assert sorted(once.columns) == sorted(fact.columns)


def test_late_share_reads_orders_and_customers_only(spark, sf001):
    plan = datasets.late_delivery_by_state(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "raw_orders.parquet" in plan and "raw_customers.parquet" in plan
    assert not any(t in plan for t in ("raw_order_items", "raw_order_payments", "raw_order_reviews")), plan


def test_durations_ignore_clock_changes(spark):
    """New York's clocks went forward on 12 March 2023; local times differ by what the clock shows."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = [(at("2023-03-12 00:30"), at("2023-03-12 04:30:00.000001")), (at("2023-03-13"), at("2023-03-11 12:00")), (None, at("2023-03-13"))]
        gaps = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
        hour = 3_600_000_000
        assert [r[0] for r in gaps.select(micros_between("a", "b")).collect()] == [4 * hour + 1, -36 * hour, None]
        newest = quality.freshness(gaps, "a", at("2023-03-14"), 24, 72).first()
        assert (newest["newest"], newest["age_hours"], newest["status"]) == (at("2023-03-13"), 24, "pass")
        newest = quality.freshness(gaps.where("a < '2023-03-13'"), "a", at("2023-03-12 03:29"), 24, 72).first()
        assert newest["age_hours"] == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_customer_dimension_by_hand(spark):
    """A move, a person who leaves and returns, and one without orders."""
    from emporium.plans import marts

    history = spark.createDataFrame([
        ("ana", "Rio", "RJ", "1", at("2022-01-01"), at("2023-01-01")),
        ("ana", "Natal", "RN", "2", at("2023-01-01"), None),
        ("ben", "Belo", "MG", "3", at("2022-01-01"), at("2022-06-01")),
        ("ben", "Belo", "MG", "3", at("2023-01-01"), None),
        ("eva", None, "SP", None, at("2023-01-01"), None),
    ], "customer_unique_id string, customer_city string, customer_state string, customer_zip_prefix string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    customers = spark.createDataFrame([("c1", "ana"), ("c2", "ana"), ("c3", "ben"), ("c4", "eva")], "customer_id string, customer_unique_id string")
    orders = spark.createDataFrame([
        ("o1", "c1", at("2021-05-05 23:00")), ("o1", "c1", at("2021-05-05 23:00")), ("o2", "c2", at("2023-02-01")), ("o3", "c3", None), ("o4", "nobody", at("2023-01-01")),
    ], "order_id string, customer_id string, purchased_at timestamp_ntz")
    got = marts.dim_customers(history, customers, orders)
    assert got.select("customer_key").distinct().count() == 5
    figures = {"ana": (2, dt.date(2021, 5, 5), dt.date(2023, 2, 1)), "ben": (1, None, None), "eva": (None, None, None)}
    expected = [
        (r.customer_unique_id, r.customer_city, r.valid_from, r.valid_to, r.valid_to is None, *figures[r.customer_unique_id]) for r in history.collect()
    ]
    columns = ["customer_unique_id", "customer_city", "valid_from", "valid_to", "is_current", "lifetime_orders", "first_order_date", "last_order_date"]
    assert sorted(map(tuple, got.select(*columns).collect()), key=repr) == sorted(expected, key=repr)
