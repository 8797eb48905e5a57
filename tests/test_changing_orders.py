"""Repairs, quarantine, order changes, baskets, review words and forecasts on small tables.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import itertools
import random
import re
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from emporium.operators.quality import has_errors, run_checks
from emporium.plans import checks, forecast, order_changes, reports
from emporium.plans.warehouse import Warehouse
from emporium.sources.raw import ORDER_CHANGES_SCHEMA
from emporium.sources.store import new_work_location
from tests.conftest import data_dir
from tests.test_order_fact import at, folder_of

D = decimal.Decimal


def rows_of(df, *columns):
    return sorted(map(tuple, (df.select(*columns) if columns else df).collect()), key=repr)


def _change(i, arrived, order, status):
    day = lambda n: at("2024-02-01") + dt.timedelta(hours=6 * n)
    return (i, day(arrived), order, "c1", status, at("2023-12-01"), None, None, None, at("2023-12-20"))


def test_status_history_is_the_same_in_any_order(spark):
    rng = random.Random(8)
    changes = [_change(i, rng.randrange(12), f"{rng.randrange(9):02x}", rng.choice([" Shipped", "shipped", "created"])) for i in range(70)]
    expected = []
    for order in {c[2] for c in changes}:
        shown = []
        for moment in sorted({c[1] for c in changes if c[2] == order}):
            status = max(c for c in changes if c[2] == order and c[1] <= moment)[4].strip().lower()
            if not shown or shown[-1][1] != status:
                shown.append([order, status, moment, None])
        for version, following in zip(shown, shown[1:]):
            version[3] = following[2]
        expected += map(tuple, shown)
    for batches in (1, 3):
        rng.shuffle(changes)
        history = order_changes.StatusHistory(spark, new_work_location(spark, "status"))
        for k in range(batches):
            history.extend(spark.createDataFrame(changes[k::batches] + changes[:5], ORDER_CHANGES_SCHEMA))
        assert rows_of(history.read()) == sorted(expected, key=repr)


def test_changed_warehouse_equals_a_full_build(spark, tmp_path):
    loaded = Warehouse(spark, folder_of(spark, tmp_path))
    calendar = (dt.date(2023, 1, 1), dt.date(2023, 1, 3))
    target = order_changes.ChangedWarehouse(loaded, new_work_location(spark, "changed"), calendar)
    target.build(at("2024-01-01"))
    changes = spark.createDataFrame([
        _change(3, 1, "o1", "canceled"), _change(2, 5, "o1", "created"), _change(4, 9, "new", "created"), _change(4, 9, "new", "created")
    ], ORDER_CHANGES_SCHEMA)
    expected = [("o1", "canceled"), ("o2", "canceled"), ("o3", "delivered")]
    for as_of, more in ((at("2024-02-02"), []), (at("2024-02-03"), []), (at("2024-02-09"), [("new", "created")])):
        old_month = dict(target.table("fct_orders").manifest().entries)["2023-02"]
        target.apply(changes, as_of)
        assert rows_of(target.read("raw_orders"), "order_id", F.trim(F.lower("order_status"))) == sorted(expected + more)
        w = target.current()
        for name, full in {
            "fct_orders": w.fct_orders, "fct_order_items": w.fct_order_items, "fct_payments": w.fct_payments,
            "dim_customers": w.dim_customers(target.history.read()),
        }.items():
            assert rows_of(target.read(name), *full.columns) == rows_of(full), name
        assert dict(target.table("fct_orders").manifest().entries)["2023-02"] == old_month
    versions = {name: target.table(name).manifest().version for name in target.PARTS}
    target.apply(changes, as_of)
    assert versions == {name: target.table(name).manifest().version for name in target.PARTS}


def test_an_order_that_changes_hands_counts_for_its_new_customer_only(spark, tmp_path):
    loaded = Warehouse(spark, folder_of(spark, tmp_path))
    target = order_changes.ChangedWarehouse(loaded, new_work_location(spark, "moved"), (dt.date(2023, 1, 1), dt.date(2023, 1, 3)))
    target.build(at("2024-01-01"))
    before = rows_of(target.read("dim_customers"))
    ids = [r["order_id"] for r in loaded.stg_orders.where("customer_id <> 'c1'").select("order_id").distinct().collect()]
    target.apply(spark.createDataFrame([_change(i, 1, order, "shipped") for i, order in enumerate(ids)], ORDER_CHANGES_SCHEMA), at("2024-02-09"))
    full = target.current().dim_customers(target.history.read())
    assert ids and rows_of(target.read("dim_customers"), *full.columns) == rows_of(full) != before


def test_large_baskets_are_paired_in_parts(spark):
    rng = random.Random(2)
    lines = [(f"o{i}", f"p{rng.randrange(12)}") for i in range(20) for _ in range(rng.randrange(5))] + [("big", f"p{i}") for i in range(40)] + [("o1", None)]
    baskets = {}
    for order, product in lines:
        baskets.setdefault(order, set()).add(product)
    baskets = [b - {None} for b in baskets.values() if b - {None}]
    one, two = Counter(p for b in baskets for p in b), Counter(pair for b in baskets for pair in itertools.combinations(sorted(b), 2))
    expected = sorted(((a, b, n, one[a], one[b], n * len(baskets) / (one[a] * one[b])) for (a, b), n in two.items()), key=repr)
    for part in (3, 500):
        got = rows_of(reports.products_bought_together(spark.createDataFrame(lines, "order_id string, product_id string"), part))
        assert [r[:5] for r in got] == [r[:5] for r in expected]
        assert [r[5] for r in got] == pytest.approx([r[5] for r in expected])


def test_review_words_keep_accents_and_marks(spark):
    messages = [(1, "Não veio! NÃO, nao."), (5, "não veio"), (2, "́ok 12a3b x_y"), (4, "Ünïcode ДА да"), (None, "veio"), (1, None), (5, "não veio")]
    words = {}
    for score, text in set(messages):
        if score and text:
            kinds = "".join(unicodedata.category(c)[0] for c in text)
            for word in {text[m.start() : m.end()].lower() for m in re.finditer("L[LM]*", kinds)}:
                words.setdefault(word, []).append(score < 3)
    expected = sorted((w, len(low), sum(low), sum(low) / len(low), sum(low) / len(low) / (2 / 4)) for w, low in words.items())
    reviews = spark.createDataFrame(messages, "review_score int, review_message string")
    assert rows_of(reports.low_review_words(reviews)) == sorted(expected, key=repr)
    assert rows_of(reports.low_review_words(reviews.where("review_score > 2")), "lift") == [(None,)] * 4


def test_forecast_beats_the_last_month_and_ignores_later_ones(spark):
    sales = reports.monthly_revenue_by_category(Warehouse(spark, data_dir("sf0.1")).fct_order_items).cache()
    got = forecast.with_actual_lines(forecast.forecast_lines(sales, "2023-09"), sales).collect()
    last = {r.product_category: r.item_lines for r in sales.where("year_month = '2023-09'").collect()}
    assert len(got) == 3 * sales.where("year_month <= '2023-09'").select("product_category").distinct().count()
    assert sum(r.actual_lines for r in got) >= 3000 and all(r.forecast_lines >= 0 for r in got)
    error = sum(abs(r.forecast_lines - r.actual_lines) for r in got)
    repeated = sum(abs(last.get(r.product_category, 0) - r.actual_lines) for r in got)
    assert error < 0.9 * repeated, (error, repeated)
    later = sales.withColumn("item_lines", F.when(F.col("year_month") > "2023-09", 9999).otherwise(F.col("item_lines")))
    again = forecast.forecast_lines(later, "2023-09").collect()
    assert {(r[0], r[1]): round(r[2], 6) for r in again} == {(r.product_category, r.year_month): round(r.forecast_lines, 6) for r in got}


def test_forecast_of_few_months(spark):
    monthly = "product_category string, year_month string, item_lines long"
    one = spark.createDataFrame([("a", "2022-12", 4), ("b", "2023-01", 9)], monthly)
    assert rows_of(forecast.forecast_lines(one, "2022-12")) == [("a", f"2023-0{m}", 4.0) for m in (1, 2, 3)]
    assert forecast.forecast_lines(spark.createDataFrame([], monthly), "2022-12").count() == 0
