"""Small hand-built inputs with hand-worked answers for the column functions and operators.

All ids, names and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import decimal
import hashlib

import pytest
from pyspark.sql import functions as F

from emporium.functions import columns as C
from emporium.operators import history as H
from emporium.operators import quality as Q
from emporium.operators.relational import narrowed, packed, unpacked
from emporium.plans import marts, staging, warehouse
from emporium.sources.raw import RAW_SCHEMAS

D = decimal.Decimal
T0 = dt.datetime(2023, 1, 1)


def raw(spark, table, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[table])


def one(spark, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}")


def value_of(df, column):
    return df.select(column).first()[0]


# ------------------------------------------------------------ column functions


@pytest.mark.parametrize(
    "text, expected",
    [("  a ", "a"), ("  ", None), (None, None), ("\t", "\t")],
)
def test_clean_text(spark, text, expected):
    assert value_of(one(spark, text).select(C.clean_text("v").alias("r")), "r") == expected


@pytest.mark.parametrize(
    "text, expected",
    [(" NEW YORK ", "New york"), ("home_garden", "Home_garden"), ("", None)],
)
def test_clean_title_is_sentence_case(spark, text, expected):
    assert value_of(one(spark, text).select(C.clean_title("v").alias("r")), "r") == expected


@pytest.mark.parametrize("text, expected", [(" sp ", "SP"), (" ", "")])
def test_normalize_code_keeps_empty(spark, text, expected):
    assert value_of(one(spark, text).select(C.normalize_code("v", "upper").alias("r")), "r") == expected


def test_surrogate_key(spark):
    df = spark.createDataFrame([("a", 1, None, "")], "s string, n int, x string, e string")
    row = df.select(
        C.surrogate_key("s", "n").alias("k1"),
        C.surrogate_key("s", "x").alias("k_null"),
        C.surrogate_key("s", "e").alias("k_empty"),
    ).first()
    assert row["k1"] == hashlib.md5(b"a-1").hexdigest()
    assert row["k_null"] != row["k_empty"]


def test_days_between_counts_midnights(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 1, 1, 23, 59), dt.datetime(2023, 1, 2, 0, 1))], "a timestamp_ntz, b timestamp_ntz")
    assert value_of(df.select(C.days_between("a", "b").alias("d")), "d") == 1


def test_late_flag_three_values(spark):
    promised = dt.datetime(2023, 3, 1)
    df = spark.createDataFrame(
        [("same_day", dt.datetime(2023, 3, 1, 10), promised), ("none", None, promised), ("no_promise", promised, None)],
        "k string, actual timestamp_ntz, promised timestamp_ntz",
    )
    got = {
        r["k"]: (r["late"], r["delay"])
        for r in df.select("k", C.late_flag("actual", "promised").alias("late"), C.days_between("promised", "actual").alias("delay")).collect()
    }
    assert got["same_day"] == (True, 0)
    assert got["none"][0] is None
    assert got["no_promise"][0] is False


# ------------------------------------------------------------ order fact


def _orders(spark, rows):
    return staging.stg_orders(raw(spark, "raw_orders", rows))


def test_order_fact_totals_and_empty_orders(spark):
    orders = _orders(
        spark,
        [
            ("o1", "c1", "delivered", T0, T0, T0, T0, T0),
            ("o2", "c2", "created", T0, None, None, None, T0),
        ],
    )
    customers = staging.stg_customers(raw(spark, "raw_customers", [("c1", "p1", "01000", "x", "SP"), ("c2", "p2", "02000", "y", "RJ")]))
    items = staging.stg_order_items(
        raw(spark, "raw_order_items", [("o1", 1, "pr1", "s1", T0, D("10.00"), D("1.00")), ("o1", 2, "pr2", "s1", T0, D("20.00"), D("1.00"))])
    )
    payments = staging.stg_order_payments(
        raw(spark, "raw_order_payments", [("o1", 1, "credit_card", 3, D("16.00")), ("o1", 2, "voucher", 1, D("16.00"))])
    )
    reviews = staging.stg_order_reviews(
        raw(
            spark,
            "raw_order_reviews",
            [(f"r{i}", "o1", s, None, None, T0, T0) for i, s in enumerate((4, 5, 5))],
        )
    )
    fact = {r["order_id"]: r for r in marts.fct_orders(orders, customers, items, payments, reviews).collect()}
    assert len(fact) == 2
    o1, o2 = fact["o1"], fact["o2"]
    assert o1["order_total"] == D("32.00")
    assert o1["item_count"] == 2
    assert o1["payment_total"] == D("32.00")
    assert float(o1["review_score"]) == pytest.approx(4.67)
    assert o2["item_count"] == 0
    assert o2["order_total"] == D("0.00")
    assert o2["distinct_product_count"] is None
    assert o2["max_installments"] is None
    assert o2["review_score"] is None


# ------------------------------------------------------------ history


def _hist_rows(df):
    rows = [(r["k"], r["city"], r[H.VALID_FROM], r[H.VALID_TO]) for r in df.collect()]
    return sorted(rows, key=lambda t: tuple("" if v is None else str(v) for v in t))


def test_snapshot_null_city_changes_and_leave_return(spark):
    schema = "k string, city string"
    t1, t2, t3 = dt.datetime(2023, 1, 1), dt.datetime(2023, 2, 1), dt.datetime(2023, 3, 1)
    run1 = spark.createDataFrame([("a", None), ("b", None), ("c", "x")], schema)
    run2 = spark.createDataFrame([("a", "rio"), ("b", None)], schema)
    run3 = spark.createDataFrame([("a", "rio"), ("b", None), ("c", "x")], schema)
    h1 = H.snapshot(None, run1, ["k"], ["city"], t1)
    h2 = H.snapshot(h1, run2, ["k"], ["city"], t2)
    h3 = H.snapshot(h2, run3, ["k"], ["city"], t3)
    assert _hist_rows(h3) == [
        ("a", None, t1, t2),
        ("a", "rio", t2, None),
        ("b", None, t1, None),
        ("c", "x", t1, t2),
        ("c", "x", t3, None),
    ]
    assert H.integrity_violations(h3, ["k"]).count() == 0


def test_point_in_time_join_boundaries(spark):
    t1, t2 = dt.datetime(2023, 1, 1), dt.datetime(2023, 2, 1)
    history = spark.createDataFrame(
        [("a", "old", t1, t2), ("a", "new", t2, None)],
        f"k string, city string, {H.VALID_FROM} timestamp_ntz, {H.VALID_TO} timestamp_ntz",
    )
    facts = spark.createDataFrame(
        [("at_change", "a", t2), ("before_first", "a", dt.datetime(2022, 12, 31))], "f string, k string, ts timestamp_ntz"
    )
    got = {r["f"]: r["_h_city"] for r in H.point_in_time_join(facts, history, "k", "ts").collect()}
    assert got == {"at_change": "new"}


def test_integrity_violations_find_planted_faults(spark):
    t1, t2, t3 = dt.datetime(2023, 1, 1), dt.datetime(2023, 2, 1), dt.datetime(2023, 3, 1)
    history = spark.createDataFrame(
        [
            ("two_open", t1, None), ("two_open", t2, None),
            ("overlap", t1, t3), ("overlap", t2, t3),
            ("backwards", t2, t1),
            ("fine", t1, t2), ("fine", t2, None),
        ],
        f"k string, {H.VALID_FROM} timestamp_ntz, {H.VALID_TO} timestamp_ntz",
    )
    got = {(r["k"], r["issue"]) for r in H.integrity_violations(history, ["k"]).collect()}
    assert ("two_open", "two_open_versions") in got
    assert ("overlap", "overlap") in got
    assert ("backwards", "empty_interval") in got
    assert not any(k == "fine" for k, _ in got)


# ------------------------------------------------------------ checks with planted violations


def test_unique_ignores_nulls_but_combination_groups_them(spark):
    df = spark.createDataFrame([(None, None), (None, None), ("a", "x")], "k string, j string")
    assert Q.unique_violations(df, "k").count() == 0
    assert Q.combination_violations(df, ["k", "j"]).count() == 1


def test_null_passes_values_relationships_and_range(spark):
    child = spark.createDataFrame([(None, None), ("p9", -1)], "ref string, amount int")
    parent = spark.createDataFrame([("p1",)], "id string")
    assert Q.accepted_values_violations(child, "ref", ["p1"]).count() == 1
    assert Q.relationship_violations(child, "ref", parent, "id").count() == 1
    assert Q.range_violations(child, "amount", min_value=0).count() == 1


def test_not_future_at_midnight(spark):
    today = dt.date(2024, 1, 2)
    df = spark.createDataFrame(
        [("ok", dt.datetime(2024, 1, 2, 0, 0, 0)), ("late", dt.datetime(2024, 1, 2, 0, 0, 1))], "order_id string, purchased_at timestamp_ntz"
    )
    got = [r["order_id"] for r in Q.not_future_violations(df, "purchased_at", today, ["order_id"]).collect()]
    assert got == ["late"]


def test_totals_tolerance_of_one_cent(spark):
    parent = spark.createDataFrame([("a", D("10.01")), ("b", D("10.02"))], "order_id string, total decimal(38,2)")
    child = spark.createDataFrame([("a", D("10.00")), ("b", D("10.00"))], "order_id string, price decimal(10,2)")
    got = [r["order_id"] for r in Q.totals_disagree(parent, child, "order_id", "total", "price").collect()]
    assert got == ["b"]


def test_row_count_difference_only_when_counts_differ(spark):
    a = spark.range(3)
    assert Q.row_count_difference(a, spark.range(3), ("s", "t")).count() == 0
    row = Q.row_count_difference(a, spark.range(2), ("s", "t")).first()
    assert (row["s"], row["t"], row["difference"]) == (3, 2, 1)


def test_packed_text_is_equal_only_where_the_text_is(spark):
    texts = ["", "0", "00", "01", "0100", "ab", "AB", "ab\n", "abc", "«", "\x00", "\x01", "\x00ab", "ab" * 16, "é" * 16, None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", C.packed_text("t").alias("p"))
    packed = {r["t"]: r["p"] for r in df.collect()}
    assert packed[None] is None and len({bytes(p) for p in packed.values() if p is not None}) == len(texts) - 1
    assert len(packed["ab" * 16]) == 17


def test_unpacked_text_is_the_text_again(spark):
    texts = ["", "0", "01", "0100", "ab", "AB", "ab\n", "abc", "«", "\x00", "\x01ab", "0f" * 16, "é" * 16, None]
    df = packed(spark.createDataFrame([(t,) for t in texts], "t string"), "t")
    assert dict(df.dtypes) == {"t": "binary"} and packed(df, "t").schema == df.schema
    assert [r["t"] for r in unpacked(df, "t").collect()] == texts


def test_narrowed_rows_hold_every_row_of_a_present_key(spark):
    rows = spark.range(20_000).select(F.md5((F.col("id") % 10_000).cast("string")).alias("k"), "id")
    rows = rows.unionByName(spark.createDataFrame([(None, -1)], "k string, id long"))
    kept = {r["id"] for r in narrowed(rows, "k", rows.where("id < 100")).collect()}
    assert kept >= {-1, *range(100), *range(10_000, 10_100)} and len(kept) < 300
    assert [r["id"] for r in narrowed(rows, "k", rows.where("id < -1")).collect()] == [-1]


def test_joins_of_facts_move_packed_ids(spark, sf001):
    w = warehouse.Warehouse(spark, sf001)
    for fact in (w.fct_orders, w.fct_order_items, w.fct_payments):
        plan = fact._jdf.queryExecution().optimizedPlan().toString()
        assert "unhex(" in plan[plan.index("Join"):], plan


def test_a_partial_history_run_leaves_other_people_alone(spark):
    schema = "person string, city string"
    first = H.snapshot(None, spark.createDataFrame([("a", "x"), ("b", "x"), (None, "x")], schema), ["person"], ["city"], T0)
    later = T0 + dt.timedelta(days=1)
    run = lambda rows, partial: sorted(map(str, H.snapshot(
        first, spark.createDataFrame(rows, schema), ["person"], ["city"], later, partial).collect()))
    assert run([("a", "y"), (None, "x")], True) == run([("a", "y"), ("b", "x"), (None, "x")], False)


def test_a_line_of_an_order_is_sent_once(spark):
    lines = [("o1", "p1", "s1", 1), ("o1", "p2", "s1", 2), ("o1", "p2", None, 3), ("o2", None, None, 4), (None, "p1", "s1", 5)]
    items = spark.createDataFrame(lines, "order_id string, product_id string, seller_id string, item_price int")
    rollup = marts.item_rollup(items.withColumn("freight_value", F.lit(0)))
    got = {r["order_id"]: (r["item_count"], r["distinct_product_count"], r["distinct_seller_count"]) for r in rollup.collect()}
    assert got == {"o1": (3, 2, 1), "o2": (1, 0, 0), None: (1, 1, 1)}
    assert "Expand" not in rollup._jdf.queryExecution().executedPlan().toString()


def test_check_runner_reports_planted_failures(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), (None, 2)], "k string, n int")
    checks = [
        *Q.unique_and_not_null("t", "k"),
        Q.Check(Q.check_name("t", "not_null", "n"), "t", "not_null", ("n",), severity="warn"),
        Q.Check(Q.check_name("t", "accepted_range", "n"), "t", "accepted_range", ("n",), min_value=0),
    ]
    got = {r["check_name"]: (r["failures"], r["status"]) for r in Q.run_checks(checks, {"t": df}).collect()}
    assert got["t__unique__k"] == (1, "error")
    assert got["t__not_null__k"] == (1, "error")
    assert got["t__not_null__n"] == (1, "warn")
    assert got["t__accepted_range__n"] == (0, "pass")
    assert Q.has_errors(Q.run_checks(checks, {"t": df}))


def test_grouping_columns_stay_exact(spark):
    df = spark.createDataFrame([(D("0.10"),), (D("0.20"),)], "v decimal(10,2)")
    assert value_of(df.agg(C.money_total("v").alias("s")), "s") == D("0.30")
    assert value_of(df.select(F.lit(1).alias("x")).agg(F.count("x").alias("n")), "n") == 2
