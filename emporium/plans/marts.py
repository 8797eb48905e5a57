"""Intermediate rollups and the star schema: three facts and four dimensions.

Grain rule: each measure lives only at the grain where it can be summed (order,
item line or payment).  Child tables are aggregated to the order before they
meet the order, so joins never fan out measures.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.columns import (
    days_between,
    key_timestamp,
    late_flag,
    money_total,
    packed_text,
    surrogate_key,
)
from emporium.operators.relational import count_not_null, keep_max_per_key, packed, unpacked

TOTAL = "decimal(38,2)"

LIFECYCLE = ["purchased_at", "approved_at", "shipped_at", "delivered_at", "estimated_delivery_at"]


def one_row_per_order(rows: DataFrame, timestamps: list[str] = LIFECYCLE) -> DataFrame:
    """Drop exact repeats, then keep per order_id the most complete row.

    Most complete means the most non-NULL lifecycle timestamps, then the greatest
    order_status by code point; the remaining columns settle what is left, so the
    choice is deterministic.  A partial aggregate does the choice, so an order
    with many rows costs no more than one with few.
    """
    deduped = rows.dropDuplicates()
    return keep_max_per_key(
        deduped,
        ["order_id"],
        [count_not_null(timestamps), F.col("order_status")],
    )


# ---------------------------------------------------------------- rollups


def item_rollup(items: DataFrame) -> DataFrame:
    """Per order: line count, exact price and freight sums, distinct products and sellers.

    An order has few lines, so the sets of its products and sellers are small.  Counting two
    columns as distinct would send every line through the shuffle three times instead.
    """
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        money_total("item_price").alias("items_total"),
        money_total("freight_value").alias("freight_total"),
        F.size(F.collect_set(packed_text("product_id"))).cast("bigint").alias("distinct_product_count"),
        F.size(F.collect_set(packed_text("seller_id"))).cast("bigint").alias("distinct_seller_count"),
    )


def payment_rollup(payments: DataFrame) -> DataFrame:
    """Per order: payment rows, exact value sum and the largest installment count."""
    return payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_count"),
        money_total("payment_value").alias("payment_total"),
        F.max("payment_installments").cast("int").alias("max_installments"),
    )


def review_rollup(reviews: DataFrame) -> DataFrame:
    """Per order: mean of non-NULL scores (exact, rounded half away from zero) and review rows."""
    score_sum = F.sum("review_score").cast("decimal(18,0)")
    score_n = F.count("review_score").cast("decimal(18,0)")
    return reviews.groupBy("order_id").agg(
        F.round(F.try_divide(score_sum, score_n), 2).cast("decimal(3,2)").alias("review_score"),
        F.count(F.lit(1)).alias("review_count"),
    )


ORDER_TOTALS_COLUMNS = [
    "order_id",
    "item_count",
    "items_total",
    "freight_total",
    "distinct_product_count",
    "distinct_seller_count",
    "payment_count",
    "payment_total",
    "max_installments",
    "review_score",
    "review_count",
]


def order_totals(items: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per order id found in any child table, with that child's rollup.

    The three rollups are each hash-partitioned on order_id, so the first full
    outer join needs no extra shuffle; a side with no rows for the order leaves
    its columns NULL.
    """
    joined = (
        item_rollup(items)
        .join(payment_rollup(payments), "order_id", "full")
        .join(review_rollup(reviews), "order_id", "full")
    )
    return joined.select(*ORDER_TOTALS_COLUMNS)


def order_items_enriched(items: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Every staged item line plus its English category, 'Unknown' when any lookup fails.

    Products are unique on product_id and the translation on its Portuguese name,
    so no line is lost or repeated.  The translation is a fixed, small table and is
    broadcast after a size check; products grow with the business and are joined
    by shuffle (or by adaptive broadcast when they turn out small).
    """
    category = products.select(
        F.col("product_id").alias("_pid"), F.col("product_category_pt").alias("_pt")
    ).join(
        translation.select(F.col("product_category_pt").alias("_tpt"), F.col("product_category_en").alias("_en")),
        F.col("_pt") == F.col("_tpt"),
        "left",
    ).select("_pid", "_en")
    ids = ("order_id", "product_id", "seller_id")
    joined = packed(items, *ids).join(packed(category, "_pid"), F.col("product_id") == F.col("_pid"), "left")
    return unpacked(joined, *ids).select(
        *items.columns,
        F.coalesce(F.col("_en"), F.lit("Unknown")).alias("product_category"),
    )


# ---------------------------------------------------------------- facts

FCT_ORDERS_COLUMNS = [
    "order_id",
    "order_key",
    "customer_unique_id",
    "customer_order_id",
    "order_status",
    "is_delivered",
    "is_canceled",
    "purchased_at",
    "approved_at",
    "shipped_at",
    "delivered_at",
    "estimated_delivery_at",
    "order_date",
    "item_count",
    "items_total",
    "freight_total",
    "order_total",
    "payment_total",
    "max_installments",
    "distinct_product_count",
    "distinct_seller_count",
    "review_score",
    "days_to_delivery",
    "delivery_delay_days",
    "is_delivered_late",
]


def fct_orders(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """The order fact: one row per staged order row with person, flags, totals and delivery measures.

    The orders meet their customers first, while their rows are short.  Each child
    rollup is then left-joined on order_id; the rollups and the orders are all
    partitioned on order_id, so the three joins share one shuffle of the orders.  Nothing is deduplicated: a repeated order row or a
    repeated customer row repeats fact rows, which the checks then report.
    Callers that refresh only some orders pass children already narrowed to
    those orders (a semi-join), so only the batch's children are aggregated.
    """
    zero_long = F.lit(0).cast("bigint")
    zero_total = F.lit(0).cast(TOTAL)
    c = packed(customers.select(F.col("customer_id").alias("_cid"), "customer_unique_id"), "_cid", "customer_unique_id")
    o = (
        packed(orders, "order_id", "customer_id").join(c, F.col("customer_id") == F.col("_cid"), "left")
        .join(item_rollup(packed(items, "order_id")), "order_id", "left")
        .join(payment_rollup(packed(payments, "order_id")), "order_id", "left")
        .join(review_rollup(packed(reviews, "order_id")), "order_id", "left")
    )
    o = unpacked(o, "order_id", "customer_id", "customer_unique_id")
    items_total = F.coalesce(F.col("items_total"), zero_total)
    freight_total = F.coalesce(F.col("freight_total"), zero_total)
    return o.select(
        F.col("order_id"),
        surrogate_key("order_id").alias("order_key"),
        F.col("customer_unique_id"),
        F.col("customer_id").alias("customer_order_id"),
        F.col("order_status"),
        (F.col("order_status") == "delivered").alias("is_delivered"),
        (F.col("order_status") == "canceled").alias("is_canceled"),
        "purchased_at",
        "approved_at",
        "shipped_at",
        "delivered_at",
        "estimated_delivery_at",
        F.col("purchased_at").cast("date").alias("order_date"),
        F.coalesce(F.col("item_count"), zero_long).alias("item_count"),
        items_total.alias("items_total"),
        freight_total.alias("freight_total"),
        (items_total + freight_total).cast(TOTAL).alias("order_total"),
        F.coalesce(F.col("payment_total"), zero_total).alias("payment_total"),
        F.col("max_installments"),
        F.col("distinct_product_count"),
        F.col("distinct_seller_count"),
        F.col("review_score"),
        days_between("purchased_at", "delivered_at").alias("days_to_delivery"),
        days_between("estimated_delivery_at", "delivered_at").alias("delivery_delay_days"),
        late_flag("delivered_at", "estimated_delivery_at").alias("is_delivered_late"),
    )


def fct_order_items(enriched_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Item-line fact: enriched lines inner-joined to their order's status and date."""
    ids = ("order_id", "product_id", "seller_id")
    o = packed(orders.select("order_id", "order_status", "purchased_at"), "order_id")
    return unpacked(packed(enriched_items, *ids).join(o, "order_id"), *ids).select(
        surrogate_key("order_id", "order_item_number").alias("order_item_key"),
        "order_id",
        "order_item_number",
        "product_id",
        "seller_id",
        "product_category",
        "order_status",
        "purchased_at",
        F.col("purchased_at").cast("date").alias("order_date"),
        "item_price",
        "freight_value",
        (F.col("item_price") + F.col("freight_value")).cast("decimal(11,2)").alias("item_total"),
        "shipping_limit_at",
    )


def fct_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payment fact: payments inner-joined to their order's status and date."""
    o = packed(orders.select("order_id", "order_status", "purchased_at"), "order_id")
    return unpacked(packed(payments, "order_id").join(o, "order_id"), "order_id").select(
        surrogate_key("order_id", "payment_sequence").alias("payment_key"),
        "order_id",
        "payment_sequence",
        "payment_type",
        "payment_installments",
        "payment_value",
        (F.col("payment_installments") > 1).alias("is_installment_payment"),
        "order_status",
        F.col("purchased_at").cast("date").alias("order_date"),
    )


# ---------------------------------------------------------------- dimensions


def dim_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """One row per product with its English category ('Unknown' when missing) and volume."""
    t = translation.select(F.col("product_category_pt").alias("_tpt"), F.col("product_category_en").alias("_en"))
    j = products.join(t, products["product_category_pt"] == t["_tpt"], "left")
    return j.select(
        surrogate_key("product_id").alias("product_key"),
        "product_id",
        F.coalesce(F.col("_en"), F.lit("Unknown")).alias("product_category"),
        "product_category_pt",
        "product_weight_grams",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
        (F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm"))
        .cast("int")
        .alias("product_volume_cm3"),
        "product_photo_count",
        "product_name_length",
        "product_description_length",
    )


def dim_sellers(sellers: DataFrame, items: DataFrame) -> DataFrame:
    """One row per seller with distinct orders, item lines sold and revenue excluding freight.

    Lines are aggregated per seller before meeting the seller table.  The
    aggregate is partial on the map side, so one seller holding a large share of
    all lines does not overload a single task.
    """
    sales = packed(items, "order_id", "seller_id").groupBy(F.col("seller_id").alias("_sid")).agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count(F.lit(1)).alias("total_items_sold"),
        money_total("item_price").alias("lifetime_revenue"),
    )
    j = sellers.join(unpacked(sales, "_sid"), F.col("seller_id") == F.col("_sid"), "left")
    return j.select(
        surrogate_key("seller_id").alias("seller_key"),
        "seller_id",
        "seller_city",
        "seller_state",
        "seller_zip_prefix",
        F.coalesce(F.col("total_orders"), F.lit(0).cast("bigint")).alias("total_orders"),
        F.coalesce(F.col("total_items_sold"), F.lit(0).cast("bigint")).alias("total_items_sold"),
        F.coalesce(F.col("lifetime_revenue"), F.lit(0).cast(TOTAL)).alias("lifetime_revenue"),
    )


def dim_date(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` up to but excluding ``end``, with 15 calendar columns.

    Weeks are ISO weeks and day_of_week counts Sunday as 0.
    """
    n_days = (end - start).days
    days = spark.range(max(n_days, 0)).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("d")
    )
    dow = (F.dayofweek("d") - 1).cast("int")
    return days.select(
        F.col("d").alias("date_key"),
        F.col("d").alias("full_date"),
        F.year("d").alias("year"),
        F.quarter("d").alias("quarter"),
        F.month("d").alias("month_number"),
        F.date_format("d", "MMMM").alias("month_name"),
        F.date_format("d", "MMM").alias("month_short"),
        F.weekofyear("d").alias("week_of_year"),
        F.dayofmonth("d").alias("day_of_month"),
        dow.alias("day_of_week"),
        F.date_format("d", "EEEE").alias("day_name"),
        dow.isin(0, 6).alias("is_weekend"),
        F.trunc("d", "month").alias("month_start_date"),
        F.last_day("d").alias("month_end_date"),
        F.date_format("d", "yyyy-MM").alias("year_month"),
    )


def person_order_figures(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per person, whose id stays packed: distinct orders and the dates of the first and last purchase.

    Canceled orders and any purchase time count, as in the lifetime figures of the
    customer dimension.
    """
    c = packed(customers.select("customer_id", "customer_unique_id"), "customer_id", "customer_unique_id")
    j = c.join(packed(orders.select("customer_id", "order_id", "purchased_at"), "customer_id", "order_id"), "customer_id")
    return j.groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("lifetime_orders"),
        F.min("purchased_at").cast("date").alias("first_order_date"),
        F.max("purchased_at").cast("date").alias("last_order_date"),
    )


def dim_customers(history: DataFrame, customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per customer history version with the person's lifetime order figures.

    The figures repeat on every version of a person; sum them over current rows only.
    """
    figures = person_order_figures(customers, orders).withColumnRenamed("customer_unique_id", "_uid")
    j = packed(history, "customer_unique_id").join(figures, F.col("customer_unique_id") == F.col("_uid"), "left")
    return unpacked(j, "customer_unique_id").select(
        surrogate_key("customer_unique_id", key_timestamp("valid_from")).alias("customer_key"),
        "customer_unique_id",
        "customer_city",
        "customer_state",
        "customer_zip_prefix",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "lifetime_orders",
        "first_order_date",
        "last_order_date",
    )
