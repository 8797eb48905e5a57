"""Staging layer: one cleaned, renamed and typed view per raw source.

Staging never deduplicates or drops rows (except the geolocation rollup, whose
purpose is to collapse many points into one row per zip prefix).  Each function
is a projection, so Catalyst fuses it into whatever reads it and pushes filters
and column pruning through it down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.columns import clean_text, clean_title, normalize_code


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    """Customer rows with the city in sentence case and the state trimmed and upper-cased."""
    return raw_customers.select(
        F.col("customer_id"),
        F.col("customer_unique_id"),
        F.col("customer_zip_code_prefix").cast("string").alias("customer_zip_prefix"),
        clean_title("customer_city").alias("customer_city"),
        normalize_code("customer_state", "upper").alias("customer_state"),
    )


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    """Orders with a trimmed lower-case status and the five lifecycle timestamps renamed."""
    return raw_orders.select(
        F.col("order_id"),
        F.col("customer_id"),
        normalize_code("order_status", "lower").alias("order_status"),
        F.col("order_purchase_timestamp").cast("timestamp_ntz").alias("purchased_at"),
        F.col("order_approved_at").cast("timestamp_ntz").alias("approved_at"),
        F.col("order_delivered_carrier_date").cast("timestamp_ntz").alias("shipped_at"),
        F.col("order_delivered_customer_date").cast("timestamp_ntz").alias("delivered_at"),
        F.col("order_estimated_delivery_date").cast("timestamp_ntz").alias("estimated_delivery_at"),
    )


def stg_order_items(raw_order_items: DataFrame) -> DataFrame:
    """Item lines with typed line number, shipping limit and money.

    The casts run in ANSI mode, so a value that does not fit fails the job
    instead of silently becoming NULL.
    """
    return raw_order_items.select(
        F.col("order_id"),
        F.col("order_item_id").cast("int").alias("order_item_number"),
        F.col("product_id"),
        F.col("seller_id"),
        F.col("shipping_limit_date").cast("timestamp_ntz").alias("shipping_limit_at"),
        F.col("price").cast("decimal(10,2)").alias("item_price"),
        F.col("freight_value").cast("decimal(10,2)").alias("freight_value"),
    )


def stg_order_payments(raw_order_payments: DataFrame) -> DataFrame:
    """Payments with a trimmed lower-case type; unknown types are kept as they are."""
    return raw_order_payments.select(
        F.col("order_id"),
        F.col("payment_sequential").cast("int").alias("payment_sequence"),
        normalize_code("payment_type", "lower").alias("payment_type"),
        F.col("payment_installments").cast("int").alias("payment_installments"),
        F.col("payment_value").cast("decimal(10,2)").alias("payment_value"),
    )


def stg_order_reviews(raw_order_reviews: DataFrame) -> DataFrame:
    """Reviews with typed score and times; blank titles and messages become NULL.

    Review ids are not unique and are not deduplicated here.
    """
    return raw_order_reviews.select(
        F.col("review_id"),
        F.col("order_id"),
        F.col("review_score").cast("int").alias("review_score"),
        clean_text("review_comment_title").alias("review_title"),
        clean_text("review_comment_message").alias("review_message"),
        F.col("review_creation_date").cast("timestamp_ntz").alias("review_created_at"),
        F.col("review_answer_timestamp").cast("timestamp_ntz").alias("review_answered_at"),
    )


def stg_products(raw_products: DataFrame) -> DataFrame:
    """Products with a cleaned Portuguese category and the seven measures renamed."""
    return raw_products.select(
        F.col("product_id"),
        clean_text("product_category_name").alias("product_category_pt"),
        F.col("product_name_lenght").cast("int").alias("product_name_length"),
        F.col("product_description_lenght").cast("int").alias("product_description_length"),
        F.col("product_photos_qty").cast("int").alias("product_photo_count"),
        F.col("product_weight_g").cast("int").alias("product_weight_grams"),
        F.col("product_length_cm").cast("int").alias("product_length_cm"),
        F.col("product_height_cm").cast("int").alias("product_height_cm"),
        F.col("product_width_cm").cast("int").alias("product_width_cm"),
    )


def stg_sellers(raw_sellers: DataFrame) -> DataFrame:
    """Sellers with the same address cleaning as customers."""
    return raw_sellers.select(
        F.col("seller_id"),
        F.col("seller_zip_code_prefix").cast("string").alias("seller_zip_prefix"),
        clean_title("seller_city").alias("seller_city"),
        normalize_code("seller_state", "upper").alias("seller_state"),
    )


def stg_category_translation(raw_category_translation: DataFrame) -> DataFrame:
    """Portuguese category trimmed (case kept); English name in sentence case, underscores kept."""
    return raw_category_translation.select(
        clean_text("product_category_name").alias("product_category_pt"),
        clean_title("product_category_name_english").alias("product_category_en"),
    )


def stg_geolocation(raw_geolocation: DataFrame) -> DataFrame:
    """One row per zip prefix: mean coordinates and the smallest cleaned city and state.

    Collapsing the points first keeps every later join on zip one-to-one.  The
    city and state minimums are taken independently, so they may come from
    different points.  The aggregate is partial (map-side) before the shuffle,
    so a zip with very many points costs no more than a small one.
    """
    return (
        raw_geolocation.select(
            F.col("geolocation_zip_code_prefix").cast("string").alias("zip_prefix"),
            F.col("geolocation_lat").cast("double").alias("lat"),
            F.col("geolocation_lng").cast("double").alias("lng"),
            clean_title("geolocation_city").alias("city"),
            normalize_code("geolocation_state", "upper").alias("state"),
        )
        .groupBy("zip_prefix")
        .agg(
            F.avg("lat").alias("latitude"),
            F.avg("lng").alias("longitude"),
            F.min("city").alias("city"),
            F.min("state").alias("state"),
        )
    )
