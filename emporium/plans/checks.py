"""The declared quality suites (source, staging, marts) and the finder reports.

The suites hold 13 source, 31 staging and 44 mart checks; ``check_report``
runs all 88.  The finder reports list the offending values or rows themselves,
for investigation after a check fails.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.operators import quality as Q
from emporium.operators.quality import Check, check_name, not_null, unique_and_not_null
from emporium.plans.warehouse import Warehouse

# Accepted order statuses, payment types and review scores.
ORDER_STATUSES = ("delivered", "shipped", "canceled", "unavailable", "invoiced", "processing", "created", "approved")
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")
REVIEW_SCORES = (1, 2, 3, 4, 5)

# The run day of the future-order check, and the freshness thresholds in hours.
FUTURE_CHECK_DAY = dt.date(2024, 6, 1)
FRESHNESS_WARN_HOURS = 24
FRESHNESS_ERROR_HOURS = 72

# The column that tells the age of each timestamped raw table.
FRESHNESS_COLUMNS = {
    "raw_orders": "order_purchase_timestamp",
    "raw_order_reviews": "review_creation_date",
    "raw_order_items": "shipping_limit_date",
}


def source_suite() -> list[Check]:
    """The 13 checks declared on the raw tables, before any cleaning."""
    return [
        *unique_and_not_null("raw_orders", "order_id"),
        *not_null("raw_orders", "customer_id"),
        Check(
            check_name("raw_orders", "accepted_values", "order_status"),
            "raw_orders",
            "accepted_values",
            ("order_status",),
            ORDER_STATUSES,
        ),
        *unique_and_not_null("raw_customers", "customer_id"),
        *not_null("raw_customers", "customer_unique_id"),
        *not_null("raw_order_items", "order_id", "product_id"),
        *unique_and_not_null("raw_products", "product_id"),
        *unique_and_not_null("raw_sellers", "seller_id"),
    ]


def _relationship(table: str, column: str, parent: str, field_name: str) -> Check:
    return Check(check_name(table, "relationships", column), table, "relationships", (column,), parent=(parent, field_name))


def _accepted(table: str, column: str, values: tuple) -> Check:
    return Check(check_name(table, "accepted_values", column), table, "accepted_values", (column,), values)


def _combination(table: str, *columns: str) -> Check:
    return Check(check_name(table, "unique_combination", *columns), table, "unique_combination", tuple(columns))


def _at_least_zero(table: str, column: str) -> Check:
    return Check(check_name(table, "accepted_range", column), table, "accepted_range", (column,), min_value=0)


def staging_suite() -> list[Check]:
    """The 31 checks declared on the staged tables."""
    return [
        *unique_and_not_null("stg_customers", "customer_id"),
        *unique_and_not_null("stg_orders", "order_id"),
        *unique_and_not_null("stg_products", "product_id"),
        *unique_and_not_null("stg_sellers", "seller_id"),
        *unique_and_not_null("stg_category_translation", "product_category_pt"),
        *unique_and_not_null("stg_geolocation", "zip_prefix"),
        *not_null("stg_customers", "customer_unique_id", "customer_state"),
        *not_null("stg_orders", "customer_id", "purchased_at"),
        *not_null("stg_order_items", "order_id", "product_id", "seller_id"),
        *not_null("stg_order_payments", "order_id"),
        *not_null("stg_order_reviews", "review_score"),
        _relationship("stg_orders", "customer_id", "stg_customers", "customer_id"),
        _relationship("stg_order_items", "order_id", "stg_orders", "order_id"),
        _relationship("stg_order_items", "product_id", "stg_products", "product_id"),
        _relationship("stg_order_items", "seller_id", "stg_sellers", "seller_id"),
        _accepted("stg_orders", "order_status", ORDER_STATUSES),
        _accepted("stg_order_payments", "payment_type", PAYMENT_TYPES),
        _accepted("stg_order_reviews", "review_score", REVIEW_SCORES),
        _combination("stg_order_items", "order_id", "order_item_number"),
        _combination("stg_order_payments", "order_id", "payment_sequence"),
        _at_least_zero("stg_order_items", "item_price"),
    ]


def delivered_without_date(fact: DataFrame) -> DataFrame:
    """Order-fact rows marked delivered with no delivery time (a warning)."""
    return Q.required_when_violations(
        fact, F.col("order_status") == "delivered", "delivered_at", ["order_id", "order_status", "delivered_at"]
    )


def future_orders(fact: DataFrame, today: dt.date = FUTURE_CHECK_DAY) -> DataFrame:
    """Orders purchased after the midnight that starts ``today``."""
    return Q.not_future_violations(fact, "purchased_at", today, ["order_id", "purchased_at"])


def order_count_reconcile(raw_orders: DataFrame, fact: DataFrame) -> DataFrame:
    """One row when the raw order rows and the order-fact rows differ in number."""
    return Q.row_count_difference(raw_orders, fact, ("source_orders", "mart_orders"))


def order_totals_reconcile(fact: DataFrame, item_fact: DataFrame) -> DataFrame:
    """Orders whose item total differs from the sum of their line prices by over a cent."""
    return Q.totals_disagree(fact, item_fact, "order_id", "items_total", "item_price")


def mart_suite(today: dt.date = FUTURE_CHECK_DAY) -> list[Check]:
    """The 40 checks declared on the marts and the 4 cross-table checks."""
    return [
        *unique_and_not_null("fct_orders", "order_key"),
        *unique_and_not_null("fct_orders", "order_id"),
        *unique_and_not_null("fct_order_items", "order_item_key"),
        *unique_and_not_null("fct_payments", "payment_key"),
        *unique_and_not_null("dim_customers", "customer_key"),
        *unique_and_not_null("dim_products", "product_key"),
        *unique_and_not_null("dim_products", "product_id"),
        *unique_and_not_null("dim_sellers", "seller_key"),
        *unique_and_not_null("dim_sellers", "seller_id"),
        *unique_and_not_null("dim_date", "date_key"),
        *not_null("fct_orders", "customer_unique_id", "order_total", "order_status", "order_date"),
        *not_null("fct_order_items", "order_id", "item_price", "product_category"),
        *not_null("fct_payments", "order_id", "payment_value"),
        *not_null("dim_customers", "customer_unique_id", "is_current"),
        *not_null("dim_products", "product_category"),
        *not_null("dim_date", "year"),
        _at_least_zero("fct_orders", "order_total"),
        _at_least_zero("fct_order_items", "item_price"),
        _at_least_zero("fct_payments", "payment_value"),
        _combination("fct_order_items", "order_id", "order_item_number"),
        _combination("fct_payments", "order_id", "payment_sequence"),
        _relationship("fct_order_items", "order_id", "fct_orders", "order_id"),
        _relationship("fct_payments", "order_id", "fct_orders", "order_id"),
        Check(
            "delivered_without_date",
            "fct_orders",
            "custom",
            severity="warn",
            custom=lambda t: delivered_without_date(t["fct_orders"]),
        ),
        Check("future_orders", "fct_orders", "custom", custom=lambda t: future_orders(t["fct_orders"], today)),
        Check(
            "order_count_reconcile",
            "fct_orders",
            "custom",
            custom=lambda t: order_count_reconcile(t["raw_orders"], t["fct_orders"]),
        ),
        Check(
            "order_totals_reconcile",
            "fct_orders",
            "custom",
            custom=lambda t: order_totals_reconcile(t["fct_orders"], t["fct_order_items"]),
        ),
    ]


def layered_report(suites: dict[str, list[Check]], tables: dict[str, DataFrame]) -> DataFrame:
    """Run several suites and label each check with its layer."""
    parts = [Q.run_checks(checks, tables).withColumn("layer", F.lit(layer)) for layer, checks in suites.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check_name", "layer", "table_name", "failures", "status")


def staged_tables(w: Warehouse) -> dict[str, DataFrame]:
    return {
        "stg_customers": w.stg_customers,
        "stg_orders": w.stg_orders,
        "stg_order_items": w.stg_order_items,
        "stg_order_payments": w.stg_order_payments,
        "stg_order_reviews": w.stg_order_reviews,
        "stg_products": w.stg_products,
        "stg_sellers": w.stg_sellers,
        "stg_category_translation": w.stg_category_translation,
        "stg_geolocation": w.stg_geolocation,
    }


def full_check_report(raw: dict[str, DataFrame], staged: dict[str, DataFrame], marts: dict[str, DataFrame]) -> DataFrame:
    """All 88 checks over the given raw, staged and mart tables, labelled by layer."""
    tables = {**raw, **staged, **marts}
    return layered_report(
        {"source": source_suite(), "staging": staging_suite(), "mart": mart_suite()}, tables
    )


# ------------------------------------------------------------ finder reports


def duplicate_keys(tables: dict[str, DataFrame], keys: dict[str, str]) -> DataFrame:
    """Every non-NULL key value occurring more than once, per table and key column."""
    parts = [
        Q.unique_violations(tables[t], k).select(
            F.lit(t).alias("table_name"), F.lit(k).alias("key_column"), F.col(k).cast("string").alias("key_value"), "n_rows"
        )
        for t, k in keys.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def composite_key_duplicates(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Repeated (order, line) and (order, payment) keys, and whether the rows are exact copies.

    Rows are first reduced to distinct rows with their counts, so the per-key step
    sees one row per distinct version; NULL key parts group together.
    """

    def dupes(df: DataFrame, table: str, seq: str) -> DataFrame:
        versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = versions.groupBy("order_id", seq).agg(
            F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("_versions")
        )
        return per_key.where(F.col("n_rows") > 1).select(
            F.lit(table).alias("table_name"),
            "order_id",
            F.col(seq).cast("int").alias("seq"),
            F.col("n_rows").cast("bigint").alias("n_rows"),
            (F.col("_versions") == 1).alias("is_exact_repeat"),
        )

    return dupes(items, "raw_order_items", "order_item_id").unionByName(
        dupes(payments, "raw_order_payments", "payment_sequential")
    )


def null_required_columns(tables: dict[str, DataFrame], required: dict[str, list[str]]) -> DataFrame:
    """NULL count and row count of every required column, one scan per table."""
    parts = []
    for t, cols in required.items():
        agg = tables[t].agg(
            F.count(F.lit(1)).alias("_total"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)]
        )
        rows = F.array(
            *[
                F.struct(
                    F.lit(t).alias("table_name"),
                    F.lit(c).alias("column_name"),
                    F.col(f"_n{i}").cast("bigint").alias("null_rows"),
                    F.col("_total").cast("bigint").alias("total_rows"),
                )
                for i, c in enumerate(cols)
            ]
        )
        parts.append(agg.select(F.inline(rows)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def out_of_domain_values(orders: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Staged status, payment-type and score values outside their accepted sets."""

    def bad(df: DataFrame, column: str, values: tuple) -> DataFrame:
        return Q.accepted_values_violations(df, column, values).select(
            F.lit(column).alias("column_name"), F.col(column).cast("string").alias("value"), "n_rows"
        )

    return (
        bad(orders, "order_status", ORDER_STATUSES)
        .unionByName(bad(payments, "payment_type", PAYMENT_TYPES))
        .unionByName(bad(reviews, "review_score", REVIEW_SCORES))
    )


def orphan_references(raw: dict[str, DataFrame]) -> DataFrame:
    """Child key values with no parent row, and how many child rows carry them.

    Child keys are counted per value before the anti-join, so the join meets one
    row per distinct key however skewed the child table is.
    """
    relations = [
        ("orders_customer", "raw_orders", "customer_id", "raw_customers", "customer_id"),
        ("items_order", "raw_order_items", "order_id", "raw_orders", "order_id"),
        ("items_product", "raw_order_items", "product_id", "raw_products", "product_id"),
        ("items_seller", "raw_order_items", "seller_id", "raw_sellers", "seller_id"),
    ]
    parts = []
    for name, child, col, parent, field_name in relations:
        counts = raw[child].where(F.col(col).isNotNull()).groupBy(F.col(col).alias("missing_key")).agg(
            F.count(F.lit(1)).alias("n_rows")
        )
        keys = raw[parent].select(F.col(field_name).alias("missing_key"))
        parts.append(counts.join(keys, "missing_key", "left_anti").select(F.lit(name).alias("relation"), "missing_key", "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def negative_amounts(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Item prices and payment values below zero, one row per offending row."""
    i = items.where(F.col("price") < 0).select(
        F.lit("item").alias("source"), "order_id", F.col("order_item_id").alias("seq"), F.col("price").alias("amount")
    )
    p = payments.where(F.col("payment_value") < 0).select(
        F.lit("payment").alias("source"),
        "order_id",
        F.col("payment_sequential").alias("seq"),
        F.col("payment_value").alias("amount"),
    )
    return i.unionByName(p)


def conflicting_order_rows(raw_orders: DataFrame) -> DataFrame:
    """Order ids sent in rows that disagree, with their distinct statuses.

    Rows are reduced to distinct versions with counts first, so an id sent many
    times adds only its distinct versions to the per-id step.
    """
    versions = raw_orders.groupBy(*raw_orders.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_id = versions.groupBy("order_id").agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        F.array_join(F.array_sort(F.collect_set("order_status")), "|").alias("statuses"),
        F.max(F.col("order_delivered_customer_date").isNotNull()).alias("has_delivery_time"),
    )
    return per_id.where(F.col("n_distinct_rows") > 1)


def source_freshness(raw: dict[str, DataFrame], columns: dict[str, str], as_of: dt.datetime) -> DataFrame:
    """Age of the newest row per timestamped raw table against the thresholds."""
    parts = [
        Q.freshness(raw[t], c, as_of, FRESHNESS_WARN_HOURS, FRESHNESS_ERROR_HOURS).select(
            F.lit(t).alias("table_name"), "newest", "age_hours", "status"
        )
        for t, c in columns.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
