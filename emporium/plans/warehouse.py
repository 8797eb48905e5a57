"""The warehouse over one folder of raw tables: staged views and built marts.

``Warehouse`` gives lazy access to every staged table and mart so that the
reports, checks and jobs all compose the same plans.  Nothing is computed until
an action runs; Catalyst then fuses staging into the scans and prunes columns.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from emporium.functions.columns import year_month
from emporium.operators.relational import narrowed, packed
from emporium.plans import marts, staging
from emporium.sources.raw import RawTables
from emporium.sources.store import VersionedTable, new_work_location

# Partition column of the stored order fact: the purchase month, 'yyyy-MM'.
ORDER_PARTITION = "order_month"


class Warehouse:
    """Staged tables and marts computed from the raw tables stored in ``raw_folder``.

    ``raw`` replaces the default Parquet-per-table reader, for example with the
    versioned raw tables a CSV load wrote.  ``staged`` gives staged tables by name
    that take the place of those computed here, for example cleaned ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_folder: str,
        raw: RawTables | None = None,
        staged: dict[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.raw_folder = raw_folder
        self.raw = raw if raw is not None else RawTables(spark, raw_folder)
        vars(self).update(staged or {})  # where cached properties keep their values

    # ---------------------------------------------------------- staging
    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw.raw_customers)

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.raw.raw_orders)

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stg_order_items(self.raw.raw_order_items)

    @cached_property
    def stg_order_payments(self) -> DataFrame:
        return staging.stg_order_payments(self.raw.raw_order_payments)

    @cached_property
    def stg_order_reviews(self) -> DataFrame:
        return staging.stg_order_reviews(self.raw.raw_order_reviews)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.raw.raw_products)

    @cached_property
    def stg_sellers(self) -> DataFrame:
        return staging.stg_sellers(self.raw.raw_sellers)

    @cached_property
    def stg_category_translation(self) -> DataFrame:
        return staging.stg_category_translation(self.raw.raw_category_translation)

    @cached_property
    def stg_geolocation(self) -> DataFrame:
        return staging.stg_geolocation(self.raw.raw_geolocation)

    # ---------------------------------------------------------- intermediate
    @cached_property
    def order_totals(self) -> DataFrame:
        return marts.order_totals(self.stg_order_items, self.stg_order_payments, self.stg_order_reviews)

    @cached_property
    def order_items_enriched(self) -> DataFrame:
        return marts.order_items_enriched(self.stg_order_items, self.stg_products, self.stg_category_translation)

    # ---------------------------------------------------------- marts
    def fct_orders_for(self, orders: DataFrame) -> DataFrame:
        """The order fact for the given staged orders only.

        Children are narrowed to those orders by a semi-join before they are
        aggregated, so a small refresh batch does not roll up every child row.
        """
        keys = packed(orders.select("order_id"), "order_id")
        children = [
            narrowed(packed(rows, "order_id"), "order_id", keys).join(keys, "order_id", "left_semi")
            for rows in (self.stg_order_items, self.stg_order_payments, self.stg_order_reviews)
        ]
        return marts.fct_orders(orders, narrowed(self.stg_customers, "customer_id", orders), *children)

    def fct_orders_of(self, keys: DataFrame) -> DataFrame:
        """The order fact for the order ids in ``keys`` only."""
        orders = narrowed(self.stg_orders, "order_id", keys).join(keys, "order_id", "left_semi")
        return self.fct_orders_for(orders)

    @cached_property
    def fct_orders(self) -> DataFrame:
        return marts.fct_orders(
            self.stg_orders,
            self.stg_customers,
            self.stg_order_items,
            self.stg_order_payments,
            self.stg_order_reviews,
        )

    @cached_property
    def orders_once(self) -> DataFrame:
        """Staged orders with one row per order, the most complete one."""
        return marts.one_row_per_order(self.stg_orders)

    @cached_property
    def order_fact_once(self) -> DataFrame:
        """The order fact with one row per order, for reports that count orders.

        Orders are reduced before anything is joined, so a report that uses no item,
        payment or review column reads none of these tables.
        """
        return marts.fct_orders(
            self.orders_once,
            self.stg_customers.dropDuplicates(["customer_id"]),
            self.stg_order_items,
            self.stg_order_payments,
            self.stg_order_reviews,
        )

    @cached_property
    def fct_order_items(self) -> DataFrame:
        return marts.fct_order_items(self.order_items_enriched, self.stg_orders)

    @cached_property
    def fct_payments(self) -> DataFrame:
        return marts.fct_payments(self.stg_order_payments, self.stg_orders)

    @cached_property
    def dim_products(self) -> DataFrame:
        return marts.dim_products(self.stg_products, self.stg_category_translation)

    @cached_property
    def dim_sellers(self) -> DataFrame:
        return marts.dim_sellers(self.stg_sellers, self.stg_order_items)

    def dim_date(self, start: dt.date, end: dt.date) -> DataFrame:
        return marts.dim_date(self.spark, start, end)

    def dim_customers(self, history: DataFrame) -> DataFrame:
        return marts.dim_customers(history, self.stg_customers, self.stg_orders)

    def publish_views(self) -> list[str]:
        """Register the staged tables and the history-free marts as temporary views.

        Nothing is stored: each view is the lazy plan, so ``spark.sql`` over it
        is optimised together with the staging below it.  Returns the names.
        """
        names = [
            "stg_customers", "stg_orders", "stg_order_items", "stg_order_payments", "stg_order_reviews",
            "stg_products", "stg_sellers", "stg_category_translation", "stg_geolocation",
            "order_totals", "order_items_enriched",
            "fct_orders", "fct_order_items", "fct_payments", "dim_products", "dim_sellers",
        ]
        for name in names:
            getattr(self, name).createOrReplaceTempView(name)
        return names


def with_order_partition(fact: DataFrame) -> DataFrame:
    """Add the storage partition column (purchase month) to order-fact rows."""
    return fact.withColumn(ORDER_PARTITION, year_month("purchased_at"))


def order_fact_table(spark: SparkSession, location: str) -> VersionedTable:
    """The stored order fact, partitioned by purchase month."""
    return VersionedTable(spark, location, ORDER_PARTITION)


def read_stored_fact(table: VersionedTable) -> DataFrame | None:
    df = table.read()
    return None if df is None else df.drop(ORDER_PARTITION)


# ---------------------------------------------------------------- jobs


def build_order_fact(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Full build of the order fact, stored by purchase month and read back."""
    table = order_fact_table(spark, new_work_location(spark, "fct_orders"))
    table.replace(with_order_partition(Warehouse(spark, raw_folder).fct_orders))
    return read_stored_fact(table)


def build_item_fact(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Full build of the item-line fact, stored and read back."""
    table = VersionedTable(spark, new_work_location(spark, "fct_order_items"))
    table.replace(Warehouse(spark, raw_folder).fct_order_items)
    return table.read()


def build_payment_fact(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Full build of the payment fact, stored and read back."""
    table = VersionedTable(spark, new_work_location(spark, "fct_payments"))
    table.replace(Warehouse(spark, raw_folder).fct_payments)
    return table.read()


def stg_customers(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Staged customer rows."""
    return Warehouse(spark, raw_folder).stg_customers


def stg_orders(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Staged orders."""
    return Warehouse(spark, raw_folder).stg_orders


def stg_order_items(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Staged item lines."""
    return Warehouse(spark, raw_folder).stg_order_items


def stg_order_payments(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Staged payments."""
    return Warehouse(spark, raw_folder).stg_order_payments


def stg_order_reviews(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Staged reviews."""
    return Warehouse(spark, raw_folder).stg_order_reviews


def stg_products(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Staged products."""
    return Warehouse(spark, raw_folder).stg_products


def stg_sellers(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Staged sellers."""
    return Warehouse(spark, raw_folder).stg_sellers


def stg_category_translation(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Staged category translation."""
    return Warehouse(spark, raw_folder).stg_category_translation


def stg_geolocation(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Geolocation points collapsed to one row per zip prefix."""
    return Warehouse(spark, raw_folder).stg_geolocation


def order_totals(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Items, payments and reviews rolled up to one row per order id."""
    return Warehouse(spark, raw_folder).order_totals


def order_items_enriched(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Staged item lines with their English category."""
    return Warehouse(spark, raw_folder).order_items_enriched


def dim_products(spark: SparkSession, raw_folder: str) -> DataFrame:
    """The product dimension."""
    return Warehouse(spark, raw_folder).dim_products


def dim_sellers(spark: SparkSession, raw_folder: str) -> DataFrame:
    """The seller dimension."""
    return Warehouse(spark, raw_folder).dim_sellers
