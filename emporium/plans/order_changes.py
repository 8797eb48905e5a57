"""Order changes that arrive after the load: the status history of orders, and a warehouse that follows them.

A change holds the whole order as it then stood.  Of an order's changes the one with the
highest ``change_id`` is the newest, whenever it arrived; a change may arrive late or
more than once.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.columns import normalize_code, timestamp_literal, year_month
from emporium.operators.quality import run_checks
from emporium.operators.relational import keep_max_per_key, narrowed
from emporium.plans import checks, customers, marts
from emporium.plans.incremental import ORDER_KEY, differing_keys, replace_rows
from emporium.plans.warehouse import ORDER_PARTITION, Warehouse
from emporium.sources.raw import RAW_SCHEMAS, RawTables
from emporium.sources.store import VersionedTable, checkpoint_dir, run_together

ID_PART = "id_part"


def id_part(column: str) -> Column:
    """The first two characters of a hexadecimal id, which part a table evenly."""
    return F.substring(column, 1, 2).alias(ID_PART)


class StatusHistory:
    """The versions of every order's status, stored and extended as changes arrive.

    What is stored are the changes that were the newest of their order when they arrived.
    No later arrival can bring back a change that was not, so these are all that a
    correction by a change read late, with an earlier arrival, ever needs.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.table = VersionedTable(spark, location, ID_PART)

    def extend(self, changes: DataFrame) -> None:
        """Take further changes, in any order and any number of times."""
        columns = [ORDER_KEY, "arrived_at", "change_id", "order_status"]
        rows = changes.select(ORDER_KEY, "arrived_at", "change_id", normalize_code("order_status", "lower").alias("order_status"))
        stored = self.table.read()
        if stored is not None:
            rows = rows.unionByName(stored.join(rows.select(ORDER_KEY), ORDER_KEY, "left_semi").select(*columns))
        newest = keep_max_per_key(rows, [ORDER_KEY, "arrived_at"], [F.col("change_id")])
        before = Window.partitionBy(ORDER_KEY).orderBy("arrived_at").rowsBetween(Window.unboundedPreceding, -1)
        highest = F.coalesce(F.max("change_id").over(before) < F.col("change_id"), F.lit(True))
        shown = newest.withColumn("_shown", highest).where("_shown").select(*columns, id_part(ORDER_KEY))
        replace_rows(self.table, ORDER_KEY, shown)

    def read(self) -> DataFrame:
        """order_id, order_status, valid_from and valid_to (NULL while open), one row for each span with one status."""
        in_order = Window.partitionBy(ORDER_KEY).orderBy("arrived_at")
        same = F.lag("order_status").over(in_order).eqNullSafe(F.col("order_status")) & F.lag("change_id").over(in_order).isNotNull()
        begun = self.table.read().withColumn("_same", same).where(~F.col("_same"))
        return begun.select(
            ORDER_KEY, "order_status", F.col("arrived_at").alias("valid_from"), F.lead("arrived_at").over(in_order).alias("valid_to")
        )


class _CurrentTables(RawTables):
    """The raw tables as loaded, but for the orders as changed since."""

    def __init__(self, loaded: RawTables, orders: DataFrame):
        super().__init__(loaded.spark, loaded.folder)
        self._loaded, self._orders = loaded, orders

    def table(self, name: str) -> DataFrame:
        if name == "raw_orders":
            return self._orders.select(*RAW_SCHEMAS[name].names)
        return self._loaded.table(name)


class ChangedWarehouse:
    """A stored warehouse that is kept current by applying order changes.

    Facts lie in purchase months and customers in parts by id; a run rewrites those that
    hold a changed order or person.  Products and sellers do not depend on orders and stay
    as they were built.  Every table is tagged with the run that wrote it last, so a run
    that stopped midway goes on where it was, and a repeated one changes nothing.
    """

    PARTS = {
        "raw_orders": ORDER_PARTITION, "fct_orders": ORDER_PARTITION, "fct_order_items": ORDER_PARTITION,
        "fct_payments": ORDER_PARTITION, "dim_customers": ID_PART,
        "dim_products": None, "dim_sellers": None, "dim_date": None, "mart_checks": None,
    }

    def __init__(self, loaded: Warehouse, output: str, calendar: tuple[dt.date, dt.date]):
        self.spark, self.loaded, self.output, self.calendar = loaded.spark, loaded, output.rstrip("/"), calendar
        self.history = customers.CustomerHistory(self.spark, f"{self.output}/customer_history")

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.output}/{name}", self.PARTS[name])

    def read(self, name: str) -> DataFrame:
        """A stored table without its storage column."""
        return self.table(name).read().drop(ORDER_PARTITION, ID_PART)

    def current(self) -> Warehouse:
        """The warehouse over the raw tables as they now are."""
        return Warehouse(self.spark, self.loaded.raw_folder, _CurrentTables(self.loaded.raw, self.read("raw_orders")))

    def _done(self, name: str, as_of: dt.datetime) -> bool:
        manifest = self.table(name).manifest()
        return manifest is not None and (manifest.tag or "") >= as_of.isoformat()

    def build(self, as_of: dt.datetime) -> None:
        """Store everything as loaded, with a first customer history run at ``as_of``."""
        w = self.loaded
        history = self.history.apply(customers.latest_customer_address(w.stg_customers, w.stg_orders), as_of)
        none = {"change_id": "long", "changed_in": "string", "earlier_customers": "array<string>"}
        orders = w.raw.raw_orders.withColumns({name: F.lit(None).cast(kind) for name, kind in none.items()})
        tables = {
            "raw_orders": orders.withColumn(ORDER_PARTITION, year_month("order_purchase_timestamp")),
            "fct_orders": w.fct_orders.withColumn(ORDER_PARTITION, year_month("order_date")),
            "fct_order_items": w.fct_order_items.withColumn(ORDER_PARTITION, year_month("order_date")),
            "fct_payments": w.fct_payments.withColumn(ORDER_PARTITION, year_month("order_date")),
            "dim_customers": w.dim_customers(history).select("*", id_part(customers.PERSON)),
            "dim_products": w.dim_products,
            "dim_sellers": w.dim_sellers,
            "dim_date": w.dim_date(*self.calendar),
        }
        missing = {name: rows for name, rows in tables.items() if not self._done(name, as_of)}
        run_together({name: partial(self.table(name).replace, rows, as_of.isoformat()) for name, rows in missing.items()})

    def apply(self, changes: DataFrame, as_of: dt.datetime) -> None:
        """Carry the changes that arrived up to ``as_of`` into every table, then check the marts."""
        if self._done("mart_checks", as_of):
            return
        tag = as_of.isoformat()
        checkpoint_dir(self.spark)
        if not self._done("raw_orders", as_of):
            self._replace("raw_orders", self._newer_orders(changes.where(F.col("arrived_at") <= timestamp_literal(as_of)), tag), tag)
        w = self.current()
        rows = self.table("raw_orders").read().where(F.col("changed_in") == tag)
        people = self._people_of(w, rows).checkpoint()
        some = self._warehouse_of(w, people)
        self.history.apply(customers.latest_customer_address(some.stg_customers, some.stg_orders), as_of, partial=True)

        changed = rows.select(ORDER_KEY)
        of_changed = lambda rows: narrowed(rows, ORDER_KEY, changed).join(changed, ORDER_KEY, "left_semi")
        orders = of_changed(w.stg_orders)
        items = marts.order_items_enriched(of_changed(w.stg_order_items), w.stg_products, w.stg_category_translation)
        facts = {
            "fct_orders": w.fct_orders_for(orders),
            "fct_order_items": marts.fct_order_items(items, orders),
            "fct_payments": marts.fct_payments(of_changed(w.stg_order_payments), orders),
        }
        jobs = {
            name: partial(self._replace, name, rows.withColumn(ORDER_PARTITION, year_month("order_date")), tag, changed)
            for name, rows in facts.items()
        }
        jobs["dim_customers"] = partial(self._refresh_people, some, people, tag)
        run_together({name: job for name, job in jobs.items() if not self._done(name, as_of)})
        tables = {name: self.read(name) for name in self.PARTS if name != "mart_checks"}
        self.table("mart_checks").replace(run_checks(checks.mart_suite(), tables), tag)

    def _replace(self, name: str, rows: DataFrame, tag: str, keys: DataFrame | None = None) -> None:
        replace_rows(self.table(name), ORDER_KEY, rows, keys, tag)

    def _people_of(self, w: Warehouse, changed: DataFrame) -> DataFrame:
        """The people to whom the changed orders belong or belonged before."""
        holders = changed.select(F.explode(F.concat(F.array("customer_id"), F.coalesce("earlier_customers", F.array().cast("array<string>")))).alias("customer_id"))
        rows = narrowed(w.stg_customers, "customer_id", holders).join(holders, "customer_id", "left_semi")
        return rows.select(customers.PERSON).distinct()

    def _warehouse_of(self, w: Warehouse, people: DataFrame) -> Warehouse:
        """The warehouse with all customer rows and orders of these people, and those of few others."""
        rows = narrowed(w.stg_customers, customers.PERSON, people)
        orders = narrowed(w.stg_orders, "customer_id", rows)
        return Warehouse(self.spark, w.raw_folder, w.raw, {"stg_customers": rows, "stg_orders": orders})

    def _refresh_people(self, some: Warehouse, people: DataFrame, tag: str) -> None:
        """Write the customers again whose history or order figures differ; ``some`` holds the orders of ``people``."""
        of_people = lambda rows: narrowed(rows, customers.PERSON, people)
        people_now = some.dim_customers(of_people(self.history.read())).checkpoint()
        differing = differing_keys(of_people(self.read("dim_customers")), people_now, customers.PERSON)
        rows = people_now.join(differing, customers.PERSON, "left_semi").select(*people_now.columns, id_part(customers.PERSON))
        replace_rows(self.table("dim_customers"), customers.PERSON, rows, differing, tag)

    def _newer_orders(self, changes: DataFrame, tag: str) -> DataFrame:
        """The newest change of each order that is newer than what is stored, as rows of the stored orders."""
        newest = keep_max_per_key(changes.drop("arrived_at"), [ORDER_KEY], [F.col("change_id")])
        stored = narrowed(self.table("raw_orders").read(), ORDER_KEY, newest).groupBy(ORDER_KEY).agg(
            F.max("change_id").alias("_known"), F.collect_set("customer_id").alias("earlier_customers")
        )
        fresh = newest.join(stored, ORDER_KEY, "left").where("_known IS NULL OR change_id > _known")
        return fresh.select(
            *RAW_SCHEMAS["raw_orders"].names, "change_id", F.lit(tag).alias("changed_in"), "earlier_customers",
            year_month("order_purchase_timestamp").alias(ORDER_PARTITION),
        )
