"""Customer address history and the customer dimension.

A person (``customer_unique_id``) gets a new customer row with every order, so
their address is taken from the row of their most recent order.  The history
versions that address on city, state and zip.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.columns import timestamp_literal
from emporium.operators import history as H
from emporium.operators.relational import packed, unpacked
from emporium.plans import marts

PERSON = "customer_unique_id"
ADDRESS = ["customer_city", "customer_state", "customer_zip_prefix"]
HISTORY_COLUMNS = [PERSON, *ADDRESS, H.VALID_FROM, H.VALID_TO]


def latest_customer_address(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per person with the address of the customer row of their latest order.

    Customer rows with no order, or only orders without a purchase time, rank
    after every dated row; equal times go to the greater customer_id.  Orders are
    first reduced to their latest purchase time per customer_id, so repeated
    order rows cannot change the answer and the join stays one-to-one.
    """
    return unpacked(latest_address_by_packed_id(customers, orders), PERSON)


def latest_address_by_packed_id(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """:func:`latest_customer_address` with packed ids, so that a join by person need not shuffle it again."""
    last = packed(orders, "customer_id").groupBy("customer_id").agg(F.max("purchased_at").alias("_last"))
    rows = packed(customers.select(PERSON, "customer_id", *ADDRESS), PERSON, "customer_id").join(last, "customer_id", "left")
    # NULL is the least value of a struct's field, and packed ids sort in another order than their text.
    newest = F.max(F.struct("_last", "customer_id", *ADDRESS)).alias("_newest")
    best = unpacked(rows, "customer_id").groupBy(PERSON).agg(newest)
    return best.select(PERSON, *[f"_newest.{c}" for c in ADDRESS])


def address_as_of(customers: DataFrame, orders: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Latest address per person over orders purchased before ``as_of`` only.

    Only customer rows referenced by those orders take part, so people whose
    first order is later are absent from the run.
    """
    before = orders.where(F.col("purchased_at") < timestamp_literal(as_of))
    referenced = customers.join(before.select("customer_id").distinct(), "customer_id", "left_semi")
    return latest_customer_address(referenced, before)


def customers_snapshot(
    customers: DataFrame, orders: DataFrame, as_of: dt.datetime, previous: DataFrame | None = None
) -> DataFrame:
    """One history run at ``as_of`` over every person's latest address."""
    current = latest_customer_address(customers, orders)
    return H.snapshot(previous, current, [PERSON], ADDRESS, as_of).select(*HISTORY_COLUMNS)


def replayed_history(customers: DataFrame, orders: DataFrame, first: dt.datetime, last: dt.datetime) -> DataFrame:
    """The history that snapshots at every month start from ``first`` through ``last`` would build.

    Each order is an address event of the person of its customer row, at its
    purchase time; orders without a purchase time or without a customer row are
    never seen by a run.
    """
    c = customers.select("customer_id", PERSON, *ADDRESS).dropDuplicates(["customer_id"])
    events = orders.select("customer_id", "purchased_at").join(c, "customer_id", "inner")
    return H.replay_monthly(
        events,
        [PERSON],
        ADDRESS,
        "purchased_at",
        ["customer_id"],
        first,
        last,
    ).select(*HISTORY_COLUMNS)


def current_customers(history: DataFrame) -> DataFrame:
    """The open version of every live person."""
    return H.current_versions(history).select(PERSON, *ADDRESS, H.VALID_FROM)


def dim_customers(history: DataFrame, customers: DataFrame, orders: DataFrame) -> DataFrame:
    return marts.dim_customers(history, customers, orders)


def point_in_time_orders(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Each order joined to the version of its person valid at its purchase time."""
    f = fact.select("order_id", "order_date", "purchased_at", PERSON)
    j = H.point_in_time_join(f, history, PERSON, "purchased_at")
    return j.select(
        "order_id",
        "order_date",
        "purchased_at",
        PERSON,
        F.col("_h_customer_state").alias("customer_state"),
        F.col("_h_customer_city").alias("customer_city"),
        F.col(f"_h_{H.VALID_FROM}").alias(H.VALID_FROM),
    )


def customer_relocations(history: DataFrame) -> DataFrame:
    """Moves between consecutive versions of a person, per year and state pair.

    A move joins a version to the one that starts where it ends.  The pairing is
    an equi-join on (person, boundary instant), so each version meets at most
    one successor and nothing fans out.
    """
    ended = history.where(F.col(H.VALID_TO).isNotNull()).select(
        F.col(PERSON).alias("_p"),
        F.col(H.VALID_TO).alias("_at"),
        F.col("customer_state").alias("from_state"),
    )
    started = history.select(
        PERSON, F.col(H.VALID_FROM).alias("_from"), F.col("customer_state").alias("to_state")
    )
    moves = ended.join(
        started, (F.col("_p") == F.col(PERSON)) & (F.col("_at") == F.col("_from")), "inner"
    )
    return moves.groupBy(F.year("_from").alias("year"), "from_state", "to_state").agg(
        F.count(F.lit(1)).alias("moves"),
        F.count_distinct(PERSON).alias("persons"),
    )


def history_violations(history: DataFrame) -> DataFrame:
    """Persons whose stored history breaks a version law, with the issue and version count."""
    return H.integrity_violations(history, [PERSON])


class CustomerHistory:
    """Customer history stored as versioned Parquet, one committed version per run.

    The stored rows are partitioned by the month a version was closed in, and
    open versions sit in the NULL partition.  Closed versions never change, so a
    run at ``as_of`` rewrites only the open versions and the partition of
    ``as_of``'s month (versions closed earlier that month are carried over);
    every older month stays where it was written.  The write grows with the
    number of live persons, not with the length of the history.

    A run that stops halfway leaves the previous history in force, and earlier
    histories stay readable.  The run time is stored with each version:
    repeating the last run at the same time changes nothing, and a run at a time
    not after the last stored run is rejected, since it would reuse or reorder
    version starts.
    """

    CLOSED_MONTH = "closed_month"

    def __init__(self, spark, location: str):
        from emporium.sources.store import VersionedTable

        self.table = VersionedTable(spark, location, self.CLOSED_MONTH)

    @classmethod
    def _closed_month(cls, ts) -> F.Column:
        return F.date_format(ts, "yyyy-MM").alias(cls.CLOSED_MONTH)

    def read(self) -> DataFrame | None:
        stored = self.table.read()
        return None if stored is None else stored.drop(self.CLOSED_MONTH)

    def apply(self, current: DataFrame, as_of: dt.datetime, partial: bool = False) -> DataFrame:
        """Run one snapshot of ``current`` (one row per person, whose id may be packed) at ``as_of`` and store it.

        With ``partial``, people who are not in ``current`` have not changed.
        """
        manifest = self.table.manifest()
        current = packed(current, PERSON)
        if manifest is None:
            first = unpacked(H.snapshot(None, current, [PERSON], ADDRESS, as_of), PERSON).select(*HISTORY_COLUMNS)
            self.table.replace(first.select("*", self._closed_month(H.VALID_TO)), tag=as_of.isoformat(), gather=False)
            return self.read()
        if manifest.tag == as_of.isoformat():
            return self.read()
        last = dt.datetime.fromisoformat(manifest.tag) if manifest.tag else H.newest_boundary(self.read())
        if last is not None and as_of <= last:
            raise ValueError(f"snapshot at {as_of} is not after the stored boundary {last}")

        month = as_of.strftime("%Y-%m")
        stored = self.table.read()
        month_col = F.col(self.CLOSED_MONTH)
        # Both filters are on the partition column, so each reads one partition only.
        open_versions = stored.where(month_col.isNull()).select(*HISTORY_COLUMNS)
        closed_this_month = stored.where(month_col == F.lit(month))
        changed = H.snapshot(packed(open_versions, PERSON), current, [PERSON], ADDRESS, as_of, partial)
        changed = unpacked(changed, PERSON).select(*HISTORY_COLUMNS)
        rewritten = closed_this_month.unionByName(changed.select("*", self._closed_month(H.VALID_TO)))
        self.table.replace_parts(rewritten, [None, month], tag=as_of.isoformat(), gather=False)
        return self.read()
