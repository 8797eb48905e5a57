"""The daily warehouse run: ingest, freshness, customer snapshot, marts, checks.

Everything a run stores lives under one output location::

    <output>/raw/<table>               the nine raw tables, loaded from CSV
    <output>/customer_history          the Type 2 customer history
    <output>/marts/<mart>              three facts and four dimensions
    <output>/reports/<report>          source freshness and the check report
    <output>/_run.lock                 held while a run is active

Every dataset is a :class:`VersionedTable`, and each committed version carries
a tag naming what it was built from: the source files' sizes and modification
times for a raw table, and additionally the run time for everything else.  A
run skips a dataset whose newest committed version already carries the tag it
would write.  Hence

* a second run on the same files and run time changes nothing;
* a run that stopped midway is restarted by running it again: finished
  datasets are kept, and a dataset whose write stopped before its commit was
  never visible and is written again in full, so no row is lost or doubled;
* the customer history is committed whole, once per run time, so a restart
  cannot open second versions at the same instant.

Only one run at a time may use an output location; the lock file is created
atomically and a second run fails while it exists.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from emporium.operators.quality import CheckFailed, has_errors
from emporium.plans import checks, customers, erasure, incremental
from emporium.plans.warehouse import ORDER_PARTITION, Warehouse
from emporium.sources import ingest
from emporium.sources.raw import RAW_TABLES
from emporium.sources.store import VersionedTable, hadoop_fs, run_together

MARTS = ("fct_orders", "fct_order_items", "fct_payments", "dim_customers", "dim_products", "dim_sellers", "dim_date")
HISTORY = "customers_snapshot"

COUNT_SCHEMA = T.StructType(
    [T.StructField("dataset", T.StringType(), False), T.StructField("row_count", T.LongType(), False)]
)


class RunLocked(RuntimeError):
    """Another run holds the output location."""


class RunChecksFailed(CheckFailed):
    """The run stored every dataset, but its check report holds errors.

    ``built`` holds the rows per stored dataset, as a successful run returns them.
    """

    def __init__(self, message: str, report: DataFrame, built: DataFrame):
        super().__init__(message, report)
        self.built = built


class DailyRun:
    """One daily run of the warehouse from a folder of CSV sources into ``output``.

    The first run builds the order fact in full.  Later runs refresh the orders of the
    last days only and rewrite the months these touch; the other marts are rebuilt.
    ``calendar`` gives the first day of the date dimension and the day after its last.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_folder: str,
        output: str,
        as_of: dt.datetime,
        calendar: tuple[dt.date, dt.date],
    ):
        self.spark = spark
        self.source_folder = source_folder
        self.output = output.rstrip("/")
        self.as_of = as_of
        self.calendar = calendar
        self.raw_root = f"{self.output}/raw"
        self._fingerprints: dict[str, str | None] | None = None

    # ---------------------------------------------------------- layout and tags

    def mart_table(self, name: str) -> VersionedTable:
        partition = ORDER_PARTITION if name == "fct_orders" else None
        return VersionedTable(self.spark, f"{self.output}/marts/{name}", partition)

    def report_table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.output}/reports/{name}")

    def history(self) -> customers.CustomerHistory:
        return customers.CustomerHistory(self.spark, f"{self.output}/customer_history")

    def fingerprints(self) -> dict[str, str | None]:
        if self._fingerprints is None:
            self._fingerprints = {
                t: ingest.source_fingerprint(self.spark, self.source_folder, t) for t in RAW_TABLES
            }
        return self._fingerprints

    def raw_tag(self, table: str) -> str | None:
        fp = self.fingerprints()[table]
        return None if fp is None else hashlib.sha256(fp.encode()).hexdigest()

    def run_tag(self) -> str:
        """What every derived dataset is built from: the run time and all source files."""
        text = self.as_of.isoformat() + "|" + "|".join(f"{t}={self.fingerprints()[t]}" for t in RAW_TABLES)
        return hashlib.sha256(text.encode()).hexdigest()

    def _done(self, table: VersionedTable) -> bool:
        """Whether the newest committed version already has this run's tag."""
        manifest = table.manifest()
        return manifest is not None and manifest.tag == self.run_tag()

    def _store(self, table: VersionedTable, build: Callable[[], DataFrame]) -> DataFrame:
        """Write ``build()`` unless this run already has."""
        if not self._done(table):
            table.replace(build(), tag=self.run_tag())
        return table.read()

    # ---------------------------------------------------------- steps

    def ingest(self) -> DataFrame:
        tags = {t: tag for t in RAW_TABLES if (tag := self.raw_tag(t)) is not None}
        return ingest.ingest_sources(self.spark, self.source_folder, self.raw_root, tags)

    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.raw_root, ingest.StoredRawTables(self.spark, self.raw_root))

    def prepare(self) -> None:
        """Work on the loaded tables before anything is built from them; none in a plain run."""

    def source_freshness(self) -> DataFrame:
        w = self.warehouse()
        raw = {t: w.raw.table(t) for t in checks.FRESHNESS_COLUMNS}
        return self._store(
            self.report_table("source_freshness"),
            lambda: checks.source_freshness(raw, checks.FRESHNESS_COLUMNS, self.as_of),
        )

    def snapshot_customers(self) -> DataFrame:
        w = self.warehouse()
        current = customers.latest_address_by_packed_id(w.stg_customers, w.stg_orders)
        return self.history().apply(current, self.as_of)

    def build_marts(self) -> dict[str, DataFrame]:
        w = self.warehouse()
        history = self.history().read()
        builders: dict[str, Callable[[], DataFrame]] = {
            "fct_order_items": lambda: w.fct_order_items,
            "fct_payments": lambda: w.fct_payments,
            "dim_customers": lambda: w.dim_customers(history),
            "dim_products": lambda: w.dim_products,
            "dim_sellers": lambda: w.dim_sellers,
            "dim_date": lambda: w.dim_date(*self.calendar),
        }
        jobs = {name: partial(self._store, self.mart_table(name), build) for name, build in builders.items()}
        return run_together({"fct_orders": partial(self._refresh_order_fact, w), **jobs})

    def _refresh_order_fact(self, w: Warehouse) -> DataFrame:
        fact = self.mart_table("fct_orders")
        if not self._done(fact):
            incremental.refresh_order_fact(w, fact, tag=self.run_tag())
        return fact.read().drop(ORDER_PARTITION)

    def repair_order_fact(self) -> DataFrame:
        """Bring orders up to date that the refresh left behind, and report them; see :mod:`incremental`."""
        w = self.warehouse()
        changed = incremental.repair_order_fact(self.mart_table("fct_orders"), w.fct_orders, w.fct_orders_of)
        table = self.report_table("order_fact_repair")
        table.replace(changed)
        return table.read()

    def personal_tables(self) -> dict[str, VersionedTable]:
        """The stored datasets that hold personal data."""
        raw = {t: ingest.raw_table(self.spark, self.raw_root, t) for t in ("raw_customers", "raw_order_reviews")}
        return raw | {HISTORY: self.history().table} | {t: self.mart_table(t) for t in ("fct_orders", "dim_customers")}

    def erase_people_without_orders_since(self, since: dt.datetime) -> DataFrame:
        """Erase the personal data of people without an order since then, and report it; see :mod:`erasure`."""
        w = self.warehouse()
        with self._locked():
            people = erasure.people_without_orders_since(w.stg_customers, w.stg_orders, since)
            return erasure.erase_people(self.personal_tables(), people)

    def check_report(self, marts: dict[str, DataFrame]) -> DataFrame:
        """Store the full check report over the stored raw, staged and mart tables."""
        w = self.warehouse()
        raw = {t: w.raw.table(t) for t in RAW_TABLES}
        return self._store(
            self.report_table("check_report"),
            lambda: checks.full_check_report(raw, checks.staged_tables(w), marts),
        )

    def dataset_counts(self) -> DataFrame:
        """Rows of every stored dataset; only the counts reach the driver."""
        tables = {t: ingest.raw_table(self.spark, self.raw_root, t) for t in RAW_TABLES}
        tables |= {HISTORY: self.history().table} | {name: self.mart_table(name) for name in MARTS}

        def count(table: VersionedTable) -> int:
            rows = table.read()
            return 0 if rows is None else rows.count()

        counts = run_together({name: partial(count, table) for name, table in tables.items()})
        return self.spark.createDataFrame(list(counts.items()), COUNT_SCHEMA)

    # ---------------------------------------------------------- the run

    def _lock_path(self) -> str:
        return f"{self.output}/_run.lock"

    @contextmanager
    def _locked(self) -> Iterator[None]:
        """Hold the output location; any other run fails meanwhile."""
        fs, lock = hadoop_fs(self.spark, self._lock_path())
        if not fs.createNewFile(lock):
            raise RunLocked(f"another run holds {self._lock_path()}")
        try:
            yield
        finally:
            fs.delete(lock, False)

    def run(self) -> DataFrame:
        """All steps in order under the output location's lock; returns rows per dataset.

        Every dataset is written and the check report stored before the verdict,
        so a failed run still leaves a complete, inspectable output.  When a
        check errors the run then fails with :class:`RunChecksFailed`.
        """
        with self._locked():
            self.ingest()
            self.source_freshness()
            self.prepare()
            self.snapshot_customers()
            report = self.check_report(self.build_marts())
            built = self.dataset_counts()
        if has_errors(report):
            raise RunChecksFailed(f"check report under {self.output}/reports/check_report holds errors", report, built)
        return built


def daily_warehouse_run(
    spark: SparkSession, source_folder: str, output: str, as_of: dt.datetime, calendar: tuple[dt.date, dt.date]
) -> DataFrame:
    """Run the whole daily pipeline once; see :class:`DailyRun`.

    Raises :class:`RunChecksFailed` when a check errors, after storing everything.
    """
    return DailyRun(spark, source_folder, output, as_of, calendar).run()
