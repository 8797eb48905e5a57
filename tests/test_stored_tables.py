"""Stored tables through real writes: stopped writes, partition replacement, upserts and reruns.

All ids and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
import pathlib
import tempfile

from pyspark.sql import functions as F
from emporium.sources.store import VersionedTable

D = decimal.Decimal


def _location(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="stored-"), name)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_a_write_stopped_before_commit_is_invisible(spark):
    table = VersionedTable(spark, _location("t"))
    # What a write cut off before its commit leaves behind: data with no manifest.
    spark.range(5).write.parquet(f"{table.location}/data/v1")
    assert table.read() is None
    v = table.replace(spark.range(3))
    assert v == 2
    assert table.read().count() == 3


def test_replace_parts_keeps_untouched_parts_and_appends_columns(spark):
    table = VersionedTable(spark, _location("t"), "part")
    table.replace(spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "part string, n int"))
    table.replace_parts(spark.createDataFrame([("b", 20, "new")], "part string, n int, extra string"), ["b", "c"])
    got = _rows(table.read(), "part", "n", "extra")
    assert got == [("a", 1, None), ("b", 20, "new")]
    assert table.read().columns == ["part", "n", "extra"]


def _fact(spark, rows):
    schema = "order_id string, order_status string, purchased_at timestamp_ntz, order_total decimal(38,2)"
    return spark.createDataFrame(rows, schema)


def _null_safe_rows(df, cols):
    rows = [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]
    return sorted(rows, key=lambda t: tuple((v is None, "" if v is None else str(v)) for v in t))


def test_stored_customer_history_matches_the_snapshot_chain_and_keeps_old_months(spark):
    from emporium.operators import history as H
    from emporium.plans import customers

    schema = "customer_unique_id string, customer_city string, customer_state string, customer_zip_prefix string"
    runs = [
        (dt.datetime(2023, 1, 1), [("p1", "rio", "RJ", "20000"), ("p2", None, "SP", None), ("p3", "a", "MG", "30000")]),
        (dt.datetime(2023, 2, 1), [("p1", "sao paulo", "SP", "01000"), ("p2", None, "SP", None)]),
        (dt.datetime(2023, 2, 15), [("p1", "santos", "SP", "11000"), ("p2", None, "SP", None), ("p3", "a", "MG", "30000")]),
        (dt.datetime(2023, 4, 1), [("p2", "campinas", "SP", "13000"), ("p3", "a", "MG", "30000"), ("p4", "x", "BA", None)]),
    ]
    store = customers.CustomerHistory(spark, _location("history"))
    expected = None
    for as_of, rows in runs:
        current = spark.createDataFrame(rows, schema)
        stored = store.apply(current, as_of)
        expected = H.snapshot(expected, current, [customers.PERSON], customers.ADDRESS, as_of)
        cols = customers.HISTORY_COLUMNS
        assert stored.columns == cols
        assert _null_safe_rows(stored, cols) == _null_safe_rows(expected, cols)
        if as_of == dt.datetime(2023, 2, 15):
            february = [e for e in store.table.manifest().entries if e[0] == "2023-02"]
    # Versions closed in February were written once and never rewritten.
    assert february and [e for e in store.table.manifest().entries if e[0] == "2023-02"] == february
    # Repeating the last run changes nothing; an earlier run time is refused.
    before = store.table.manifest().version
    store.apply(spark.createDataFrame(runs[-1][1], schema), runs[-1][0])
    assert store.table.manifest().version == before
    try:
        store.apply(spark.createDataFrame(runs[-1][1], schema), dt.datetime(2023, 3, 1))
        raise AssertionError("an earlier run time was accepted")
    except ValueError:
        pass


def test_stored_ids_take_less_than_their_digits(spark):
    location = _location("t")
    ids = spark.range(20_000, numPartitions=1).select(F.md5(F.col("id").cast("string")).alias("id"))
    VersionedTable(spark, location).replace(ids)
    files = pathlib.Path(location, "data", "v1").glob("part-*")
    assert sum(f.stat().st_size for f in files) < 24 * 20_000


def test_rows_move_to_their_partition_with_packed_ids(spark, tmp_path):
    df = spark.createDataFrame([("ab" * 16, "x"), (None, "y"), ("Ab", None)], "id string, part string")
    gathered = VersionedTable(spark, str(tmp_path), "part")._gathered(df)
    assert sorted(map(str, gathered.collect())) == sorted(map(str, df.collect()))
    plan = gathered._jdf.queryExecution().optimizedPlan().toString()
    assert "unhex(" in plan[plan.index("RebalancePartitions"):], plan
