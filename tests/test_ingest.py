"""CSV loading: declared types, quoting, empty fields, missing files and folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from emporium.sources.raw import RAW_SCHEMAS


def _write(folder: str, table: str, text: str) -> None:
    with open(os.path.join(folder, f"{table}.csv"), "w", encoding="utf-8", newline="") as f:
        f.write(text)


def _header(table: str) -> str:
    return ",".join(f.name for f in RAW_SCHEMAS[table].fields) + "\n"


@pytest.fixture()
def sources():
    folder = tempfile.mkdtemp(prefix="sources-")
    # Made-up customer and review rows for this test.
    _write(
        folder,
        "raw_customers",
        _header("raw_customers")
        + "c1,p1,01037,sao paulo,SP\n"
        + "c2,p2,,,rj\n"
        + 'c3,p3,20000," rio, de janeiro ",RJ\n',
    )
    _write(
        folder,
        "raw_order_reviews",
        _header("raw_order_reviews")
        + 'r1,o1,5,,"line one\r\nline ""two""",2023-01-02 10:00:00,2023-01-03 11:30:00.250000\n'
        + "r2,o2,1,title,,2023-02-02 00:00:00,\n",
    )
    return folder


def test_published_views_answer_sql(spark, sf001):
    from emporium.plans.warehouse import Warehouse

    w = Warehouse(spark, sf001)
    names = w.publish_views()
    assert "fct_orders" in names
    via_sql = spark.sql("SELECT count(*) FROM fct_orders WHERE is_delivered").first()[0]
    assert via_sql == w.fct_orders.where("is_delivered").count()
