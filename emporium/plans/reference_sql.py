"""Reference SQL (DuckDB dialect) stating what several queries return.

Each query's SQL is a ``.sql`` file beside the code that computes it; the
staged views and marts they build on are the common table expressions of
``warehouse_views.sql``.  The tests run these over the same Parquet tables and
compare the results with the Spark queries.  Reports over the order fact read it as
the table ``fct_orders``: whoever runs them registers the stored fact under that name.
"""

from __future__ import annotations

import os
import re

HERE = os.path.dirname(os.path.abspath(__file__))


def _read(name: str) -> str:
    with open(os.path.join(HERE, name), encoding="utf-8") as f:
        return f.read()


def query_body(name: str) -> str:
    """The SQL of one query without the shared views, for use as a subquery."""
    return _read(f"{name}.sql").strip().rstrip(";")


def sql_files() -> list[str]:
    """Names of the queries that have a reference SQL file."""
    return sorted(
        n[: -len(".sql")] for n in os.listdir(HERE) if n.endswith(".sql") and not n.endswith("_views.sql")
    )


def reference_queries() -> dict[str, str]:
    """Query name to a complete SQL statement: the shared views followed by the query."""
    return {name: with_views(_read(f"{name}.sql")) for name in sql_files()}


def reads_order_fact(sql: str) -> bool:
    """Whether a query needs the table ``fct_orders``."""
    return re.search(r"\b(fct_orders|one_order|sold_orders)\b", sql) is not None


def with_views(body: str) -> str:
    """A complete statement: the shared staged views and marts, then ``body``."""
    views = _read("warehouse_views.sql").rstrip()
    if reads_order_fact(body):
        views += ",\n" + _read("order_fact_views.sql").rstrip()
    body = body.lstrip()
    # A query with its own common table expressions continues the shared list.
    if body[:4].upper() == "WITH":
        body = "," + body[4:]
    return views + "\n" + body
