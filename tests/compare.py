"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def with_order_fact(con: duckdb.DuckDBPyConnection, fact) -> duckdb.DuckDBPyConnection:
    """The connection with a Spark-built order fact as the table ``fct_orders``."""
    con.register("stored_order_fact", fact.toArrow())
    con.execute("CREATE OR REPLACE TABLE fct_orders AS SELECT * FROM stored_order_fact")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v.to_integral() else str(v.normalize())
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


FLOAT_REL_TOL = 1e-7


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (0, "") if v is None else (1, f"{v:.5g}") if isinstance(v, float) else (2, str(v)) for v in row
    )


def _close(a: tuple, b: tuple) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=FLOAT_REL_TOL, abs_tol=1e-12):
                return False
        elif x != y:
            return False
    return True


def _equal_up_to_float_rounding(got: list[tuple], expected: list[tuple]) -> bool:
    """Doubles summed in another order may differ in the last digits; compare them with a tolerance."""
    if len(got) != len(expected):
        return False
    return all(_close(a, b) for a, b in zip(sorted(got, key=_sort_key), sorted(expected, key=_sort_key)))


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when both sides hold the same multiset of rows with the same column names.

    Doubles match within a relative tolerance of 1e-7, since their sums depend on
    the order in which the values meet.
    """
    cols, expected = rows_of_duck(con, sql)
    if list(spark_df.columns) != cols:
        return f"columns differ: spark {spark_df.columns} vs sql {cols}"
    got = rows_of_spark(spark_df)
    a, b = Counter(got), Counter(expected)
    if a == b or _equal_up_to_float_rounding(got, expected):
        return None
    only_spark = list((a - b).elements())[:limit]
    only_sql = list((b - a).elements())[:limit]
    return (
        f"rows differ: spark {len(got)} vs sql {len(expected)}\n"
        f"only in spark: {only_spark}\nonly in sql: {only_sql}"
    )
