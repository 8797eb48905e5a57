"""Every query with a reference SQL file returns the same rows as that SQL in DuckDB.

Runs over the regular sf0.01 tables and over the odd tables (nulls, repeated rows
and repeated keys), where most of the cleaning rules matter.
"""

from __future__ import annotations

import pytest

from emporium.plans import datasets, warehouse
from emporium.plans.reference_sql import reference_queries, sql_files
from tests.compare import diff

SPECIAL = {
    "fct_order_items": warehouse.build_item_fact,
    "fct_payments": warehouse.build_payment_fact,
}


def query_function(name: str):
    if name in SPECIAL:
        return SPECIAL[name]
    for module in (warehouse, datasets):
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)


@pytest.fixture(scope="module")
def sql():
    return reference_queries()


@pytest.mark.parametrize("name", sql_files())
def test_matches_sql(spark, sf001, duck001, sql, name):
    problem = diff(query_function(name)(spark, sf001), duck001, sql[name])
    assert problem is None, problem


@pytest.mark.parametrize("name", sql_files())
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, sql, name):
    problem = diff(query_function(name)(spark, odd), duck_odd, sql[name])
    assert problem is None, problem
