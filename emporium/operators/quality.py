"""Data-quality checks: each check is a query whose rows are the violations.

The violation queries (``unique_violations`` and friends) return DataFrames to
inspect.  For a report, ``Check`` objects know how to count their failures, and
``run_checks`` evaluates many of them in one Spark job: row-level checks on the
same table share one scan through a single aggregate, and every other check
reduces to one row before the results are unioned.  Only the report's rows, one
per check, ever reach the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.functions.columns import micros_between, timestamp_literal
from emporium.operators.relational import packed, unpacked

# ------------------------------------------------------------ violation queries


def unique_violations(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value occurring more than once, with its count."""
    return _value_counts(df, column).where(F.col("n_rows") > 1)


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))


def not_null_violations(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.where(F.col(column).isNull())


def accepted_values_violations(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """One row per distinct non-NULL value outside ``values``, with its count."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def relationship_violations(child: DataFrame, column: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row (an anti-join)."""
    keys = parent.select(F.col(field_name).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    c = child.where(F.col(column).isNotNull())
    return c.join(keys, c[column] == keys["_parent_key"], "left_anti")


def range_violations(df: DataFrame, column: str, min_value=None, max_value=None, inclusive: bool = True) -> DataFrame:
    """Rows outside the range; NULL passes."""
    return df.where(~_in_range(F.col(column), min_value, max_value, inclusive))


def _in_range(c: Column, min_value, max_value, inclusive: bool) -> Column:
    ok = F.lit(True)
    if min_value is not None:
        ok = ok & ((c >= min_value) if inclusive else (c > min_value))
    if max_value is not None:
        ok = ok & ((c <= max_value) if inclusive else (c < max_value))
    return F.coalesce(ok, F.lit(True))


def combination_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per repeated combination of ``columns``; NULLs group together."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def required_when_violations(df: DataFrame, condition: Column, column: str, output: Sequence[str]) -> DataFrame:
    """Rows meeting ``condition`` whose ``column`` is NULL."""
    return df.where(condition & F.col(column).isNull()).select(*output)


def not_future_violations(df: DataFrame, column: str, today: dt.date, output: Sequence[str]) -> DataFrame:
    """Rows whose ``column`` is after the midnight that starts ``today``; NULL passes."""
    midnight = timestamp_literal(dt.datetime(today.year, today.month, today.day))
    return df.where(F.col(column) > midnight).select(*output)


def row_count_difference(source: DataFrame, target: DataFrame, names: tuple[str, str]) -> DataFrame:
    """One row with both counts and source minus target when the counts differ, else none.

    Both sides are global counts, so each is one row; pairing them is a join of
    two one-row aggregates on a constant key.
    """
    a = source.agg(F.count(F.lit(1)).alias(names[0])).withColumn("_k", F.lit(1))
    b = target.agg(F.count(F.lit(1)).alias(names[1])).withColumn("_k", F.lit(1))
    return (
        a.join(b, "_k")
        .select(names[0], names[1], (F.col(names[0]) - F.col(names[1])).alias("difference"))
        .where(F.col("difference") != 0)
    )


def totals_disagree(
    parent: DataFrame,
    child: DataFrame,
    key: str,
    parent_total: str,
    child_value: str,
    tolerance: str = "0.01",
) -> DataFrame:
    """Parent rows whose total differs from the sum of their child values by more than ``tolerance``.

    The child side is aggregated to the key before the join, and the join is
    inner, so a parent with no children is never reported.
    """
    parent, child = packed(parent, key), packed(child, key)
    child_sums = child.groupBy(key).agg(F.sum(child_value).cast("decimal(38,2)").alias("item_grain_total"))
    j = parent.select(key, F.col(parent_total).alias("order_grain_total")).join(child_sums, key, "inner")
    diff = F.abs(F.col("order_grain_total") - F.col("item_grain_total")).cast("decimal(38,2)")
    found = j.select(key, "order_grain_total", "item_grain_total", diff.alias("difference")).where(
        F.col("difference") > F.lit(tolerance).cast("decimal(38,2)")
    )
    return unpacked(found, key)


def freshness(
    df: DataFrame,
    column: str,
    as_of: dt.datetime,
    warn_after_hours: int,
    error_after_hours: int,
) -> DataFrame:
    """Newest value at or before ``as_of``, its age in whole hours and pass, warn or error."""
    at = timestamp_literal(as_of)
    newest = df.where(F.col(column) <= at).agg(F.max(column).alias("newest"))
    age = F.floor(micros_between("newest", at) / F.lit(3_600_000_000)).cast("bigint")
    status = (
        F.when(F.col("newest").isNull(), "error")
        .when(F.col("age_hours") <= warn_after_hours, "pass")
        .when(F.col("age_hours") <= error_after_hours, "warn")
        .otherwise("error")
    )
    return newest.select("newest", age.alias("age_hours")).withColumn("status", status)


# ------------------------------------------------------------ check suites

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("check_name", T.StringType(), False),
        T.StructField("table_name", T.StringType(), False),
        T.StructField("failures", T.LongType(), False),
        T.StructField("status", T.StringType(), False),
    ]
)


@dataclass(frozen=True)
class Check:
    """One named check on one table.

    ``kind`` is one of unique, not_null, accepted_values, relationships,
    accepted_range, unique_combination or custom.  Row-level kinds (not_null,
    accepted_range) count failing rows; the others count groups or rows of their
    violation query.  ``custom`` checks carry a function building their
    violation rows from the tables.
    """

    name: str
    table: str
    kind: str
    columns: tuple[str, ...] = ()
    values: tuple = ()
    parent: tuple[str, str] | None = None
    min_value: object = None
    severity: str = "error"
    custom: Callable[[dict[str, DataFrame]], DataFrame] | None = field(default=None, compare=False)

    @property
    def row_level(self) -> bool:
        return self.kind in ("not_null", "accepted_range")


def check_name(table: str, test: str, *columns: str) -> str:
    return f"{table}__{test}__{'__'.join(columns)}"


def unique_and_not_null(table: str, column: str) -> list[Check]:
    return [
        Check(check_name(table, "unique", column), table, "unique", (column,)),
        Check(check_name(table, "not_null", column), table, "not_null", (column,)),
    ]


def not_null(table: str, *columns: str) -> list[Check]:
    return [Check(check_name(table, "not_null", c), table, "not_null", (c,)) for c in columns]


def _failing_row(check: Check) -> Column:
    c = F.col(check.columns[0])
    if check.kind == "not_null":
        return c.isNull()
    return ~_in_range(c, check.min_value, None, True)


def _one_row(check: Check, failures: Column) -> Column:
    return F.struct(
        F.lit(check.name).alias("check_name"),
        F.lit(check.table).alias("table_name"),
        failures.cast("bigint").alias("failures"),
        F.lit(check.severity).alias("_severity"),
    )


def _keys(df: DataFrame, *columns: str) -> DataFrame:
    """The key columns only, text in its packed form: violations are counted, not shown."""
    return packed(df.select(*columns), *columns)


def _orphan_counts(child: DataFrame, column: str, parent: DataFrame, field_name: str) -> DataFrame:
    """One row per non-NULL child key without a parent row, with its count.

    Parents are counted as for a check that they are unique, so that both checks share one shuffle.
    """
    parents = _value_counts(parent, field_name).select(F.col(field_name).alias("_parent_key"), F.col("n_rows").alias("_parents"))
    found = (F.col(column) == F.col("_parent_key")) & (F.col("_parents") > 0)
    return _value_counts(child, column).join(parents, found, "left_anti")


def _violations(check: Check, tables: dict[str, DataFrame]) -> DataFrame:
    df = tables[check.table]
    if check.kind in ("unique", "relationships", "unique_combination"):
        df = _keys(df, *check.columns)
    if check.kind == "unique":
        return unique_violations(df, check.columns[0])
    if check.kind == "accepted_values":
        return accepted_values_violations(df, check.columns[0], check.values)
    if check.kind == "relationships":
        parent_table, parent_field = check.parent
        return _orphan_counts(df, check.columns[0], _keys(tables[parent_table], parent_field), parent_field)
    if check.kind == "unique_combination":
        return combination_violations(df, check.columns)
    if check.kind == "custom":
        return check.custom(tables)
    raise ValueError(f"unknown check kind {check.kind!r}")


def run_checks(checks: Sequence[Check], tables: dict[str, DataFrame]) -> DataFrame:
    """One row per check: name, table, failure count and pass, warn or error.

    ``status`` is 'pass' with no failures, otherwise the check's severity.
    """
    parts: list[DataFrame] = []
    by_table: dict[str, list[Check]] = {}
    for chk in checks:
        if chk.row_level:
            by_table.setdefault(chk.table, []).append(chk)
    for table, row_checks in by_table.items():
        agg = tables[table].agg(
            *[F.count_if(_failing_row(c)).alias(f"_f{i}") for i, c in enumerate(row_checks)]
        )
        parts.append(
            agg.select(F.inline(F.array(*[_one_row(c, F.col(f"_f{i}")) for i, c in enumerate(row_checks)])))
        )
    for chk in checks:
        if chk.row_level:
            continue
        # A missing parent fails every row that refers to it.
        failures = F.coalesce(F.sum("n_rows"), F.lit(0)) if chk.kind == "relationships" else F.count(F.lit(1))
        counted = _violations(chk, tables).agg(failures.alias("_n"))
        parts.append(counted.select(F.inline(F.array(_one_row(chk, F.col("_n"))))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    status = F.when(F.col("failures") == 0, "pass").otherwise(F.col("_severity"))
    return out.select("check_name", "table_name", "failures", status.alias("status"))


def has_errors(report: DataFrame) -> bool:
    """True when any check in a report has status 'error'."""
    return report.where(F.col("status") == "error").limit(1).count() > 0


class CheckFailed(RuntimeError):
    """A check report holds at least one error; ``report`` is that report."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


def require_no_errors(report: DataFrame) -> DataFrame:
    """The stored report itself, or :class:`CheckFailed` when any check in it errors."""
    if has_errors(report):
        raise CheckFailed("the check report holds errors", report)
    return report
