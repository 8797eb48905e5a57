"""Approximate aggregates for volumes where exact answers cost too much.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``) and
quantiles its Greenwald-Khanna summaries (``percentile_approx``); both merge
partial sketches across tasks, so they never gather a group's values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.columns import year_month

# Relative standard deviation of the distinct-count sketch, and the accuracy
# parameter of the quantile summaries (relative rank error 1 / accuracy).
DISTINCT_RSD = 0.005
QUANTILE_ACCURACY = 10_000


def monthly_distinct_buyers(person_orders: DataFrame) -> DataFrame:
    """Estimated distinct persons buying per purchase month."""
    return person_orders.groupBy(year_month("purchased_at").alias("year_month")).agg(
        F.approx_count_distinct("customer_unique_id", DISTINCT_RSD).cast("bigint").alias("buyers_estimate")
    )


def monthly_delivery_quantiles(orders: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of days to delivery per month."""
    o = orders.where(F.col("days_to_delivery").isNotNull() & F.col("order_date").isNotNull())
    q = F.percentile_approx("days_to_delivery", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = o.groupBy(year_month("order_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return agg.select(
        "year_month",
        "n",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def heavy_hitters(df: DataFrame, column: str, fraction: float) -> DataFrame:
    """Values of ``column`` carrying at least ``fraction`` of the non-NULL rows, with counts.

    Counting per value aggregates partially in every task, so the very frequent
    values this looks for are combined before the shuffle; the result per value
    is exact, which is within any error allowance.  The total is one scalar.
    """
    rows = df.where(F.col(column).isNotNull())
    total = rows.count()
    counts = rows.groupBy(column).agg(F.count(F.lit(1)).alias("line_estimate"))
    return counts.where(F.col("line_estimate") >= F.lit(fraction * total))
