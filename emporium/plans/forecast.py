"""Forecast of the item lines that each product category will sell in the next months.

A category's forecast is its share of the lines sold over the last months, times the
total that a straight line through these months' totals gives for the month ahead.  How
many months to look back is learnt: each choice forecasts earlier months from what was
known before them, and the one with the least error is used.

The monthly sales have one row per category and month, so the back-test, which repeats
them for every choice and start, stays small however many orders there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.sources.store import checkpoint_dir

#: Months to look back, of which the back-test chooses one.
LOOKBACKS = (3, 6, 9, 12, 18, 24)
#: Earlier forecasts that the back-test makes, each starting a month before the next one.
TRIALS = 12
MONTHS_AHEAD = 3


def month_number(year_month: Column) -> Column:
    """Months since the year 0 of a 'yyyy-MM' text."""
    return F.substring(year_month, 1, 4).cast("int") * 12 + F.substring(year_month, 6, 2).cast("int") - 1


def month_text(number: Column) -> Column:
    return F.format_string("%04d-%02d", F.floor(number / 12), F.pmod(number, F.lit(12)) + 1)


def _forecasts(sales: DataFrame, trials: DataFrame) -> DataFrame:
    """lookback, start, product_category, month and forecast for every trial; months start after ``start``."""
    window = sales.join(trials, (F.col("month") <= F.col("start")) & (F.col("month") > F.col("start") - F.col("lookback")))
    shares = window.groupBy("lookback", "start", "product_category").agg(F.sum("item_lines").alias("lines"))
    months = window.groupBy("lookback", "start", "month").agg(F.sum("item_lines").alias("total"))
    ahead = F.col("month") - F.col("start")
    line = months.groupBy("lookback", "start").agg(
        F.sum("total").alias("all_lines"),
        F.coalesce(F.regr_slope("total", ahead), F.lit(0.0)).alias("slope"),
        F.coalesce(F.regr_intercept("total", ahead), F.avg("total")).alias("level"),
    )
    steps = F.explode(F.sequence(F.lit(1), F.lit(MONTHS_AHEAD))).alias("step")
    total = F.greatest(F.col("level") + F.col("slope") * F.col("step"), F.lit(0.0))
    return shares.join(line, ["lookback", "start"]).select("*", steps).select(
        "lookback", "start", "product_category", (F.col("start") + F.col("step")).alias("month"),
        (total * F.col("lines") / F.col("all_lines")).alias("forecast"),
    )


def _trials(starts: list[int], lookbacks: tuple[int, ...], sales: DataFrame) -> DataFrame:
    rows = [(lookback, start) for start in starts for lookback in lookbacks]
    return F.broadcast(sales.sparkSession.createDataFrame(rows, "lookback int, start int"))


def forecast_lines(monthly: DataFrame, last_month: str, lookbacks: tuple[int, ...] = LOOKBACKS) -> DataFrame:
    """product_category, year_month and forecast_lines for the months after ``last_month``.

    ``monthly`` has product_category, year_month and item_lines.  Only months up to
    ``last_month`` are read.  Every category sold in them gets a row per month ahead, zero
    if it has not sold lately.
    """
    year, month = map(int, last_month.split("-"))
    last = year * 12 + month - 1
    known = monthly.where(F.col("year_month") <= last_month)
    checkpoint_dir(monthly.sparkSession)
    sales = known.select("product_category", month_number(F.col("year_month")).alias("month"), "item_lines").checkpoint()

    earlier = _trials([last - MONTHS_AHEAD - back for back in range(TRIALS)], lookbacks, sales)
    tried = _forecasts(sales, earlier).join(sales, ["product_category", "month"], "left")
    error = F.sum(F.abs(F.col("forecast") - F.coalesce("item_lines", F.lit(0))))
    best = tried.groupBy("lookback").agg(error.alias("error")).orderBy("error", "lookback").first()
    lookback = best["lookback"] if best else max(lookbacks)

    found = _forecasts(sales, _trials([last], (lookback,), sales))
    months = F.explode(F.sequence(F.lit(last + 1), F.lit(last + MONTHS_AHEAD))).alias("month")
    return (
        sales.select("product_category").distinct().select("product_category", months)
        .join(found, ["product_category", "month"], "left")
        .select("product_category", month_text(F.col("month")).alias("year_month"), F.coalesce("forecast", F.lit(0.0)).alias("forecast_lines"))
    )


def with_actual_lines(forecast: DataFrame, monthly: DataFrame) -> DataFrame:
    """The forecast beside what was sold (0 if nothing)."""
    sold = monthly.select("product_category", "year_month", "item_lines")
    return forecast.join(sold, ["product_category", "year_month"], "left").select(
        "product_category", "year_month", F.coalesce("item_lines", F.lit(0)).cast("bigint").alias("actual_lines"), "forecast_lines"
    )
