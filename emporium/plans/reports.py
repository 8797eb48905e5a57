"""Analytical reports over the star schema.

Reports that count orders take the order fact with one row per order
(``Warehouse.order_fact_once``): the full fact keeps the source's repeated and stale
rows, so a report that summed it directly would count those orders twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.columns import exact_ratio, micros_between, money_total, year_month
from emporium.operators.relational import global_rank, ntile_of_rank

NOT_SOLD = ["canceled", "unavailable"]


def _avg_money(total: Column, n: Column) -> Column:
    return F.round(F.try_divide(total, n), 2).cast("decimal(38,2)")


def monthly_order_kpis(fact: DataFrame) -> DataFrame:
    """Volume, value and delivery performance per purchase month, each order once."""
    o = fact.where(F.col("order_date").isNotNull())
    agg = o.groupBy(year_month("order_date").alias("year_month")).agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_unique_id").alias("buyers"),
        F.count_if(F.col("is_canceled")).alias("canceled_orders"),
        money_total("order_total").alias("gross_value"),
        F.count_if(F.col("is_delivered")).alias("delivered_orders"),
        F.count_if(F.col("is_delivered_late")).alias("late_orders"),
        F.count("is_delivered_late").alias("_judged"),
        F.avg("days_to_delivery").alias("avg_days_to_delivery"),
    )
    return agg.select(
        "year_month",
        "orders",
        "buyers",
        "canceled_orders",
        "gross_value",
        _avg_money(F.col("gross_value"), F.col("orders")).alias("avg_order_value"),
        "delivered_orders",
        "late_orders",
        exact_ratio("late_orders", F.when(F.col("_judged") > 0, F.col("_judged"))).alias("late_share"),
        "avg_days_to_delivery",
    )


def seller_performance(item_fact: DataFrame, fact: DataFrame) -> DataFrame:
    """Per seller: orders, lines, revenue, mean review and late share over its orders.

    Line measures aggregate the lines directly.  Order measures first reduce the
    lines to distinct (seller, order) pairs so each order counts once per seller;
    both aggregates are partial before their shuffle, so the seller holding a
    large share of all lines is combined on the map side.
    """
    lines = item_fact.dropDuplicates().where(F.col("seller_id").isNotNull())
    orders = fact.select("order_id", "review_score", "is_delivered_late")
    line_measures = lines.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("item_lines"),
        money_total("item_price").alias("revenue"),
    )
    pairs = lines.select("seller_id", "order_id").distinct().join(orders, "order_id", "inner")
    order_measures = pairs.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(F.col("review_score").cast("double")).alias("avg_review_score"),
        F.count_if(F.col("is_delivered_late")).alias("_late"),
        F.count("is_delivered_late").alias("_judged"),
    )
    j = order_measures.join(line_measures, "seller_id", "inner")
    return j.select(
        "seller_id",
        "orders",
        "item_lines",
        "revenue",
        "avg_review_score",
        exact_ratio("_late", F.when(F.col("_judged") > 0, F.col("_judged"))).alias("late_share"),
    )


def payment_mix_by_month(payment_fact: DataFrame) -> DataFrame:
    """Payments, value, share of the month and mean installments per type and month."""
    p = payment_fact.dropDuplicates().where(F.col("order_date").isNotNull())
    agg = p.groupBy(year_month("order_date").alias("year_month"), "payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("order_id").alias("orders"),
        money_total("payment_value").alias("total_value"),
        F.avg("payment_installments").alias("avg_installments"),
    )
    month_total = F.sum("total_value").over(Window.partitionBy("year_month"))
    return agg.select(
        "year_month",
        "payment_type",
        "payments",
        "orders",
        "total_value",
        exact_ratio("total_value", F.when(month_total != 0, month_total)).alias("value_share"),
        "avg_installments",
    )


def person_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders with the person of their customer row; no person or no purchase time dropped."""
    c = customers.select("customer_id", "customer_unique_id").dropDuplicates(["customer_id"])
    return (
        orders.select("order_id", "customer_id", "purchased_at")
        .join(c, "customer_id", "inner")
        .where(F.col("customer_unique_id").isNotNull() & F.col("purchased_at").isNotNull())
    )


def customer_cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Share of each first-purchase cohort that buys again N months later.

    Orders are reduced to distinct (person, month) before anything meets per
    person, so a person with very many orders adds at most one row per month.
    """
    months = person_orders(customers, orders).select(
        "customer_unique_id", F.trunc("purchased_at", "month").alias("_m")
    ).distinct()
    cohort = months.groupBy("customer_unique_id").agg(F.min("_m").alias("_c"))
    j = months.join(cohort, "customer_unique_id")
    j = j.select(
        "customer_unique_id",
        year_month("_c").alias("cohort_month"),
        F.months_between("_m", "_c").cast("int").alias("months_since"),
    )
    sizes = cohort.groupBy(year_month("_c").alias("cohort_month")).agg(F.count(F.lit(1)).alias("cohort_size"))
    cells = j.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("buyers"))
    return cells.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "buyers",
        "cohort_size",
        exact_ratio("buyers", "cohort_size").alias("retention"),
    )


def sold_orders_per_person(fact: DataFrame) -> DataFrame:
    """One row per order that sold (not canceled or unavailable) and has a person."""
    return fact.where(
        ~F.col("order_status").isin(*NOT_SOLD) & F.col("customer_unique_id").isNotNull()
    )


def customer_lifetime_value(fact: DataFrame, current: DataFrame) -> DataFrame:
    """Per person: orders, spend, payments, first and last order and current state."""
    o = sold_orders_per_person(fact)
    agg = o.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("orders"),
        money_total("order_total").alias("total_spent"),
        money_total("payment_total").alias("total_paid"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    state = current.select("customer_unique_id", F.col("customer_state").alias("current_state"))
    return agg.join(state, "customer_unique_id", "left").select(
        "customer_unique_id",
        "orders",
        "total_spent",
        "total_paid",
        _avg_money(F.col("total_spent"), F.col("orders")).alias("avg_order_value"),
        "first_order_date",
        "last_order_date",
        "current_state",
    )


def delay_bucket(days: Column) -> Column:
    """Label of how early or late a delivery was against its estimate, in days."""
    return (
        F.when(days <= -8, "early_8_plus")
        .when(days <= -1, "early_1_7")
        .when(days == 0, "on_day")
        .when(days <= 3, "late_1_3")
        .when(days <= 10, "late_4_10")
        .otherwise("late_11_plus")
    )


def review_score_by_delay(fact: DataFrame) -> DataFrame:
    """Mean review score and low-score share per delivery-delay bucket."""
    o = fact.where(
        F.col("review_score").isNotNull() & F.col("delivery_delay_days").isNotNull()
    )
    return o.groupBy(delay_bucket(F.col("delivery_delay_days")).alias("delay_bucket")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(F.col("review_score").cast("double")).alias("avg_review_score"),
        F.avg((F.col("review_score") < 3).cast("double")).alias("low_score_share"),
    )


def category_review_scores(item_fact: DataFrame, fact: DataFrame) -> DataFrame:
    """Reviewed orders, mean review score and low-score share per English product category.

    An order counts once in every category it has a line in, however many lines
    that is: the distinct (order, category) pairs meet one row per reviewed
    order on order_id, so nothing fans out beyond the categories of an order.
    """
    scored = fact.where(F.col("review_score").isNotNull()).select("order_id", "review_score")
    pairs = item_fact.select("order_id", "product_category").distinct()
    return (
        pairs.join(scored, "order_id", "inner")
        .groupBy("product_category")
        .agg(
            F.count(F.lit(1)).alias("reviewed_orders"),
            F.avg(F.col("review_score").cast("double")).alias("mean_review_score"),
            F.avg((F.col("review_score") < 3).cast("double")).alias("low_score_share"),
        )
    )


EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def delivery_distance(
    items: DataFrame,
    orders: DataFrame,
    fact: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    geo: DataFrame,
) -> DataFrame:
    """Seller-to-customer zip-centroid distance for every (order, seller) pair.

    The order's customer is taken from the order fact reduced to one row per
    order, so each pair gets one customer row.  Zip centroids come from the
    geolocation rollup, which is unique per zip, so neither lookup fans out.
    """
    pairs = (
        items.where(F.col("seller_id").isNotNull())
        .select("order_id", "seller_id")
        .distinct()
        .join(orders.select("order_id"), "order_id", "left_semi")
    )
    o = fact.select("order_id", "customer_order_id", "days_to_delivery")
    c = customers.select(
        F.col("customer_id").alias("customer_order_id"), "customer_zip_prefix"
    ).dropDuplicates(["customer_order_id"])
    s = sellers.select("seller_id", "seller_zip_prefix")
    cg = geo.select(F.col("zip_prefix").alias("customer_zip_prefix"), F.col("latitude").alias("_clat"), F.col("longitude").alias("_clng"))
    sg = geo.select(F.col("zip_prefix").alias("seller_zip_prefix"), F.col("latitude").alias("_slat"), F.col("longitude").alias("_slng"))
    j = (
        pairs.join(o, "order_id", "left")
        .join(c, "customer_order_id", "left")
        .join(s, "seller_id", "left")
        .join(cg, "customer_zip_prefix", "left")
        .join(sg, "seller_zip_prefix", "left")
    )
    return j.select(
        "order_id",
        "seller_id",
        "customer_zip_prefix",
        "seller_zip_prefix",
        haversine_km(F.col("_clat"), F.col("_clng"), F.col("_slat"), F.col("_slng")).alias("distance_km"),
        "days_to_delivery",
    )


def monthly_revenue_by_category(item_fact: DataFrame) -> DataFrame:
    """Item revenue, freight, lines and share of the month per English category."""
    lines = item_fact.dropDuplicates().where(
        ~F.col("order_status").isin(*NOT_SOLD) & F.col("order_date").isNotNull()
    )
    agg = lines.groupBy(year_month("order_date").alias("year_month"), "product_category").agg(
        F.count(F.lit(1)).alias("item_lines"),
        F.count_distinct("order_id").alias("orders"),
        money_total("item_price").alias("revenue"),
        money_total("freight_value").alias("freight"),
    )
    month_total = F.sum("revenue").over(Window.partitionBy("year_month"))
    return agg.select(
        "year_month",
        "product_category",
        "item_lines",
        "orders",
        "revenue",
        "freight",
        exact_ratio("revenue", F.when(month_total != 0, month_total)).alias("revenue_share"),
    )


def category_running_revenue(item_fact: DataFrame) -> DataFrame:
    """Year-to-date running revenue per category, restarting every January."""
    m = monthly_revenue_by_category(item_fact).select("year_month", "product_category", "revenue")
    w = (
        Window.partitionBy("product_category", F.substring("year_month", 1, 4))
        .orderBy("year_month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return m.select(
        "year_month", "product_category", "revenue", F.sum("revenue").over(w).cast("decimal(38,2)").alias("running_revenue_ytd")
    )


def orders_by_weekday(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Orders, value and cancellations per day of the week, through the calendar."""
    o = fact.select("order_id", "order_date", "order_total", "is_canceled")
    d = calendar.select(F.col("date_key").alias("order_date"), "day_of_week", "day_name")
    return o.join(d, "order_date", "inner").groupBy("day_of_week", "day_name").agg(
        F.count(F.lit(1)).alias("orders"),
        money_total("order_total").alias("gross_value"),
        F.count_if(F.col("is_canceled")).alias("canceled_orders"),
    )


def rfm_segments(fact: DataFrame, reference_day: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Recency, frequency and monetary quintile scores of every buying person.

    Persons are scored on sold orders dated before ``reference_day``.  Each score
    splits the persons into five groups of sizes differing by at most one; the
    groups come from a rank computed by a distributed sort, never by moving all
    persons into one task.
    """
    o = sold_orders_per_person(fact).where(F.col("order_date") < F.lit(reference_day))
    p = o.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("frequency"),
        money_total("order_total").alias("monetary"),
        F.max("order_date").alias("_last"),
    )
    p = p.select(
        "customer_unique_id",
        F.datediff(F.lit(reference_day), F.col("_last")).cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )
    p = global_rank(p, [F.col("recency_days").desc(), F.col("customer_unique_id").asc()], "_r_rank")
    p = global_rank(p, [F.col("frequency").asc(), F.col("customer_unique_id").asc()], "_f_rank")
    p = global_rank(p, [F.col("monetary").asc(), F.col("customer_unique_id").asc()], "_m_rank")
    n = p.count()
    scored = p.select(
        "customer_unique_id",
        "recency_days",
        "frequency",
        "monetary",
        ntile_of_rank(F.col("_r_rank"), n, 5).alias("r_score"),
        ntile_of_rank(F.col("_f_rank"), n, 5).alias("f_score"),
        ntile_of_rank(F.col("_m_rank"), n, 5).alias("m_score"),
    )
    return scored.withColumn(
        "segment", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string"))
    )


def late_delivery_by_state(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Late share of delivered orders per customer state on the order and year."""
    o = fact.where(F.col("is_delivered_late").isNotNull())
    c = customers.select(F.col("customer_id").alias("customer_order_id"), "customer_state").dropDuplicates(
        ["customer_order_id"]
    )
    j = o.join(c, "customer_order_id", "left")
    agg = j.groupBy("customer_state", F.year("order_date").alias("year")).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if(F.col("is_delivered_late")).alias("late_orders"),
        F.avg(F.when(F.col("is_delivered_late"), F.col("delivery_delay_days"))).alias("avg_delay_days"),
    )
    return agg.select(
        "customer_state",
        "year",
        "delivered_orders",
        "late_orders",
        exact_ratio("late_orders", "delivered_orders").alias("late_share"),
        "avg_delay_days",
    )


def order_lifecycle_durations(orders: DataFrame) -> DataFrame:
    """Mean hours to approval and days to carrier and to customer, per purchase month; one row per order."""
    o = orders.where(F.col("purchased_at").isNotNull())
    return o.groupBy(year_month("purchased_at").alias("year_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(micros_between("purchased_at", "approved_at") / F.lit(3_600_000_000.0)).alias("approval_hours"),
        F.avg(micros_between("approved_at", "shipped_at") / F.lit(86_400_000_000.0)).alias("carrier_days"),
        F.avg(micros_between("shipped_at", "delivered_at") / F.lit(86_400_000_000.0)).alias("delivery_days"),
    )


def customer_geo_enrichment(current: DataFrame, geo: DataFrame) -> DataFrame:
    """Zip-centroid coordinates and geolocation city for every current person."""
    g = geo.select(F.col("zip_prefix").alias("customer_zip_prefix"), "latitude", "longitude", F.col("city").alias("geo_city"))
    j = current.join(g, "customer_zip_prefix", "left")
    return j.select(
        "customer_unique_id",
        "customer_zip_prefix",
        "customer_city",
        "latitude",
        "longitude",
        "geo_city",
        (F.col("customer_city") == F.col("geo_city")).alias("city_matches"),
    )


def seller_monthly_sales(item_fact: DataFrame) -> DataFrame:
    """Lines, orders, revenue, freight and categories per seller and month.

    One seller holds a large share of all lines; every measure here is
    partially aggregated per (seller, month) on the map side, and the distinct
    counts are split on (seller, month, value) first, so no task receives that
    seller's raw lines.
    """
    lines = item_fact.dropDuplicates().where(F.col("seller_id").isNotNull() & F.col("order_date").isNotNull())
    return lines.groupBy("seller_id", year_month("order_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("item_lines"),
        F.count_distinct("order_id").alias("orders"),
        money_total("item_price").alias("revenue"),
        money_total("freight_value").alias("freight"),
        F.count_distinct("product_category").alias("categories"),
    )


def state_shipping_flows(
    item_fact: DataFrame, fact: DataFrame, customers: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Lines, orders, freight and delivery time per seller-state to customer-state flow."""
    lines = item_fact.dropDuplicates().where(~F.col("order_status").isin(*NOT_SOLD))
    o = fact.select("order_id", "customer_order_id", "days_to_delivery")
    c = customers.select(F.col("customer_id").alias("customer_order_id"), "customer_state").dropDuplicates(
        ["customer_order_id"]
    )
    s = sellers.select("seller_id", F.col("seller_state"))
    order_state = o.join(c, "customer_order_id", "left").select("order_id", "customer_state", "days_to_delivery")
    j = lines.select("order_id", "seller_id", "freight_value").join(s, "seller_id", "left").join(
        order_state, "order_id", "left"
    )
    line_measures = j.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("item_lines"),
        F.avg(F.col("freight_value").cast("double")).alias("avg_freight"),
    )
    flow_orders = j.select("seller_state", "customer_state", "order_id", "days_to_delivery").dropDuplicates(
        ["seller_state", "customer_state", "order_id"]
    )
    order_measures = flow_orders.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("days_to_delivery").alias("avg_days_to_delivery"),
    )
    keys = (line_measures["seller_state"].eqNullSafe(order_measures["seller_state"])) & (
        line_measures["customer_state"].eqNullSafe(order_measures["customer_state"])
    )
    return line_measures.join(order_measures, keys, "inner").select(
        line_measures["seller_state"],
        line_measures["customer_state"],
        "item_lines",
        "orders",
        "avg_freight",
        "avg_days_to_delivery",
    )


def geolocation_coverage(customers: DataFrame, sellers: DataFrame, raw_geolocation: DataFrame) -> DataFrame:
    """Customer and seller zips with no geolocation point, with how many rows use them."""
    known = raw_geolocation.select(F.col("geolocation_zip_code_prefix").alias("zip_prefix")).distinct()
    used = customers.select(F.lit("customer").alias("party"), F.col("customer_zip_prefix").alias("zip_prefix")).unionByName(
        sellers.select(F.lit("seller").alias("party"), F.col("seller_zip_prefix").alias("zip_prefix"))
    )
    counts = used.where(F.col("zip_prefix").isNotNull()).groupBy("party", "zip_prefix").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    return counts.join(known, "zip_prefix", "left_anti").select("party", "zip_prefix", "n_rows")


def payment_gaps(fact: DataFrame, totals: DataFrame) -> DataFrame:
    """Orders whose payments differ from items plus freight by more than one cent."""
    o = fact
    gap = (F.col("payment_total") - F.col("order_total")).cast("decimal(38,2)")
    flagged = o.where(F.abs(gap) > F.lit(0.01).cast("decimal(38,2)"))
    pc = totals.select("order_id", "payment_count")
    return flagged.join(pc, "order_id", "left").select(
        "order_id", "order_status", "order_total", "payment_total", gap.alias("gap"), "payment_count"
    )


def top_products_per_category(item_fact: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the most item revenue in each English category.

    Lines of canceled and unavailable orders do not count, and repeated lines
    count once.  Ties go to the smaller product_id.  Catalyst keeps only the
    top ``k`` per category in each task before the shuffle (a partial window
    group limit), so a category with very many products never lands whole in
    one task.
    """
    lines = item_fact.dropDuplicates().where(
        ~F.col("order_status").isin(*NOT_SOLD) & F.col("product_id").isNotNull()
    )
    per_product = lines.groupBy("product_category", "product_id").agg(
        money_total("item_price").alias("revenue"),
        F.count(F.lit(1)).alias("item_lines"),
    )
    w = Window.partitionBy("product_category").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    ranked = per_product.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "product_category", F.col("rank").cast("int").alias("rank"), "product_id", "revenue", "item_lines"
    )


def untranslated_categories(items: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Categories whose products end up 'Unknown', with their products, lines and revenue.

    One row per Portuguese category as staged (NULL for products with none) that
    has no English name.  Product and
    line counts include products that sell nothing.
    """
    t = translation.select(F.col("product_category_pt").alias("_tpt")).distinct()
    p = products.join(t, products["product_category_pt"] == t["_tpt"], "left_anti").select(
        "product_id", "product_category_pt"
    )
    sold = items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_lines"), money_total("item_price").alias("_rev")
    )
    j = p.join(sold, "product_id", "left")
    agg = j.groupBy("product_category_pt").agg(
        F.count(F.lit(1)).alias("products"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("item_lines"),
        F.coalesce(F.sum("_rev"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
    )
    return agg.select("product_category_pt", "products", "item_lines", "revenue")


# Products of one basket that are paired in one task; a larger basket is spread over more.
BASKET_PART = 500


def products_bought_together(items: DataFrame, part: int = BASKET_PART) -> DataFrame:
    """For every two products that share an order: in how many, and how much more often than by chance.

    A basket of n products has n * (n - 1) / 2 pairs.  The first products of its pairs are
    dealt into parts of about ``part``, each of which meets the whole basket, so that a
    very large basket is paired by many tasks.
    """
    baskets = items.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    parts = baskets.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / part).cast("int").alias("parts"))
    dealt = baskets.join(parts, "order_id")
    first = dealt.select("order_id", F.pmod(F.xxhash64("product_id"), F.col("parts")).cast("int").alias("part"), F.col("product_id").alias("product_a"))
    second = dealt.select("order_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("product_id").alias("product_b"))
    pairs = (
        first.join(second, ["order_id", "part"]).where("product_a < product_b")
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    )
    per_product = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = baskets.agg(F.count_distinct("order_id").alias("baskets"))  # one row
    return (
        pairs.join(per_product.select(F.col("product_id").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
        .join(per_product.select(F.col("product_id").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
        .crossJoin(total)
        .select(
            "product_a", "product_b", "orders", "orders_a", "orders_b",
            (F.col("orders").cast("double") * F.col("baskets") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
        )
    )


# A letter and all letters and combining marks that follow it, in any script.
REVIEW_WORD = r"\p{L}[\p{L}\p{M}]*"


def low_review_words(reviews: DataFrame) -> DataFrame:
    """Per word of the review messages: reviews with it, how many score below three, and how that compares with all.

    Equal review rows count once, and so does a word within a message.
    """
    rated = reviews.dropDuplicates().where(F.col("review_score").isNotNull() & F.col("review_message").isNotNull())
    low = F.count_if(F.col("review_score") < 3)
    words = F.array_distinct(F.transform(F.regexp_extract_all("review_message", F.lit(REVIEW_WORD), F.lit(0)), F.lower))
    per_word = rated.select("review_score", F.explode(words).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("reviews"), low.alias("low_reviews")
    )
    overall = rated.agg(exact_ratio(low, F.count(F.lit(1))).alias("_overall"))  # one row
    share = exact_ratio("low_reviews", "reviews")
    return per_word.crossJoin(overall).select(
        "word", "reviews", "low_reviews", share.alias("low_share"), F.try_divide(share, F.col("_overall")).alias("lift")
    )
