"""Risk that a delivered order's review scores below three, from delivery and order measures.

A logistic regression in Spark ML, fitted and applied on the executors: the
features are columns of the order fact, assembled and standardised by JVM
stages, so no row passes through Python.  The most recent orders are held
out from fitting, so the held-out score measures how the model does on orders
it has not seen yet, as it would in use; every delivered order is scored,
reviewed or not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions.columns import micros_between, timestamp_literal
from emporium.plans.marts import one_row_per_order
from emporium.sources.store import new_work_location

LOW_SCORE_BELOW = 3
# Orders purchased in the last HELD_OUT_DAYS before the newest purchase are held out.
HELD_OUT_DAYS = 120

FEATURES = [
    "days_to_delivery",
    "delivery_delay_days",
    "is_late",
    "has_delivery_time",
    "approval_hours",
    "carrier_days",
    "item_count",
    "distinct_seller_count",
    "distinct_product_count",
    "order_value",
    "freight_share",
    "max_installments",
    "payment_gap",
]


def _hours(end: str, start: str) -> Column:
    return micros_between(start, end) / 3.6e9


def held_out_start(orders: DataFrame, days: int = HELD_OUT_DAYS) -> dt.datetime | None:
    """Start of the held-out period: the newest purchase time minus ``days``."""
    newest = orders.agg(F.max("purchased_at")).first()[0]
    return None if newest is None else newest - dt.timedelta(days=days)


def order_features(fact: DataFrame) -> DataFrame:
    """One row per delivered order with its numeric features and, when reviewed, its label."""
    orders = one_row_per_order(fact.where(F.col("is_delivered")))
    start = held_out_start(orders)
    value = F.col("order_total").cast("double")
    features = {
        "days_to_delivery": F.coalesce(F.col("days_to_delivery").cast("double"), F.lit(0.0)),
        "delivery_delay_days": F.coalesce(F.col("delivery_delay_days").cast("double"), F.lit(0.0)),
        "is_late": F.coalesce(F.col("is_delivered_late").cast("double"), F.lit(0.0)),
        "has_delivery_time": F.col("delivered_at").isNotNull().cast("double"),
        "approval_hours": F.coalesce(_hours("approved_at", "purchased_at"), F.lit(0.0)),
        "carrier_days": F.coalesce(_hours("delivered_at", "shipped_at") / 24.0, F.lit(0.0)),
        "item_count": F.col("item_count").cast("double"),
        "distinct_seller_count": F.coalesce(F.col("distinct_seller_count").cast("double"), F.lit(0.0)),
        "distinct_product_count": F.coalesce(F.col("distinct_product_count").cast("double"), F.lit(0.0)),
        "order_value": F.log1p(F.greatest(value, F.lit(0.0))),
        "freight_share": F.coalesce(F.try_divide(F.col("freight_total").cast("double"), value), F.lit(0.0)),
        "max_installments": F.coalesce(F.col("max_installments").cast("double"), F.lit(0.0)),
        "payment_gap": F.abs(F.col("payment_total").cast("double") - value),
    }
    label = F.when(F.col("review_score").isNotNull(), (F.col("review_score") < LOW_SCORE_BELOW).cast("double"))
    held_out = F.lit(False) if start is None else F.coalesce(
        F.col("purchased_at") >= timestamp_literal(start), F.lit(False)
    )
    return orders.select(
        "order_id",
        "order_date",
        "review_score",
        label.alias("label"),
        F.when(held_out, "held_out").otherwise("train").alias("sample"),
        *[c.alias(name) for name, c in features.items()],
    )


def fit(features: DataFrame, reg_param: float = 0.01, max_iter: int = 100) -> PipelineModel:
    """Fit on the reviewed orders of the training sample.

    The model is returned as saved and loaded again: a freshly fitted one still holds
    its training session, which cannot always be sent to the tasks.
    """
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter),
        ]
    )
    training = features.where((F.col("sample") == "train") & F.col("label").isNotNull())
    location = new_work_location(features.sparkSession, "low-review-model")
    pipeline.fit(training).save(location)
    return PipelineModel.load(location)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Every order with its predicted chance of a low review."""
    scored = model.transform(features)
    return scored.select(
        "order_id",
        "order_date",
        "sample",
        "review_score",
        F.col("label").cast("boolean").alias("is_low_review"),
        vector_to_array("probability")[1].alias("low_review_probability"),
    )


def held_out_auc(model: PipelineModel, features: DataFrame) -> float:
    """Area under the ROC curve on the reviewed held-out orders."""
    held_out = features.where((F.col("sample") == "held_out") & F.col("label").isNotNull())
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    return evaluator.evaluate(model.transform(held_out))


def low_review_risk(fact: DataFrame) -> DataFrame:
    """Fit on the training sample and score every delivered order.

    The features are stored once for fitting and scoring.
    """
    spark = fact.sparkSession
    location = new_work_location(spark, "low-review-features")
    order_features(fact).write.parquet(location)
    features = spark.read.parquet(location)
    return score(fit(features), features)
