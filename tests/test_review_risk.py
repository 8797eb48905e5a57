"""The low-review model ranks held-out orders better than chance and scores every delivered order.

The held-out period is the most recent 120 days, so the larger tables are used:
at the smallest scales it holds too few reviewed orders for a stable score.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from emporium.plans import review_risk
from emporium.plans.warehouse import Warehouse
from tests.conftest import data_dir


def test_held_out_ranking_and_coverage(spark):
    fact = Warehouse(spark, data_dir("sf0.1")).fct_orders
    features = review_risk.order_features(fact).cache()
    model = review_risk.fit(features)
    auc = review_risk.held_out_auc(model, features)
    assert auc > 0.6, auc

    scored = review_risk.score(model, features)
    delivered = fact.where("is_delivered").select("order_id").distinct().count()
    assert scored.count() == delivered
    assert scored.select("order_id").distinct().count() == delivered
    bad = scored.where(~F.col("low_review_probability").between(0.0, 1.0)).count()
    assert bad == 0
    held = features.where(F.col("sample") == "held_out").count()
    assert 0 < held < features.count()
    features.unpersist()
