"""The conversion model ranks held-out carts well and scores only open carts."""

from __future__ import annotations

from pyspark.sql import functions as F

from cartlane.operators import propensity, sessions
from cartlane.plans import queries


def test_held_out_ranking(spark, medium_tables):
    events = queries.silver(spark, medium_tables)
    features = propensity.cart_features(events, queries.sends(spark, medium_tables),
                                        queries.engagement(spark, medium_tables)).cache()
    training, held = propensity.held_out(features)
    assert training.join(held, ["session_id", "user_id"], "left_semi").count() == 0
    model = propensity.PropensityModel.fit(training)
    assert model.auc(held) > 0.75


def test_scores_cover_open_carts(spark, small_tables):
    scored = queries.conversion_propensity(spark, small_tables)
    carts = sessions.abandoned_carts(queries.silver(spark, small_tables))
    assert scored.count() == carts.count()
    bad = scored.filter((F.col("conversion_score") < 0) | (F.col("conversion_score") > 1))
    assert bad.count() == 0
