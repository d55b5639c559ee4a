"""Conversion propensity of open carts.

A logistic regression (Spark ML, trained distributed on the cluster) learns
from every cart, converted or not, how likely a cart is to end in a completed
checkout given what happened before the outcome:

* the session's behaviour without its completion events: steps reached
  (add, cart view, checkout start), events, value added, time spent;
* the shopper's history when the session began: earlier sessions, and the
  recovery messages sent, opened and clicked by then.

Open (abandoned) carts are then scored; a recovery run can aim messages at
carts that are likely to convert with a nudge. Training rows are split by a
hash of the session id, so the held-out share is stable from run to run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlane.functions.money import line_amount, money, total
from cartlane.operators.sessions import ADD, COMPLETE, SESSION_KEY

FEATURES = [
    "events_before",
    "adds",
    "cart_views",
    "checkout_starts",
    "log_value_added",
    "log_minutes",
    "other_sessions",
    "messages_received",
    "messages_opened",
    "messages_clicked",
]


def cart_features(events: DataFrame, ledger: DataFrame, engagement: DataFrame) -> DataFrame:
    """One row per cart (session with an add): features and the `converted` label."""
    before = F.col("event_type") != COMPLETE
    amount = line_amount(F.col("price"), F.col("quantity"))
    per_session = events.groupBy(*SESSION_KEY).agg(
        F.count_if(before).alias("events_before"),
        F.count_if(F.col("event_type") == ADD).alias("adds"),
        F.count_if(F.col("event_type") == "cart_view").alias("cart_views"),
        F.count_if(F.col("event_type") == "checkout_start").alias("checkout_starts"),
        total(F.when(F.col("event_type") == ADD, amount)).alias("_added"),
        F.min(F.when(before, F.col("event_timestamp"))).alias("_first"),
        F.max(F.when(before, F.col("event_timestamp"))).alias("_last"),
        F.bool_or(F.col("event_type") == COMPLETE).alias("_done"),
        total(amount).alias("_value"),
    )
    kinds = engagement.groupBy("session_id").agg(
        F.min(F.when(F.col("kind") == "open", F.col("ts"))).alias("_opened"),
        F.min(F.when(F.col("kind") == "click", F.col("ts"))).alias("_clicked"),
    )
    messages = (
        ledger.filter(F.col("user_id").isNotNull())
        .groupBy("session_id", "user_id").agg(F.min("sent_at").alias("_sent"))
        .join(kinds, "session_id", "left")
    )
    # One timeline per shopper: what counts is what had happened when a session began.
    happened = {"other_sessions": "_first", "messages_received": "_sent",
                "messages_opened": "_opened", "messages_clicked": "_clicked"}
    marks = lambda kind: [F.lit(int(name == kind)).alias(name) for name in happened]
    timeline = per_session.select(*SESSION_KEY, F.col("_first").alias("_at"), *marks("other_sessions"))
    for name in list(happened)[1:]:
        at = F.col(happened[name])
        timeline = timeline.unionByName(messages.filter(at.isNotNull()).select(
            F.lit(None).cast("string").alias("session_id"), "user_id", at.alias("_at"), *marks(name)))
    earlier = (Window.partitionBy("user_id").orderBy("_at", F.desc("other_sessions"), "session_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    history = timeline.select(
        *SESSION_KEY, F.col("other_sessions").alias("_start"),
        *[F.sum(name).over(earlier).alias(name) for name in happened],
    ).filter("_start = 1").drop("_start")
    carts = per_session.filter(F.col("adds") > 0).join(history, [*SESSION_KEY], "left")
    seconds = F.unix_seconds("_last") - F.unix_seconds("_first")
    return carts.select(
        *SESSION_KEY,
        *[F.col(c).cast("double").alias(c) for c in
          ("events_before", "adds", "cart_views", "checkout_starts")],
        F.log1p(F.coalesce(money(F.col("_added")), F.lit(0.0))).alias("log_value_added"),
        F.log1p(F.coalesce(seconds / 60.0, F.lit(0.0))).alias("log_minutes"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in
          happened],
        F.col("_done").cast("double").alias("converted"),
        money(F.col("_value")).alias("cart_value"),
    )


def held_out(features: DataFrame, share_pct: int = 20) -> tuple[DataFrame, DataFrame]:
    """Deterministic split into (training, held-out) by a hash of the session id."""
    bucket = F.pmod(F.xxhash64("session_id", "user_id"), F.lit(100))
    return features.filter(bucket >= share_pct), features.filter(bucket < share_pct)


@dataclass
class PropensityModel:
    """Fitted coefficients of the logistic regression over `FEATURES`.

    Scoring is a plain column expression, 1 / (1 + exp(-(b + w . x))), so it
    runs inside whole-stage code generation with no model object shipped to
    the tasks.
    """

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, training: DataFrame, reg_param: float = 0.01) -> PropensityModel:
        assembled = VectorAssembler(
            inputCols=FEATURES, outputCol="features", handleInvalid="keep"
        ).transform(training)
        lr = LogisticRegression(featuresCol="features", labelCol="converted",
                                regParam=reg_param, maxIter=50)
        fitted = lr.fit(assembled)
        weights = dict(zip(FEATURES, (float(w) for w in fitted.coefficients)))
        return cls(float(fitted.intercept), weights)

    def margin(self) -> Column:
        total = F.lit(self.intercept)
        for name, weight in self.weights.items():
            total = total + F.lit(weight) * F.coalesce(F.col(name), F.lit(0.0))
        return total

    def score(self, features: DataFrame) -> DataFrame:
        return features.withColumn(
            "conversion_score", F.lit(1.0) / (F.lit(1.0) + F.exp(-self.margin()))
        )

    def auc(self, labelled: DataFrame) -> float:
        evaluator = BinaryClassificationEvaluator(
            labelCol="converted", rawPredictionCol="conversion_score", metricName="areaUnderROC"
        )
        return evaluator.evaluate(self.score(labelled))


def conversion_propensity(events: DataFrame, ledger: DataFrame,
                          engagement: DataFrame) -> DataFrame:
    """Score each open cart's chance of converting, most promising first.

    Open carts are the abandoned ones: an add to cart and no checkout.
    """
    features = cart_features(events, ledger, engagement).cache()
    training, _ = held_out(features)
    model = PropensityModel.fit(training)
    scored = model.score(features.filter(F.col("converted") == 0))
    return scored.select(*SESSION_KEY, "cart_value", "conversion_score").orderBy(
        F.desc("conversion_score"), "session_id", "user_id"
    )
