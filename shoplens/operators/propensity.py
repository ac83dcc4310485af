"""Purchase propensity: score sessions by their chance of ending in a purchase.

Features come only from a session's first ``k`` events in time order, purchases
left out: how many of them are page views,
product views, cart adds and checkouts, how many distinct products they touch,
how long they span, the hour the session starts, and its entry device, market
and traffic source. Purchase events themselves are never used as features. The
label is whether the session has a 'purchase' event at all.

Sessions are split into training and held-out sets by a hash of their id, so
the split is stable across runs and partitionings. The model is Spark MLlib's
logistic regression, which trains with distributed aggregation over the
partitions; scoring is a plain projection.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import funnel_rank, step_flag

EARLY_STEPS = ("page_view", "product_view", "add_to_cart", "checkout")
CATEGORIES = ("device", "country", "traffic_source")
NUMERIC = tuple(f"n_{s}" for s in EARLY_STEPS) + ("n_products", "span_sec", "start_hour", "early_events")


def session_features(events: DataFrame, k: int = 3, holdout_share: float = 0.2) -> DataFrame:
    """One row per non-NULL session: early-event features, label and split."""
    with_ids = events.where(F.col("session_id").isNotNull())
    # Purchases go first: how many early rows are left must not tell that there was one.
    is_purchase = F.coalesce(F.col("event_type") == F.lit("purchase"), F.lit(False))
    rows = with_ids.where(~is_purchase).select("session_id", "event_id", "event_ts", "event_type", "product_id", *CATEGORIES)
    # By hour first, so that no task sorts a large part of the input or all events of a very long session.
    rows = rows.repartition("session_id", F.date_trunc("hour", "event_ts"))
    order = [F.asc_nulls_last("event_ts"), funnel_rank("event_type").asc(), F.asc_nulls_last("event_id")]
    # Spark applies such a limit before the shuffle too, so few rows of a session move.
    first_rows = rows.withColumn("seq_no", F.row_number().over(Window.partitionBy("session_id").orderBy(*order))).where(F.col("seq_no") <= k)
    entry = F.min(F.struct("seq_no", *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in CATEGORIES]))
    feats = first_rows.groupBy("session_id").agg(
        *[F.sum(step_flag(s)).cast("double").alias(f"n_{s}") for s in EARLY_STEPS],
        F.count_distinct("product_id").cast("double").alias("n_products"),
        F.coalesce(
            (F.unix_micros(F.max("event_ts")) - F.unix_micros(F.min("event_ts"))) / F.lit(1e6), F.lit(0.0)
        ).alias("span_sec"),
        F.coalesce(F.hour(F.min("event_ts")), F.lit(-1)).cast("double").alias("start_hour"),
        F.count(F.lit(1)).cast("double").alias("early_events"),
        entry.alias("entry"),
    )
    labels = with_ids.groupBy("session_id").agg(F.max(step_flag("purchase")).cast("double").alias("label"))
    bucket = F.pmod(F.xxhash64("session_id"), F.lit(10_000)) / F.lit(10_000.0)
    return (
        labels.join(feats, "session_id", "left")
        .fillna(0.0, list(NUMERIC))
        .select(
            "session_id",
            *NUMERIC,
            *[F.coalesce(F.col(f"entry.{c}"), F.lit("unknown")).alias(c) for c in CATEGORIES],
            "label",
            F.when(bucket < holdout_share, "test").otherwise("train").alias("split"),
        )
    )


def fit_propensity(features: DataFrame, reg: float = 0.01) -> PipelineModel:
    """Fit the logistic regression on the training split."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORIES]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in CATEGORIES], outputCols=[f"{c}_vec" for c in CATEGORIES], handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=list(NUMERIC) + [f"{c}_vec" for c in CATEGORIES], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50)
    pipeline = Pipeline(stages=[*indexers, encoder, assembler, model])
    return pipeline.fit(features.where(F.col("split") == "train"))


def score_sessions(model: PipelineModel, features: DataFrame) -> DataFrame:
    """session_id, purchase_score (probability of a purchase), purchased and split."""
    scored = model.transform(features)
    return scored.select(
        "session_id",
        vector_to_array("probability")[1].alias("purchase_score"),
        F.col("label").cast("int").alias("purchased"),
        "split",
    )


def purchase_propensity(events: DataFrame, k: int = 3) -> DataFrame:
    """Train on most sessions and score every session by its early events."""
    features = session_features(events, k).persist()
    model = fit_propensity(features)
    features.unpersist()
    return score_sessions(model, session_features(events, k))


def holdout_auc(scores: DataFrame) -> float:
    """Area under the ROC curve of the scores on the held-out sessions."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="purchase_score", labelCol="purchased")
    held_out = scores.where(F.col("split") == "test").withColumn("purchased", F.col("purchased").cast("double"))
    return evaluator.evaluate(held_out)
