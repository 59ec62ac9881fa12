"""Predict at booking time whether a shipment's delivery fee will exceed its revenue."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct, FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, exp, expr, lit, unwrap_udt

from parcelhouse.functions.dates import timestamp_literal
from parcelhouse.operators.joins import sort_merge_join
from parcelhouse.session import materialize

# Fees are roughly a product of service, location and weight factors, so the decision boundary is linear on a
# log scale. Numeric features are rounded so that many bookings aggregate into one weighted training row.
_FEATURES = {
    "service": "coalesce(service_id, '?')",
    "office": "coalesce(dest_pos_id, '?')",
    "province": "coalesce(trim(TRAILING '0123456789' FROM dest_pos_id), '?')",
    "log_revenue": "IF(revenue_amount > 0, rint(ln(revenue_amount / 20000D) * 20) / 20, 0D)",
    "unbilled": "revenue_amount <= 0",
    "log_weight": "IF(weight_kg > 0, rint(ln(1 + weight_kg / 10) * 20) / 20, 0D)",
    "unweighed": "(weight_kg > 0) IS NOT TRUE",
}
_NUM_HASHED_FEATURES = 1 << 12


def predict_loss_probabilities(
    revenue_df: DataFrame, delivery_df: DataFrame, train_before: datetime
) -> DataFrame:
    """Fit a logistic regression on shipments booked before ``train_before`` and score those booked from then on.

    Features use booking data only. The optimiser iterates over counts per feature combination rather than
    individual shipments. If the training set is empty, every probability is 0.5.
    """
    joined_df = sort_merge_join(
        revenue_df, delivery_df.select("shipment_id", "delivery_fee"), "shipment_id"
    )
    labelled_df = joined_df.select(
        "shipment_id",
        expr("delivery_fee > revenue_amount AS is_loss"),
        (joined_df["created_at"] < timestamp_literal(train_before)).alias(
            "is_training"
        ),
        *[expr(f"{expression} AS {name}") for name, expression in _FEATURES.items()],
    )
    examples_df = materialize(labelled_df.filter("is_loss IS NOT NULL"), "examples")
    train_df = examples_df.filter("is_training")
    test_df = examples_df.filter("NOT is_training")
    if train_df.isEmpty():
        return test_df.selectExpr("shipment_id", "is_loss", "0.5D AS loss_probability")

    hasher = FeatureHasher(
        inputCols=list(_FEATURES),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    counts_df = train_df.groupBy(
        expr("CAST(is_loss AS DOUBLE) AS label"), *_FEATURES
    ).count()
    regression = LogisticRegression(
        family="binomial", weightCol="count", regParam=1e-3, maxIter=20
    )
    model = regression.fit(hasher.transform(counts_df))

    # Send only the coefficients to the executors. The fitted model includes its training summary, which
    # references the SparkSession, and the session is not always serialisable.
    scaler = ElementwiseProduct(
        scalingVec=model.coefficients, inputCol="features", outputCol="terms"
    )
    terms = unwrap_udt("terms")["values"]
    log_odds = aggregate(terms, lit(model.intercept), lambda acc, term: acc + term)
    probability = F.round(1 / (1 + exp(-log_odds)), 6).alias("loss_probability")
    return scaler.transform(hasher.transform(test_df)).select(
        "shipment_id", "is_loss", probability
    )
