"""Logistic regression model that predicts payment declines from features available at the time of the attempt."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    hour,
    isnan,
    isnotnull,
    least,
    lit,
    log2,
    lower,
    rint,
    trim,
    when,
    zeroifnull,
)

from millrace.functions.timestamps import epoch_micros
from millrace.operators.joins import lookup_join
from millrace.operators.profile import single_value
from millrace.plans.bookings import DECLINED, SETTLED
from millrace.session import materialize

# Prices and delays are encoded as log2 ratios to a typical value, clipped to limit data entry errors and outliers.
TYPICAL_PRICE = 200.0
TYPICAL_DELAY_SECONDS = 900.0
MAX_LOG2_RATIO = 4
HOURS_PER_BAND = 3

FEATURES = ("method", "hour_band", "price_level", "price_known", "delay_level")
HASH_BUCKETS = 1024
# L2 penalty weight, in training examples. It stabilizes small training sets and is negligible for large ones.
REGULARIZATION_WEIGHT = 5.0
# Effectively unlimited, so training stops at Spark's convergence tolerance.
MAX_ITERATIONS = 2**31 - 1
MIN_PROBABILITY = 1e-6


def filter_labeled_attempts(payments: DataFrame) -> DataFrame:
    """Return distinct settled or declined attempts, dropping rows with nulls."""
    return (
        payments.where(col("payment_status").isin(SETTLED, DECLINED))
        .dropna()
        .distinct()
    )


def train(attempts: DataFrame, bookings: DataFrame, model_path: str) -> None:
    """Fit the model on labeled attempts and save it to ``model_path``, which must not already exist.

    All features have low cardinality, so attempts are aggregated into weighted examples in one pass before fitting.
    One pseudo-example with null features is added per class, so an empty training set yields a probability of 0.5.
    """
    label = (col("payment_status") == DECLINED).cast("double").alias("label")
    pseudo_examples = attempts.sparkSession.range(0, 2, numPartitions=1).selectExpr(
        "CAST(id AS double) AS label"
    )
    examples = (
        _with_features(attempts, bookings)
        .select(*FEATURES, label)
        .unionByName(pseudo_examples, allowMissingColumns=True)
    )
    weighted_examples = materialize(
        examples.groupBy(*FEATURES, "label").agg(count("*").alias("weight")), "examples"
    )
    reg_param = REGULARIZATION_WEIGHT / single_value(
        weighted_examples.agg(F.sum("weight"))
    )
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=HASH_BUCKETS
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=reg_param,
        maxIter=MAX_ITERATIONS,
        family="binomial",
    )
    Pipeline(stages=[hasher, regression]).fit(weighted_examples).save(model_path)


def score(attempts: DataFrame, bookings: DataFrame, model_path: str) -> DataFrame:
    """Add ``decline_probability`` to each attempt using the saved model. Payment status is not used as a feature."""
    scored = PipelineModel.load(model_path).transform(
        _with_features(attempts, bookings)
    )
    probability = vector_to_array("probability")[1]
    clipped = greatest(
        lit(MIN_PROBABILITY), least(lit(1 - MIN_PROBABILITY), probability)
    )
    return scored.select(*attempts.columns, clipped.alias("decline_probability"))


def _with_features(attempts: DataFrame, bookings: DataFrame) -> DataFrame:
    price = when((col("price") > 0) & ~isnan("price"), col("price"))
    booking_lookup = bookings.groupBy("booking_id").agg(
        F.max(price).alias("price"), F.min("booking_time").alias("booked_at")
    )
    delay_seconds = (epoch_micros("payment_time") - epoch_micros("booked_at")) / 1e6
    return lookup_join(attempts, booking_lookup, ["booking_id"]).withColumns(
        {
            "method": lower(trim("payment_method")),
            "hour_band": floor(hour("payment_time") / HOURS_PER_BAND).cast("string"),
            "price_level": _log2_bucket(col("price") / TYPICAL_PRICE, steps=4),
            "price_known": isnotnull("price"),
            "delay_level": _log2_bucket(delay_seconds / TYPICAL_DELAY_SECONDS, steps=1),
        }
    )


def _log2_bucket(ratio: Column, steps: int) -> Column:
    """Return the clipped log2 of ``ratio``, rounded to the nearest ``1 / steps``. Null or non-positive ratios give 0."""
    bucket = rint(zeroifnull(log2(ratio)) * steps) / steps
    return greatest(lit(-MAX_LOG2_RATIO), least(lit(MAX_LOG2_RATIO), bucket))
