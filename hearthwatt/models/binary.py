"""Train a binary classifier on historical data and score a later holdout set."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthwatt.sources.scratch import Scratch

REGULARISATION = 1e-3
# Round coefficients for reproducibility, since their last digits depend on task completion order.
COEFFICIENT_DECIMALS = 5


def score_held_out(
    examples: DataFrame,
    keep_cols: list[str],
    label_col: str,
    features: Mapping[str, Column],
    is_held_out: Column,
) -> DataFrame:
    """Return ``keep_cols``, ``label_col``, ``probability`` and ``predicted`` for held-out examples.

    Fits a logistic regression on the remaining labelled examples, with balanced class weights so
    that minority-class recall is on par with the majority class. Null features are imputed as 0, so
    features should be centred or paired with a missing-value indicator.
    """
    inputs = [
        F.coalesce(value.cast("double"), F.lit(0.0)) for value in features.values()
    ]
    features_df, _ = Scratch(examples.sparkSession, "examples").save(
        examples.select(
            *keep_cols,
            label_col,
            is_held_out.alias("held_out"),
            F.array(*inputs).alias("inputs")
        )
    )
    train_df = features_df.filter(~F.col("held_out") & F.col(label_col).isNotNull())
    return (
        features_df.filter("held_out")
        .select(
            *keep_cols, label_col, _fit(train_df, F.col(label_col)).alias("probability")
        )
        .withColumn("predicted", F.col("probability") >= 0.5)
    )


def _fit(train_df: DataFrame, label: Column) -> Column:
    """Fit the model and return the positive-class probability as an expression over ``inputs``."""
    num_positive, num_negative = train_df.agg(
        F.count_if(label), F.count_if(~label)
    ).first()
    if not (num_positive and num_negative):
        return F.lit((num_positive + 1) / (num_positive + num_negative + 2))

    weighted_df = train_df.select(
        label.cast("double").alias("label"),
        F.when(label, num_negative / num_positive).otherwise(1.0).alias("weight"),
        array_to_vector("inputs").alias("features"),
    )
    lr = LogisticRegression(
        weightCol="weight", regParam=REGULARISATION, maxIter=40, tol=1e-4
    )
    model = lr.fit(weighted_df)
    params = (model.intercept, *model.coefficients)
    intercept, *coefficients = (
        round(float(value), COEFFICIENT_DECIMALS) for value in params
    )
    margin = intercept + sum(
        coef * F.col("inputs")[i] for i, coef in enumerate(coefficients)
    )
    return 1 / (1 + F.exp(-margin))
