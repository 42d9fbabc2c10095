"""Logistic regression that returns the fitted model as a column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PROBABILITY_DECIMALS = 6


def fit_probability(
    training: DataFrame, features: Sequence[Column], label_col: str
) -> Column:
    """Fit the boolean ``label_col`` on finite features and return a reusable probability column.

    If the training data has only one class, return a constant (the smoothed positive rate).
    """
    row_count, positive_count = training.agg(
        F.count("*"), F.count_if(label_col)
    ).first()
    if positive_count in (0, row_count):
        return F.lit((positive_count + 1) / (row_count + 2))

    vector = array_to_vector(F.array(*(feature.cast("double") for feature in features)))
    examples = training.select(
        vector.alias("features"), F.col(label_col).cast("double").alias("label")
    )
    # Weight the penalty as one example: it stabilises small datasets and barely affects large ones.
    model = LogisticRegression(regParam=1 / row_count, tol=1e-5).fit(examples)
    terms = (
        float(coef) * feature for coef, feature in zip(model.coefficients, features)
    )
    log_odds = sum(terms, F.lit(model.intercept))
    return F.round(1 / (1 + F.exp(-log_odds)), _PROBABILITY_DECIMALS)
