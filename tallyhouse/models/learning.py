"""Shared modelling utilities: the train/test split and a binary classifier."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, isnull, lit, right, when

from tallyhouse.scratch import checkpoint, materialize_and_count

# IDs and labels ending in one of these digits are held out for evaluation.
HOLDOUT_SUFFIXES = ("0", "1", "2")


def is_holdout_id(id_col: Column | str) -> Column:
    """Return whether an ID is in the 30% holdout set, which must not be used for training."""
    return right(id_col, lit(1)).isin(*HOLDOUT_SUFFIXES)


def subset(label: Column | str, is_holdout: Column) -> Column:
    """Return the row's split: ``unlabelled`` if the label is null, ``test`` if held out, otherwise ``train``."""
    return when(isnull(label), "unlabelled").when(is_holdout, "test").otherwise("train")


def assemble_features(feature_cols: Sequence[str]) -> Column:
    """Assemble numeric columns into the ``features`` vector expected by Spark ML estimators."""
    return array_to_vector(array(*feature_cols).cast("array<double>")).alias("features")


def fit_logistic_probability(
    examples: DataFrame, feature_cols: Sequence[str], label: Column
) -> Column:
    """Fit a logistic regression and return the probability that ``label`` is true, as a column expression.

    If the training data has fewer than two classes, no model can be fitted, so return the smoothed positive rate.
    """
    labelled = examples.select(
        assemble_features(feature_cols), label.cast("double").alias("label")
    )
    training, num_positive, num_negative = materialize_and_count(
        checkpoint, labelled, col("label") == 1, col("label") == 0
    )
    if not num_positive or not num_negative:
        return lit((num_positive + 1) / (num_positive + num_negative + 2))
    model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(training)
    terms = (
        float(weight) * col(name)
        for name, weight in zip(feature_cols, model.coefficients, strict=True)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
