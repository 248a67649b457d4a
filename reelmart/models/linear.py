"""Predict a title's rating and its probability of being a core winner from its attributes.

Titles with identical feature tokens are aggregated into one weighted training row, which makes the
cost of fitting almost independent of catalog size.
"""

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from reelmart.lists.winners import flag_core_winners
from reelmart.models.features import attribute_tokens, data_role, genre_tokens
from reelmart.sources.scratch import checkpoint, write_scratch

# Size of the hashed feature space. Hashing covers every token regardless of vocabulary size.
_FEATURES = 1 << 15
# Round predictions to hide floating-point noise caused by task ordering during fitting.
_DECIMALS = 4


def predict_ratings(titles: DataFrame, ridge: float = 0.001) -> DataFrame:
    """Return a ``predicted_rating`` from 1 to 10 for every title, using ridge regression.

    ``titles`` has one row per id. The model is fitted on the training set, and the prediction is
    null only if that set is empty.
    """
    features = _build_features(titles).withColumn(
        "data_role", data_role(isnotnull("average_rating"))
    )
    train_df = (
        features.filter("data_role = 'train'")
        .groupBy("tokens")
        .agg(
            count("*").alias("weight"),
            avg(_clamp_rating("average_rating")).alias("label"),
        )
    )
    regression = LinearRegression(
        weightCol="weight", regParam=ridge, solver="l-bfgs", tol=1e-5
    )
    scored = _fit_and_score(regression, train_df, features, _clamp_rating("prediction"))
    return scored.selectExpr(
        "tconst", "data_role", "average_rating", "score AS predicted_rating"
    )


def predict_core_winners(titles: DataFrame, ridge: float = 0.005) -> DataFrame:
    """Return a ``win_probability`` for every title, using logistic regression.

    ``titles`` has one row per id and is treated as a single cohort. ``core_winner`` is null for
    titles missing a rating or votes. The model is fitted on the training set, and the probability
    is null only if that set is empty.
    """
    is_labeled = expr("average_rating IS NOT NULL AND num_votes IS NOT NULL")
    flagged = flag_core_winners(_build_features(titles, lit(0).alias("crawl_id")))
    features = checkpoint(
        flagged.select(
            "tconst",
            "tokens",
            data_role(is_labeled).alias("data_role"),
            when(is_labeled, col("core_winner")).alias("core_winner"),
        )
    )
    train_df = (
        features.filter("data_role = 'train'")
        .groupBy("tokens", expr("double(core_winner) AS label"))
        .agg(count("*").alias("weight"))
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=ridge, family="binomial", tol=1e-5
    )
    scored = _fit_and_score(
        regression, train_df, features, vector_to_array(col("probability"))[1]
    )
    return scored.selectExpr(
        "tconst", "data_role", "core_winner", "score AS win_probability"
    )


def _build_features(titles: DataFrame, *extra_cols: Column) -> DataFrame:
    tokens = concat(attribute_tokens(), genre_tokens()).alias("tokens")
    return checkpoint(
        titles.select("tconst", "average_rating", "num_votes", tokens, *extra_cols)
    )


def _clamp_rating(rating_col: str) -> Column:
    return least(greatest(rating_col, lit(1.0)), lit(10.0))


def _fit_and_score(
    estimator: Estimator, train_df: DataFrame, features: DataFrame, score: Column
) -> DataFrame:
    """Fit on weighted ``train_df`` and add ``score``, derived from model output, to ``features``."""
    train_df = checkpoint(train_df)
    if train_df.isEmpty():
        return features.withColumn("score", lit(None).cast("double"))
    vectorizer = HashingTF(
        numFeatures=_FEATURES, inputCol="tokens", outputCol="features"
    )
    fitted = estimator.fit(vectorizer.transform(train_df))
    # Save and reload the model to drop its training summary. The summary references the session,
    # which cannot be serialized for tasks once it has observed any metrics.
    model = type(fitted).load(write_scratch(train_df.sparkSession, fitted.save))
    predictions = model.transform(vectorizer.transform(features))
    return predictions.withColumn("score", F.round(score, _DECIMALS))
