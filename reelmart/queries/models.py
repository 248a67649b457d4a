"""Queries that fit a model and apply it to every title."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.catalog.merge import deduplicate_basics
from reelmart.models import segments
from reelmart.models.genres import impute_genres
from reelmart.models.linear import predict_core_winners, predict_ratings
from reelmart.operators.cleaning import filter_valid_ids
from reelmart.queries.inputs import Inputs


def rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for every title, including unrated titles."""
    return predict_ratings(Inputs(spark, data_dir).titles())


def core_winner_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each title's probability of being a catalog-wide core winner."""
    return predict_core_winners(Inputs(spark, data_dir).titles())


def genre_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre for every title, including those with missing genres."""
    return impute_genres(deduplicate_basics(Inputs(spark, data_dir).basics()))


def winner_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the listed titles into six segments by rating, votes, runtime and year."""
    inputs = Inputs(spark, data_dir)
    return segments.winner_segments(
        inputs.titles(), filter_valid_ids(inputs.raw("list_rows"))
    )
