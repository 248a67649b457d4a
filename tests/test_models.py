"""Model tests, evaluated on held-out titles."""

import math
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from reelmart.models.genres import impute_genres
from reelmart.models.linear import predict_core_winners, predict_ratings
from reelmart.models.segments import winner_segments
from reelmart.operators.cleaning import conform_columns
from reelmart.queries import models
from reelmart.queries.definitions import with_dependencies
from reelmart.queries.inputs import Inputs
from reelmart.schemas import CATALOG_SCHEMA
from reelmart.sources.frames import write_with_metrics
from tests.support import assert_rows_equal, data_dir, create_df, run_sql


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def run_reference_sql(folder, statement):
    return run_sql(folder, with_dependencies(statement))[1]


def create_catalog_df(spark, *rows):
    schema = """tconst string, genres string, average_rating double, num_votes bigint,
        runtime_minutes bigint, start_year bigint"""
    return conform_columns(create_df(spark, schema, rows), CATALOG_SCHEMA)


def test_rating_model_beats_mean_baseline_without_test_label_leakage(spark, folder):
    pdf = (
        models.rating_prediction(spark, folder)
        .toPandas()
        .set_index("tconst")
        .sort_index()
    )
    assert [(len(pdf),)] == run_reference_sql(
        folder, "SELECT count(*) FROM unique_titles"
    )
    assert pdf.predicted_rating.between(1, 10).all()
    test_pdf = pdf[pdf.data_role == "test"]
    train_pdf = pdf[pdf.data_role == "train"]
    assert set(test_pdf.index.str[-1]) == {"0", "5"} and not {"0", "5"} & set(
        train_pdf.index.str[-1]
    )
    error = math.dist(test_pdf.average_rating, test_pdf.predicted_rating)
    assert error <= 0.9 * math.dist(
        test_pdf.average_rating, [train_pdf.average_rating.mean()] * len(test_pdf)
    )

    perturbed_rating = expr(
        "IF(right(tconst, 1) IN ('0', '5'), 11 - average_rating, average_rating)"
    )
    titles_df = (
        Inputs(spark, folder)
        .titles()
        .withColumn("average_rating", perturbed_rating)
        .repartition(3)
    )
    rerun_pdf = predict_ratings(titles_df).toPandas().set_index("tconst").sort_index()
    assert rerun_pdf.predicted_rating.equals(pdf.predicted_rating)


def test_win_probabilities_meet_auc_threshold_and_are_calibrated(spark, folder):
    result_df = models.core_winner_prediction(spark, folder)
    statement = """
        SELECT tconst, CASE WHEN average_rating + num_votes NOTNULL THEN
            average_rating >= round(quantile_cont(average_rating, 0.75) OVER (), 12)
            AND num_votes >= quantile_cont(num_votes, 0.75) OVER () END
        FROM unique_titles"""
    assert_rows_equal(
        result_df.select("tconst", "core_winner"), run_reference_sql(folder, statement)
    )
    pdf = result_df.toPandas()
    assert pdf.win_probability.between(0, 1).all()
    test_pdf = pdf[pdf.data_role == "test"]
    is_winner = test_pdf.core_winner.astype(bool)
    auc = (
        test_pdf.win_probability.rank()[is_winner].mean() - (is_winner.sum() + 1) / 2
    ) / (~is_winner).sum()
    assert auc >= 0.6
    assert test_pdf.win_probability.mean() == pytest.approx(is_winner.mean(), abs=0.04)


def test_predicts_winners_in_session_with_observed_metrics(spark):
    session = spark.newSession()
    write_with_metrics(lambda df: df.collect(), session.range(1), seen="count(*)")
    titles_df = create_catalog_df(
        session, ("tt1", "War", 9.0, 500), ("tt2", "Drama", 2.0, 5)
    )
    probabilities = dict(
        predict_core_winners(titles_df).select("tconst", "win_probability").collect()
    )
    assert probabilities["tt1"] > 0.5 > probabilities["tt2"]


def test_genre_imputation_beats_most_frequent_genre_baseline(spark, folder):
    genres_by_title = dict(
        run_reference_sql(
            folder,
            "SELECT tconst, coalesce($known_tags(genres), []) FROM unique_titles",
        )
    )
    rows = models.genre_imputation(spark, folder).collect()
    assert {row.tconst: row.data_role != "unlabeled" for row in rows} == {
        title_id: bool(genres) for title_id, genres in genres_by_title.items()
    }
    train_genre_counts = Counter(
        genre
        for row in rows
        if row.data_role == "train"
        for genre in set(genres_by_title[row.tconst])
    )
    assert {row.predicted_genre for row in rows} <= set(train_genre_counts)
    test_rows = [row for row in rows if row.data_role == "test"]
    accuracy = np.mean(
        [row.predicted_genre in genres_by_title[row.tconst] for row in test_rows]
    )
    assert accuracy >= 0.1 + np.mean(
        [
            train_genre_counts.most_common(1)[0][0] in genres_by_title[row.tconst]
            for row in test_rows
        ]
    )


def test_genre_imputation_learns_rare_classes_at_high_cardinality(spark):
    word_by_genre = {
        f"Genre {n}": chr(ord("a") + n // 26) + chr(ord("a") + n % 26)
        for n in range(120)
    }
    rows = [
        (f"tt{n}0{copy_index}{last_digit}", genre, f"The {word}")
        for n, (genre, word) in enumerate(word_by_genre.items(), 100)
        for copy_index in range(9 if n < 200 else 1)
        for last_digit in (0, 1, 2)
    ]
    titles_df = create_df(
        spark, "tconst string, genres string, primary_title string", rows
    )
    predictions_df = impute_genres(conform_columns(titles_df, CATALOG_SCHEMA)).select(
        "tconst", "predicted_genre"
    )
    assert_rows_equal(predictions_df, [row[:2] for row in rows])


@pytest.mark.parametrize("broadcast_gains", [0, 9, 1000])
def test_broadcast_gains_are_not_shuffled_and_do_not_change_predictions(
    spark, monkeypatch, capsys, broadcast_gains
):
    monkeypatch.setattr("reelmart.models.genres._BROADCAST_GAINS", broadcast_gains)
    word_by_genre = {"War": "guns", "Drama": "tears", "Comedy": "jokes"}
    rows = [
        (f"tt{n}{last_digit}", genre, f"The {word}")
        for n, (genre, word) in enumerate(word_by_genre.items())
        for last_digit in (0, 1, 2)
    ]
    schema = "tconst string, genres string, primary_title string"
    titles_df = create_df(
        spark, schema, [*rows, ("tt91", None, "Unheard"), ("tt92", None, "guns tears")]
    )
    predictions_df = impute_genres(conform_columns(titles_df, CATALOG_SCHEMA)).select(
        "tconst", "predicted_genre"
    )
    predictions_df.explain("formatted")
    shuffle_and_sort_nodes = re.findall(
        r"\) (?:Exchange|Sort)\nInput.*", capsys.readouterr().out
    )
    assert shuffle_and_sort_nodes and not any(
        "gains" in node for node in shuffle_and_sort_nodes
    )
    assert_rows_equal(
        predictions_df,
        [row[:2] for row in rows] + [("tt91", "Comedy"), ("tt92", "Drama")],
    )


def test_segments_are_compact_ordered_by_size_and_deterministic(spark, folder):
    pdf = models.winner_segments(spark, folder).toPandas()
    sizes = pdf.segment.value_counts().sort_index()
    assert list(sizes.index) == [1, 2, 3, 4, 5, 6] and sizes.is_monotonic_decreasing
    log_features = np.log1p(pdf[["num_votes", "runtime_minutes"]])
    features = pd.concat([pdf[["average_rating", "start_year"]], log_features], axis=1)
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(pdf.segment).transform("mean")
    assert (residuals**2).sum().sum() <= 0.6 * (features**2).sum().sum()

    inputs = Inputs(spark, folder)
    rerun_df = winner_segments(inputs.titles().repartition(3), inputs.members())
    assert dict(rerun_df.select("tconst", "segment").collect()) == dict(
        zip(pdf.tconst, pdf.segment)
    )


@pytest.mark.parametrize(
    "model", [predict_ratings, predict_core_winners, impute_genres]
)
def test_empty_training_set_keeps_all_rows_with_null_predictions(spark, model):
    titles_df = create_catalog_df(spark, ("tt10", "War", 7.0, 5), ("tt11",))
    rows = model(titles_df).collect()
    assert {(row.data_role, row[-1]) for row in rows} == {
        ("test", None),
        ("unlabeled", None),
    }


@pytest.mark.parametrize(
    "model, expected",
    [(predict_ratings, 10.0), (predict_core_winners, 1.0), (impute_genres, "War")],
)
def test_model_trains_on_single_outlier_row(spark, model, expected):
    titles_df = create_catalog_df(
        spark, ("tt1", "War", 1e9, 5, -5, 2**52), ("tt2", "Unknown")
    )
    assert [row[-1] for row in model(titles_df).collect()] == [expected, expected]


def test_segments_group_identical_features_and_exclude_incomplete_titles(spark):
    rows = [(f"tt{n}", None, 7.1, 10, 90, 2000) for n in range(3)]
    rows += [
        ("tt7", None, 7.1, 0, 90, 2000),
        ("tt8", None, 7.1, -1, 90, 2000),
        ("tt9",),
    ]
    titles_df = create_catalog_df(spark, *rows)
    segments_df = winner_segments(titles_df, titles_df).select("tconst", "segment")
    assert_rows_equal(segments_df, [("tt0", 1), ("tt1", 1), ("tt2", 1), ("tt7", 2)])
