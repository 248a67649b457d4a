"""Impute a genre for titles that have none and would otherwise be missing from every genre mart.

The model is naive Bayes, stored as a table with one row per token. It is trained on every genre and
token, and only genre names and counts are collected to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, concat, desc, expr, get, lit, size

from reelmart.functions.text import parse_known_genre_tags
from reelmart.lists.genres import split_genres
from reelmart.models.features import attribute_tokens, data_role, word_tokens
from reelmart.operators.ranking import head_rows, union_by_name, with_row_number
from reelmart.operators.skew import lookup_join
from reelmart.sources.scratch import checkpoint

# Years and runtime correlate strongly with type, so naive Bayes would double-count that evidence.
_ATTRIBUTES = ("type", "adult")
# Log scores are stored as integer millionths so that sums do not depend on aggregation order.
_SCALE = "1e6"
# Maximum number of gains (8 bytes each) to broadcast. This limit does not affect predictions.
_BROADCAST_GAINS = 1 << 21


def impute_genres(titles: DataFrame, smoothing: float = 20.0) -> DataFrame:
    """Return a ``predicted_genre`` for every title, based on its names, type and adult flag.

    ``titles`` has one row per id. Each token gets ``smoothing`` pseudo-counts that follow the genre
    prior, so rare tokens have little influence. Titles with no known token get the most frequent
    genre, and ties are broken by name. The prediction is null only if the training set is empty.
    """
    features = checkpoint(
        titles.select(
            "tconst",
            "genres",
            data_role(size(parse_known_genre_tags("genres")) > 0).alias("data_role"),
            concat(attribute_tokens(_ATTRIBUTES), word_tokens()).alias("tokens"),
        )
    )
    examples = split_genres(features.filter("data_role = 'train'"))
    genre_counts = examples.groupBy("genre").agg(expr("count(*) AS examples"))
    genres = checkpoint(with_row_number(genre_counts, ["genre"], name="genre_no"))
    prior_expr = f"bigint({_SCALE} * ln(examples)) AS prior"
    genre_rows = sorted(
        genres.selectExpr("genre_no", "genre", "examples", prior_expr).collect()
    )
    if not genre_rows:
        return features.selectExpr(
            "tconst", "data_role", "string(NULL) AS predicted_genre"
        )
    _, names, counts, priors = zip(*genre_rows)

    pairs = examples.selectExpr("genre", "explode(tokens) AS token").groupBy(
        "genre", "token"
    )
    gain_expr = (
        f"bigint({_SCALE} * ln(1 + count / ({smoothing}D * examples / {sum(counts)})))"
    )
    evidence = checkpoint(
        lookup_join(checkpoint(pairs.count()), genres, ["genre"])
        .groupBy("token")
        .agg(
            expr("sum(count) AS uses"),
            expr(
                f"map_from_entries(collect_list(struct(genre_no, {gain_expr}))) AS evidence"
            ),
        )
    )
    # A genre with no evidence from a title's tokens can win only if it is the most frequent genre.
    scores_expr = f"""transform(gains, (gain, place) -> IF(
        gain != 0 OR place = {counts.index(max(counts))},
        gain + array({", ".join(f"{prior}L" for prior in priors)})[place],
        NULL))"""
    best_genre = get(
        lit(list(names)), expr("int(array_position(scores, array_max(scores))) - 1")
    )
    scored = _sum_genre_gains(features, evidence, len(names)).withColumn(
        "scores", expr(scores_expr)
    )
    return scored.select("tconst", "data_role", best_genre.alias("predicted_genre"))


def _sum_genre_gains(
    features: DataFrame, evidence: DataFrame, genre_count: int
) -> DataFrame:
    """Sum the evidence for each title's tokens into ``gains``, an array in genre order.

    Frequent tokens have evidence for nearly every genre and occur in many titles, so their evidence
    is broadcast and joined only after the last shuffle and sort. All other tokens use a regular
    join.
    """
    gains_expr = f"transform(sequence(1L, {genre_count}L), genre_no -> nvl(evidence[genre_no], 0L))"
    top_tokens = head_rows(
        evidence, [desc("uses"), "token"], _BROADCAST_GAINS // genre_count
    )
    common_gains = checkpoint(top_tokens.selectExpr("token", f"{gains_expr} AS gains"))

    tokens = features.selectExpr("tconst", "explode(tokens) AS token")
    rare_tokens = tokens.join(
        broadcast(common_gains.select("token")), "token", "left_anti"
    )
    rare_evidence = lookup_join(rare_tokens, evidence, ["token"], "inner").select(
        "tconst", "evidence"
    )
    # The first window sorts the rows while they are narrow, and the second one reuses that order.
    row_number_expr = (
        "row_number() OVER (PARTITION BY tconst ORDER BY data_role NULLS LAST)"
    )
    token_gains = (
        union_by_name([features.select("tconst", "data_role", "tokens"), rare_evidence])
        .repartition("tconst")
        .selectExpr("tconst", "data_role", "evidence", "explode_outer(tokens) AS token")
        .withColumn("place", expr(row_number_expr))
        .join(broadcast(common_gains), "token", "left")
        .withColumn("gains", expr(f"IF(evidence IS NULL, gains, {gains_expr})"))
    )
    sum_expr = f"""aggregate(gains, array_repeat(0L, {genre_count}),
        (sums, more) -> zip_with(sums, more, (so_far, gain) -> so_far + gain))"""
    return (
        token_gains.withColumn(
            "gains", expr("collect_list(gains) OVER (PARTITION BY tconst)")
        )
        .filter("place = 1")
        .selectExpr("tconst", "data_role", f"{sum_expr} AS gains")
    )
