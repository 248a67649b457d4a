"""Reweight the high-confidence subset to match the catalog's title type and decade margins."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from reelmart.catalog.facets import (
    MIN_VOTES,
    flag_high_confidence,
    get_rated_with_decade,
)
from reelmart.errors import ReelmartError
from reelmart.operators.tallies import compare_subset, tally
from reelmart.sources.scratch import checkpoint

_MARGINS = ("title_type", "decade")
_TOLERANCE = 1e-13
_MAX_ITERATIONS = 200


def compute_raking_weights(catalog: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Compute a raking ``weight`` for each title type and decade with high-confidence rated rows.

    Each weight is the product of a type factor and a decade factor, fitted so that the weighted
    subset matches the catalog's row count for every type and every decade.

    The type factors have a closed form given the decade factors. The few decade factors are solved
    with Newton's method, using one aggregation of the cells per iteration. This converges in a few
    iterations even when types and decades are weakly connected, where iterative proportional
    fitting would need millions.
    """
    eligible_titles = get_rated_with_decade(
        flag_high_confidence(catalog, min_votes)
    ).dropna(subset="title_type")
    comparison = compare_subset(
        tally(eligible_titles, *_MARGINS, "in_subset").groupBy(*_MARGINS)
    )
    cell_expr = """struct(
        decade, title_count_full AS full_count, title_count_hc AS hc_count, mean_rating_hc)"""
    cells_by_type = checkpoint(
        comparison.filter("title_count_hc > 0")
        .groupBy("title_type")
        .agg(expr(f"sort_array(collect_list({cell_expr})) AS cells"))
    )
    log_factors: dict[int, float] = {}
    for _ in range(_MAX_ITERATIONS):
        fitted = _fit_type_margins(cells_by_type, log_factors)
        step = _compute_newton_step(fitted)
        if not step:
            return fitted.selectExpr("title_type", "inline(cells)").selectExpr(
                "title_type", "cell.*", "fitted / cell.hc_count AS weight"
            )
        log_factors = {
            decade: log_factors.get(decade, 0) + step[decade] for decade in step
        }
    raise ReelmartError("the raking weights did not converge")


def _fit_type_margins(
    cells_by_type: DataFrame, log_factors: dict[int, float]
) -> DataFrame:
    """Compute ``fitted`` cell counts by scaling decade-weighted counts to each type's total."""
    map_entries = ", ".join(
        f"{decade}L, {value!r}D" for decade, value in log_factors.items()
    )
    weighted_count = (
        f"cell.hc_count * exp(map({map_entries})[cell.decade])"
        if map_entries
        else "cell.hc_count"
    )
    with_totals = cells_by_type.selectExpr(
        "*",
        "aggregate(cells, 0L, (total, cell) -> total + cell.full_count) AS target",
        f"explode(array(aggregate(cells, 0D, (total, cell) -> total + {weighted_count}))) AS shares",
    )
    fitted_expr = f"transform(cells, cell -> struct(cell AS cell, {weighted_count} / shares * target AS fitted))"
    return with_totals.withColumn("cells", expr(fitted_expr))


def _compute_newton_step(fitted: DataFrame) -> dict[int, float]:
    """Return the update to each decade's log factor, or an empty dict once all margins converge."""
    # Increasing one decade's factor reduces the fitted counts of other decades in the same types.
    decade_pairs = (
        fitted.selectExpr("target", "cells", "explode(cells) AS own")
        .selectExpr("target", "own", "explode(cells) AS other")
        .groupBy(
            col("own.cell.decade").alias("own"), col("other.cell.decade").alias("other")
        )
        .agg(
            expr("sum(own.fitted * other.fitted / target) AS pull"),
            expr("sum(own.cell.full_count - own.fitted) AS gap"),
            expr("sum(own.cell.full_count) AS wanted"),
        )
        .collect()
    )
    margins = sorted(row for row in decade_pairs if row.own == row.other)
    if all(abs(row.gap) <= _TOLERANCE * row.wanted for row in margins):
        return {}
    decade_index = {row.own: index for index, row in enumerate(margins)}
    coupling = np.zeros((len(decade_index), len(decade_index)))
    for row in decade_pairs:
        coupling[decade_index[row.own], decade_index[row.other]] = row.pull * (
            row.own != row.other
        )
    step = np.linalg.lstsq(
        np.diag(coupling.sum(axis=1)) - coupling, [row.gap for row in margins]
    )[0]
    # Damping ensures that every step improves the fit, and becomes negligible for small steps.
    step_range = max(np.ptp(step), _TOLERANCE)
    return dict(zip(decade_index, (step * np.log1p(step_range) / step_range).tolist()))
