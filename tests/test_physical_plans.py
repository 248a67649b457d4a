"""Tests for the physical plan properties that determine query scalability."""

import re

import pytest

from reelmart.queries import catalog, crawls, lists, updates
from tests.support import data_dir


@pytest.fixture
def plan_of(spark, capsys):
    def explain(query):
        query(spark, data_dir("sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_genre_summary_prunes_columns_and_avoids_python_udfs(plan_of):
    plan = plan_of(catalog.genre_summary)
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "tconst:string,average_rating:string,num_votes:string",
        "tconst:string,genres:string",
    ]
    assert "Python" not in plan


@pytest.mark.parametrize(
    "query", [lists.genre_penetration, lists.approx_genre_penetration]
)
def test_genre_penetration_does_not_scan_ratings(plan_of, query):
    assert "title_ratings" not in plan_of(query)


def test_title_lookup_uses_predicate_pushdown(plan_of):
    assert "EqualTo(tconst,tt0000001)" in plan_of(updates.title_lookup)


def test_rows_are_partially_deduplicated_before_shuffle(plan_of):
    assert "row_number(), 1, Partial" in plan_of(lists.cohort_decade_rating)


@pytest.mark.parametrize(
    "query", [crawls.page_title_fields, crawls.page_title_ids, crawls.page_first_value]
)
def test_payloads_are_parsed_once_in_arrow_batches_and_never_shuffled(plan_of, query):
    plan = plan_of(query)
    assert (
        len(re.findall(r"\) ArrowEvalPython", plan)) == 1
        and "BatchEvalPython" not in plan
    )
    assert not re.search(r"\) Exchange\nInput.*payload", plan)


@pytest.mark.parametrize(
    "query",
    [
        catalog.robustness_threshold_sweep,
        lists.cohort_core_profile,
        lists.cohort_top_genre_trends,
        lists.genre_penetration,
    ],
)
def test_plan_has_no_cartesian_or_nested_loop_joins(plan_of, query):
    assert not re.search("CartesianProduct|NestedLoopJoin", plan_of(query))
