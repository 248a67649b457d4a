"""Paths of all inputs and outputs, relative to the workspace root."""

from dataclasses import replace

from reelmart.plans.workspace import Dataset
from reelmart.schemas import (
    CATALOG_SCHEMA,
    COHORT,
    CRAWL_ID_FIELD,
    DUMP_ORDER,
    LINE_NUMBER_FIELD,
    RANKED_LIST,
    Schema,
)

BASICS_DUMP = "raw/title_basics"
RATINGS_DUMP = "raw/title_ratings"
SAVED_PAGES = "raw/api_pages"
CRAWL_SETTINGS = "raw/crawl_runs"

DUMP_PROFILES = "summaries/stage1/dump_profiles.json"
MERGE_SUMMARY = "summaries/stage1/clean_merge.json"
COLLECT_SUMMARY = "summaries/stage2/collect.json"
FETCH_SUMMARIES = "summaries/stage2/crawls"
SAMPLE_PAGES = "summaries/stage2/sample_pages"
SCHEMA_HINTS = "summaries/stage2/schema_hints"
LIST_AUDITS = "summaries/stage2/lists"
CLEANING_SUMMARY = "summaries/stage2/clean_lists.json"
COHORT_AUDITS = "summaries/stage2/cohorts"
COHORT_SUMMARY = "summaries/stage2/analyze_cohorts.json"
COHORT_OUTPUTS = "analysis/stage2"
LOAD_SUMMARY = "summaries/load_{stage}.json"
REPORT_MANIFEST = "reports/manifest_{suite}.json"

CURRENT_TITLES = "current/titles"
CURRENT_RATINGS = "current/ratings"
DECADE_VERSIONS = "current/decade_versions"
STREAM_FOLDER = "current/streams/{stream}"

MERGED_CATALOG = Dataset(
    "processed/stage1/catalog", CATALOG_SCHEMA | DUMP_ORDER, "clean_merge"
)
CATALOG_PREVIEW = Dataset("summaries/stage1/preview", CATALOG_SCHEMA, "clean_merge")
STAGED_LISTS = Dataset("staging/lists", RANKED_LIST | LINE_NUMBER_FIELD, "collect")
CLEANED_LISTS = Dataset("processed/stage2/lists", RANKED_LIST, "clean_lists")

_GENRE_FIELD = {"genre": "string"}
_DECADE_FIELD = {"decade": "bigint"}
_RATING_FIELDS = {"title_count": "bigint", "mean_rating": "double"}
_VOTES_FIELD = {"mean_votes": "double"}
_POSITION_FIELD = {"sort_position": "bigint"}


def _catalog_output(name: str, schema: Schema) -> Dataset:
    return Dataset(f"analysis/stage1/{name}", schema, "analyze_catalog")


def _cohort_output(name: str, schema: Schema) -> Dataset:
    return Dataset(
        f"{COHORT_OUTPUTS}/{name}", {**CRAWL_ID_FIELD, **schema}, "analyze_cohorts"
    )


GENRE_SUMMARY = _catalog_output(
    "genre_summary", _GENRE_FIELD | _RATING_FIELDS | _VOTES_FIELD | _POSITION_FIELD
)
DECADE_SUMMARY = _catalog_output(
    "decade_summary", _DECADE_FIELD | _RATING_FIELDS | _VOTES_FIELD | _POSITION_FIELD
)
RUNTIME_BIN_SUMMARY = _catalog_output(
    "runtime_bin_summary",
    {"runtime_bin": "string"} | _RATING_FIELDS | _VOTES_FIELD | _POSITION_FIELD,
)
VOTES_BIN_SUMMARY = _catalog_output(
    "votes_bin_summary", {"votes_bin": "string"} | _RATING_FIELDS | _POSITION_FIELD
)
DECADE_TOP_GENRE_BY_COUNT = _catalog_output(
    "decade_top_genre_by_count", _DECADE_FIELD | _GENRE_FIELD | _RATING_FIELDS
)
DECADE_TOP_GENRE_BY_RATING = _catalog_output(
    "decade_top_genre_by_rating", _DECADE_FIELD | _GENRE_FIELD | _RATING_FIELDS
)
SUBSET_COMPARISON = _catalog_output(
    "subset_comparison",
    {
        "subset": "string",
        "row_count": "bigint",
        "mean_rating": "double",
        "mean_votes": "double",
    },
)
ROBUSTNESS_SUMMARY = _catalog_output(
    "robustness_summary",
    {
        "metric": "string",
        "full_value": "double",
        "hc_value": "double",
        "abs_diff": "double",
        "threshold": "double",
        "changed_flag": "boolean",
    },
)

# Compressed because the cohorts duplicate every row of the cleaned lists and no job reads them.
COHORTS = replace(_cohort_output("cohorts", COHORT), compression="gzip")
VOTES_BINS = _cohort_output(
    "votes_bins",
    {"votes_bin": "string"}
    | _RATING_FIELDS
    | {"median_rating": "double"}
    | _VOTES_FIELD
    | _POSITION_FIELD,
)
DECADE_RATING = _cohort_output(
    "decade_rating", _DECADE_FIELD | _RATING_FIELDS | _VOTES_FIELD
)
RUNTIME_BINS = _cohort_output(
    "runtime_bins",
    {"runtime_bin": "string"} | _RATING_FIELDS | _VOTES_FIELD | _POSITION_FIELD,
)
CORE_PROFILE = _cohort_output(
    "core_profile",
    {"group_name": "string", "core_winner": "boolean"}
    | _RATING_FIELDS
    | _VOTES_FIELD
    | {"mean_runtime": "double", "mean_year": "double"}
    | _POSITION_FIELD,
)
CORE_PROFILE_LONG = _cohort_output(
    "core_profile_long",
    {"group_name": "string", "metric": "string", "metric_value": "double"},
)
GENRE_STRUCTURE = _cohort_output(
    "genre_structure", _GENRE_FIELD | _RATING_FIELDS | _VOTES_FIELD | _POSITION_FIELD
)
DECADE_GENRE_HOTSPOTS = _cohort_output(
    "decade_genre_hotspots",
    {
        "decade": "bigint",
        "top_genre_by_count": "string",
        "top_genre_count": "bigint",
        "top_genre_mean_rating": "double",
        "sort_position": "bigint",
    },
)
TOP_GENRE_TRENDS = _cohort_output(
    "top_genre_trends",
    _GENRE_FIELD | _DECADE_FIELD | {"genre_rank": "bigint", "title_count": "bigint"},
)
GENRE_PENETRATION = _cohort_output(
    "genre_penetration",
    {
        "genre": "string",
        "cohort_count": "bigint",
        "full_count": "bigint",
        "penetration_ratio": "double",
        "cohort_share": "double",
        "sort_position": "bigint",
    },
)
RECOMMENDATIONS = _cohort_output(
    "recommendations",
    {"recommendation_key": "string", "recommendation": "string", "reason": "string"},
)
