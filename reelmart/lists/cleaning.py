"""Clean staged lists: cast types, validate ids, deduplicate and assign consecutive ranks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    asc_nulls_last,
    explode,
    expr,
    get,
    lit,
    transform,
)

from reelmart.functions.csv_text import csv_fields, split_csv_records
from reelmart.functions.text import normalize_text
from reelmart.operators.cleaning import (
    coerce_numeric,
    conform_columns,
    filter_valid_ids,
)
from reelmart.operators.ordered import OrderedGroups
from reelmart.operators.profiling import find_duplicate_keys
from reelmart.operators.ranking import first_per_key
from reelmart.operators.skew import KeySplit, split_hot_keys
from reelmart.schemas import (
    CRAWL_ID_FIELD,
    FILE_HEADERS,
    LINE_NUMBER_FIELD,
    LIST_FIELDS,
    RANKED_LIST,
)

_NON_NULL_COLUMNS = ("list_rank", "tconst", "title")


def conform_list_files(files: DataFrame) -> DataFrame:
    """Parse whole CSV files, whose headers may differ, into the list schema.

    ``files`` has ``crawl_id`` and ``csv_text`` columns. CSV columns are matched by exact header
    name, using the first occurrence of a duplicate. Missing columns and empty or missing fields
    become null, and extra columns are dropped. ``record_no`` numbers the records after the header.
    Ids are not validated at this stage.
    """
    expected_headers = lit([FILE_HEADERS.get(name, name) for name in LIST_FIELDS])
    # Explode the header so that Spark does not recompute it for every record in the file.
    header = explode(array(csv_fields(get("records", 0)))).alias("header")
    column_indices = transform(
        expected_headers, lambda name: array_position("header", name).cast("int") - 1
    )
    records = (
        files.select("crawl_id", split_csv_records("csv_text").alias("records"))
        .select("*", header)
        .withColumn("places", column_indices)
        .selectExpr(
            "crawl_id", "places", "posexplode_outer(records) AS (record_no, record)"
        )
        .filter("record_no > 0")
        .withColumn("fields", csv_fields("record"))
    )
    field_exprs = (
        f"get(fields, places[{index}]) AS {name}"
        for index, name in enumerate(LIST_FIELDS)
    )
    schema = CRAWL_ID_FIELD | {"record_no": "bigint"} | LIST_FIELDS
    return conform_columns(
        records.selectExpr("crawl_id", "record_no", *field_exprs), schema
    )


def stage_list_files(files: DataFrame) -> DataFrame:
    """Return the records of whole CSV files as staged rows, ready for :func:`clean_lists`."""
    return conform_list_files(files).withColumnRenamed("record_no", "line_no")


def list_members(staged: DataFrame) -> DataFrame:
    """Clean the lists without reranking, which is cheaper and sufficient for most analyses.

    Missing columns are added as null. Extra columns and rows whose trimmed id is invalid are
    dropped. Each list is deduplicated by id, keeping the best rank and breaking ties by the lowest
    ``line_no``. Titles are trimmed and never null.
    """
    return _deduplicate_list_rows(_get_valid_rows(staged))


def _get_valid_rows(staged: DataFrame) -> DataFrame:
    return filter_valid_ids(conform_columns(staged, RANKED_LIST | LINE_NUMBER_FIELD))


def _deduplicate_list_rows(valid: DataFrame) -> DataFrame:
    deduplicated = first_per_key(
        valid, ["crawl_id", "tconst"], [asc_nulls_last("list_rank"), "line_no"]
    )
    return deduplicated.withColumn("title", normalize_text("title")).drop("line_no")


def rerank(lists: KeySplit) -> DataFrame:
    """Rank each list consecutively from 1, ordered by original rank (nulls last) and then id."""
    ordered = OrderedGroups.of(lists, [asc_nulls_last("list_rank"), "tconst"])
    return ordered.row_number("list_rank").rows()


def clean_lists(staged: DataFrame) -> DataFrame:
    """Clean the lists as in :func:`list_members` and rerank them. This is idempotent."""
    valid = split_hot_keys(staged, ["crawl_id"]).transform(_get_valid_rows)
    return rerank(valid.gather().transform(_deduplicate_list_rows))


def audit_cleaning(staged: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Report each staged list's dropped row count and per-column null counts after cleaning."""
    nullable_columns = [name for name in LIST_FIELDS if name not in _NON_NULL_COLUMNS]
    staged_counts = staged.groupBy("crawl_id").agg(expr("count(*) AS rows_before"))
    cleaned_counts = cleaned.groupBy("crawl_id").agg(
        expr("count(*) AS rows_after"),
        *(
            expr(f"count_if({name} IS NULL) AS null_{name}")
            for name in nullable_columns
        ),
    )
    return (
        staged_counts.join(cleaned_counts, "crawl_id", "left")
        .fillna(0, cleaned_counts.columns[1:])
        .selectExpr(
            "crawl_id",
            "rows_before",
            "rows_after",
            "rows_before - rows_after AS dropped_rows",
            *(f"null_{name}" for name in nullable_columns),
        )
    )


def find_duplicate_ranks(staged: DataFrame) -> DataFrame:
    """Return the duplicate ranks in each staged list; ``7`` and ``7.0`` are the same rank."""
    return find_duplicate_keys(
        coerce_numeric(staged, {"list_rank": "bigint"}), ["crawl_id", "list_rank"]
    )
