"""Tests for Python worker memory usage when processing saved pages. All pages are synthetic."""

import weakref

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from reelmart.crawls import pages
from reelmart.crawls.json_search import BATCH_BYTES_SETTING, map_documents
from reelmart.queries import crawls
from reelmart.sources.raw_tables import stream_raw_table
from reelmart.streaming.crawls import CrawlCollector
from tests import support

SMALL_BATCH_BYTES = 9 * 2**20


@pytest.fixture
def session(spark):
    return spark.newSession()


def measure_max_batch_bytes(session):
    """Send 20 MB of text to one Python worker and return the largest Arrow batch size in bytes."""

    def get_batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts))

    texts_df = session.range(0, 1000, 1, 1).selectExpr(
        "rpad(string(id), 20000, 'x') AS text"
    )
    return texts_df.select(F.max(arrow_udf(get_batch_bytes, "bigint")("text"))).first()[
        0
    ]


def make_single_page_rows():
    return [
        (
            1,
            1,
            support.make_timestamp(1),
            None,
            support.make_search_response(["tt1", "tt2"]),
        )
    ]


def test_map_documents_limits_live_python_objects(session):
    class Result(dict):
        pass

    result_refs = []

    def count_live_results(document):
        result = Result(
            number=document["n"], held=sum(ref() is not None for ref in result_refs)
        )
        result_refs.append(weakref.ref(result))
        return result

    texts_df = session.range(0, 1000, 1, 1).selectExpr(
        "to_json(named_struct('n', id)) AS text"
    )
    result_col = map_documents("text", count_live_results, "number bigint, held bigint")
    rows = [row[0] for row in texts_df.select(result_col).collect()]
    assert [row.number for row in rows] == list(range(1000))
    assert max(row.held for row in rows) < 200


def test_pages_are_parsed_in_small_batches(session):
    assert measure_max_batch_bytes(session) > SMALL_BATCH_BYTES
    pages.parse_pages(
        support.create_raw_df(session, "api_pages", make_single_page_rows())
    )
    assert measure_max_batch_bytes(session) < SMALL_BATCH_BYTES


def test_user_configured_batch_size_is_preserved(session):
    session.conf.set(BATCH_BYTES_SETTING, "32m")
    pages.parse_pages(
        support.create_raw_df(session, "api_pages", make_single_page_rows())
    )
    assert measure_max_batch_bytes(session) > SMALL_BATCH_BYTES


def test_schema_hints_are_extracted_in_small_batches(session):
    hints_df = pages.schema_hints(
        support.create_raw_df(session, "api_pages", make_single_page_rows())
    )
    assert hints_df.first().key_paths == ["id"]
    assert measure_max_batch_bytes(session) < SMALL_BATCH_BYTES


def test_page_stream_starts_with_small_batches(session, tmp_path):
    job = CrawlCollector(
        session, str(tmp_path), support.create_raw_df(session, "crawl_runs", [])
    )
    prepared_df = job.prepare(stream_raw_table(session, str(tmp_path), job.raw_table))
    assert measure_max_batch_bytes(prepared_df.sparkSession) < SMALL_BATCH_BYTES


@pytest.mark.parametrize(
    "search", [pages.page_title_ids, pages.page_first_value, pages.page_key_paths]
)
def test_pages_are_searched_in_small_batches(session, search):
    search(support.create_raw_df(session, "api_pages", make_single_page_rows()))
    assert measure_max_batch_bytes(session) < SMALL_BATCH_BYTES


def test_resume_points_are_computed_in_small_batches(session, tmp_path):
    folder = support.write_raw_tables(tmp_path, api_pages=make_single_page_rows())
    [resume_point] = crawls.crawl_resume_points(session, folder).collect()
    assert (
        resume_point.next_page_no,
        resume_point.after_cursor,
        resume_point.rows_missing,
    ) == (2, "next", 998)
    assert measure_max_batch_bytes(session) < SMALL_BATCH_BYTES


def test_next_requests_are_built_in_small_batches(session, tmp_path):
    folder = support.write_raw_tables(tmp_path, api_pages=make_single_page_rows())
    assert [
        row.crawl_id for row in crawls.crawl_next_requests(session, folder).collect()
    ] == [1]
    assert measure_max_batch_bytes(session) < SMALL_BATCH_BYTES
