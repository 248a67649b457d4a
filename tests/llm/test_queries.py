"""Test the built-in queries: parity with reference SQL, empty inputs, and physical plans."""

import re
import zlib
from importlib.resources import files

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from reelmart.llm import queries
from tests.llm.support import TABLES, read_table_rows, write_corpus
from tests.support import assert_rows_equal

NATIVE_QUERIES = [
    queries.personal_data,
    queries.url_verdicts,
    queries.balanced_shards,
    queries.license_labels,
]
NON_NATIVE_QUERIES = [
    queries.best_fit_packing,
    queries.quality_scores,
    queries.benchmark_leaks,
    queries.language_model_scores,
    queries.simhash_components,
]


def assert_agrees_with_sql(result_df, folder, query_name):
    doc_ids = sorted(
        {str(doc_id) for (doc_id,) in read_table_rows(folder, "documents", "doc_id")}
        | {"0"}
    )
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.sql(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
        # DuckDB has no built-in CRC-32 function, so use a precomputed lookup table.
        connection.register(
            "sums",
            pa.table({"id": doc_ids, "crc": [zlib.crc32(x.encode()) for x in doc_ids]}),
        )
        connection.sql(
            "CREATE MACRO crc32(value) AS (SELECT crc FROM sums WHERE id = value)"
        )
        expected = connection.sql(
            (files("reelmart.llm") / "sql" / f"{query_name}.sql").read_text("utf-8")
        )
        assert_rows_equal(result_df.select(*expected.columns), expected.fetchall())


def test_site_rules_match_sql(spark, sample, tmp_path):
    # Synthetic URLs, most of them deliberate edge cases.
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "://org/",
        "http://org",
        "http://xorg/",
        "a://.org/",
        "HTTP://WWW.Example.ORG/es/",
        "http://example.org/ES/",
        "http://example.org/en/12?x#y",
        "http://example.org:80/es/",
        "http://me@example.org/es/",
        "http://a.com?/de/",
        "a://İ.org/",
        "http://a.net/?u=http://a.com/de/",
        "http://a.com/fr/\n",
        "http://a\n.com/de/x",
        "https://casino-x.com/fr/",
        "http://example.org/es/" + "x" * 100_000,
    ]
    pages = read_table_rows(sample, "pages", "page_id", "url") + [
        *enumerate(urls),
        *[(None, urls[4])] * 2,
    ]
    folder = write_corpus(tmp_path, pages=pages)
    result_df = queries.url_verdicts(spark, folder)
    site_verdicts_df = result_df.selectExpr(
        "* EXCEPT (verdict)", "IF(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_agrees_with_sql(site_verdicts_df, folder, "site_rule_verdicts")
    for row in result_df.where("rule IS NULL").collect():
        assert (
            (row.verdict == "block") == (row.pattern is not None) == ("-" in row.host)
        )


def test_license_phrases_match_sql(spark, mixed_rows, tmp_path):
    # Synthetic license notices.
    texts = [
        "CC BY-NC, cc_by.\n\nnc",
        "under the MIT licenseé",
        "x Apache License, Version 2",
        "cc by",
    ]
    folder = write_corpus(
        tmp_path, documents=mixed_rows + [*enumerate(texts), *enumerate(texts)]
    )
    assert_agrees_with_sql(
        queries.license_labels(spark, folder), folder, "license_phrases"
    )


def test_unigram_scores_match_sql(spark, mixed):
    assert_agrees_with_sql(
        queries.language_model_scores(spark, mixed), mixed, "unigram_scores"
    )


@pytest.mark.parametrize("query", NATIVE_QUERIES + NON_NATIVE_QUERIES)
def test_empty_tables_produce_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("query", NATIVE_QUERIES)
def test_native_queries_use_only_jvm_operators_and_equi_joins(
    spark, sample, monkeypatch, capsys, query
):
    def explain_and_write(writer, *args):
        writer._df.explain()
        original_parquet(writer, *args)

    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    query(spark, sample).explain()
    assert not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )
