import gzip
import json
from pathlib import Path
from types import SimpleNamespace

import pytest

from reelmart.errors import MissingInputError, OutputExistsError, ReelmartError
from reelmart.schemas import RATINGS_SCHEMA
from reelmart.sources import (
    dumps,
    filesystem,
    saved_pages,
    scratch,
    staged_lists,
    text_files,
)
from reelmart.sources.keyed_table import KeyedTable
from reelmart.sources.warehouse import Warehouse
from tests.support import assert_rows_equal, create_df, create_raw_df

# Synthetic edge-case strings that CSV dialects tend to corrupt.
ONE_LINE_TEXTS = [
    " pad ",
    "NA",
    "null",
    '"',
    '"a',
    'a"b"',
    "a,b",
    "\\",
    'x\\"',
    "#",
    "映画",
    " ",
    "\0a",
]
KEY_VALUE_SCHEMA = "key bigint, value string"


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        *ONE_LINE_TEXTS,
        "\\N",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "a\r",
        "\n",
        "x" * 100_000,
        None,
    ]
    rows = [
        (text, 0.1 + index, 2**62 + index, text) for index, text in enumerate(texts)
    ]
    input_df = create_df(
        spark, "first string, ratio double, big bigint, last string", rows
    )
    text_files.write_csv(input_df, str(tmp_path / "out"))
    result_df = text_files.read_csv(spark, str(tmp_path / "out"), dict(input_df.dtypes))
    assert set(result_df.collect()) == set(rows)


def test_read_csv_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        text_files.read_csv(
            spark, str(tmp_path), {"a": "bigint", "b": "bigint"}
        ).collect()


def test_write_json_preserves_nulls_and_non_ascii_text(spark, tmp_path):
    text_files.write_json(
        create_df(spark, KEY_VALUE_SCHEMA, [(None, "映画")]), str(tmp_path / "out")
    )
    text = "".join(
        part.read_text("utf-8") for part in (tmp_path / "out").glob("*.json")
    )
    assert text == '{"key":null,"value":"映画"}\n'


def test_dump_round_trip_preserves_text_and_order(spark, tmp_path):
    rows = [(-index, text, text, None) for index, text in enumerate(ONE_LINE_TEXTS)]
    dumps.write_dump(
        create_raw_df(spark, "title_ratings", rows), str(tmp_path / "dump")
    )
    actual_rows = sorted(
        dumps.read_dump(spark, str(tmp_path / "dump"), RATINGS_SCHEMA).collect()
    )
    assert [row[1:] for row in actual_rows] == [row[1:] for row in reversed(rows)]


def test_read_dump_resolves_columns_by_name_and_preserves_file_order(spark, tmp_path):
    header = "numVotes\textra\ttconst\taverageRating\n"
    (tmp_path / "part b.tsv.gz").write_bytes(
        gzip.compress(f"{header}3\tx\ttt3\t\\N\n".encode())
    )
    (tmp_path / "part a.tsv").write_text(f"{header}2\tx\ttt2\t7.5\n1\tx\ttt1\n")
    actual_rows = sorted(
        dumps.read_dump(spark, str(tmp_path / "part*"), RATINGS_SCHEMA).collect()
    )
    assert [row[1:] for row in actual_rows] == [
        ("tt2", "7.5", "2"),
        ("tt1", None, "1"),
        ("tt3", None, "3"),
    ]


def test_read_dump_preserves_order_of_same_named_files_across_directories(
    spark, tmp_path
):
    for folder in ("b é", "a%20"):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "part.tsv").write_text(
            f"tconst\n{folder}1\n{folder}2\n", "utf-8"
        )
    actual_rows = sorted(
        dumps.read_dump(spark, str(tmp_path / "*" / "part.tsv"), ["tconst"]).collect()
    )
    assert [row.tconst for row in actual_rows] == ["a%201", "a%202", "b é1", "b é2"]


def test_line_numbers_preserve_order_across_input_splits(spark, tmp_path):
    ids = [f"tt{number}" for number in range(3000)]
    (tmp_path / "dump.tsv").write_text("\n".join(["tconst", *ids]))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    result_df = dumps.read_dump(session, str(tmp_path), ["tconst"])
    assert [row.tconst for row in sorted(result_df.collect())] == ids


def test_read_dump_raises_on_missing_file_or_column(spark, tmp_path):
    with pytest.raises(MissingInputError, match="no dump"):
        dumps.read_dump(spark, str(tmp_path / "absent"), RATINGS_SCHEMA)
    (tmp_path / "dump.tsv").write_text("tconst\tnumVotes\ntt1\t5\n")
    with pytest.raises(MissingInputError, match="averageRating"):
        dumps.read_dump(spark, str(tmp_path), RATINGS_SCHEMA)


def test_read_page_files_parses_crawl_id_and_page_number_from_path(spark, tmp_path):
    (tmp_path / "crawl-12").mkdir()
    (tmp_path / "crawl-12" / "page-003.json").write_text('{\n"data": 1}')
    assert_rows_equal(
        saved_pages.read_page_files(spark, str(tmp_path)), [(12, 3, '{\n"data": 1}')]
    )


def test_page_archives_round_trip(spark, tmp_path):
    rows = [(1, 1, '{"a":\n"\\u00e9"}'), (1, 2, None), (2, 1, ""), (2, 2, "<html>")]
    pages_df = create_df(spark, "crawl_id bigint, page_no bigint, payload string", rows)
    saved_pages.write_page_archives(pages_df, str(tmp_path / "pages"))
    assert_rows_equal(
        saved_pages.read_page_archives(spark, str(tmp_path / "pages")), rows
    )


def test_read_staged_lists_adds_line_numbers_and_renames_columns(spark, tmp_path):
    text = f'crawl_id,rank,title\r\n1,9,"a\nb"\r\n{2**62 + 1},8,c\r\n'
    (tmp_path / "lists.csv").write_bytes(text.encode())
    staged_df = staged_lists.read_staged_lists(spark, str(tmp_path)).orderBy("line_no")
    rows = staged_df.select("crawl_id", "list_rank", "title").collect()
    assert rows == [(1, "9", "a\nb"), (2**62 + 1, "8", "c")]


def test_read_list_files_parses_crawl_id_from_filename(spark, tmp_path):
    (tmp_path / "top100 list 7.csv").write_text("tconst\ntt1\n")
    assert_rows_equal(
        staged_lists.read_list_files(spark, str(tmp_path)), [(7, "tconst\ntt1\n")]
    )


def test_truncated_json_document_is_treated_as_missing(spark, tmp_path):
    path = tmp_path / "summary.json"
    filesystem.write_json_document(spark, str(path), {"name": "映画"})
    assert json.loads(path.read_text("utf-8")) == filesystem.read_json_document(
        spark, str(path)
    )
    (tmp_path / "cut.json").write_text('{"name"')
    assert filesystem.read_json_document(spark, str(tmp_path / "cut.json")) is None


def test_checkpoint_scope_removes_only_its_own_checkpoints(spark):
    outer_df = scratch.checkpoint(spark.range(3))
    with scratch.checkpoint_scope(spark):
        files = scratch.checkpoint(spark.range(3)).inputFiles()
        assert all(
            Path(scratch.get_checkpoint_dir(spark)).name in file for file in files
        )
    assert not any(filesystem.exists(spark, file) for file in files)
    assert outer_df.count() == 3


def test_stores_result_removes_intermediate_checkpoints(spark):
    files = []

    @scratch.stores_result
    def double_ids(df, iterations):
        for _ in range(iterations):
            df = scratch.checkpoint(df.selectExpr("2 * id AS id"))
            files.extend(df.inputFiles())
        return df

    input_df = scratch.checkpoint(spark.range(3))
    assert sorted(row.id for row in double_ids(input_df, iterations=2).collect()) == [
        0,
        4,
        8,
    ]
    assert files and not any(filesystem.exists(spark, file) for file in files)
    assert input_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ReelmartError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_warehouse_supports_replace_append_and_fail_save_modes(spark, tmp_path):
    warehouse = Warehouse(spark, "test_save_modes", str(tmp_path / "it's here"))
    warehouse.save(create_df(spark, KEY_VALUE_SCHEMA, [(1, "a")]), "pairs", "fail")
    warehouse.save(create_df(spark, KEY_VALUE_SCHEMA, [(2, "b")]), "pairs", "append")
    with pytest.raises(OutputExistsError):
        warehouse.save(create_df(spark, KEY_VALUE_SCHEMA, [(3, "c")]), "pairs", "fail")
    assert_rows_equal(
        spark.sql("SELECT * FROM test_save_modes.pairs"), [(1, "a"), (2, "b")]
    )
    warehouse.save(create_df(spark, KEY_VALUE_SCHEMA, [(4, "d")]), "pairs", "replace")
    assert_rows_equal(
        Warehouse(spark, "test_reopened", warehouse.location).table("pairs"), [(4, "d")]
    )


@pytest.fixture
def table(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), {"key": "bigint", "value": "string"}, ["key"], 2
    )
    table.create(create_df(spark, KEY_VALUE_SCHEMA, [(1, "a"), (2, "b")]))
    return table


def test_keyed_table_upsert_retains_previous_versions(spark, table):
    table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [(2, None), (3, "c")]), 1)
    assert_rows_equal(table.read(), [(1, "a"), (2, None), (3, "c")])
    assert_rows_equal(table.read(before=1), [(1, "a"), (2, "b")])
    assert_rows_equal(
        table.read_matching(create_df(spark, "key bigint", [(2,), (9,)])), [(2, None)]
    )


def test_keyed_table_ignores_duplicate_version_and_repeated_create(spark, table):
    table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [(2, "x")]), 1)
    table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [(2, "y")]), 1)
    table.create(create_df(spark, KEY_VALUE_SCHEMA, []))
    assert_rows_equal(table.read(), [(1, "a"), (2, "x")])


def test_keyed_table_ignores_partially_written_version(spark, table):
    # Simulate a corrupt file left by an interrupted write.
    (Path(table.path) / "changes=1").mkdir()
    (Path(table.path) / "changes=1" / "part-0.parquet").write_text("PAR1")
    assert_rows_equal(table.read(), [(1, "a"), (2, "b")])
    table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [(2, "x")]), table.next_version())
    assert_rows_equal(table.read(), [(1, "a"), (2, "x")])


def test_keyed_table_read_raises_on_unbucketed_snapshot(spark, tmp_path):
    create_df(spark, KEY_VALUE_SCHEMA, [(1, "a")]).write.parquet(
        str(tmp_path / "snapshot=0")
    )
    with pytest.raises(MissingInputError, match="must be rebuilt"):
        KeyedTable(
            spark, str(tmp_path), {"key": "bigint", "value": "string"}, ["key"]
        ).read()


def test_keyed_table_deletes_rows_and_compacts(spark, table):
    table.replace_rows(
        table.read(), create_df(spark, KEY_VALUE_SCHEMA, [(2, "b"), (3, None)]), 1
    )
    assert spark.read.parquet(f"{table.path}/changes=1").count() == 2
    table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [(3, "c")]), 2)
    assert_rows_equal(table.read(), [(2, "b"), (3, "c")])
    assert not any("changes=" in file for file in table.read().inputFiles())
    assert table.superseded_folders() == []
    table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [(1, "back")]), 3)
    assert_rows_equal(table.read(), [(1, "back"), (2, "b"), (3, "c")])
    superseded = table.superseded_folders()
    assert {Path(folder).parent.name for folder in superseded} == {
        "snapshot=0",
        "changes=1",
        "changes=2",
    }
    active_files = table.read().inputFiles() + table.read(before=3).inputFiles()
    assert not any(folder in file for folder in superseded for file in active_files)


def test_single_key_batch_reads_and_compacts_one_bucket(spark, tmp_path):
    def get_buckets(files):
        return {Path(file).parent.name for file in files}

    table = KeyedTable(
        spark, str(tmp_path), {"key": "bigint", "value": "string"}, ["key"], 2
    )
    values_by_key = dict.fromkeys(range(100), "old")
    table.create(create_df(spark, KEY_VALUE_SCHEMA, values_by_key.items()))
    for version in range(1, 5):
        matched_df = table.read_matching(spark.sql("SELECT 7 AS key"))
        assert (
            len(get_buckets(matched_df.inputFiles()))
            == 1
            < len(get_buckets(table.read().inputFiles()))
        )
        assert_rows_equal(matched_df, [(7, values_by_key[7])])
        values_by_key[7] = f"new {version}"
        table.upsert(
            create_df(spark, KEY_VALUE_SCHEMA, [(7, values_by_key[7])]), version
        )
    assert len(get_buckets(tmp_path.glob("snapshot=[24]/*/*.parquet"))) == 1
    assert_rows_equal(table.read(), values_by_key.items())
