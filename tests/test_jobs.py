"""End-to-end job tests, from input files to tables and reports. All data is synthetic."""

import csv
import gzip
import json
import shutil
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from reelmart import cli
from reelmart.catalog.merge import MergeOptions
from reelmart.errors import (
    DuplicateKeyError,
    MissingInputError,
    OutputExistsError,
    StepFailedError,
)
from reelmart.plans import layout, maintenance
from reelmart.plans.catalog_jobs import analyze_catalog, clean_merge
from reelmart.plans.cohort_job import analyze_cohorts
from reelmart.plans.list_jobs import clean_lists, collect
from reelmart.plans.load import PUBLISHED_TABLES, load
from reelmart.plans.manifest import trace_run
from reelmart.plans.marts import reconcile_marts
from reelmart.plans.reports import REPORTS, export
from reelmart.plans.run import run
from reelmart.plans.workspace import Workspace
from tests.support import (
    assert_rows_equal,
    make_date,
    make_timestamp,
    make_search_response,
    write_raw_tables,
)

BASICS = [
    "tconst|titleType|primaryTitle|originalTitle|isAdult|startYear|endYear|runtimeMinutes|genres",
    r'tt3|movie|"Lone|NA|0|1994|\N|60|Drama,Crime',
    r"tt1|movie|One|One|0|1999|\N|90.0|Drama",
    r"\N|movie|No id|No id|0|1999|\N|90|Drama",
    r"tt2|short|Two|Two|0|\N|\N|\N|Comedy",
    r"tt1|movie|Again|Again|0|2001|\N|100|War",
    r"tt9|movie|Nine|Nine|0|2005|\N|95|War",
    r"tt8|movie|Eight|Eight|0|2005|\N|95|War",
]
RATINGS = [
    "tconst|averageRating|numVotes",
    "tt1|7.0|1000",
    "tt2|5.0|10",
    "tt3|9.0|2000",
]


def write_inputs(root: Path) -> None:
    for folder, lines in ((layout.BASICS_DUMP, BASICS), (layout.RATINGS_DUMP, RATINGS)):
        (root / folder).mkdir(parents=True)
        text = "\n".join(lines).replace("|", "\t")
        (root / folder / "dump.tsv.gz").write_bytes(gzip.compress(text.encode()))
    payloads = [
        make_search_response(["tt3", "tt1"]),
        make_search_response(["tt1", "tt7"], more=False),
    ]
    records = [
        {"crawl_id": 4, "page_no": n, "payload": text}
        for n, text in enumerate(payloads, 1)
    ]
    (root / layout.SAVED_PAGES).mkdir()
    (root / layout.SAVED_PAGES / "pages.jsonl").write_text(
        "\n".join(map(json.dumps, records))
    )


def read_csv_rows(workspace: Workspace, folder: str) -> list[dict]:
    parts = sorted(Path(workspace.path(folder)).glob("*.csv"))
    return [
        row
        for part in parts
        for row in csv.DictReader(part.read_text("utf-8").splitlines())
    ]


def read_json_rows(workspace: Workspace, folder: str) -> list[dict]:
    parts = Path(workspace.path(folder)).glob("*.json")
    return [
        json.loads(line)
        for part in parts
        for line in part.read_text("utf-8").splitlines()
    ]


def read_json_file(workspace: Workspace, relative_path: str) -> dict:
    return json.loads(Path(workspace.path(relative_path)).read_text("utf-8"))


def get_file_mtimes(workspace: Workspace, pattern: str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in Path(workspace.root).glob(pattern)
    }


@pytest.fixture
def unprocessed(spark, tmp_path):
    write_inputs(tmp_path)
    return Workspace(spark, str(tmp_path))


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("run")
    write_inputs(root)
    assert cli.main(["run", str(root), "--enrich"]) == 0
    return Workspace(spark, str(root))


@pytest.fixture
def copy(spark, finished, tmp_path):
    return Workspace(spark, str(shutil.copytree(finished.root, tmp_path / "copy")))


def test_merge_writes_summary_profiles_and_preview(finished):
    summary = read_json_file(finished, layout.MERGE_SUMMARY)
    counts = [
        summary[f"rows_after_{step}"]
        for step in ("clean_basics", "clean_ratings", "merge")
    ]
    assert counts == [6, 3, 6]
    profile = read_json_file(finished, layout.DUMP_PROFILES)["title_basics"]
    assert profile["row_count"] == 7
    assert next(iter(profile["missing_percent"].items())) == ("end_year", 100.0)
    assert [row["tconst"] for row in profile["sample_rows"]] == ["tt3", "tt1", None]
    preview = read_csv_rows(finished, layout.CATALOG_PREVIEW.folder)
    assert [row["primary_title"] for row in preview] == [
        '"Lone',
        "One",
        "Two",
        "Again",
        "Nine",
    ]


def test_writes_summary_sample_and_schema_hint_per_crawl(finished):
    [summary] = read_json_rows(finished, layout.FETCH_SUMMARIES)
    assert (
        summary.items()
        >= {"pages_fetched": 2, "rows_written": 3, "page_size": 50}.items()
    )
    [sample] = read_json_rows(finished, layout.SAMPLE_PAGES)
    assert sample["payload"] == make_search_response(["tt3", "tt1"])
    [hint] = read_json_rows(finished, layout.SCHEMA_HINTS)
    assert hint == {"crawl_id": 4, "page_no": 1, "key_paths": ["id"]}
    cleaning_summary = read_json_file(finished, layout.CLEANING_SUMMARY)
    assert (
        cleaning_summary.items()
        >= {"rows_before": 3, "dropped_rows": 0, "null_genres": 3}.items()
    )


def test_run_publishes_eleven_tables_and_eight_sorted_reports(finished):
    row_counts = read_json_file(finished, layout.LOAD_SUMMARY.format(stage="all"))[
        "row_counts"
    ]
    assert len(row_counts) == 11
    assert (row_counts["stage1_titles"], row_counts["stage2_top1000"]) == (5, 3)
    manifest = read_json_file(finished, layout.REPORT_MANIFEST.format(suite="all"))[
        "reports"
    ]
    assert len(manifest) == 8
    for entry in manifest:
        rows = read_csv_rows(finished, f"reports/{entry['report_name']}")
        assert [int(row["sort_position"]) for row in rows] == list(
            range(1, entry["row_count"] + 1)
        )
    recommendations_df = (
        finished.warehouse().table("mart_stage2_strategy").select("recommendation")
    )
    assert_rows_equal(recommendations_df, [("Crime, Drama",), ("1750",)])


def test_cli_lookup_prints_title(finished, capsys):
    assert cli.main(["lookup", finished.root, "tt1"]) == 0
    assert "One" in capsys.readouterr().out


def test_merge_skips_existing_output_and_applies_options_when_forced(copy):
    mtimes_before = get_file_mtimes(copy, "processed/stage1/*/*")
    options = MergeOptions(join_type="inner", max_missing_fields=1, row_limit=2)
    assert not clean_merge(copy, options)
    assert get_file_mtimes(copy, "processed/stage1/*/*") == mtimes_before
    assert clean_merge(copy, options, force=True)
    assert_rows_equal(
        copy.read(layout.MERGED_CATALOG).select("primary_title"), [('"Lone',), ("One",)]
    )


@pytest.mark.parametrize("size, stored", [(2, 5), (6, 6)])
def test_preview_size_is_configurable(unprocessed, size, stored):
    assert cli.main(["clean_merge", unprocessed.root, "--preview-rows", str(size)]) == 0
    assert len(read_csv_rows(unprocessed, layout.CATALOG_PREVIEW.folder)) == stored


@pytest.mark.parametrize(
    "job, needed",
    [
        (analyze_catalog, "run clean_merge first"),
        (clean_lists, "run collect first"),
        (analyze_cohorts, "run clean_lists first"),
        (load, "run analyze_cohorts first"),
        (
            export,
            "mart_stage1_decade_rating, mart_stage1_genre_rating, .*mart_stage2_votes_bins",
        ),
    ],
)
def test_missing_input_error_names_upstream_dependency(unprocessed, job, needed):
    with pytest.raises(MissingInputError, match=needed):
        job(unprocessed)


def test_cli_returns_nonzero_exit_code_on_failure(unprocessed, capsys):
    assert cli.main(["run", unprocessed.root, "--stage", "stage2", "--enrich"]) == 1
    assert "run clean_merge first" in capsys.readouterr().err
    assert not get_file_mtimes(unprocessed, "staging")


def test_restore_does_not_overwrite_input_files(unprocessed, capsys):
    assert cli.main(["restore", unprocessed.root, "unused"]) == 1
    assert "already exist" in capsys.readouterr().err


def test_failed_run_resumes_without_reusing_partial_output(copy, finished, monkeypatch):
    def fail_mid_write(self, dataset, df):
        original_write(
            self, dataset, df.limit(1) if dataset is layout.CLEANED_LISTS else df
        )
        if dataset is layout.CLEANED_LISTS:
            raise OSError("disk lost")

    original_write = Workspace.write
    downstream_mtimes = get_file_mtimes(copy, "analysis/stage2/*/*")
    stage1_mtimes = get_file_mtimes(copy, "*/*stage1*/**/*")
    with monkeypatch.context() as patch, pytest.raises(StepFailedError) as exc_info:
        patch.setattr(Workspace, "write", fail_mid_write)
        run(copy, "stage2", enrich=True)
    assert exc_info.value.step == "clean_lists"
    assert get_file_mtimes(copy, "analysis/stage2/*/*") == downstream_mtimes

    staging_mtimes = get_file_mtimes(copy, "staging/**/*")
    outcomes = run(copy, "stage2", enrich=True, force=False)
    assert [step for step, outcome in outcomes.items() if outcome == "skipped"] == [
        "collect"
    ]
    assert (
        get_file_mtimes(copy, "staging/**/*") == staging_mtimes
        and get_file_mtimes(copy, "*/*stage1*/**/*") == stage1_mtimes
    )
    for name in REPORTS:
        assert read_csv_rows(copy, f"reports/{name}") == read_csv_rows(
            finished, f"reports/{name}"
        )


def test_resumed_run_cleans_newly_collected_lists(copy):
    pages_path = Path(copy.path(layout.SAVED_PAGES), "pages.jsonl")
    # Corrupt the page archive so that the collect step fails.
    pages_path.write_text("{")
    with pytest.raises(StepFailedError, match="step collect failed"):
        run(copy, "stage2", enrich=True)
    pages_path.write_text(
        json.dumps(
            {
                "crawl_id": 4,
                "page_no": 1,
                "payload": make_search_response(["tt9", "tt8"]),
            }
        )
    )
    assert set(run(copy, "stage2", enrich=True, force=False).values()) == {"ran"}
    assert [
        row["tconst"] for row in read_csv_rows(copy, layout.CLEANED_LISTS.folder)
    ] == ["tt9", "tt8"]
    [genre_row] = read_csv_rows(copy, "reports/stage2_genre_structure")
    assert (genre_row["genre"], genre_row["title_count"]) == ("War", "2")
    assert not clean_lists(copy)


def test_catalog_analysis_scans_catalog_twice_without_parsing_csv(copy, monkeypatch):
    def track_scans(write):
        def record_scans_and_write(writer, *args, **kwargs):
            leaves = writer._df._jdf.queryExecution().optimizedPlan().collectLeaves()
            for leaf in map(leaves.apply, range(leaves.size())):
                if leaf.nodeName() == "LogicalRelation":
                    scanned_dirs.append(
                        Path(
                            leaf.relation().inputFiles()[0].partition(copy.root)[2]
                        ).parent
                    )
            write(writer, *args, **kwargs)

        return record_scans_and_write

    scanned_dirs = []
    for name in ("csv", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, name, track_scans(getattr(DataFrameWriter, name))
        )
    analyze_catalog(copy)
    workspace_scan_counts = Counter(
        str(folder) for folder in scanned_dirs if folder.name
    )
    assert workspace_scan_counts == {f"/columnar/{layout.MERGED_CATALOG.folder}": 2}


def test_modified_csv_takes_precedence_over_parquet_copy(copy):
    header = ",".join(layout.CLEANED_LISTS.schema)
    Path(copy.path(layout.CLEANED_LISTS.folder), "added.csv").write_text(
        f"{header}\n5,1,tt1,,,,,,,,\n"
    )
    assert copy.scan(layout.CLEANED_LISTS).count() == 4


def test_trace_run_reports_lineage_and_detects_missing_files(unprocessed, finished):
    lineage = {entry[:3]: entry for entry in trace_run(finished)}
    assert lineage["clean_merge", "preview", "write"].row_count == 5
    assert lineage["clean_merge", "profile", "write"].row_count is None
    catalog_write = lineage["clean_merge", "catalog", "write"]
    assert lineage["analyze_cohorts", "catalog", "read"][3:] == (catalog_write.path, 6)
    assert lineage["clean_lists", "staged_lists", "read"].row_count == 3
    cohort_paths = {
        Path(entry.path)
        for entry in lineage.values()
        if entry.step_name == "analyze_cohorts"
    }
    assert cohort_paths >= set(Path(finished.path(layout.COHORT_OUTPUTS)).iterdir())
    [fetch_summary] = read_json_rows(finished, layout.FETCH_SUMMARIES)
    assert (
        fetch_summary["schema_hints"]
        == lineage["collect", "schema_hints", "write"].path
    )

    files_used = unprocessed.files_used({"a": "gone"}, {"b": layout.SAVED_PAGES})
    unprocessed.write_summary(layout.MERGE_SUMMARY, files_used)
    with pytest.raises(MissingInputError, match="gone, .*api_pages"):
        trace_run(unprocessed)


def test_unknown_bin_label_sorts_after_known_labels(spark, copy):
    table_name = "mart_stage1_runtime_bins"
    unknown_bin_df = spark.sql("SELECT '0 or less', 3L, 5D, 5D, 0L").toDF(
        *layout.RUNTIME_BIN_SUMMARY.schema
    )
    copy.warehouse().save(unknown_bin_df, table_name, "append")
    export(copy, "stage1")
    assert (
        read_csv_rows(copy, "reports/stage1_runtime_bins")[-1]["runtime_bin"]
        == "0 or less"
    )
    reconciled_df = reconcile_marts(copy.warehouse()).filter(
        f"table_name = '{table_name}' AND sort_position > 6"
    )
    assert_rows_equal(
        reconciled_df.drop("table_name"),
        [
            ("241+", 0, None, 0, None, 7),
            ("0 or less", 3, 5.0, 0, None, 8),
            ("left out, rated", 0, None, 1, 5.0, 9),
            ("left out, unrated", 0, None, 2, None, 10),
        ],
    )


def test_refresh_applies_earlier_rating_update_to_late_arriving_title(copy, tmp_path):
    def run_refresh(folder, **tables):
        updates_dir = write_raw_tables(tmp_path / folder, **tables)
        paths = (
            f"{updates_dir}/{name}.parquet"
            for name in ("basics_lines", "rating_updates")
        )
        changes_df = maintenance.refresh(copy, *paths).filter(
            "label IN ('Western', 'War')"
        )
        return changes_df.drop("table_name").collect()

    stage2_mtimes = get_file_mtimes(copy, "*/*stage2*/**/*")
    rating_update = (1, "tt20", "6.0", "15", make_timestamp(0), make_timestamp(1))
    basics_line = (
        1,
        make_date(1),
        "tt20\tmovie\tName\tName\t0\t2021\t\\N\t90\tWestern",
    )
    # The only rated war film was the second row of a duplicated ID.
    assert run_refresh("first", rating_updates=[rating_update]) == [
        ("War", 0, None, None, 1, 7.0)
    ]
    assert run_refresh("second", basics_lines=[basics_line]) == [
        ("Western", 1, 6.0, 15.0, 0, None)
    ]
    assert "Western" in [
        row["genre"] for row in read_csv_rows(copy, "reports/stage1_genre_top10")
    ]
    assert get_file_mtimes(copy, "*/*stage2*/**/*") == stage2_mtimes
    assert not any(maintenance.superseded(copy).values())


def test_unenriched_analysis_does_not_reuse_stale_enriched_output(copy):
    [audit] = analyze_cohorts(copy).collect()
    assert audit.skipped.endswith("genre_structure,genre_penetration")
    assert read_csv_rows(copy, layout.GENRE_PENETRATION.folder) == []
    assert_rows_equal(
        copy.read(layout.RECOMMENDATIONS).select("recommendation"), [("N/A",)]
    )


@pytest.mark.parametrize(
    "options, error",
    [
        ({"if_exists": "fail"}, OutputExistsError),
        ({"if_exists": "append", "stage": "stage2"}, DuplicateKeyError),
        ({"strict_ids": True}, DuplicateKeyError),
    ],
)
def test_rejected_load_leaves_warehouse_unchanged(copy, options, error):
    mtimes_before = get_file_mtimes(copy, "warehouse/**/*")
    with pytest.raises(error):
        load(copy, **options)
    assert get_file_mtimes(copy, "warehouse/**/*") == mtimes_before
    assert all(copy.warehouse().has(table.name) for table in PUBLISHED_TABLES)


def test_load_appends_list_file_from_another_crawl(copy, tmp_path):
    (tmp_path / "list-5.csv").write_text("title,tconst\nB,tt2\nA,tt1\n")
    assert clean_lists(copy, True, str(tmp_path / "list-5.csv"), file_per_list=True)
    assert load(copy, "stage2", with_marts=False, if_exists="append") == {
        "stage2_top1000": 5
    }


def test_collect_supports_one_file_per_page(unprocessed, tmp_path):
    (tmp_path / "pages" / "8").mkdir(parents=True)
    (tmp_path / "pages" / "8" / "1.json").write_text(
        make_search_response(["tt5", "tt6"])
    )
    (tmp_path / "runs.json").write_text('{"crawl_id": 8, "row_limit": 1}')
    paths = str(tmp_path / "pages"), str(tmp_path / "runs.json")
    assert collect(unprocessed, False, *paths, file_per_page=True)
    assert_rows_equal(
        unprocessed.read(layout.STAGED_LISTS).select("crawl_id", "tconst"), [(8, "tt5")]
    )


def test_incremental_dump_lines_update_workspace(copy, tmp_path, capsys):
    fields = "\tmovie\tName\tName\t0\t2021\t\\N\t90\tDrama"
    rows = [(1, make_date(1), "tt1" + fields), (2, make_date(8), "tt20" + fields)]
    lines_path = (
        write_raw_tables(tmp_path / "later", basics_lines=rows)
        + "/basics_lines.parquet"
    )
    changes_df = maintenance.upsert_titles(copy, lines_path)
    assert_rows_equal(changes_df, [("inserted", 1), ("updated", 1), ("unchanged", 4)])
    decades_df = maintenance.refresh_decades(copy, lines_path).select(
        "decade", "mean_rating"
    )
    assert_rows_equal(decades_df, [(1990, 9.0), (2020, 7.0)] * 2)
    assert cli.main(["append", copy.root, lines_path]) == 0
    outcomes = map(json.loads, capsys.readouterr().out.splitlines())
    assert [(row["appended"], row["table_rows"]) for row in outcomes] == [
        (False, 5),
        (True, 6),
    ]


def test_incremental_ratings_update_workspace(copy, tmp_path):
    rows = [(1, "tt2", "6.0", "1500", make_timestamp(0), make_timestamp(1))]
    updates_dir = write_raw_tables(tmp_path / "later", rating_updates=rows)
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    shutil.copy(f"{updates_dir}/rating_updates.parquet", inbox_dir)
    assert_rows_equal(
        maintenance.upsert_ratings(copy, str(inbox_dir)),
        [("updated", 1), ("unchanged", 2)],
    )
    entries_df = maintenance.follow(copy, "hc_entries", str(inbox_dir))
    assert_rows_equal(entries_df, [("tt2", 10, make_timestamp(0), 6.0, 1500)])
