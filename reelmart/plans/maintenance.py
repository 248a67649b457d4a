"""Incrementally update a workspace between full runs from new dump lines, readings, pages and lists.

New rows arrive as Parquet files with the schema of their raw table. These jobs store their state
under ``current/`` in the workspace, but :func:`append` and :func:`refresh` modify published tables.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from reelmart.catalog.dump_lines import classify_lines, title_lines
from reelmart.catalog.merge import (
    clean_basics,
    clean_ratings,
    deduplicate_basics,
    deduplicate_ratings,
)
from reelmart.plans import layout, updates
from reelmart.plans.append import BatchOutcome, append_dumps
from reelmart.plans.decade_versions import refresh_decade_mart
from reelmart.plans.load import TITLES
from reelmart.plans.refresh import refresh_and_compare
from reelmart.plans.workspace import Workspace
from reelmart.ratings.readings import parse_valid_readings
from reelmart.schemas import BASICS_SCHEMA, CATALOG_SCHEMA, RATINGS_SCHEMA
from reelmart.sources.dumps import read_dump
from reelmart.sources.filesystem import require_path
from reelmart.sources.raw_tables import read_raw_rows, stream_raw_table
from reelmart.sources.saved_pages import read_crawl_settings
from reelmart.streaming.crawls import CrawlCollector, CrawlHealthMonitor
from reelmart.streaming.dumps import DumpIngester
from reelmart.streaming.job import StreamJob
from reelmart.streaming.lists import ListCleaner
from reelmart.streaming.ratings import DailyRatings, GenreMart, HighConfidenceEntries


def _read_published_titles(workspace: Workspace) -> DataFrame:
    return workspace.warehouse().table(TITLES.name)


def _load_basics_dump(workspace: Workspace) -> DataFrame:
    dump = read_dump(workspace.spark, workspace.path(layout.BASICS_DUMP), BASICS_SCHEMA)
    return deduplicate_basics(clean_basics(dump))


def _load_ratings_dump(workspace: Workspace) -> DataFrame:
    dump = read_dump(
        workspace.spark, workspace.path(layout.RATINGS_DUMP), RATINGS_SCHEMA
    )
    return deduplicate_ratings(clean_ratings(dump))


def _load_crawl_settings(workspace: Workspace) -> DataFrame:
    return read_crawl_settings(workspace.spark, workspace.path(layout.CRAWL_SETTINGS))


def _read_title_updates(workspace: Workspace, path: str) -> DataFrame:
    return title_lines(
        classify_lines(read_raw_rows(workspace.spark, path, "basics_lines"))
    )


def _read_rating_updates(workspace: Workspace, path: str) -> DataFrame:
    return parse_valid_readings(read_raw_rows(workspace.spark, path, "rating_updates"))


# Maps each stream name to its job class and the loaders for its static workspace inputs.
STREAMS: dict[str, tuple[type[StreamJob], list[Callable[[Workspace], DataFrame]]]] = {
    "crawl_lists": (CrawlCollector, [_load_crawl_settings]),
    "crawl_health": (CrawlHealthMonitor, []),
    "cleaned_lists": (ListCleaner, []),
    "dump_titles": (DumpIngester, []),
    "daily_ratings": (DailyRatings, []),
    "hc_entries": (HighConfidenceEntries, [_load_ratings_dump]),
    "genre_mart": (GenreMart, [_read_published_titles]),
}


def append(workspace: Workspace, lines_path: str) -> list[BatchOutcome]:
    """Append each incremental dump that contains only new titles to the published title table."""
    return append_dumps(
        workspace.warehouse(), _read_title_updates(workspace, lines_path)
    )


def upsert_titles(workspace: Workspace, lines_path: str) -> DataFrame:
    """Upsert dump lines into the current titles table, initialized from the published titles.

    Returns title counts by ``change_type``, relative to the initial snapshot.
    """
    lines = _read_title_updates(workspace, lines_path)
    table = updates.open_title_table(
        workspace.spark, workspace.path(layout.CURRENT_TITLES)
    )
    updates.initialize_table(table, _read_published_titles(workspace))
    updates.upsert_dump_lines(table, lines, _load_ratings_dump(workspace))
    return (
        updates.classify_changes(table, CATALOG_SCHEMA, "line_id")
        .groupBy("change_type")
        .count()
    )


def upsert_ratings(workspace: Workspace, readings_path: str) -> DataFrame:
    """Upsert readings into the current ratings table, initialized from the ratings dump.

    Returns title counts by ``change_type``, relative to the initial snapshot.
    """
    readings = _read_rating_updates(workspace, readings_path)
    table = updates.open_ratings_table(
        workspace.spark, workspace.path(layout.CURRENT_RATINGS)
    )
    updates.initialize_table(table, _load_ratings_dump(workspace))
    updates.upsert_readings(table, readings)
    return (
        updates.classify_changes(table, RATINGS_SCHEMA, "update_id")
        .groupBy("change_type")
        .count()
    )


def refresh(workspace: Workspace, lines_path: str, readings_path: str) -> DataFrame:
    """Publish new dump lines and readings, and return each catalog mart row's old and new values."""
    lines = _read_title_updates(workspace, lines_path)
    readings = _read_rating_updates(workspace, readings_path)
    return refresh_and_compare(
        workspace, _load_ratings_dump(workspace), lines, readings
    )


def superseded(workspace: Workspace) -> dict[str, list[str]]:
    """List the folders of the current titles and ratings that a retention job may remove.

    The initial snapshots are excluded because they are the baseline for change reporting.
    """
    tables = (
        updates.open_title_table(
            workspace.spark, workspace.path(layout.CURRENT_TITLES)
        ),
        updates.open_ratings_table(
            workspace.spark, workspace.path(layout.CURRENT_RATINGS)
        ),
    )
    return {
        table.path: [
            folder
            for folder in table.superseded_folders()
            if "/snapshot=0/" not in folder
        ]
        for table in tables
    }


def refresh_decades(workspace: Workspace, lines_path: str) -> DataFrame:
    """Write and return a decade mart version per incremental dump. The input must cover them all."""
    return refresh_decade_mart(
        workspace.path(layout.DECADE_VERSIONS),
        _load_basics_dump(workspace),
        _load_ratings_dump(workspace),
        _read_title_updates(workspace, lines_path),
    )


def follow(
    workspace: Workspace, stream: str, inbox: str, interval: str | None = None
) -> DataFrame:
    """Run one of :data:`STREAMS` every ``interval``, or until all data in ``inbox`` is processed."""
    spark = workspace.spark
    require_path(spark, inbox, "inbox")
    job_class, input_loaders = STREAMS[stream]
    folder = workspace.path(layout.STREAM_FOLDER.format(stream=stream))
    job = job_class(spark, folder, *(loader(workspace) for loader in input_loaders))
    job.start(
        stream_raw_table(spark, inbox, job.raw_table), interval
    ).awaitTermination()
    return job.result()
