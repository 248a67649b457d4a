"""The eight predefined reports built from the published marts."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from reelmart.catalog.summaries import top_rated_genres
from reelmart.functions.bands import CATALOG_RUNTIME_BANDS, COHORT_VOTE_BANDS, Bands
from reelmart.lists.genres import genre_bias
from reelmart.operators.ranking import label_order, with_row_number
from reelmart.plans import layout
from reelmart.plans.load import includes_stage
from reelmart.plans.workspace import Dataset, Workspace
from reelmart.schemas import Schema
from reelmart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Report:
    """A report definition. ``build`` receives ``marts`` in order and defaults to the identity."""

    name: str
    suite: str
    marts: Sequence[str]
    schema: Schema
    build: Callable[..., DataFrame] = lambda mart: mart

    @property
    def export(self) -> Dataset:
        """The dataset that the report is exported to."""
        return Dataset(f"reports/{self.name}", self.schema, "export")

    def run(self, warehouse: Warehouse) -> DataFrame:
        """Build the report, ordered by ``crawl_id`` (if present) and ``sort_position``."""
        marts = map(warehouse.table, self.marts)
        if "crawl_id" in self.schema:
            return self.build(*marts).orderBy("crawl_id", "sort_position")
        # A catalog mart has only one row per genre, decade or band, so one partition is enough.
        return self.build(*(mart.coalesce(1) for mart in marts)).orderBy(
            "sort_position"
        )


class ExportedReport(NamedTuple):
    """An entry in the export manifest."""

    report_name: str
    row_count: int
    export_path: str


def in_band_order(bands: Bands, mart: DataFrame) -> DataFrame:
    """Number a mart's rows in band order, per crawl if applicable. Unknown labels sort last."""
    partition_cols = [name for name in mart.columns if name == "crawl_id"]
    return with_row_number(
        mart, [label_order(bands.name, bands.labels), bands.name], partition_cols
    )


_GENRE_BIAS_SCHEMA = {
    "crawl_id": "bigint",
    "genre": "string",
    "cohort_count": "bigint",
    "full_count": "bigint",
    "cohort_to_full_ratio": "double",
    "sort_position": "bigint",
}

REPORTS = {
    report.name: report
    for report in (
        Report(
            name="stage1_genre_top10",
            suite="stage1",
            marts=["mart_stage1_genre_rating"],
            schema=layout.GENRE_SUMMARY.schema,
            build=top_rated_genres,
        ),
        Report(
            name="stage1_decade_trend",
            suite="stage1",
            marts=["mart_stage1_decade_rating"],
            schema=layout.DECADE_SUMMARY.schema,
        ),
        Report(
            name="stage1_runtime_bins",
            suite="stage1",
            marts=["mart_stage1_runtime_bins"],
            schema=layout.RUNTIME_BIN_SUMMARY.schema,
            build=partial(in_band_order, CATALOG_RUNTIME_BANDS),
        ),
        Report(
            name="stage2_genre_structure",
            suite="stage2",
            marts=["mart_stage2_genre_structure"],
            schema=layout.GENRE_STRUCTURE.schema,
        ),
        Report(
            name="stage2_votes_bins",
            suite="stage2",
            marts=["mart_stage2_votes_bins"],
            schema=layout.VOTES_BINS.schema,
            build=partial(in_band_order, COHORT_VOTE_BANDS),
        ),
        Report(
            name="stage2_core_profile",
            suite="stage2",
            marts=["mart_stage2_core_profile"],
            schema=layout.CORE_PROFILE.schema,
        ),
        Report(
            name="stage2_decade_genre_hotspots",
            suite="stage2",
            marts=["mart_stage2_decade_genre_hotspots"],
            schema=layout.DECADE_GENRE_HOTSPOTS.schema,
        ),
        Report(
            name="cross_stage_genre_bias",
            suite="all",
            marts=["mart_stage2_genre_structure", "mart_stage1_genre_rating"],
            schema=_GENRE_BIAS_SCHEMA,
            build=genre_bias,
        ),
    )
}


def export(workspace: Workspace, suite: str = "all") -> list[ExportedReport]:
    """Write the reports of a suite as ordered CSV, with a JSON manifest, and return the manifest.

    Nothing is written if any mart that the suite needs is missing.
    """
    reports = [
        report for report in REPORTS.values() if includes_stage(suite, report.suite)
    ]
    warehouse = workspace.warehouse()
    warehouse.require(sorted({mart for report in reports for mart in report.marts}))

    def write_report(report: Report) -> ExportedReport:
        row_count = workspace.write(report.export, report.run(warehouse))
        return ExportedReport(
            report.name, row_count, workspace.path(report.export.folder)
        )

    manifest = workspace.side_by_side(
        partial(write_report, report) for report in reports
    )
    workspace.write_summary(
        layout.REPORT_MANIFEST.format(suite=suite),
        {"suite": suite, "reports": [entry._asdict() for entry in manifest]},
    )
    return manifest


def read_export(workspace: Workspace, name: str) -> DataFrame:
    """Read a previously exported report."""
    return workspace.read(REPORTS[name].export)
