"""Pipeline entry point: build the published tables and reports from raw dumps and saved pages."""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from reelmart.errors import StepFailedError
from reelmart.plans import layout
from reelmart.plans.catalog_jobs import analyze_catalog, clean_merge
from reelmart.plans.cohort_job import analyze_cohorts
from reelmart.plans.list_jobs import clean_lists, collect
from reelmart.plans.load import includes_stage, load
from reelmart.plans.reports import export
from reelmart.plans.workspace import Workspace

_log = logging.getLogger(__name__)

Step = Callable[[], object]


def run(
    workspace: Workspace,
    stage: str = "all",
    enrich: bool = False,
    publish: bool = True,
    force: bool = True,
) -> dict[str, str]:
    """Run one or both stages and return each step's status, ``ran`` or ``skipped``, in order.

    With ``publish=False``, the load and export steps are omitted. With ``force=False``, an
    interrupted run is resumed: completed ingestion steps are skipped and all other steps rerun.
    """
    return run_steps(build_steps(workspace, stage, enrich, publish, force))


def build_steps(
    workspace: Workspace,
    stage: str = "all",
    enrich: bool = False,
    publish: bool = True,
    force: bool = True,
) -> dict[str, Step]:
    """Return the steps of :func:`run` by name, for callers that handle their own orchestration."""
    steps: dict[str, Step] = {}
    if includes_stage(stage, "stage1"):
        steps["clean_merge"] = partial(clean_merge, workspace, force=force)
        steps["analyze_catalog"] = partial(analyze_catalog, workspace)
    elif enrich:
        steps["check_catalog"] = partial(workspace.require, [layout.MERGED_CATALOG])
    if includes_stage(stage, "stage2"):
        steps["collect"] = partial(collect, workspace, force=force)
        steps["clean_lists"] = partial(clean_lists, workspace, force=force)
        steps["analyze_cohorts"] = partial(analyze_cohorts, workspace, enrich)
    if publish:
        steps["load"] = partial(load, workspace, stage)
        steps["export"] = partial(export, workspace, stage)
    return steps


def run_steps(steps: Mapping[str, Step]) -> dict[str, str]:
    """Run steps in order, stopping at the first failure. A step returning False is marked skipped."""
    statuses = {}
    for name, step in steps.items():
        _log.info("%s: starting", name)
        try:
            statuses[name] = "skipped" if step() is False else "ran"
        except Exception as exc:
            raise StepFailedError(name, exc) from exc
    return statuses
