"""Run the pipeline from CSV files to tested staging models, resuming any interrupted attempt."""

from dataclasses import dataclass
from operator import call

from tallyhouse.frames import Tables
from tallyhouse.functions.text import literal
from tallyhouse.jobs.history import History
from tallyhouse.jobs.load import Load, load_sources
from tallyhouse.jobs.profile import (
    ProfileResult,
    default_report_path,
    profile_warehouse,
)
from tallyhouse.jobs.report import write_report
from tallyhouse.jobs.stage import (
    StagingResult,
    build_models,
    find_model_for_load,
    run_model_tests,
)
from tallyhouse.marketplace.models import MODELS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RefreshResult:
    """The results of each stage of a refresh."""

    load: Load
    profile: ProfileResult
    staging: StagingResult


def refresh_warehouse(
    warehouse: Warehouse, source_folder: str, report_path: str | None = None
) -> RefreshResult:
    """Load the sources, profile and stage that load, then test the models.

    Every output records its load ID, so no checkpoint file is needed: work already published for
    the current source files is skipped. Profiling and staging run concurrently because failed
    checks do not block staging.
    """
    load = load_sources(warehouse, source_folder, skip_unchanged=True)
    tables = load.snapshot.read_all()
    report_path = str(report_path or default_report_path(warehouse))
    stages = [
        lambda: _profile_if_needed(warehouse, tables, load.load_id, report_path),
        lambda: _stage_if_needed(warehouse, tables, load.load_id),
    ]
    return RefreshResult(load, *run_concurrently(warehouse.spark, call, stages))


def _profile_if_needed(
    warehouse: Warehouse, tables: Tables, load_id: str, report_path: str
) -> ProfileResult:
    history = History(warehouse)
    run_id = history.latest_completed(f"load_id = {literal(load_id)}")
    if run_id is None:
        return profile_warehouse(warehouse, report_path, tables=tables, load_id=load_id)
    # A previous attempt may have completed the run but been interrupted before writing the report.
    summary = write_report(history, run_id, report_path)
    return ProfileResult(
        run_id, report_path, summary.table_count, summary.failed_check_count
    )


def _stage_if_needed(
    warehouse: Warehouse, tables: Tables, load_id: str
) -> StagingResult:
    built_models = {
        name: find_model_for_load(warehouse, name, load_id) for name in MODELS
    }
    pending_models = [
        MODELS[name]
        for name, built_model in built_models.items()
        if built_model is None
    ]
    for built_model in build_models(
        warehouse, pending_models, tables=tables, load_id=load_id
    ):
        built_models[built_model.name] = built_model
    return StagingResult(
        list(built_models.values()), run_model_tests(warehouse).collect()
    )
