"""The command line. It exits with 1 when a job or a data test fails, but not when a check does."""

import inspect
import pkgutil
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from importlib import import_module

from pyspark.sql import DataFrame, Row, SparkSession

from tallyhouse import plans
from tallyhouse.jobs import manifest, stage
from tallyhouse.jobs.catalog import write_catalog
from tallyhouse.jobs.expiry import expire_versions
from tallyhouse.jobs.history import History, UnknownRunError
from tallyhouse.jobs.load import Load, LoadError, load_sources
from tallyhouse.jobs.profile import NoRawTablesError, ProfileResult, profile_warehouse
from tallyhouse.jobs.refresh import refresh_warehouse
from tallyhouse.jobs.replay import replay_rejects
from tallyhouse.jobs.report import write_report
from tallyhouse.jobs.views import register_views
from tallyhouse.marketplace.models import MODELS
from tallyhouse.operators.profiling import NotTextError
from tallyhouse.operators.staging import Model
from tallyhouse.session import build_session
from tallyhouse.sources import csv_files
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.snapshots import NotPublishedError
from tallyhouse.sources.warehouse import Warehouse

_JOB_ERRORS = (
    LoadError,
    NoRawTablesError,
    NotPublishedError,
    NotTextError,
    UnknownRunError,
    csv_files.AmbiguousSourcesError,
    csv_files.MalformedCsvError,
    csv_files.MissingSourcesError,
    manifest.BadManifestError,
    stage.StagingError,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the `tallyhouse.plans` modules, keyed by name."""
    module_names = [
        module.name
        for module in pkgutil.iter_modules(plans.__path__)
        if not module.ispkg
    ]
    modules = [import_module(f"{plans.__name__}.{name}") for name in module_names]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit code."""
    options = _build_parser().parse_args(argv)
    try:
        failed = options.command(
            Warehouse.at(spark or build_session(), options.warehouse), options
        )
    except _JOB_ERRORS as error:
        print(error, file=sys.stderr)
        return 1
    return 1 if failed else 0


def _build_parser() -> ArgumentParser:
    argument_specs = {
        "sources": {"help": "the folder of source CSV files"},
        "warehouse": {"help": "the warehouse folder"},
        "name": {
            "choices": sorted(get_named_queries()),
            "metavar": "name",
            "help": "%(choices)s",
        },
        "data": {"help": "a loaded warehouse or a folder of tables"},
        "statement": {"help": "a query over the raw_*, stg_* and audit_* views"},
        "run_id": {"help": "the id of a stored profiling run"},
        "report": {"help": "where to write the Markdown report"},
        "days": {"type": float, "help": "how long a replaced version is kept"},
        "--as-of": {
            "type": _instant,
            "help": "the time to judge by, in ISO form; by default now",
        },
        "--run-id": {"help": "read this stored run instead of making a new one"},
        "--manifest": {"help": "a manifest to use instead of the warehouse's own"},
        "--warehouse": {"help": "where a query that stores tables should keep them"},
        "--report": {"help": "where to write the Markdown report"},
        "--model": {"choices": list(MODELS), "help": "only this model"},
        "--strict": {
            "action": "store_true",
            "help": "fail a model that has any rejected row",
        },
        "--output": {"help": "write the whole result to this new Parquet folder"},
    }
    commands = {
        "load": (_load, ["sources", "warehouse"]),
        "profile": (_profile, ["warehouse", "--report"]),
        "stage": (_stage, ["warehouse", "--model", "--strict"]),
        "test": (_test, ["warehouse", "--model"]),
        "refresh": (_refresh, ["sources", "warehouse", "--report"]),
        "manifest": (_manifest, ["sources", "warehouse"]),
        "verify": (_verify, ["sources", "warehouse", "--manifest", "--output"]),
        "replay": (_replay, ["warehouse", "--model"]),
        "catalog": (_catalog, ["warehouse", "--output"]),
        "expire": (_expire, ["warehouse", "days", "--as-of"]),
        "runs": (_runs, ["warehouse", "--output"]),
        "report": (_report, ["warehouse", "run_id", "report"]),
        "sql": (_sql, ["warehouse", "statement", "--output"]),
        "query": (_query, ["name", "data", "--warehouse", "--run-id", "--output"]),
    }
    parser = ArgumentParser("tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for name, (command, argument_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in argument_names:
            subparser.add_argument(argument, **argument_specs[argument])
    return parser


def _load(warehouse: Warehouse, options: Namespace) -> None:
    """Replace all raw tables from their CSV files."""
    _print_load(load_sources(warehouse, options.sources))


def _profile(warehouse: Warehouse, options: Namespace) -> None:
    """Profile and check the raw tables, and write the report."""
    _print_profile(profile_warehouse(warehouse, options.report))


def _stage(warehouse: Warehouse, options: Namespace) -> bool:
    """Build the staging models and run their data tests."""
    return _print_staging(
        stage.stage_warehouse(warehouse, _select_models(options), strict=options.strict)
    )


def _test(warehouse: Warehouse, options: Namespace) -> bool:
    """Run the data tests without rebuilding the models."""
    return _print_tests(
        stage.run_model_tests(warehouse, _select_models(options)).collect()
    )


def _refresh(warehouse: Warehouse, options: Namespace) -> bool:
    """Load, profile, stage and test, skipping what is already done for these files."""
    result = refresh_warehouse(warehouse, options.sources, options.report)
    _print_load(result.load)
    _print_profile(result.profile)
    return _print_staging(result.staging)


def _manifest(warehouse: Warehouse, options: Namespace) -> None:
    """Write the checksums of the source files."""
    manifest.write_manifest(warehouse, options.sources)
    print(f"Wrote the manifest to {manifest.get_manifest_folder(warehouse)}")


def _verify(warehouse: Warehouse, options: Namespace) -> bool:
    """Show the source files that no longer match the manifest, and fail if there are any."""
    manifest_path = options.manifest or manifest.get_manifest_folder(warehouse)
    changes = materialize(
        manifest.verify_manifest(warehouse.spark, manifest_path, options.sources)
    )
    _write_or_show(changes.orderBy("file_path"), options)
    print(f"{(count := changes.count()):,} files differ from the manifest")
    return count > 0


def _replay(warehouse: Warehouse, options: Namespace) -> None:
    """Repair known formats in rejected rows, and add the recovered rows to their models."""
    for model in _select_models(options):
        print(f"Recovered {replay_rejects(warehouse, model):>15,} rows of {model.name}")


def _catalog(warehouse: Warehouse, options: Namespace) -> None:
    """Publish the data dictionary of the staged models."""
    _write_or_show(write_catalog(warehouse).orderBy("model", "position"), options)


def _expire(warehouse: Warehouse, options: Namespace) -> None:
    """List the folders of expired table versions, which are safe to remove, with their bytes."""
    for folder in expire_versions(
        warehouse, timedelta(days=options.days), options.as_of
    ):
        print(
            "removed" if folder.removed else "due",
            folder.size_in_bytes,
            folder.path,
            sep="\t",
        )


def _runs(warehouse: Warehouse, options: Namespace) -> None:
    """Show the latest profiling runs, or write out all of them."""
    _write_or_show(
        History(warehouse).overview().orderBy("run_number", ascending=False), options
    )


def _report(warehouse: Warehouse, options: Namespace) -> None:
    """Write the report of a stored run, and show its log entry and its findings."""
    history = History(warehouse)
    write_report(history, options.run_id, options.report)
    history.run_summary(options.run_id).show(vertical=True, truncate=False)
    for check in history.findings(options.run_id).collect():
        print(f"{check.status} {check.check_name}: {check.affected_rows:,}")


def _query(warehouse: Warehouse, options: Namespace) -> None:
    """Run a ready-made query, and show its first rows or write it out."""
    query = get_named_queries()[options.name]
    query_params = inspect.signature(query).parameters
    if options.run_id and "run_id" not in query_params:
        raise UnknownRunError(f"{options.name} does not read a stored run")
    optional_kwargs = {"warehouse_dir": warehouse.root, "run_id": options.run_id}
    kwargs = {
        name: value for name, value in optional_kwargs.items() if name in query_params
    }
    _write_or_show(query(warehouse.spark, options.data, **kwargs), options)


def _sql(warehouse: Warehouse, options: Namespace) -> None:
    """Run Spark SQL over the warehouse's tables, and show its first rows or write it out."""
    register_views(warehouse)
    _write_or_show(warehouse.spark.sql(options.statement), options)


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(100, truncate=60)


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _select_models(options: Namespace) -> Sequence[Model]:
    return [MODELS[options.model]] if options.model else stage.ALL_MODELS


def _print_load(load: Load) -> None:
    for table, row_count in load.row_counts.items():
        print(f"Loaded {row_count:>15,} rows into {table}")


def _print_profile(result: ProfileResult) -> None:
    print(
        f"Run {result.run_id} profiled {result.table_count} tables and "
        f"{result.failed_check_count} checks failed; see {result.report_path}"
    )


def _print_staging(result: stage.StagingResult) -> bool:
    for model in result.models:
        rejected_suffix = (
            f" and rejected {model.rejected_rows:,}" if model.rejected_rows else ""
        )
        print(f"Staged {model.staged_rows:>15,} rows as {model.name}{rejected_suffix}")
    return _print_tests(result.tests)


def _print_tests(tests: Sequence[Row]) -> bool:
    """Print the failed tests and the pass count, and return whether any failed."""
    failed = sorted(test for test in tests if test.status == "fail")
    for test in failed:
        print(
            f"FAIL {test.model} {test.test_kind}({test.column_names}): {test.failures:,}"
        )
    print(f"{len(tests) - len(failed)} of {len(tests)} data tests passed")
    return bool(failed)
