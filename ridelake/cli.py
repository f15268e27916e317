"""Land, load, test and analyse monthly trip records with Spark.

Each job is a subcommand whose options are generated from the job function's parameters.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, is_dataclass
from datetime import date, datetime, timedelta
from importlib import import_module
from types import ModuleType
from typing import Any, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from ridelake.models import (
    build,
    descriptions,
    incremental,
    revenue,
    staging,
    zone_history,
)
from ridelake.models.services import Feeds
from ridelake.plans import (
    conversion,
    landing,
    layout,
    loading,
    month_tables,
    monthly_run,
    repair,
    service_run,
    service_tables,
)
from ridelake.quality import gate, quarantine, runs
from ridelake.reports import demand, estimates
from ridelake.schemas import SERVICES, Service
from ridelake.session import build_session
from ridelake.storage.formats import FileFormat
from ridelake.storage.raw_area import RawArea
from ridelake.storage.warehouse import Warehouse
from ridelake.streaming import tables, totals
from ridelake.streaming.arrivals import IncrementalFileSource

QUERY_PACKAGES = (
    "plans",
    "models",
    "quality",
    "reports",
    "streaming",
    "networks",
    "learning",
)


def run_sql(warehouse: Warehouse, query: str) -> DataFrame:
    """Run a SQL query against the warehouse's tables and views."""
    return warehouse.sql(query)


JOBS: dict[str, Callable] = {
    "run-monthly": monthly_run.run_monthly,
    "run-file": monthly_run.run_file,
    "run-services": service_run.run_services,
    "land": landing.land_month_range,
    "land-scheduled": landing.land_scheduled_month,
    "land-correction": landing.land_correction,
    "sort-loose-files": landing.sort_loose_files,
    "convert-csv": conversion.csv_to_parquet,
    "convert-zones": conversion.convert_zone_file,
    "convert-trips": conversion.convert_trip_files,
    "conform": conversion.conform_service,
    "load": loading.load_month,
    "backfill": loading.backfill,
    "apply-corrections": loading.apply_corrections,
    "append": loading.append_file,
    "repair": repair.repair_table,
    "load-table": month_tables.load_month_table,
    "load-scheduled-table": month_tables.load_scheduled_month_table,
    "count-tables": month_tables.count_trips_by_table,
    "refresh-services": service_tables.rebuild_service_tables,
    "compact": layout.compact_table,
    "cluster": layout.cluster_trips,
    "build": build.build_models,
    "build-tested": build.build_tested_models,
    "data-dictionary": descriptions.data_dictionary,
    "start-zone-history": zone_history.initialize_history,
    "add-zone-edition": zone_history.apply_snapshot,
    "refresh-models": incremental.refresh_models,
    "refresh-fact": incremental.refresh_fact_dates,
    "publish-revenue": build.publish_zone_revenue,
    "merge-revenue": revenue.merge_month_revenue,
    "publish-taxi-months": gate.publish_validated_months,
    "dedup": staging.deduplicate_trips,
    "sample": estimates.sample_trips,
    "stage-strictly": quarantine.stage_strictly,
    "split-implausible": quarantine.split_implausible,
    "freshness": runs.check_load_freshness,
    "pickups-between": demand.pickups_between,
    "store-sketches": estimates.store_month_sketches,
    "estimate-distinct": estimates.estimate_distinct_counts,
    "stream-ingest": tables.ingest,
    "stream-fact": tables.append_trip_fact,
    "stream-dedup": tables.append_deduplicated_trips,
    "stream-hourly-demand": totals.update_hourly_demand,
    "stream-revision-totals": totals.update_revision_totals,
    "stream-test-status": totals.update_test_status,
    "sql": run_sql,
}


@dataclass(frozen=True)
class _OptionSpec:
    """The ``add_argument`` kwargs for a parameter type, and a function that resolves its value once Spark starts."""

    spelling: dict[str, Any]
    open: Callable[[SparkSession, Any], Any] = lambda _spark, value: value


def _parse_service(name: str) -> Service:
    for service in SERVICES:
        if service.name == name:
            return service
    raise argparse.ArgumentTypeError(
        f"choose from {', '.join(service.name for service in SERVICES)}"
    )


def _read_raw_feeds(spark: SparkSession, raw_root: str) -> Feeds:
    return {service: RawArea(spark, raw_root).read(service) for service in SERVICES}


def _open_warehouse(
    spark: SparkSession, warehouse: str, database: str | None = None
) -> Warehouse:
    return Warehouse(spark, warehouse, database)


def _build_file_format(
    storage: str | None = None, storage_options: Mapping[str, str] | None = None
) -> FileFormat | None:
    return (
        FileFormat(storage or "parquet", storage_options or {})
        if storage or storage_options
        else None
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"write NAME=VALUE, not {text}")
    return key, value


def _read_table_or_csv_path(spark: SparkSession, path: str) -> DataFrame | str:
    return path if path.endswith(".csv") else spark.read.parquet(path)


# Parameters of these types are built by a factory, whose own parameters are exposed as CLI options.
_BUILDERS = {
    Warehouse: _open_warehouse,
    IncrementalFileSource: IncrementalFileSource,
    FileFormat | None: _build_file_format,
}
_OPTIONS = {
    str: _OptionSpec({}),
    str | None: _OptionSpec({}),
    int: _OptionSpec({"type": int}),
    int | None: _OptionSpec({"type": int}),
    float: _OptionSpec({"type": float}),
    bool: _OptionSpec({"action": "store_true"}),
    date: _OptionSpec({"type": date.fromisoformat, "metavar": "DATE"}),
    datetime: _OptionSpec({"type": datetime.fromisoformat, "metavar": "TIME"}),
    timedelta: _OptionSpec(
        {"type": lambda hours: timedelta(hours=float(hours)), "metavar": "HOURS"}
    ),
    Service: _OptionSpec({"type": _parse_service}),
    Sequence[Service]: _OptionSpec({"type": _parse_service, "nargs": "+"}),
    Sequence[str]: _OptionSpec({"nargs": "+"}),
    Mapping[str, str]
    | None: _OptionSpec(
        {"type": _parse_key_value, "nargs": "+"}, lambda _spark, pairs: dict(pairs)
    ),
    DataFrame: _OptionSpec(
        {"metavar": "PARQUET"}, lambda spark, path: spark.read.parquet(path)
    ),
    DataFrame
    | str: _OptionSpec({"metavar": "PARQUET_OR_CSV"}, _read_table_or_csv_path),
    Feeds: _OptionSpec({"metavar": "RAW_ROOT"}, _read_raw_feeds),
}


def discover_queries() -> dict[str, Callable]:
    """Return the query functions from all ``QUERY_PACKAGES``, keyed by name."""
    return get_module_queries(
        *(import_module(f"ridelake.{package}.queries") for package in QUERY_PACKAGES)
    )


def get_module_queries(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions in ``modules`` that take a ``data_dir`` parameter, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and name[0] != "_"
        and "data_dir" in inspect.signature(function).parameters
    }


def build_parser(
    program: str,
    description: str,
    jobs: Mapping[str, Callable],
    queries: Mapping[str, Callable],
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and a ``query`` subcommand for the named queries."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    parser.add_argument(
        "--master",
        help="Spark master, such as local[*]; leave it out under spark-submit",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in jobs.items():
        _add_command(subparsers, name, job)
    query_parser = subparsers.add_parser(
        "query", help="Run a named query over a data set folder."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, query in queries.items():
        _add_command(query_subparsers, name, query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the ``ridelake`` CLI."""
    run_command(build_parser("ridelake", __doc__, JOBS, discover_queries()), argv)


def run_command(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    """Run a command. If it returns a DataFrame, show the first rows or write all rows to ``--output``."""
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("ridelake").setLevel(logging.INFO)
    result = _call_with_options(
        options["function"], build_session(options["master"]), options
    )
    if options.get("output"):
        result.write.save(options["output"], options["format"], header=True)
    else:
        _show_result(result)


def _show_result(result: Any) -> None:
    if isinstance(result, DataFrame):
        result.show(truncate=False)
    elif is_dataclass(result):
        for name, value in vars(result).items():
            print(
                f"{name}: {value.count()} rows"
                if isinstance(value, DataFrame)
                else f"{name}: {value}"
            )
    elif result is not None:
        print(result)


def _get_typed_parameters(
    function: Callable,
) -> Iterator[tuple[inspect.Parameter, Any]]:
    """Return a function's parameters paired with their type hints."""
    type_hints = get_type_hints(function)
    return (
        (parameter, type_hints[name])
        for name, parameter in inspect.signature(function).parameters.items()
    )


def _call_with_options(
    function: Callable, spark: SparkSession, options: dict[str, Any]
) -> Any:
    kwargs = {}
    for parameter, type_hint in _get_typed_parameters(function):
        if type_hint is SparkSession:
            kwargs[parameter.name] = spark
        elif type_hint in _BUILDERS:
            kwargs[parameter.name] = _call_with_options(
                _BUILDERS[type_hint], spark, options
            )
        elif parameter.name in options:
            kwargs[parameter.name] = _OPTIONS[type_hint].open(
                spark, options[parameter.name]
            )
    return function(**kwargs)


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for parameter, type_hint in _get_typed_parameters(function):
        if type_hint in _BUILDERS:
            _add_options(parser, _BUILDERS[type_hint])
        elif type_hint is not SparkSession and not inspect.isfunction(
            parameter.default
        ):
            is_required = parameter.default is inspect.Parameter.empty
            kwargs = (
                {"required": True}
                if is_required
                else {"help": f"default: {parameter.default}"}
            )
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_OPTIONS[type_hint].spelling,
                **kwargs,
            )


def _add_command(subparsers: Any, name: str, function: Callable) -> None:
    description = inspect.getdoc(function).replace("``", "")
    parser = subparsers.add_parser(
        name,
        help=description.splitlines()[0],
        description=description,
        argument_default=argparse.SUPPRESS,
    )
    parser.set_defaults(function=function)
    _add_options(parser, function)
    if get_type_hints(function)["return"] is DataFrame:
        parser.add_argument(
            "--output", metavar="PATH", help="write the whole result to this new folder"
        )
        parser.add_argument(
            "--format",
            default="parquet",
            help="any Spark format for --output; default: parquet",
        )
