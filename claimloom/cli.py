"""Build, check and inspect claims marts, or run a single job."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields

from claimloom.plans.build import Warehouse, select_marts
from claimloom.plans.directory import discover_entry_points
from claimloom.plans.output_checks import DETAIL_CHECKS, RELEASE_CHECKS, check_tables
from claimloom.plans.publishing import publish_core_tables
from claimloom.session import build_session
from claimloom.settings import DEFAULT_SETTINGS, Settings
from claimloom.sources.inputs import CatalogInputs, ParquetInputs
from claimloom.sources.schemas import INPUT_SCHEMAS
from claimloom.sources.store import TableStore


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 for failed checks. Usage errors exit with 2."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        return options.command(options) or 0
    except ValueError as error:
        parser.error(str(error))


def _list(options: argparse.Namespace) -> None:
    """List all available jobs."""
    for name, job in discover_entry_points().items():
        print(f"{name:37}{job.__doc__.splitlines()[0]}")


def _build(options: argparse.Namespace) -> None:
    """Build the marts, or resume an interrupted build."""
    mart_flags = dict.fromkeys(options.only, True) | dict.fromkeys(options.skip, False)
    marts = select_marts(mart_flags, default=not options.only)
    settings = _settings_from_options(options)
    spark = build_session()
    inputs = (CatalogInputs if options.catalog else ParquetInputs)(spark, options.input)
    for store in (TableStore(spark, folder) for folder in options.loaded):
        table_names = [name for name in store.table_names() if name in INPUT_SCHEMAS]
        if not table_names:
            raise ValueError(f"{store.root} holds no input table")
        for name in table_names:
            inputs.use(name, store.read(name))
    Warehouse(spark, options.output, options.prefix).build(inputs, marts, settings)


def _check(options: argparse.Namespace) -> int:
    """Run all data-quality checks on a full build."""
    checks = RELEASE_CHECKS + DETAIL_CHECKS
    report = check_tables(
        Warehouse(build_session(), options.output, options.prefix).read, checks
    )
    report.results.show(len(checks), truncate=False)
    return 0 if report.passed else 1


def _publish(options: argparse.Namespace) -> None:
    """Publish a build's dated core tables to the catalog, partitioned by service year."""
    spark = build_session()
    warehouse = Warehouse(spark, options.output, options.prefix)
    publish_core_tables(spark, warehouse.read, options.folder, options.prefix)


def _run(options: argparse.Namespace) -> None:
    """Run a single job. Unless it writes its own output, save the result under the job's name."""
    job = discover_entry_points()[options.job]
    settings = _settings_from_options(options)
    job_params = inspect.signature(job).parameters
    cli_args = {
        name: getattr(options, name)
        for name in ("batch", "files_dir", "files_per_batch")
    }
    cli_args["settings"] = None if settings == DEFAULT_SETTINGS else settings
    job_kwargs = {name: value for name, value in cli_args.items() if value is not None}
    if unsupported := sorted(set(job_kwargs) - set(job_params)):
        raise ValueError(f"{options.job} takes no {', '.join(unsupported)}")
    for name in (cli_args.keys() & job_params) - job_kwargs.keys():
        if job_params[name].default is inspect.Parameter.empty:
            raise ValueError(f"{options.job} needs --{name.replace('_', '-')}")
    spark = build_session()
    if "output_dir" in job_params:
        job(spark, options.input, output_dir=options.output, **job_kwargs)
    else:
        TableStore(spark, options.output).replace(
            options.job, job(spark, options.input, **job_kwargs)
        )


def _show(options: argparse.Namespace) -> None:
    """List the tables in a mart's or job's folder, or preview the first rows of one table."""
    store = TableStore(build_session(), options.folder)
    if options.table:
        store.read(options.table).show(truncate=False)
    else:
        print(*store.table_names(), sep="\n")


def _settings_from_options(options: argparse.Namespace) -> Settings:
    return Settings(
        **{field.name: getattr(options, field.name) for field in fields(Settings)}
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="claimloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    commands = {}
    for command in (_list, _build, _check, _publish, _run, _show):
        commands[command] = subparsers.add_parser(
            command.__name__.strip("_"), help=command.__doc__
        )
        commands[command].set_defaults(command=command)
    _, build, check, publish, run, show = commands.values()

    run.add_argument(
        "job",
        choices=discover_entry_points(),
        metavar="job",
        help="see the list command",
    )
    for command in (build, run):
        command.add_argument("input", help="folder of the input tables")
        _add_settings_arguments(command)
    for command in (build, check, publish, run):
        command.add_argument("output", help="folder of the results")
    for command in (build, check, publish):
        command.add_argument(
            "--prefix", default="", help="put before each mart's folder name"
        )
    build.add_argument(
        "--only", nargs="+", default=[], metavar="MART", help="build just these"
    )
    build.add_argument(
        "--skip", nargs="+", default=[], metavar="MART", help="build all but these"
    )
    build.add_argument(
        "--catalog", action="store_true", help="input is a database, not a folder"
    )
    build.add_argument(
        "--loaded",
        nargs="+",
        default=[],
        metavar="FOLDER",
        help="load jobs' tables to use instead",
    )
    run.add_argument(
        "--batch", type=int, help="number of the delivery, for the refresh jobs"
    )
    run.add_argument(
        "--files-dir", help="folder of plain or gzip CSV files, for the load jobs"
    )
    run.add_argument(
        "--files-per-batch", type=int, help="size of a streaming micro-batch"
    )
    publish.add_argument("folder", help="folder of the published tables")
    show.add_argument("folder")
    show.add_argument("table", nargs="?")
    return parser


def _add_settings_arguments(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("run settings")
    for field in fields(Settings):
        flag = "--" + field.name.replace("_", "-")
        if field.type is bool:
            group.add_argument(flag, action="store_true")
        else:
            group.add_argument(
                flag, type=field.type, default=field.default, help="%(default)s"
            )
