"""Command-line interface for listing and running jobs."""

import argparse
import json
from collections.abc import Sequence
from datetime import date
from inspect import signature
from itertools import groupby
from urllib.parse import urlsplit

from pyspark.sql import DataFrame

from escheat.files import Folder
from escheat.jobs import JOBS
from escheat.plans.loading import load_extracts
from escheat.rules import Rules
from escheat.schemas import LAMBERT_93
from escheat.session import build_session
from escheat.sources.catalog import Sources
from escheat.sources.store import StoredTable


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="escheat", description="Find property whose registered owner has died."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show all jobs")

    run_parser = subparsers.add_parser("run", help="run a job and store what it makes")
    run_parser.add_argument(
        "job",
        choices=JOBS,
        metavar="JOB",
        help="a name from the list, such as run_both_reports",
    )
    run_parser.add_argument(
        "--sources", help="folder of the source tables, or catalog:DATABASE"
    )
    run_parser.add_argument("--out", required=True, help="output folder")
    run_parser.add_argument(
        "--result",
        help="where to store the returned rows (default: in the output folder)",
    )
    run_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="YYYY-MM-DD (default: today)",
    )
    run_parser.add_argument(
        "--srid", type=int, default=LAMBERT_93, help="coordinate system of the outlines"
    )
    run_parser.add_argument(
        "--prepared-register", help="output folder of prepare_death_register"
    )
    for option, metavar, help_text in (
        ("--table", "TABLE=LOCATION", "a source table that lies elsewhere"),
        (
            "--column",
            "TABLE.COLUMN=SOURCE",
            "a column that has another name in its source",
        ),
        ("--set", "PARAMETER=VALUE", "another parameter of the job"),
    ):
        run_parser.add_argument(
            option,
            type=_assignment,
            action="append",
            default=[],
            metavar=metavar,
            help=help_text,
        )

    load_parser = subparsers.add_parser(
        "load", help="load CSV extracts of the six land tables"
    )
    load_parser.add_argument(
        "--extracts", required=True, help="folder of <table>.csv entries"
    )
    load_parser.add_argument(
        "--out", required=True, help="output folder, which can then serve as --sources"
    )
    return parser


def _list_jobs() -> None:
    for module, jobs in groupby(JOBS.values(), key=lambda job: job.__module__):
        print(module)
        for job in jobs:
            print(f"  {job.__name__}: {job.__doc__.splitlines()[0]}")


def _build_sources(options: argparse.Namespace) -> Sources:
    column_mappings: dict[str, dict[str, str]] = {}
    for qualified_name, source_column in options.column:
        table, _, column = qualified_name.partition(".")
        column_mappings.setdefault(table, {})[column] = source_column
    return Sources(
        options.sources,
        dict(options.table),
        column_mappings,
        options.srid,
        options.prepared_register,
    )


def _parse_job_arguments(options: argparse.Namespace) -> dict:
    """Build the job's keyword arguments, parsing each ``--set`` value by the type of the parameter's default."""
    parameters = signature(JOBS[options.job]).parameters
    common_kwargs = {"out_dir": options.out, "rules": Rules(as_of=options.as_of)}
    job_kwargs = {
        name: value for name, value in common_kwargs.items() if name in parameters
    }
    for name, raw_value in options.set:
        if name not in parameters.keys() - {"spark", "data", *common_kwargs}:
            raise ValueError(f"{options.job} has no parameter {name}")
        parsers_by_type = {type(None): str, str: str, date: date.fromisoformat}
        job_kwargs[name] = parsers_by_type.get(
            type(parameters[name].default), json.loads
        )(raw_value)
    return job_kwargs


def _resolve_result_folder(
    result: DataFrame, options: argparse.Namespace, has_outputs: bool
) -> str | None:
    """Return the folder to write the result to, or None if the result only reads the job's own output files."""
    if options.result or not has_outputs:
        return options.result or options.out
    output_prefix = (
        urlsplit(Folder(result.sparkSession, options.out).uri()).path.rstrip("/") + "/"
    )
    input_files = result.inputFiles()
    return (
        None
        if input_files
        and all(urlsplit(uri).path.startswith(output_prefix) for uri in input_files)
        else f"{options.out}/_result"
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. A job's result is written to the output folder, under ``_result`` if it has other outputs there."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        _list_jobs()
    elif options.command == "load":
        load_extracts(build_session(), options.extracts, options.out).orderBy(
            "table_name", "column_name"
        ).show(100)
    else:
        try:
            sources = _build_sources(options)
            job_kwargs = _parse_job_arguments(options)
        except ValueError as error:
            parser.error(str(error))
        spark = build_session()
        result = JOBS[options.job](spark, sources, **job_kwargs)
        if folder := _resolve_result_folder(
            result, options, has_outputs="out_dir" in job_kwargs
        ):
            result_table = StoredTable(spark, folder)
            result_table.replace(result)
            result = result_table.read()
        result.show()
