"""Command-line interface: `python -m wardlens JOB INPUT_DIR OUTPUT_DIR [options]`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from wardlens.plans import (
    cohorts,
    exports,
    extraction,
    hospital_reports,
    loads,
    log_profiles,
    model_inputs,
    open_panel,
    profiles,
    sequence_explanations,
    sequence_reports,
    sequence_studies,
    streams,
    tree_reports,
    tree_studies,
)
from wardlens.session import build_session
from wardlens.sources.outputs import OutputFolder
from wardlens.storage.files import join_path

JOB_MODULES = (
    exports,
    extraction,
    open_panel,
    cohorts,
    log_profiles,
    profiles,
    model_inputs,
    tree_studies,
    tree_reports,
    sequence_studies,
    sequence_reports,
    sequence_explanations,
    hospital_reports,
    streams,
    loads,
)

# Job parameters of these types become CLI options; the others must be set from Python.
OPTION_TYPES = {"int": int, "float": float, "str": str, "Location": str}


def find_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in `modules` that take `spark` and `input_dir` first."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="wardlens", description="Run one job on a folder of tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in find_jobs(modules).items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "input_dir", help="folder of Parquet tables or CSV exports"
        )
        subparser.add_argument(
            "output_dir", help="folder for the results; made if absent"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in ("input_dir", "output_dir"):
                _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run the named job and write the DataFrame it returns to `results/<job>.parquet`."""
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("output_dir")
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = output_dir
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wardlens").setLevel(logging.INFO)
    spark = build_session()
    OutputFolder(spark, join_path(output_dir, "results")).write_table(
        job.__name__, job(spark, **options)
    )


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    type_name = parameter.annotation.removesuffix(" | None")
    if type_name == "bool":
        parser.add_argument(flag, action="store_true")
    elif type_name in OPTION_TYPES and parameter.default is parameter.empty:
        parser.add_argument(flag, type=OPTION_TYPES[type_name], required=True)
    elif type_name in OPTION_TYPES:
        default = parameter.default
        parser.add_argument(
            flag,
            type=OPTION_TYPES[type_name],
            default=default,
            help=f"default: {default}",
        )
