"""Run one job from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import replace
from pathlib import Path
from pprint import pformat
from typing import Any

from factmill.catalog import JOBS, JobRegistry
from factmill.operators.models import hosted_model
from factmill.plans.extraction import REPLAY
from factmill.session import build_session
from factmill.settings import RunSettings
from factmill.sources.storage import write_table

# Job parameters that are passed through unchanged, mapped to their CLI flag and help text.
_PATH_OPTIONS = {
    "data_dir": ("--data", "folder of the input tables"),
    "truth_dir": ("--truth", "folder of ground-truth JSON files"),
    "truth_map": ("--truth-map", "Parquet table that maps truth files to lines"),
    "index_dir": ("--index", "a stored index to search"),
    "tagger_dir": ("--tagger", "a stored list tagger to read with"),
}


def build_parser(jobs: JobRegistry = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving options from the job's signature."""
    parser = argparse.ArgumentParser(prog="factmill", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(run=job)
        _add_options(subparser, inspect.signature(job).parameters)
    return parser


def _add_options(
    parser: argparse.ArgumentParser, parameters: Mapping[str, inspect.Parameter]
) -> None:
    add = parser.add_argument
    required = {
        name for name, param in parameters.items() if param.default is param.empty
    }
    for name, (option, help_text) in _PATH_OPTIONS.items():
        if name in parameters:
            add(option, dest=name, required=name in required, help=help_text)
    add(
        "--output",
        dest="output_dir",
        required="output_dir" in required,
        help="folder to write to",
    )
    if "splits" in parameters:
        add(
            "--split", action="append", required=True, nargs=2, metavar=("NAME", "PATH")
        )
    if "doc_ids" in parameters:
        add(
            "--doc-id",
            action="append",
            default=[],
            nargs=2,
            metavar=("FILE_NAME", "ID"),
        )
    if "settings" in parameters:
        add("--config", type=Path, help="TOML file of settings")
        add("--years", help="observation years, separated by commas")
    if "companies" in parameters:
        add(
            "--company",
            dest="companies",
            action="append",
            help="only this company id; repeatable",
        )
    if "model" in parameters or "model_url" in parameters:
        add(
            "--model-url",
            required="model_url" in required,
            help="chat-completions endpoint",
        )
        add(
            "--model-name", required="model_name" in required, help="model to ask there"
        )
    if "model" in parameters:
        add("--replay", action="store_true", help="answer from the logged replies")
    for name, param in parameters.items():
        if type(param.default) is int:
            option = f"--{name.replace('_', '-')}"
            add(option, type=int, default=param.default, help="default: %(default)s")
    add("--master", help="Spark master, unless spark-submit names one")
    add("--dry-run", action="store_true", help="show the job's arguments and stop")
    add("--verbose", action="store_true", help="log every table that is written")


def get_job_kwargs(args: argparse.Namespace) -> dict[str, Any]:
    """Build the selected job's keyword arguments from the parsed CLI arguments."""
    parameters = inspect.signature(args.run).parameters
    job_kwargs = {
        name: value for name, value in vars(args).items() if name in parameters
    }
    if "splits" in parameters:
        job_kwargs["splits"] = dict(args.split)
    if "doc_ids" in parameters:
        job_kwargs["doc_ids"] = {name: int(doc_id) for name, doc_id in args.doc_id}
    if "settings" in parameters:
        config = tomllib.loads(args.config.read_text()) if args.config else {}
        settings = RunSettings.from_dict(config)
        if args.years is not None:
            settings = replace(settings, years=tuple(map(int, args.years.split(","))))
        job_kwargs["settings"] = settings
    if "model" in parameters:
        is_hosted = bool(args.model_url and args.model_name)
        if is_hosted == args.replay:
            raise ValueError("give either --model-url and --model-name, or --replay")
        model = hosted_model(args.model_url, args.model_name) if is_hosted else None
        job_kwargs["model"] = model or REPLAY
    return job_kwargs


def main(argv: Sequence[str] | None = None, jobs: JobRegistry = JOBS) -> None:
    """Run a job. If ``--output`` is set, also write the result there under the job's name."""
    parser = build_parser(jobs)
    args = parser.parse_args(argv)
    try:
        job_kwargs = get_job_kwargs(args)
    except (OSError, TypeError, ValueError) as error:
        parser.error(str(error))
    if args.dry_run:
        print(args.job, pformat(job_kwargs), sep="\n")
        return

    if args.verbose:
        logging.basicConfig(format="%(asctime)s %(message)s")
        logging.getLogger("factmill").setLevel(logging.INFO)
    result_df = args.run(build_session(args.master), **job_kwargs)
    if args.output_dir:
        result_df = write_table(result_df, f"{args.output_dir}/{args.job}")
    result_df.show(truncate=40)
