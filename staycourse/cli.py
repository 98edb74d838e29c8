"""Run any job from the command line: ``python -m staycourse <job> <location> [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from staycourse.operators.growing import BoostingParams
from staycourse.plans import (
    bundles,
    evaluation,
    explanations,
    exports,
    predictions,
    preparation,
    profiling,
    roster,
    training,
    uploads,
)
from staycourse.session import build_session
from staycourse.sources.lines import FILE_KINDS
from staycourse.storage import releasing_stored
from staycourse.streaming import jobs as streams

JOB_MODULES = (
    exports,
    profiling,
    preparation,
    training,
    bundles,
    evaluation,
    uploads,
    roster,
    predictions,
    explanations,
    streams,
)

# Job keyword arguments exposed as command-line options.
OPTIONS = {
    "bundle_dir": {"help": "folder of the model bundle"},
    "output_dir": {"help": "folder for the job's further results and its progress"},
    "file_kind": {
        "choices": FILE_KINDS,
        "help": "whether files hold raw columns or features",
    },
    "risk_threshold": {
        "type": float,
        "help": "dropout probability from which to flag a student",
    },
    "missing_texts": {
        "nargs": "+",
        "help": "all cell texts that stand for a missing value",
    },
    "depths": {"nargs": "+", "type": int, "help": "tree depths to choose from"},
    "tokenizer_path": {
        "help": "vocabulary file, instead of the default in TOKENIZER_DIR"
    },
    "stopped_after": {
        "type": int,
        "help": "last boosting round to keep of the stopped run",
    },
}


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``modules`` that have a ``spark`` parameter, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
        if "spark" in inspect.signature(job).parameters
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing only the options that job accepts."""
    parser = argparse.ArgumentParser(prog="staycourse")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job).replace("``", "'")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("location", help="data folder, or the files to read")
        subparser.add_argument(
            "--result", help="write the result to this new Parquet folder"
        )
        for option, parameter in inspect.signature(job).parameters.items():
            if option in OPTIONS:
                is_required = parameter.default is parameter.empty
                subparser.add_argument(
                    _to_cli_flag(option), required=is_required, **OPTIONS[option]
                )
            elif option == "params":
                for field in fields(BoostingParams):
                    help_text = f"default {field.default}"
                    subparser.add_argument(
                        _to_cli_flag(field.name), type=field.type, help=help_text
                    )
    return parser


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job, then write its result as Parquet or show the first rows."""
    provided = {name: value for name, value in vars(args).items() if value is not None}
    job_kwargs = {name: provided[name] for name in OPTIONS if name in provided}
    boosting_kwargs = {
        field.name: provided[field.name]
        for field in fields(BoostingParams)
        if field.name in provided
    }
    if boosting_kwargs:
        job_kwargs["params"] = BoostingParams(**boosting_kwargs)
    result_df = args.job(spark, args.location, **job_kwargs)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(truncate=40)


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Parse command-line arguments and run the job in its own SparkSession."""
    args = build_parser(modules).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("staycourse").setLevel(logging.INFO)
    with build_session() as spark, releasing_stored(spark):
        run(spark, args)
