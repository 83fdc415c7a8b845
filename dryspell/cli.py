"""Command-line interface: ``python -m dryspell <job> --input <folder> --output <folder>``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from dryspell.operators.clustering.model import DEFAULT_SEED
from dryspell.plans import (
    clusters,
    indices,
    ingest,
    quality,
    readings,
    statistics,
    study,
    summaries,
    tuning,
    updates,
)
from dryspell.schema import SPLIT_YEAR
from dryspell.session import create_session
from dryspell.sources.outputs import OutputFolder
from dryspell.streaming import exports, feed
from dryspell.streaming.running import Pace

_MODULES = (
    *(
        study,
        ingest,
        readings,
        quality,
        summaries,
        indices,
        statistics,
        clusters,
        tuning,
    ),
    *(updates, exports, feed),
)

# Register every public function in these modules as a job, except the shared readers.
JOBS = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith(("_", "read_"))
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, write its result under ``--output`` and show the first rows."""
    options = vars(_parser().parse_args(argv))
    name, input_dir, output_dir = (
        options.pop(key) for key in ("job", "input", "output")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("dryspell").setLevel(logging.INFO)

    spark, job = create_session(), JOBS[name]
    if _accepts_parameter(job, "pace"):
        options = {"pace": Pace(**options)}
    if _accepts_parameter(job, "output_dir"):
        result = job(spark, input_dir, output_dir, **options)
    else:
        result = OutputFolder(spark, output_dir).write(
            name, job(spark, input_dir, **options)
        )
    result.show(truncate=40)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "dryspell", description="Analyse weekly drought readings."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.add_argument(
            "--input", required=True, help="the folder of the input tables"
        )
        command.add_argument(
            "--output", required=True, help="the folder to store tables in"
        )
        if _accepts_parameter(job, "strict"):
            command.add_argument(
                "--strict", action="store_true", help="fail on an invalid date"
            )
        if _accepts_parameter(job, "files"):
            _add_key_value_option(
                command,
                "--file",
                "files",
                "TABLE=PATH",
                str,
                "another path for a source",
            )
        if _accepts_parameter(job, "ks"):
            _add_key_value_option(
                command, "--k", "ks", "SET=K", int, "a feature set's number of clusters"
            )
        if _accepts_parameter(job, "seed"):
            command.add_argument(
                "--seed", type=int, default=DEFAULT_SEED, help="for k-means"
            )
        if _accepts_parameter(job, "split_year"):
            help_text = "the last year of the earlier period"
            command.add_argument(
                "--split-year", type=int, default=SPLIT_YEAR, help=help_text
            )
        if _accepts_parameter(job, "pace"):
            command.add_argument(
                "--interval", help="keep running at this pace, e.g. '10 minutes'"
            )
            command.add_argument(
                "--max-files", type=int, help="the most input files per batch"
            )
    return parser


def _add_key_value_option(
    command: argparse.ArgumentParser,
    flag: str,
    dest: str,
    metavar: str,
    value_type: type,
    help_text: str,
) -> None:
    """Add a repeatable ``KEY=VALUE`` option whose values are collected into a dict."""

    class MergeDictAction(argparse.Action):
        def __call__(self, parser, namespace, values, option_string=None) -> None:
            setattr(namespace, dest, {**(getattr(namespace, dest) or {}), **values})

    def pair(text: str) -> dict:
        key, value = text.split("=", 1)
        return {key: value_type(value)}

    command.add_argument(
        flag,
        dest=dest,
        metavar=metavar,
        type=pair,
        action=MergeDictAction,
        help=help_text,
    )


def _accepts_parameter(job: Callable[..., DataFrame], parameter: str) -> bool:
    return parameter in inspect.signature(job).parameters
