"""Command-line interface: ``python -m dryspell.llm <job> --input <folder> --output <folder>``."""

import argparse
import inspect
from collections.abc import Sequence
from functools import partial

from dryspell.llm import jobs
from dryspell.session import create_session
from dryspell.sources.outputs import OutputFolder

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, write its result under ``--output`` and show the first rows."""
    parser = argparse.ArgumentParser(
        "dryspell.llm", description="Prepare a text corpus."
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--input", required=True, help="the folder of the corpus tables"
    )
    parser.add_argument("--output", required=True, help="the folder to store tables in")
    options = parser.parse_args(argv)

    spark, job = create_session(), JOBS[options.job]
    if "output_dir" in inspect.signature(job).parameters:
        job = partial(job, output_dir=options.output)
    result = job(spark, options.input)
    OutputFolder(spark, options.output).write(options.job, result).show(truncate=40)


if __name__ == "__main__":
    main()
