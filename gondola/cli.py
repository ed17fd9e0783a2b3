"""Command-line interface: ``python -m gondola <job> <input_dir> [options]``."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from gondola import streaming
from gondola.plans import (
    archive,
    catalog,
    crawl,
    ingest,
    models,
    prices,
    quality,
    stores,
)
from gondola.session import build_session
from gondola.sources.sinks import write_table

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    name: getattr(package, name)
    for package in (
        ingest,
        crawl,
        archive,
        stores,
        quality,
        prices,
        catalog,
        models,
        streaming,
    )
    for name in package.__all__
}

_OPTION_TYPES = {
    int: int,
    float: float,
    str: str,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing keyword arguments of supported types as options."""
    parser = argparse.ArgumentParser(
        prog="gondola", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0].replace("%", "%%"), description=job_doc
        )
        subparser.add_argument(
            "input_dir", help="the folder of input tables, or of snapshot files"
        )
        params = list(inspect.signature(job).parameters.values())[2:]
        subparser.add_argument(
            "--output",
            required=any(param.default is param.empty for param in params),
            help="where the job writes; its result goes to results/<job>",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        for param in params:
            if param.name != "output_dir" and param.annotation in _OPTION_TYPES:
                flag = f"--{param.name.replace('_', '-')}"
                converter = _OPTION_TYPES[param.annotation]
                subparser.add_argument(
                    flag,
                    type=converter,
                    default=param.default,
                    help="default: %(default)s",
                )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run the requested job, write its result if ``--output`` is set, and show the first rows."""
    options = vars(_build_parser(jobs).parse_args(argv))
    name, input_dir, output_dir, master = (
        options.pop(key) for key in ("job", "input_dir", "output", "master")
    )
    job = jobs[name]
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = output_dir
    result = job(build_session(master), input_dir, **options)
    if output_dir:
        result = write_table(result, f"{output_dir}/results/{name}")
    result.show(truncate=40)
