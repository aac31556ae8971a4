"""Run any batch job from the command line: ``python -m moodmill JOB --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from moodmill.config import StudySettings
from moodmill.plans import (
    balancing,
    classifiers,
    comparison,
    corpus,
    evaluation,
    features,
    ingest,
    runs,
    scoring,
    studies,
    text,
    tuning,
)
from moodmill.session import start_session

_JOB_MODULES = (
    runs,
    comparison,
    studies,
    ingest,
    corpus,
    text,
    features,
    balancing,
    classifiers,
    tuning,
    scoring,
    evaluation,
)


def discover_jobs() -> dict[str, Callable]:
    """Return the job modules' public functions whose first parameter is ``spark``, by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser, with one subcommand per job.

    Required parameters become positional arguments and the rest become options. Keyword-only
    parameters are skipped because they take Python objects.
    """
    parser = argparse.ArgumentParser(
        prog="moodmill", description="Review sentiment jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--local-cores", type=int, help="run on this machine, not on a cluster"
        )
        subparser.add_argument(
            "--save", help="a new folder for the whole result, as Parquet"
        )
        params = list(inspect.signature(job).parameters.values())[1:]
        defaults = {p.name: p.default for p in params if p.kind != p.KEYWORD_ONLY}
        if "settings" in defaults:
            defaults |= vars(defaults.pop("settings"))
        for param_name, default in defaults.items():
            option = f"--{param_name.replace('_', '-')}"
            if default is inspect.Parameter.empty:
                subparser.add_argument(param_name)
            elif default is False:
                subparser.add_argument(option, action="store_true")
            else:
                arg_type = str if default is None else type(default)
                subparser.add_argument(option, type=arg_type, default=default)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("moodmill").setLevel(logging.INFO)
    job = discover_jobs()[options.pop("job")]
    output_path = options.pop("save")
    if "settings" in inspect.signature(job).parameters:
        settings_kwargs = {
            field.name: options.pop(field.name) for field in fields(StudySettings)
        }
        options["settings"] = StudySettings(**settings_kwargs)
    result_df = job(start_session(options.pop("local_cores")), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(30, truncate=60)


if __name__ == "__main__":
    main()
