"""Command-line interface: ``python -m frota <job> --source ... --output ...``.

Each job's options are generated from its function signature, and its help text from its docstring.
"""

import argparse
import dataclasses
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from typing import get_args, get_origin

from frota.jobs import JOB_GROUPS
from frota.session import build_session

JobGroups = Mapping[str, Sequence[Callable]]

_OPTION_PARSERS = {
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
    int: int,
    float: float,
}

_HELP = {
    "source": "a folder of <table>.parquet inputs, or a lake whose bronze layer is read",
    "landing": "the folder that holds raw/fipe, raw/susep and raw/seguros",
    "arrivals": "the folder in which Parquet files arrive",
    "output": "the root folder of the lake to write to",
    "lake": "the root folder of the lake",
    "run_time": "the time to take for the present, in ISO format (default: now)",
}

# CLI arguments are visible to other users, so the masking secret comes from the session instead.
_EXCLUDED_PARAMS = ("spark", "secret")


def _get_option_parser(annotation) -> Callable[[str], object]:
    """Return the parser for an option type. Dataclasses, mappings and sequences use JSON."""
    if dataclasses.is_dataclass(annotation):
        return lambda text: annotation(**json.loads(text))
    if {Mapping, Sequence} & set(map(get_origin, (annotation, *get_args(annotation)))):
        return json.loads
    return next(
        (
            _OPTION_PARSERS[t]
            for t in (annotation, *get_args(annotation))
            if t in _OPTION_PARSERS
        ),
        str,
    )


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        flag = f"--{name.replace('_', '-')}"
        if parameter.annotation is bool:
            action = argparse.BooleanOptionalAction
            parser.add_argument(flag, action=action, default=parameter.default)
        elif name not in _EXCLUDED_PARAMS:
            required = parameter.default is parameter.empty or name == "output"
            parser.add_argument(
                flag,
                type=_get_option_parser(parameter.annotation),
                required=required,
                default=datetime.now(UTC) if name == "run_time" else parameter.default,
                help=_HELP.get(name, None if required else "default: %(default)s"),
            )
    parser.add_argument(
        "--save", help="also write the result as Parquet to this new folder"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print (default: 20)"
    )


def _index_jobs_by_name(groups: JobGroups) -> dict[str, Callable]:
    return {job.__name__: job for group in groups.values() for job in group}


def build_parser(groups: JobGroups = JOB_GROUPS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    overview = "\n\n".join(
        f"{title}:\n"
        + "\n".join(
            f"  {job.__name__:26}{job.__doc__.splitlines()[0]}" for job in group
        )
        for title, group in groups.items()
    )
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        prog="frota", epilog=overview, formatter_class=formatter
    )
    subparsers = parser.add_subparsers(
        dest="job", metavar="job", required=True, help="see below"
    )
    for name, job in _index_jobs_by_name(groups).items():
        subparser = subparsers.add_parser(
            name, description=inspect.getdoc(job), formatter_class=formatter
        )
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None, groups: JobGroups = JOB_GROUPS) -> None:
    """Run the requested job, and print or save its result."""
    options = vars(build_parser(groups).parse_args(argv))
    job_name, save_path, show_rows = (
        options.pop(option) for option in ("job", "save", "show")
    )
    spark = build_session(f"frota {job_name}")
    result_df = _index_jobs_by_name(groups)[job_name](spark, **options)
    if save_path:
        result_df.write.parquet(save_path)
        result_df = spark.read.schema(result_df.schema).parquet(save_path)
    if show_rows:
        result_df.show(show_rows, truncate=40)
