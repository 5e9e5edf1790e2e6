"""Command-line interface: ``talkmart JOB DATA_DIR [options]``.

Each job's options and help text are generated from its signature and docstring to stay in sync.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from talkmart.catalog import JOBS
from talkmart.session import create_session

# These jobs require --as-of: loads are idempotent per run time, so reusing the default is a no-op.
_LOAD_JOBS = (
    "ingest_run",
    "load_from_landed_files",
    "warehouse_refresh",
    "dashboard_refresh",
)

Job = Callable[..., DataFrame]


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run one job, and show its result or write it as Parquet."""
    arguments = vars(build_parser(jobs).parse_args(argv))
    name = arguments.pop("job")
    result_path = arguments.pop("result")
    spark_conf = dict(arguments.pop("conf"))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("talkmart").setLevel(logging.INFO)
    result = jobs[name](create_session(f"talkmart {name}", spark_conf), **arguments)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(truncate=60)


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="talkmart", description="Run a job on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0]
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument("data_dir", help="folder of the input tables")
    _spark, _data_dir, *options = inspect.signature(job).parameters.values()
    for option in options:
        is_required = option.name == "as_of" and job.__name__ in _LOAD_JOBS
        parser.add_argument(
            f"--{option.name.replace('_', '-')}",
            default=option.default,
            required=is_required,
            help=(
                None
                if option.default is None or is_required
                else "default: %(default)s"
            ),
            **_get_argparse_kwargs(option.annotation),
        )
    parser.add_argument(
        "--result", help="write the result here as Parquet instead of showing it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        type=_setting,
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting; may be repeated",
    )


def _get_argparse_kwargs(annotation: Any) -> dict[str, Any]:
    if isinstance(annotation, UnionType):
        [annotation] = (
            member for member in get_args(annotation) if member is not NoneType
        )
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if annotation is datetime:
        return {"type": _moment, "metavar": "ISO_TIME|now"}
    if annotation is date:
        return {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    if get_origin(annotation) is Sequence:
        return {"type": get_args(annotation)[0], "nargs": "+"}
    return {"type": annotation}


def _moment(text: str) -> datetime:
    return datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value
