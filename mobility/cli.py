"""Command-line interface: ``python -m mobility JOB DATA_DIR [options]``.

Options are generated from each job's keyword-only parameters, so the two stay in sync.
"""

import argparse
import datetime as dt
import inspect
import json
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from mobility.jobs import JOBS
from mobility.operators.day_report import InvalidRequestError
from mobility.session import build_session

log = logging.getLogger(__name__)


def json_file(path: str) -> dict[str, str]:
    """Load a mapping option from a JSON file, which keeps passwords off the command line."""
    try:
        return json.loads(Path(path).read_text())
    except OSError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


_ARGPARSE_KWARGS_BY_TYPE = {
    str | None: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    dt.date: {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[str]: {"nargs": "*"},
    Sequence[int]: {"type": int, "nargs": "+"},
    Mapping[str, str]: {"type": json_file, "metavar": "JSON_FILE"},
    Mapping[str, str] | None: {"type": json_file, "metavar": "JSON_FILE"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="mobility", description="Taxi trip and weather jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=24, help="or print this many of its rows"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        _add_job_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(build_parser().parse_args(argv))
    job, master, output, show = (
        options.pop(name) for name in ("job", "master", "output", "show")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("mobility").setLevel(logging.INFO)
    if (
        "warehouse_dir"
        in inspect.signature(JOBS[job]).parameters.keys() - options.keys()
    ):
        log.info("Without --warehouse-dir, nothing is kept beyond this run.")
    try:
        result_df = JOBS[job](build_session(master), **options)
    except InvalidRequestError as error:
        print(f"{error.status}: {error}", file=sys.stderr)
        return 2
    if output:
        _write(result_df, output)
    else:
        result_df.show(show, truncate=False)
    return 0


def _write(df: DataFrame, output_dir: str) -> None:
    """Write the result as Parquet.

    A report's title, status and note are written to ``_heading``, which Parquet readers ignore.
    """
    df.write.parquet(output_dir)
    for field in df.schema:
        if heading := field.metadata.get("heading"):
            heading_df = df.sparkSession.range(1, numPartitions=1).select(
                lit(json.dumps(heading))
            )
            heading_df.write.text(f"{output_dir}/_heading")


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for parameter in inspect.signature(job).parameters.values():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        is_required = parameter.default is parameter.empty
        show_default = not is_required and not isinstance(
            parameter.default, Mapping | None
        )
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=is_required,
            default=argparse.SUPPRESS,
            help=f"default: {parameter.default}" if show_default else None,
            **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation],
        )
