"""Command-line interface: ``python -m wagemill JOB DATA_DIR [options]``.

Every job is a subcommand, and its keyword parameters are that subcommand's options.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame

from wagemill.change import RequestsRejected
from wagemill.plans import (
    changes,
    checks,
    cleaning,
    insights,
    loading,
    payroll,
    reports,
)
from wagemill.session import build_session
from wagemill.sources.dataset import FolderInUse
from wagemill.sources.declared import SchemaMismatch
from wagemill.sources.scratch import remove_intermediates
from wagemill.streaming import jobs as streams

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        loading,
        payroll,
        changes,
        reports,
        cleaning,
        checks,
        insights,
        streams,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

# Keyword arguments for add_argument, keyed by the job parameter's type annotation.
_OPTION_KINDS = {
    "str": {},
    "int": {"type": int},
    "bool": {"action": argparse.BooleanOptionalAction},
    "datetime": {"type": datetime.fromisoformat, "metavar": "ISO_TIME"},
    "Sequence[str]": {"nargs": "+"},
    "Sequence[int]": {"nargs": "+", "type": int},
    "Mapping[str, int | Decimal]": {
        "type": partial(json.loads, parse_float=Decimal),
        "metavar": "JSON_OBJECT",
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wagemill", description="Multi-tenant payroll on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.split("\n")[0], description=description
        )
        subparser.add_argument("data_dir", help="folder of the data set to read")
        subparser.add_argument(
            "--result-dir", help="write the result here instead of showing it"
        )
        subparser.add_argument(
            "--master", help="Spark master, if spark-submit does not set it"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **_OPTION_KINDS[parameter.annotation.removesuffix(" | None")],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    result_dir = options.pop("result_dir")
    spark = build_session(options.pop("master"))
    try:
        result_df = job(spark, **options)
        if result_dir is None:
            result_df.show(truncate=False)
        else:
            result_df.write.parquet(result_dir)
    except (RequestsRejected, FolderInUse, SchemaMismatch) as error:
        print(f"wagemill: {error}", file=sys.stderr)
        return 1
    finally:
        remove_intermediates(spark)
    return 0
