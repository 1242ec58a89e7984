"""Command-line entry point for corpus jobs: ``python -m wagemill.llm JOB DATA_DIR RESULT_DIR``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from wagemill.llm import jobs
from wagemill.session import build_session
from wagemill.sources.scratch import temporary_intermediates

JOBS = (
    jobs.page_texts,
    jobs.document_languages,
    jobs.quality_scores,
    jobs.near_duplicate_classes,
    jobs.embedding_duplicates,
    jobs.repeated_passages,
    jobs.benchmark_contamination,
    jobs.personal_data_spans,
    jobs.document_tokens,
    jobs.source_mix,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="wagemill.llm", description="Corpus jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).split("\n")[0]
        )
        subparser.add_argument("data_dir", help="folder of the tables to read")
        subparser.add_argument(
            "result_dir", help="new folder for the result, as Parquet"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = build_session()
    with temporary_intermediates(spark):
        args.job(spark, args.data_dir).write.parquet(args.result_dir)


if __name__ == "__main__":
    main()
