"""Command-line interface for corpus operators: ``python -m airgrade.llm <job> --data-dir DIR``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from airgrade.llm import queries
from airgrade.session import get_session, local_settings

JOBS = (
    queries.archive_round_trip,
    queries.page_texts,
    queries.document_languages,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.license_findings,
    queries.near_duplicate_groups,
    queries.repeated_passages,
    queries.benchmark_overlap,
    queries.token_digests,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="airgrade.llm")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        docstring = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            job.__name__, help=docstring, description=docstring
        )
        job_parser.add_argument(
            "--data-dir", required=True, help="folder of the input tables"
        )
        job_parser.add_argument(
            "--result", help="new folder for the result; else it is shown"
        )
        job_parser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected operator on its entire input table."""
    options = _build_parser().parse_args(argv)
    spark = get_session(local_settings(options.local) if options.local else None)
    result_df = options.job(spark, options.data_dir)
    if options.result:
        result_df.write.parquet(options.result)
    else:
        result_df.show(truncate=40)
