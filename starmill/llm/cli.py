"""CLI for the corpus reports. Each report reads a folder of tables and writes its full result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from starmill.llm import queries
from starmill.session import build_session
from starmill.storage import filesystem

REPORTS = {
    "languages": queries.document_languages,
    "near-duplicates": queries.near_duplicate_groups,
    "benchmark-overlap": queries.benchmark_overlap,
    "personal-data": queries.personal_data_report,
    "licences": queries.licence_report,
    "token-counts": queries.document_token_counts,
    "packing": queries.packing_layout,
    "neighbours": queries.embedding_neighbours,
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starmill.llm", description="Reports on a training corpus."
    )
    subparsers = parser.add_subparsers(metavar="REPORT", required=True)
    for name, report in REPORTS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(report).replace("``", "")
        )
        subparser.add_argument(
            "--source",
            metavar="FOLDER",
            required=True,
            help="where the corpus tables are",
        )
        subparser.add_argument(
            "--output",
            metavar="FOLDER",
            required=True,
            help="a new folder for the result",
        )
        subparser.set_defaults(report=report)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one report and write its result. Fail fast if the output folder already exists."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = build_session(f"starmill {args.report.__name__}")
    if filesystem.exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    try:
        args.report(spark, args.source).write.parquet(args.output)
    except AnalysisException as error:
        parser.error(str(error))
