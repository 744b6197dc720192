"""Command-line interface for running jobs, querying a warehouse with SQL, and maintaining its tables."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Sequence
from datetime import date, datetime
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from starmill.jobs import JOBS
from starmill.loads.views import define_gold_views
from starmill.plans.layers import Source
from starmill.schemas import FACT_SALES, SILVER
from starmill.session import build_session
from starmill.storage.audit import Batch
from starmill.storage.marks import InconsistentTablesError, require_matching_fact
from starmill.storage.table import Table
from starmill.storage.warehouse import Warehouse

EXIT_CHECKS_FAILED = 3

# Parsers for --set values, keyed by the job parameter's type.
_PARAM_PARSERS = {int: int, float: float, date: date.fromisoformat}


class UsageError(Exception):
    """Raised when the arguments are invalid for the command."""


def _parse_parameter(setting: str, type_hints: dict[str, Any]) -> tuple[str, Any]:
    name, _, raw_value = setting.partition("=")
    parsers = {
        parameter: _PARAM_PARSERS[candidate_type]
        for parameter, annotation in type_hints.items()
        for candidate_type in (annotation, *typing.get_args(annotation))
        if candidate_type in _PARAM_PARSERS
    }
    if name not in parsers:
        raise UsageError(
            f"cannot set {name!r}; this job's parameters are: {', '.join(parsers) or 'none'}"
        )
    try:
        return name, parsers[name](raw_value)
    except ValueError as error:
        raise UsageError(f"bad value for {name}: {error}") from error


def _resolve_batch(args: argparse.Namespace, warehouse: Warehouse) -> Batch:
    if not args.restart:
        return Batch(args.time or datetime.now().replace(microsecond=0))
    last_batch = warehouse.audit.last_batch()
    if last_batch is None:
        raise UsageError("the warehouse has no batch to restart")
    return last_batch


def _get_stored_tables(args: argparse.Namespace) -> dict[str, Table]:
    warehouse = Warehouse(build_session(), args.warehouse, args.catalog_prefix)
    tables = {
        f"{spec.layer}.{spec.name}": warehouse.table(spec)
        for spec in warehouse.tables()
    }
    if not tables:
        raise UsageError(f"there are no tables in {warehouse.location}")
    return tables


def _output_result(result: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Write ``result`` as Parquet if ``--output`` is set, then print its first rows."""
    if args.output:
        result.write.parquet(args.output)
        result = result.sparkSession.read.schema(result.schema).parquet(args.output)
    result.show(args.show, truncate=False)
    return result


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:31}{inspect.getdoc(job).splitlines()[0].replace('``', '')}")


def _run_job(args: argparse.Namespace) -> int:
    job = JOBS[args.job]
    type_hints = typing.get_type_hints(job)
    if not args.source and not (args.warehouse and type_hints.get("source") == Source):
        raise UsageError(f"{args.job} needs --source")
    overrides = dict(_parse_parameter(setting, type_hints) for setting in args.set)

    spark = build_session(f"starmill {args.job}")
    warehouse = Warehouse(spark, args.warehouse, args.catalog_prefix)
    batch = _resolve_batch(args, warehouse)
    context_kwargs = {"warehouse": warehouse, "batch": batch, "as_of": batch.as_of}
    job_kwargs = {
        name: value for name, value in context_kwargs.items() if name in type_hints
    } | overrides
    result = _output_result(job(spark, args.source or warehouse, **job_kwargs), args)
    checks_failed = (
        args.strict
        and "passed" in result.columns
        and not result.filter("NOT passed").isEmpty()
    )
    return EXIT_CHECKS_FAILED if checks_failed else 0


def _run_query(args: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), args.warehouse, args.catalog_prefix or "")
    if f"{FACT_SALES.layer}.{FACT_SALES.name}" in args.query.lower().replace("`", ""):
        require_matching_fact(warehouse)
    warehouse.register_tables()
    if warehouse.has_layer(SILVER):
        define_gold_views(warehouse)
    _output_result(warehouse.spark.sql(args.query), args)


def _show_audit(args: argparse.Namespace) -> None:
    _output_result(
        Warehouse(build_session(), args.warehouse)
        .audit.read()
        .orderBy(desc("finished_at")),
        args,
    )


def _list_tables(args: argparse.Namespace) -> None:
    for name, table in _get_stored_tables(args).items():
        if args.unused:
            for folder in table.unused_folders():
                print(folder)
        else:
            print(
                f"{name:32} version {table.current().number:<6} {len(table.read().inputFiles())} files"
            )


def _compact_table(args: argparse.Namespace) -> None:
    tables = _get_stored_tables(args)
    if args.table not in tables:
        raise UsageError(
            f"no table {args.table}; the warehouse has: {', '.join(tables)}"
        )
    tables[args.table].compact()


def _build_parser() -> argparse.ArgumentParser:
    output_opts = argparse.ArgumentParser(add_help=False)
    output_opts.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many rows to print (default: 20)",
    )
    output_opts.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the whole result as Parquet to this new folder",
    )
    catalog_opts = argparse.ArgumentParser(add_help=False)
    catalog_opts.add_argument(
        "--catalog-prefix",
        metavar="TEXT",
        help="keep tables in the catalog as TEXT<layer>.<table>",
    )
    warehouse_opts = argparse.ArgumentParser(add_help=False)
    warehouse_opts.add_argument(
        "--warehouse", metavar="FOLDER", required=True, help="where the tables are kept"
    )

    parser = argparse.ArgumentParser(
        prog="starmill", description="A bronze, silver and gold sales warehouse."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)

    def add_command(
        name: str, handler: Any, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=summary)
        subparser.set_defaults(handler=handler)
        return subparser

    add_command("list", _list_jobs, "name and describe all jobs")

    run_cmd = add_command("run", _run_job, "run a job", output_opts, catalog_opts)
    run_cmd.add_argument("job", choices=JOBS, metavar="JOB")
    run_cmd.add_argument(
        "--source",
        metavar="FOLDER",
        help="delivered files or source tables (default: the warehouse)",
    )
    run_cmd.add_argument(
        "--warehouse",
        metavar="FOLDER",
        help="where tables are kept (default: a throwaway folder)",
    )
    run_cmd.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    run_cmd.add_argument(
        "--strict",
        action="store_true",
        help=f"exit with {EXIT_CHECKS_FAILED} if a check has not passed",
    )
    batch_group = run_cmd.add_mutually_exclusive_group()
    batch_group.add_argument(
        "--time",
        type=datetime.fromisoformat,
        help="the batch's time and as-of date (default: now)",
    )
    batch_group.add_argument(
        "--restart", action="store_true", help="go on with the warehouse's last batch"
    )

    sql_cmd = add_command(
        "sql",
        _run_query,
        "query a warehouse's tables as <layer>.<table>",
        warehouse_opts,
        output_opts,
        catalog_opts,
    )
    sql_cmd.add_argument("query")
    add_command(
        "audit",
        _show_audit,
        "show what the loads wrote, newest first",
        warehouse_opts,
        output_opts,
    )
    tables_cmd = add_command(
        "tables",
        _list_tables,
        "list a warehouse's tables",
        warehouse_opts,
        catalog_opts,
    )
    tables_cmd.add_argument(
        "--unused",
        action="store_true",
        help="list the data folders that no table needs any more",
    )
    compact_cmd = add_command(
        "compact",
        _compact_table,
        "merge a table's small files",
        warehouse_opts,
        catalog_opts,
    )
    compact_cmd.add_argument("table", metavar="LAYER.TABLE")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starmill").setLevel(logging.INFO)
    try:
        return args.handler(args) or 0
    except (
        UsageError,
        FileNotFoundError,
        InconsistentTablesError,
        AnalysisException,
    ) as error:
        parser.error(str(error))
