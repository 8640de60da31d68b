"""CLI entry point: ``python -m recordflow`` or ``spark-submit recordflow/__main__.py``."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from recordflow.plans import etl
from recordflow.plans.audit import audit_sources
from recordflow.queries.listing import all_queries
from recordflow.queries.records import parsed_records
from recordflow.session import build_session
from recordflow.sources.database import Database
from recordflow.sources.schemas import read_table
from recordflow.sources.tables import Target, Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("recordflow").setLevel(logging.INFO)
    args.run(args)


def _run_load(args: argparse.Namespace) -> None:
    spark = build_session()
    paths = args.records, args.catalog, args.ratings
    etl.run_etl(spark, *paths, _build_target(spark, args), args.strict, args.json_lines)


def _run_load_deliveries(args: argparse.Namespace) -> None:
    spark = build_session()
    source_dirs = args.records, args.catalog, args.ratings
    etl.run_etl_from_deliveries(spark, *source_dirs, _build_target(spark, args))


def _run_apply_deliveries(args: argparse.Namespace) -> None:
    spark = build_session()
    source_dirs = args.records, args.catalog, args.ratings
    etl.apply_deliveries(spark, *source_dirs, Warehouse(spark, args.warehouse))


def _run_compact(args: argparse.Namespace) -> None:
    Warehouse(build_session(), args.warehouse).table(args.table).compact()


def _run_audit(args: argparse.Namespace) -> None:
    spark = build_session()
    tables = (
        read_table(spark, args.data_dir, name)
        for name in ("film_catalog", "film_ratings")
    )
    audit_sources(
        parsed_records(spark, args.data_dir), *tables, args.report_folder
    ).show()


def _run_query(args: argparse.Namespace) -> None:
    result = all_queries()[args.name](build_session(), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _list_queries(args: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name:25} {query.__doc__.splitlines()[0]}")


def _build_target(spark: SparkSession, args: argparse.Namespace) -> Target:
    if not args.target.startswith("jdbc:"):
        return Warehouse(spark, args.target)
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    return Database(spark, args.target, properties)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="recordflow")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler, summary: str, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    sources = "records", "catalog", "ratings"
    load_parser = add_command(
        "load", _run_load, "load the three sources into movies and ratings", *sources
    )
    load_parser.add_argument(
        "--strict", action="store_true", help="fail on a malformed catalog row"
    )
    load_parser.add_argument(
        "--json-lines", action="store_true", help="the records are JSON Lines"
    )
    deliveries_parser = add_command(
        "load-deliveries",
        _run_load_deliveries,
        "load folders of possibly broken files",
        *sources,
    )
    for command_parser in (load_parser, deliveries_parser):
        command_parser.add_argument("target", help="a folder or a JDBC URL")
        command_parser.add_argument(
            "--properties", type=Path, help="a JSON file of connection properties"
        )

    summary = "bring a full load up to date with folders of later files"
    add_command(
        "apply-deliveries", _run_apply_deliveries, summary, *sources, "warehouse"
    )
    add_command(
        "compact",
        _run_compact,
        "fold a table's appends and merges in",
        "warehouse",
        "table",
    )
    add_command(
        "audit",
        _run_audit,
        "write all checks and profiles",
        "data_dir",
        "report_folder",
    )
    add_command("list", _list_queries, "list the queries")
    query_parser = add_command("query", _run_query, "run one query")
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument("--output", help="write the result to this new folder")
    return parser


if __name__ == "__main__":
    main()
