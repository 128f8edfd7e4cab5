"""Command-line interface to run jobs, load exported files, and query or maintain stored tables."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cartledger.model.dimensions import CALENDAR, Calendar
from cartledger.model.views import publish_views
from cartledger.plans import load
from cartledger.registry import discover_jobs
from cartledger.session import build_session
from cartledger.sources.archives import MEMBER_TABLES, read_zip_files
from cartledger.sources.csv_files import read_csv_exports
from cartledger.sources.jdbc import Database
from cartledger.sources.warehouse import Warehouse

# Options of `run` that are forwarded to jobs with a parameter of the same name.
_JOB_OPTIONS = "target namespace url properties calendar cutoff where by names".split()


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("cartledger").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        help="a Spark setting, as NAME=VALUE",
    )
    output_parser = argparse.ArgumentParser(add_help=False, parents=[session_parser])
    output_parser.add_argument(
        "--output", help="new folder for the whole result; default: print some"
    )
    output_parser.add_argument(
        "--rows", type=int, default=60, help="how many rows to print"
    )
    storage_parser = argparse.ArgumentParser(add_help=False, parents=[output_parser])
    storage_parser.add_argument("--target", help="folder of the stored tables")
    storage_parser.add_argument(
        "--namespace", help="catalog namespace in which SQL clients find them"
    )
    storage_parser.add_argument(
        "--calendar", type=_parse_calendar, help="years to report on, as 2016-2020"
    )
    storage_parser.add_argument("--url", help="JDBC URL of a database to load")
    storage_parser.add_argument(
        "--properties",
        type=_read_properties,
        help="file of NAME=VALUE lines for the JDBC connection",
    )

    parser = argparse.ArgumentParser(prog="cartledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help=_list.__doc__).set_defaults(command=_list)

    run_parser = subparsers.add_parser(
        "run", parents=[storage_parser], help=_run.__doc__
    )
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument(
        "source", help="folder of the source tables, or the target of a load"
    )
    run_parser.add_argument(
        "--cutoff", type=date.fromisoformat, help="first day not to learn from"
    )
    run_parser.add_argument("--where", help="SQL condition that filters the sales")
    run_parser.add_argument("--by", nargs="*", help="columns to group the measures by")
    run_parser.add_argument("--names", nargs="+", help="measures to compute")
    run_parser.set_defaults(command=_run)

    load_parser = subparsers.add_parser(
        "load", parents=[storage_parser], help=_load.__doc__
    )
    load_parser.add_argument("format", choices=("zip", "csv"))
    load_parser.add_argument(
        "path", help="a zip file, a folder of them, or a folder of <table>.csv"
    )
    load_parser.add_argument(
        "--member",
        type=_parse_key_value,
        action="append",
        default=[],
        help="NAME=TABLE, for a zip member that is not named <table>.csv",
    )
    load_parser.add_argument(
        "--infer",
        action="store_true",
        help="store any zipped CSV files raw, under inferred types",
    )
    load_parser.set_defaults(command=_load)

    sql_parser = subparsers.add_parser(
        "sql", parents=[output_parser], help=_sql.__doc__
    )
    sql_parser.add_argument("target", help="target folder of a load")
    sql_parser.add_argument("query")
    sql_parser.add_argument(
        "--calendar", type=_parse_calendar, help="years to report on, as 2016-2020"
    )
    sql_parser.set_defaults(command=_sql)

    tidy_parser = subparsers.add_parser(
        "tidy", parents=[session_parser], help=_tidy.__doc__
    )
    tidy_parser.add_argument("target", help="folder of the stored tables")
    tidy_parser.add_argument(
        "--compact", nargs="*", default=[], help="tables to rewrite in one piece"
    )
    tidy_parser.set_defaults(command=_tidy)
    return parser


def _list(_: argparse.Namespace) -> None:
    """List all jobs and their descriptions."""
    for name, job in discover_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    """Run one job on a source folder."""
    job = discover_jobs()[options.job]
    job_kwargs = {
        name: vars(options)[name]
        for name in _JOB_OPTIONS
        if vars(options)[name] is not None
    }
    if unsupported := [
        name for name in job_kwargs if name not in inspect.signature(job).parameters
    ]:
        raise SystemExit(f"{options.job} does not take --{', --'.join(unsupported)}")
    _write_or_show(job(_create_session(options), options.source, **job_kwargs), options)


def _load(options: argparse.Namespace) -> None:
    """Clean exported files and load them into a database, or a target folder with SQL views."""
    if bool(options.url) == bool(options.target):
        raise SystemExit("Give either --target or --url")
    if options.infer and (options.url or options.format != "zip"):
        raise SystemExit("--infer loads zip files into a --target")
    spark = _create_session(options)
    if options.infer:
        warehouse = Warehouse(spark, options.target, options.namespace)
        _write_or_show(
            load.load_without_schema(read_zip_files(spark, options.path), warehouse),
            options,
        )
        return
    if options.format == "zip":
        member_tables = MEMBER_TABLES | dict(options.member)
        raw_tables = load.raw_from_archives(
            read_zip_files(spark, options.path), member_tables
        )
    else:
        raw_tables = read_csv_exports(spark, options.path)

    if options.url:
        audit_df = load.load_database(
            raw_tables, Database(options.url, options.properties or {})
        )
    else:
        warehouse = Warehouse.for_sql(spark, options.target, options.namespace)
        audit_df = load.load_warehouse(raw_tables, warehouse)
        publish_views(spark, warehouse.namespace, options.calendar or CALENDAR)
    _write_or_show(audit_df, options)


def _sql(options: argparse.Namespace) -> None:
    """Query the loaded tables and their model and KPI views."""
    spark = _create_session(options)
    release = Warehouse(spark, options.target).current()
    if not release.namespace:
        raise SystemExit(f"Nothing has been loaded into {options.target}")
    if options.calendar or not spark.catalog.databaseExists(release.namespace):
        release.expose()
        publish_views(spark, release.namespace, options.calendar or CALENDAR)
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(release.namespace)
    try:
        _write_or_show(spark.sql(options.query), options)
    finally:
        spark.catalog.setCurrentDatabase(previous_database)


def _tidy(options: argparse.Namespace) -> None:
    """Compact tables fragmented by appends and list unused folders."""
    warehouse = Warehouse(_create_session(options), options.target)
    if options.compact:
        with warehouse.release() as release:
            release.replace({name: release.read(name) for name in options.compact})
    print("\n".join(warehouse.unused_folders()))


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(dict(options.conf))


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=40)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return key, value


def _parse_calendar(text: str) -> Calendar:
    first_year, last_year = text.split("-")
    return Calendar(int(first_year), int(last_year))


def _read_properties(path: str) -> dict[str, str]:
    return dict(
        _parse_key_value(line)
        for line in Path(path).read_text().splitlines()
        if line.strip()
    )
