"""Build, publish and inspect the energy warehouse, the mart and the university directory."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starforge.analytics import queries as analytics_queries
from starforge.errors import StarforgeError
from starforge.functions.delimited import SEPARATOR
from starforge.intake import queries as intake_queries
from starforge.intake.deliveries import land_delivery
from starforge.intake.inference import load_csv_inferred
from starforge.jobs import incremental, mart, warehouse
from starforge.jobs import queries as job_queries
from starforge.jobs.build import get_source_locations
from starforge.plans import queries as table_queries
from starforge.plans.stars import MART
from starforge.quality import queries as quality_queries
from starforge.session import build_session
from starforge.sinks.database import DatabaseTable
from starforge.sinks.formats import PARQUET
from starforge.sinks.publication import Publication
from starforge.sinks.table_set import TableSet
from starforge.sinks.versioned import VersionedTable
from starforge.sources.locations import read_landing, read_source
from starforge.streaming.ingest import build_file_audit_report, stream_files_to_tables
from starforge.streaming.progress import Progress
from starforge.streaming.refresh import stream_warehouse_refresh
from starforge.university import files, load
from starforge.university import queries as university_queries
from starforge.university.layouts import RESPONSES, UNIVERSITIES
from starforge.university.responses import fetch_responses

_QUERY_MODULES = (
    table_queries,
    job_queries,
    intake_queries,
    quality_queries,
    analytics_queries,
    university_queries,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in _QUERY_MODULES
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

# Maps each table kind to its incremental update function and partition column.
_INCREMENTAL_UPDATES = {
    "consumption": (incremental.merge_regional_figures, "annee"),
    "biomethane": (incremental.refresh_biomethane_fact, "annee"),
    "operators": (incremental.extend_operators, None),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return 0 on success, or 1 if it raises a ``StarforgeError``."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("starforge").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        args.master, dict(args.conf)
    )
    try:
        args.run(spark, args)
    except StarforgeError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_warehouse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the 13 warehouse tables and publish them as CSV."""
    options = {"unique_codes": args.unique_codes, "sep": args.sep}
    _print_table_locations(
        warehouse.build_warehouse(
            spark, args.sources, args.root, args.run_id, **options
        )
    )


def _load_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV files into a Parquet table, inferring the schema from all values."""
    load_csv_inferred(
        spark, args.location, args.root, args.name, args.sep
    ).printSchema()


def _load_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the CSV files that land in the source folders to one typed table per source."""
    stream_config = Progress(f"{args.root}/progress", args.interval)
    stream_files_to_tables(
        spark, args.sources, args.root, stream_config, args.sep
    ).awaitTermination()
    build_file_audit_report(spark, args.root).groupBy(
        "source_name", "status"
    ).count().show()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a stored table into a few large files."""
    VersionedTable(spark, args.table).compact()


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Download a delivery's CSV files into a landing zone."""
    land_delivery(spark, args.urls, args.landing, args.delivery_id)


def _apply_landing(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally merge landed data into a stored table instead of rebuilding it."""
    update_fn, partition_col = _INCREMENTAL_UPDATES[args.kind]
    updated_df = update_fn(
        VersionedTable(spark, args.table, partition_col),
        read_landing(spark, args.landing),
    )
    print(f"{args.table} now has {updated_df.count()} rows")


def _build_from_landing(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build and publish the warehouse from raw CSV text in a landing zone."""
    result = warehouse.build_warehouse_from_landing(
        spark, args.landing, args.root, args.run_id
    )
    print(f"{result.rejected_files.count()} files rejected")
    print(f"{result.skipped_records.count()} records skipped")
    _print_table_locations(result.publication)


def _load_warehouse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the warehouse into typed tables of a SQL database."""
    loaded_tables = warehouse.load_typed_tables(
        spark, args.sources, args.root, args.database
    )
    print(f"loaded into {args.database}: {', '.join(loaded_tables)}")


def _refresh_warehouse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Republish the warehouse whenever files land in the source folders."""
    stream_config = Progress(f"{args.root}/progress", args.interval)
    job = stream_warehouse_refresh(
        spark, args.sources, args.root, stream_config, args.sep
    )
    job.awaitTermination()


def _build_mart(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the 12 mart tables as CSV."""
    options = {"unique_codes": args.unique_codes, "sep": args.sep}
    _print_table_locations(
        mart.build_mart(spark, args.sources, args.root, args.run_id, **options)
    )


def _publish_mart(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a built mart and preview the first and last rows of its fact tables."""
    publication = mart.publish_mart(spark, args.built, args.root)
    preview_df = mart.preview_facts(publication.tables(MART.facts))
    preview_df.orderBy("table_name", "row_no").show(30, truncate=False)
    _print_table_locations(publication)


def _status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show which expected CSV tables under a folder are complete, and fail unless all are."""
    table_set = TableSet(spark, args.folder)
    table_set.status(args.tables).show(len(args.tables), truncate=False)
    table_set.require(args.tables)


def _load_universities(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append directory API responses to the university table."""
    rejected_df = load.append_responses(
        _read_responses(spark, args), _get_university_table(spark, args)
    )
    if args.quarantine:
        VersionedTable(spark, args.quarantine).append(rejected_df)
    print(f"{rejected_df.count()} responses refused")


def _merge_universities(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert directory API responses into the university table."""
    merged_df = load.upsert_responses(
        _read_responses(spark, args), VersionedTable(spark, args.table)
    )
    merged_df.groupBy("outcome").count().show()


def _export_universities(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the university table, without its ids, as CSV."""
    universities_df = _get_university_table(spark, args).read(UNIVERSITIES.schema)
    _print_table_locations(files.export_directory(universities_df, args.destination))


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query (table, check or report) on a data folder."""
    result_df = QUERIES[args.name](spark, args.data_dir)
    if args.output:
        PARQUET.write(result_df, args.output)
    else:
        result_df.show(truncate=False)


def _print_table_locations(publication: Publication) -> None:
    for name in publication.folders():
        print(f"{name}: {publication.address(name)}")


def _read_responses(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.url:
        return fetch_responses(spark, args.url)
    return read_source(spark, args.responses, RESPONSES)


def _get_university_table(
    spark: SparkSession, args: argparse.Namespace
) -> VersionedTable | DatabaseTable:
    if args.jdbc:
        options = dict(args.jdbc)
        return load.create_database_target(
            spark, options.pop("url"), args.table, options
        )
    return VersionedTable(spark, args.table)


def _json_file(path: str) -> dict[str, str]:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _sources(value: str) -> dict[str, str]:
    return _json_file(value) if value.endswith(".json") else get_source_locations(value)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starforge", description=__doc__)
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=lambda setting: setting.split("=", 1),
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    energy_args = argparse.ArgumentParser(add_help=False)
    energy_args.add_argument(
        "sources",
        type=_sources,
        help="a data folder, or a .json file of source locations",
    )
    energy_args.add_argument("root", help="output folder")

    sep_args = argparse.ArgumentParser(add_help=False)
    sep_args.add_argument("--sep", default=SEPARATOR, help="the separator of CSV input")

    streaming_args = argparse.ArgumentParser(add_help=False)
    streaming_args.add_argument(
        "--interval", help="keep watching at this interval, such as '30 seconds'"
    )

    resume_args = argparse.ArgumentParser(add_help=False)
    resume_args.add_argument(
        "--run-id", help="give the same id again to resume a stopped run"
    )

    validation_args = argparse.ArgumentParser(add_help=False)
    validation_args.add_argument(
        "--unique-codes", action="store_true", help="fail if a code has several labels"
    )

    response_args = argparse.ArgumentParser(add_help=False)
    source_group = response_args.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--url", action="append", help="a request to the directory service"
    )
    source_group.add_argument(
        "--responses", help="a Parquet table of responses fetched earlier"
    )

    university_args = argparse.ArgumentParser(add_help=False)
    university_args.add_argument(
        "table", help="the table's folder, or its name with --jdbc"
    )
    university_args.add_argument(
        "--jdbc",
        type=_json_file,
        help="a .json file with the url and other JDBC options",
    )

    add_command(
        "build-warehouse",
        _build_warehouse,
        energy_args,
        sep_args,
        resume_args,
        validation_args,
    )
    from_landing_parser = add_command(
        "build-from-landing", _build_from_landing, resume_args
    )
    from_landing_parser.add_argument(
        "landing", help="the folder of the landed files and records"
    )
    from_landing_parser.add_argument("root", help="output folder")
    add_command("load-warehouse", _load_warehouse, energy_args).add_argument("database")
    add_command(
        "refresh-warehouse", _refresh_warehouse, energy_args, sep_args, streaming_args
    )

    add_command("load-files", _load_files, energy_args, sep_args, streaming_args)
    load_csv_parser = add_command("load-csv", _load_csv, sep_args)
    load_csv_parser.add_argument("location", help="a file, folder, glob or web address")
    load_csv_parser.add_argument("root", help="output folder")
    load_csv_parser.add_argument("name", help="the name of the table in it")
    add_command("compact", _compact).add_argument("table", help="the table's folder")

    land_parser = add_command("land", _land)
    land_parser.add_argument(
        "urls", type=_json_file, help="a .json file with a URL per source"
    )
    land_parser.add_argument(
        "landing", help="the folder of the landed files and records"
    )
    land_parser.add_argument("delivery_id", type=int)
    apply_parser = add_command("apply-landing", _apply_landing)
    apply_parser.add_argument("kind", choices=_INCREMENTAL_UPDATES)
    apply_parser.add_argument(
        "landing", help="the folder of the landed files and records"
    )
    apply_parser.add_argument(
        "table", help="the table's folder; it is created if absent"
    )

    add_command(
        "build-mart", _build_mart, energy_args, sep_args, resume_args, validation_args
    )
    publish_parser = add_command("publish-mart", _publish_mart)
    publish_parser.add_argument("built", help="the output folder of build-mart")
    publish_parser.add_argument("root", help="where readers find the mart")
    status_parser = add_command("status", _status)
    status_parser.add_argument("folder")
    status_parser.add_argument("tables", nargs="+")

    add_command(
        "load-universities", _load_universities, university_args, response_args
    ).add_argument(
        "--quarantine",
        help="the folder of a table that refused responses are appended to",
    )
    add_command("merge-universities", _merge_universities, response_args).add_argument(
        "table"
    )
    add_command(
        "export-universities", _export_universities, university_args
    ).add_argument("destination")

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output", help="write the result here as Parquet instead of showing it"
    )
    return parser
