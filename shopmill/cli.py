"""Command-line interface for running queries, ingesting files and starting streaming jobs."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from shopmill.catalog import Query, discover_queries
from shopmill.plans.ingest import LOADED_SOURCES
from shopmill.plans.loading import FileLoad
from shopmill.schemas import parse_schema
from shopmill.session import build_session
from shopmill.sources import files
from shopmill.sources.csv_files import read_numbered_records
from shopmill.sources.datasets import get_dataset_path, datasets_at, read_profiles
from shopmill.sources.exports import read_export
from shopmill.sources.registry import get_source_dataset
from shopmill.sources.warehouse import Warehouse
from shopmill.streaming import figures, hourly, journeys, loads
from shopmill.streaming.runner import run_available_now, read_documents_stream

# Maps a query parameter's type annotation to its `add_argument` keyword arguments.
OPTION_TYPES = {
    bool: {"action": "store_true"},
    int: {"type": int},
    date: {"type": date.fromisoformat},
    str: {},
    str | None: {},
    float | None: {"type": float},
    Sequence[str]: {"nargs": "+"},
    Sequence[date]: {"nargs": "+", "type": date.fromisoformat},
}

DOCUMENT_STREAMS = {
    "transactions": loads.keep_current_transactions,
    "traffic": figures.keep_daily_traffic,
    "conversion": figures.keep_country_conversion,
    "revenue": figures.keep_daily_revenue,
    "trending": figures.keep_trending_products,
    "visits": journeys.keep_visits,
    "carts": journeys.keep_cart_outcomes,
    "hours": hourly.close_hours,
}
FILE_STREAMS = {f"{source_name}-files": source_name for source_name in LOADED_SOURCES}


def _get_query_options(query: Query) -> list[inspect.Parameter]:
    return list(inspect.signature(query).parameters.values())[2:]


def _run_query(query: Query, spark: SparkSession, arguments: Namespace) -> None:
    options = {
        option.name: getattr(arguments, option.name)
        for option in _get_query_options(query)
    }
    with datasets_at(**dict(arguments.dataset)):
        result_df = query(spark, arguments.data, **options)
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(truncate=40)


def _import_export_file(spark: SparkSession, arguments: Namespace) -> None:
    target_path = get_dataset_path(arguments.data, get_source_dataset(arguments.source))
    read_export(spark, arguments.export, arguments.source).write.mode("append").parquet(
        target_path
    )


def _load_files(spark: SparkSession, arguments: Namespace) -> None:
    schema = (
        parse_schema(files.read_text(spark, arguments.schema))
        if arguments.schema
        else None
    )
    loader = FileLoad(Warehouse(spark, arguments.warehouse), arguments.source, schema)
    records = read_numbered_records(spark, arguments.landing, loader.layout)
    loader.take_good_files(records).orderBy("status", "file_name").show(truncate=False)


def _run_stream(spark: SparkSession, arguments: Namespace) -> None:
    warehouse = Warehouse(spark, arguments.warehouse)
    landing_dir = arguments.landing
    if arguments.stream in FILE_STREAMS:
        writer = loads.load_arriving_files(
            landing_dir, FILE_STREAMS[arguments.stream], warehouse
        )
    else:
        job = DOCUMENT_STREAMS[arguments.stream]
        if arguments.stream == "conversion":
            if not arguments.data:
                raise SystemExit(
                    "the conversion stream needs --data to find user_history"
                )
            job = partial(job, profiles=read_profiles(spark, arguments.data))
        writer = job(read_documents_stream(spark, landing_dir), warehouse)
    if arguments.every:
        writer.trigger(processingTime=arguments.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _add_query_parsers(run_parser: ArgumentParser) -> None:
    subparsers = run_parser.add_subparsers(metavar="QUERY", required=True)
    for name, query in discover_queries().items():
        docstring = inspect.getdoc(query)
        parser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        parser.add_argument(
            "--data", required=True, help="the folder that holds the datasets"
        )
        parser.add_argument(
            "--dataset",
            nargs=2,
            action="append",
            default=[],
            metavar=("NAME", "PATH"),
            help="read a dataset from elsewhere, such as a warehouse table",
        )
        parser.add_argument(
            "--save", help="a new folder for the whole result, as Parquet"
        )
        for option in _get_query_options(query):
            parser.add_argument(
                f"--{option.name.replace('_', '-')}",
                default=option.default,
                help=None if option.default is None else "default: %(default)s",
                **OPTION_TYPES[option.annotation],
            )
        parser.set_defaults(action=partial(_run_query, query))


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand sets `action` to its handler."""
    parser = ArgumentParser(prog="shopmill", description=__doc__)
    commands = parser.add_subparsers(metavar="COMMAND", required=True)
    _add_query_parsers(
        commands.add_parser("run", help="run a batch job, report or model")
    )

    import_cmd = commands.add_parser(
        "import", help="add an export of the document store to its dataset"
    )
    import_cmd.add_argument(
        "source", help="transaction, user, product, ab-test or any other"
    )
    import_cmd.add_argument(
        "--export", required=True, help="a file or folder of JSON lines"
    )
    import_cmd.add_argument(
        "--data", required=True, help="the folder that holds the datasets"
    )
    import_cmd.set_defaults(action=_import_export_file)

    load_cmd = commands.add_parser(
        "load", help="load each delivered CSV file whole or not at all"
    )
    load_cmd.add_argument("source", choices=LOADED_SOURCES)
    load_cmd.add_argument(
        "--schema", help="a JSON schema file, if the files have another layout"
    )
    load_cmd.set_defaults(action=_load_files)

    watch_cmd = commands.add_parser(
        "watch", help="keep a table current from arriving files"
    )
    watch_cmd.add_argument("stream", choices=[*DOCUMENT_STREAMS, *FILE_STREAMS])
    watch_cmd.add_argument(
        "--every", help="keep running, such as '1 minute'; else stop when done"
    )
    watch_cmd.add_argument(
        "--data", help="the folder that holds user_history, for conversion"
    )
    watch_cmd.set_defaults(action=_run_stream)

    for command in (load_cmd, watch_cmd):
        command.add_argument(
            "--landing", required=True, help="the folder where files arrive"
        )
        command.add_argument(
            "--warehouse", required=True, help="the folder that holds the tables"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (by default, the command-line arguments) and run the selected command."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("shopmill").setLevel(logging.INFO)
    arguments.action(build_session(), arguments)
