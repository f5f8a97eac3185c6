"""Run any report, job, model or stream from the command line."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from storelytics.definitions import discover_queries
from storelytics.jobs.ingest import ingest_store
from storelytics.session import build_session
from storelytics.sources.files import SharedPath
from storelytics.sources.schemas import SCHEMAS, SchemaError
from storelytics.sources.spreadsheet import FORMATS, ExportFolder
from storelytics.sources.store import Store, table_path
from storelytics.streaming.runner import TriggerConfig


def main(argv: Sequence[str] | None = None) -> None:
    """Validate the source tables, run the requested query, and show or save the result."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    query = options.pop("query")
    source = options.pop("source")
    output = options.pop("save")
    file_format = options.pop("format")
    num_rows = options.pop("show")
    collation = options.pop("collation", None)
    if "interval" in options:
        options["pace"] = TriggerConfig(
            options.pop("batch_bytes"), options.pop("interval")
        )

    spark = build_session()
    try:
        tables = [
            name
            for name in SCHEMAS
            if SharedPath(spark, table_path(source, name)).exists()
        ]
        store = Store.from_folder(spark, source)
        store.check(tables)
        result_df = query(
            spark, store.collated(collation) if collation else source, **options
        )
    except SchemaError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if output:
        ExportFolder(spark, output, file_format).replace(result_df)
        print("saved to", output)
    else:
        result_df.show(num_rows, truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per query and an option for each scalar parameter."""
    parser = argparse.ArgumentParser(prog="storelytics", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in sorted(
        [*discover_queries().items(), ("ingest_store", ingest_store)]
    ):
        docstring = inspect.getdoc(query)
        command = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        command.set_defaults(query=query)
        command.add_argument(
            "source", help="folder that holds the tables, each under its name"
        )
        _add_query_arguments(command, query)
        command.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="default: 20"
        )
        command.add_argument(
            "--save", metavar="FOLDER", help="store the whole result instead"
        )
        command.add_argument("--format", choices=FORMATS, default="parquet")
    return parser


def _add_query_arguments(parser: argparse.ArgumentParser, query: Callable) -> None:
    for name, parameter in inspect.signature(query).parameters.items():
        default = parameter.default
        option = "--" + name.replace("_", "-")
        if parameter.annotation == "Source":
            help_text = "compare text 'folded', without case and accents, or by a Spark collation"
            parser.add_argument("--collation", help=help_text)
        elif default is None:
            parser.add_argument(option)
        elif isinstance(default, (str, int, float)):
            help_text = f"default: {default}"
            parser.add_argument(
                option, type=type(default), default=default, help=help_text
            )
        elif isinstance(default, TriggerConfig):
            parser.add_argument(
                "--interval", help="keep polling, for example every '1 minute'"
            )
            parser.add_argument("--batch-bytes", type=int, default=default.batch_bytes)
