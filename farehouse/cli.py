"""Command-line interface: `python -m farehouse <command>`. Accepts any Hadoop file system path."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from farehouse.analytics import queries as analytics_queries
from farehouse.entities import DIMENSIONS, ENTITIES, ENTITIES_BY_NAME, USERS
from farehouse.learning import queries as learning_queries
from farehouse.models import queries as model_queries
from farehouse.plans import elt, exploration, layers, reporting, upserts
from farehouse.plans import queries as job_queries
from farehouse.plans.warehouse import Warehouse
from farehouse.profiling import queries as profile_queries
from farehouse.session import build_session
from farehouse.sources import queries as source_queries
from farehouse.sources.received import read_all_received
from farehouse.storage.filesystem import Location
from farehouse.storage.table import Table, discover_tables
from farehouse.streaming import live_tables
from farehouse.streaming.ingest import ingest_exports
from farehouse.streaming.live_warehouse import upsert_streams

# The public functions of the `queries` modules, all of which take a session and a folder.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        source_queries,
        model_queries,
        analytics_queries,
        profile_queries,
        learning_queries,
        job_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat, int: int}
_LIVE_DIMENSIONS = {entity.core_table: entity for entity in DIMENSIONS}
_LIVE_TRIP_TABLES = {
    "staging_trips": live_tables.live_staging_trips,
    "trip_status": live_tables.live_trip_status,
    "hourly_activity": live_tables.live_hourly_activity,
}
_ARGUMENTS = {
    "warehouse": {"help": "the folder of the warehouse"},
    "exports": {"help": "the folder of the deliveries of export files"},
    "received": {"help": "the folder of the received Parquet tables"},
    "landing": {"help": "the folder in which typed records land as Parquet files"},
    "output": {"help": "the folder to write to"},
    "statement": {"help": "a Spark SQL statement"},
    "entity": {"choices": ENTITIES_BY_NAME},
    "layer": {"choices": ("staging", "core")},
    "folder": {"help": "a warehouse, or the output folder of another command"},
    "name": {"choices": QUERIES, "metavar": "name", "help": ", ".join(QUERIES)},
    "table": {"choices": [*_LIVE_TRIP_TABLES, *_LIVE_DIMENSIONS, "daily_revenue"]},
    "--target": {"choices": elt.TARGETS, "default": elt.EVERYTHING},
    "--every": {"help": "keep running with this interval, such as '10 minutes'"},
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "when to measure tenure (default: today)",
    },
    "--output": {"help": "store the result as a table in this folder"},
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "PARAMETER=VALUE",
        "dest": "settings",
    },
    "--warehouse": {"help": "for daily_revenue, the warehouse that holds the users"},
}


def load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load export files and rebuild the layers above them."""
    warehouse = _create_warehouse(spark, args)
    elt.run(warehouse, args.exports, args.target)
    return warehouse.quarantine.load_counts().orderBy(
        "delivery", "file_name", ascending=False
    )


def bootstrap(spark: SparkSession, args: Namespace) -> None:
    """Fill a warehouse from typed tables of records that were received earlier."""
    elt.bootstrap(
        _create_warehouse(spark, args), read_all_received(spark, args.received)
    )


def upsert(spark: SparkSession, args: Namespace) -> None:
    """Load export files and update only the rows that they affect."""
    upserts.upsert_exports(_create_warehouse(spark, args), args.exports)


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Stream one entity's export files into its raw table."""
    warehouse = _create_warehouse(spark, args)
    entity = ENTITIES_BY_NAME[args.entity]
    ingest_exports(warehouse, args.exports, entity, args.every).awaitTermination()


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep the whole warehouse current from typed records that land in a folder per entity."""
    streams = {
        entity: live_tables.stream_records(
            spark, f"{args.landing}/{entity.name}", entity
        )
        for entity in ENTITIES
    }
    upsert_streams(
        _create_warehouse(spark, args), streams, args.every
    ).awaitTermination()


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild staging and core from the raw tables."""
    layers.rebuild(_create_warehouse(spark, args), elt.entities_of(args.target))


def rebuild_layer(spark: SparkSession, args: Namespace) -> None:
    """Rebuild one entity's staging or core table, and no other."""
    layers.rebuild_layer(_create_warehouse(spark, args), args.layer, args.entity)


def follow(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep a table current from a stream of typed records."""
    if args.table in _LIVE_TRIP_TABLES:
        table = _LIVE_TRIP_TABLES[args.table](spark, args.output)
    elif args.table in _LIVE_DIMENSIONS:
        table = live_tables.live_dimension(
            spark, args.output, _LIVE_DIMENSIONS[args.table]
        )
    elif args.warehouse:
        users_df = _create_warehouse(spark, args).core(USERS).read()
        table = live_tables.LiveDailyRevenue(spark, args.output, users_df)
    else:
        raise SystemExit(f"{args.table} needs --warehouse")
    stream_df = live_tables.stream_records(spark, args.landing, table.entity)
    table.follow(stream_df, args.every).awaitTermination()
    return table.read()


def explore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Profile export files without loading them."""
    return exploration.explore(spark, args.exports, args.output)


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the business report."""
    return reporting.write_report(_create_warehouse(spark, args), args.output)


def feeds(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the tables behind the dashboard."""
    return reporting.write_feeds(_create_warehouse(spark, args), args.output)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Point the catalog's names at a stored warehouse, even if another one has them."""
    warehouse = _create_warehouse(spark, args)
    warehouse.claim_names()
    warehouse.attach()


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run SQL over a warehouse's tables and views."""
    return _write_if_requested(
        _create_warehouse(spark, args).sql(args.statement), args.output
    )


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute one query straight from received tables."""
    query_fn = QUERIES[args.name]
    result_df = query_fn(
        spark, args.received, **_parse_query_parameters(query_fn, args.settings)
    )
    return _write_if_requested(result_df, args.output)


def inventory(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the rows of every table and view."""
    return _create_warehouse(spark, args).inventory()


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the tables that have grown by many small writes."""
    for table in discover_tables(Location(spark, args.folder)):
        table.compact()


def superseded(spark: SparkSession, args: Namespace) -> None:
    """List the paths of old table versions, which a retention job may expire."""
    for table in discover_tables(Location(spark, args.folder)):
        for path in table.superseded_paths():
            print(path)


_COMMANDS = {
    load: ("warehouse", "exports", "--target"),
    bootstrap: ("warehouse", "received"),
    upsert: ("warehouse", "exports"),
    ingest: ("warehouse", "exports", "entity", "--every"),
    rebuild: ("warehouse", "--target"),
    rebuild_layer: ("warehouse", "layer", "entity"),
    stream: ("warehouse", "landing", "--every"),
    follow: ("table", "landing", "output", "--every", "--warehouse"),
    explore: ("exports", "output"),
    report: ("warehouse", "output", "--as-of"),
    feeds: ("warehouse", "output"),
    publish: ("warehouse",),
    sql: ("warehouse", "statement", "--output"),
    query: ("name", "received", "--set", "--output"),
    inventory: ("warehouse",),
    compact: ("folder",),
    superseded: ("folder",),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="farehouse", description="A ride-hailing warehouse."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--show", type=int, default=40, help="how many result rows to print"
    )
    parser.add_argument(
        "--prefix", default="", help="put before the SQL names of the layers"
    )
    parser.set_defaults(as_of=None)
    commands = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in _COMMANDS.items():
        subparser = commands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("farehouse").setLevel(logging.INFO)
    result_df = args.command(spark or build_session(args.master), args)
    if result_df is not None:
        result_df.show(args.show, truncate=60)


def _create_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.as_of, args.prefix)


def _parse_query_parameters(
    query_fn: Callable, settings: Sequence[str]
) -> dict[str, object]:
    """Parse settings such as `first_day=2024-01-01` into typed keyword arguments for a query."""
    types = get_type_hints(query_fn)
    allowed = list(inspect.signature(query_fn).parameters)[2:]
    values = dict(setting.partition("=")[::2] for setting in settings)
    if unknown := values.keys() - set(allowed):
        raise SystemExit(
            f"Unknown parameter {min(unknown)}; it takes {', '.join(allowed) or 'none'}"
        )
    return {
        name: _PARSERS.get(types[name], str)(value) for name, value in values.items()
    }


def _write_if_requested(df: DataFrame, output_path: str | None) -> DataFrame:
    if not output_path:
        return df
    output_dir = Location(df.sparkSession, output_path)
    table = Table(output_dir / "result", f"{output_dir.identifier()}.result")
    table.replace(df)
    return table.read()
