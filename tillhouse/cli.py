"""Run a Tillhouse job.

A source or star is a folder or a jdbc: URL. A target is NAME=LOCATION, where LOCATION is a folder, keyed:FOLDER,
a jdbc: URL, insert:URL or cassandra://KEYSPACE. A topic is a folder or kafka://SERVERS/NAME. @FILE reads arguments
from a file, one per line, which keeps passwords off the command line.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import queries as analytics_queries
from tillhouse.marts import queries as mart_queries
from tillhouse.marts.catalog import MARTS, PUBLISHED_MARTS
from tillhouse.marts.delivery import refresh_marts, check_deliveries
from tillhouse.model import SALES, STAGING
from tillhouse.plans import queries as load_queries
from tillhouse.plans.backfill import backfill
from tillhouse.plans.csv_import import import_folder
from tillhouse.plans.database_load import extend_database_star
from tillhouse.plans.export import export_sales
from tillhouse.plans.history import write_histories
from tillhouse.plans.incremental import load_delivery
from tillhouse.plans.publishing import publish_folder
from tillhouse.plans.repair import repair_warehouse
from tillhouse.plans.star_load import (
    load_star,
    load_star_and_marts,
    load_star_from_files,
)
from tillhouse.quality import queries as quality_queries
from tillhouse.quality.control_totals import reconcile_revenue
from tillhouse.quality.profiles import write_profile_reports
from tillhouse.session import build_session
from tillhouse.sinks.targets import (
    ConnectorTarget,
    DatabaseTarget,
    HistoryTarget,
    KeyedTarget,
    Target,
)
from tillhouse.sources.database import Database
from tillhouse.sources.stores import ParquetStore, Store
from tillhouse.sources.topics import KAFKA_ORDERS, FolderTopic, KafkaTopic, Topic
from tillhouse.streaming import queries as stream_queries
from tillhouse.streaming.csv_watch import DropFolderStream
from tillhouse.streaming.database_star import DatabaseStarStream, declare_star
from tillhouse.streaming.star import StarStream, StrictDimensionStream

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        load_queries,
        mart_queries,
        quality_queries,
        stream_queries,
        analytics_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value


_OPTIONS = {
    "drop": {"help": "folder that the sales CSV files are dropped into"},
    "staging": {
        "help": "folder of the staging table, its rejects and its import report"
    },
    "source": {"help": "where the staged_sales table is"},
    "star": {"help": "where the star's tables are or go"},
    "topic": {"help": "where the messages are or go"},
    "delivery": {"help": "name of this delivery; a name is loaded only once"},
    "target": {
        "help": "NAME=PLACE to deliver to; may be repeated",
        "action": "append",
        "type": _pair,
    },
    "mart": {
        "help": "deliver only this mart; may be repeated",
        "action": "append",
        "choices": sorted(MARTS),
    },
    "load_date": {
        "help": "date to stamp on the rows (default: today)",
        "type": date.fromisoformat,
    },
    "dense_ids": {
        "help": "number rows from 1 without gaps, for 32-bit id columns",
        "action": "store_true",
    },
    "database": {"help": "jdbc: URL of the database that has the star"},
    "into": {"help": "where the new tables go"},
    "messages": {"help": "folder of a topic"},
    "every": {
        "help": "keep running, with a batch at this interval, such as '10 seconds'"
    },
    "name": {
        "help": "the query to run",
        "choices": sorted(QUERIES),
        "metavar": "QUERY",
    },
    "data": {"help": "folder of the input tables"},
    "output": {"help": "new folder for the result (default: show its first rows)"},
}


@dataclass(frozen=True)
class Places:
    """Resolves command-line locations to stores, targets and topics."""

    spark: SparkSession
    jdbc_options: dict[str, str]
    table_names: dict[str, str]
    kafka_options: dict[str, str]
    kafka_order: str

    def folder(self, path: str) -> ParquetStore:
        return ParquetStore(self.spark, path)

    def database(self, url: str) -> Database:
        return Database(
            self.spark, url, self.jdbc_options, table_names=self.table_names
        )

    def store(self, location: str) -> Store:
        return (
            self.database(location)
            if location.startswith("jdbc:")
            else self.folder(location)
        )

    def targets(self, target_specs: Sequence[tuple[str, str]]) -> dict[str, Target]:
        return {name: self.target(location) for name, location in target_specs}

    def target(self, location: str) -> Target:
        scheme, _, rest = location.partition(":")
        if scheme == "jdbc":
            return DatabaseTarget(self.database(location))
        if scheme == "insert":
            return DatabaseTarget(self.database(rest), insert_only=True)
        if scheme == "keyed":
            return KeyedTarget(self.spark, rest)
        if scheme == "cassandra":
            options = {"keyspace": rest.strip("/"), "table": "{table}"}
            return ConnectorTarget(
                self.spark, "org.apache.spark.sql.cassandra", options
            )
        return HistoryTarget(self.spark, location)

    def topic(self, location: str) -> Topic:
        if location.startswith("kafka://"):
            servers, _, name = location.removeprefix("kafka://").partition("/")
            return KafkaTopic(
                self.spark, servers, name, self.kafka_options, self.kafka_order
            )
        return FolderTopic(self.spark, location)


class Jobs:
    """CLI subcommands. Each public method defines a subcommand, and its parameters define the options."""

    def __init__(self, resolver: Places):
        self._spark, self._at = resolver.spark, resolver

    def import_csv(self, drop, staging):
        """Import each new sales file in a folder atomically."""
        report_df = import_folder(drop, self._at.folder(staging))
        report_df.groupBy("status").agg(
            {"*": "count", "rows_loaded": "sum", "bad_records": "sum"}
        ).show()

    def watch_csv(self, drop, staging, every=None):
        """Import sales files as they land, each exactly once."""
        DropFolderStream(drop, self._at.folder(staging)).start(every).awaitTermination()

    def csv_to_star(self, drop, staging, star, dense_ids=False):
        """Import a folder and load a new star schema that satisfies all constraints."""
        load_star_from_files(
            drop, self._at.folder(staging), self._at.store(star), dense_ids
        )

    def profile(self, source, target, load_date=None):
        """Profile a staging table and write the reports to every target."""
        for sink in self._at.targets(target).values():
            write_profile_reports(self._at.store(source).read(STAGING), sink, load_date)

    def load_star(self, source, star, dense_ids=False):
        """Load a new star schema from a staging table."""
        load_star(
            self._at.store(source).read(STAGING),
            self._at.store(star),
            dense_ids=dense_ids,
        )

    def load_delivery(self, source, star, delivery):
        """Incrementally load a staging table into an existing star schema, one fact row per sale."""
        staged_df = self._at.store(source).read(STAGING)
        store = self._at.store(star)
        if isinstance(store, Database):
            extend_database_star(staged_df, store, delivery, one_fact_each=True)
        else:
            load_delivery(staged_df, store, delivery).show()

    def extend_star(self, source, database, delivery):
        """Incrementally load a staging table into a database star schema, matching sales as load-star does."""
        extend_database_star(
            self._at.store(source).read(STAGING), self._at.database(database), delivery
        )

    def repair_star(self, star, into):
        """Copy a star schema, removing duplicate dimension rows and orphans."""
        repair_warehouse(self._at.store(star), self._at.store(into))

    def export_sales(self, star, into):
        """Export a star schema as a denormalized sales table, partitioned by month."""
        export_sales(self._at.store(star), into)

    def backfill(self, star, into):
        """Copy a batch star schema into the streaming star schema's layout."""
        backfill(self._at.store(star), self._at.store(into))

    def write_histories(self, messages, into):
        """Rebuild the version history of customers, sellers, products and stores from stored messages."""
        write_histories(FolderTopic(self._spark, messages).read(), self._at.store(into))

    def refresh_marts(self, star, target, mart=None, load_date=None):
        """Build the marts from a star schema and write them to every target."""
        marts = [MARTS[name] for name in mart] if mart else PUBLISHED_MARTS
        check_deliveries(
            refresh_marts(
                self._at.store(star), self._at.targets(target), load_date, marts
            )
        )

    def reconcile_marts(self, star, target, load_date=None):
        """Reconcile mart revenue for a load date against the star schema."""
        sales_df = self._at.store(star).read(SALES)
        for name, sink in self._at.targets(target).items():
            checks = reconcile_revenue(
                sales_df, sink, load_date or date.today()
            ).collect()
            if failed := [check.mart for check in checks if not check.passed]:
                raise SystemExit(
                    f"These marts in target {name} don't add up: {', '.join(sorted(failed))}"
                )

    def star_then_marts(self, source, star, target, load_date=None, dense_ids=False):
        """Load a new star schema and, if that succeeds, publish its marts."""
        stores = self._at.store(source), self._at.store(star)
        check_deliveries(
            load_star_and_marts(*stores, self._at.targets(target), load_date, dense_ids)
        )

    def publish(self, drop, topic):
        """Publish the records of a folder's sales files as JSON messages."""
        publish_folder(self._spark, drop, self._at.topic(topic))

    def declare_star(self, database):
        """Create the streaming star schema's tables in a database."""
        declare_star(self._at.database(database))

    def stream_star(self, topic, star, database=None, every=None):
        """Stream a topic into a star schema in a folder, or in a database with its working tables in the folder."""
        messages_df = self._at.topic(topic).stream()
        if database:
            job = DatabaseStarStream(messages_df, star, self._at.database(database))
        else:
            job = StarStream(messages_df, star)
        job.start(every).awaitTermination()

    def stream_strict(self, topic, star, every=None):
        """Stream updates to the dimensions only, rejecting incomplete messages."""
        StrictDimensionStream(self._at.topic(topic).stream(), star).start(
            every
        ).awaitTermination()

    def query(self, name, data, output=None):
        """Run a predefined query over a folder of tables."""
        result_df = QUERIES[name](self._spark, data)
        if output:
            result_df.write.parquet(output)
        else:
            result_df.show(50)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillhouse", description=__doc__, fromfile_prefix_chars="@"
    )
    kwargs = {"action": "append", "type": _pair, "default": [], "metavar": "NAME=VALUE"}
    parser.add_argument("--conf", help="a Spark setting", **kwargs)
    parser.add_argument(
        "--jdbc-option",
        help="an option for JDBC connections, such as user or numPartitions",
        **kwargs,
    )
    parser.add_argument(
        "--table",
        help="a database's own name for a table, like wh_sales=fact_sales",
        **kwargs,
    )
    parser.add_argument(
        "--kafka-option",
        help="an option for Kafka, such as maxOffsetsPerTrigger",
        **kwargs,
    )
    parser.add_argument(
        "--kafka-order",
        help="what orders a Kafka topic",
        choices=KAFKA_ORDERS,
        default="published",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in vars(Jobs).items():
        if not name.startswith("_"):
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=job.__doc__, description=job.__doc__
            )
            subparser.set_defaults(job=job)
            for parameter in list(inspect.signature(job).parameters.values())[1:]:
                flag = "--" + parameter.name.replace("_", "-")
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    flag,
                    required=required,
                    default=argparse.SUPPRESS,
                    **_OPTIONS[parameter.name],
                )

    query = subparsers.choices["query"]
    summaries = [
        f"  {name}\n      {function.__doc__.splitlines()[0]}"
        for name, function in QUERIES.items()
    ]
    query.epilog, query.formatter_class = (
        "\n".join(["queries:", *summaries]),
        argparse.RawDescriptionHelpFormatter,
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    job = options.pop("job")
    spark = build_session(f"tillhouse {job.__name__}", dict(options.pop("conf")))
    resolver_options = [
        dict(options.pop(name)) for name in ("jdbc_option", "table", "kafka_option")
    ]
    resolver = Places(spark, *resolver_options, options.pop("kafka_order"))
    job(Jobs(resolver), **options)
