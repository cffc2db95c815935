"""Phrase analytics for star-rated app reviews. Paths may be on any file system that Spark can reach."""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from starphrase.operators.stop_words import (
    default_stop_lists,
    global_stop_words,
    per_app_stop_words,
)
from starphrase.plans import end_to_end, ingest, reports
from starphrase.plans.catalog import QUERIES
from starphrase.plans.streams import FEED_JOBS
from starphrase.sources.filesystem import batched_listing
from starphrase.sources.tables import SCHEMAS, Tables, read_table, replace_table
from starphrase.stores.monthly_counts import MonthlyCountStore
from starphrase.stores.phrase_counts import PhraseCountStore
from starphrase.stores.reviews import ReviewStore
from starphrase.streaming.ingest import ExportIngestion
from starphrase.streaming.sources import (
    FILES_PER_BATCH,
    read_export_stream,
    read_feed_stream,
)

SHOWN_ROWS = 50
# The apps that are watched unless others are named, best first.
DEFAULT_WATCHLIST = (
    "Facebook",
    "Candy Crush Saga",
    "Dropbox",
    "WhatsApp",
    "Microsoft Word",
    "Spotify",
)
# Let Spark remove its checkpoints once they are out of use.
SESSION_SETTINGS = {"spark.cleaner.referenceTracking.cleanCheckpoints": "true"}
OPTIONS = {
    "--exports": {
        "required": True,
        "help": "folder of CSV exports, one file per app and upload",
    },
    "--dataset": {"required": True, "help": "Parquet dataset of reviews"},
    "--data": {
        "required": True,
        "help": "folder that holds the tables as <name>.parquet",
    },
    "--feed": {"required": True, "help": "Parquet files of fetched reviews"},
    "--report": {"required": True, "help": "a saved CSV report"},
    "--output": {"required": True, "help": "folder to write to"},
    "--rejects": {
        "help": "where to list the files that are set aside (default: beside the output)"
    },
    "--target-rows": {
        "type": int,
        "default": ingest.TARGET_ROWS,
        "help": "repeat past this many rows; 0 for never",
    },
    "--infer-schema": {
        "action": "store_true",
        "help": "accept any header with content and score; infer other types",
    },
    "--stop-words": {
        "help": "Parquet table of word and list_name (default: the built-in lists)"
    },
    "--load": {"help": "Parquet dataset of reviews to fill a new store with"},
    "--save": {
        "help": "store the result here as Parquet instead of printing its first rows"
    },
    "--interval": {
        "help": "how often to look for files, such as '1 minute' (default: work off what is there)"
    },
    "--files-per-batch": {
        "type": int,
        "default": FILES_PER_BATCH,
        "help": "most files in one micro-batch",
    },
}

Command = Callable[[SparkSession, Namespace], DataFrame | None]

log = logging.getLogger(__name__)


def prepare(spark: SparkSession, args: Namespace) -> None:
    """Load CSV exports into a Parquet dataset, repeating the records for a load test."""
    rejects = args.rejects or f"{args.output.rstrip('/')}_rejected_files"
    ingest.prepare_dataset(
        spark,
        args.exports,
        args.output,
        rejects,
        args.target_rows,
        **_get_load_options(args),
    )


def validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check CSV exports, and quarantine what would corrupt the dataset."""
    return ingest.validate_exports(spark, args.exports, args.output)


def global_report(spark: SparkSession, args: Namespace) -> None:
    """Write the CSV report of the top phrases across all apps, and the timings of its stages."""
    reports.write_global_report(
        spark,
        args.dataset,
        args.output,
        global_stop_words(_load_stop_lists(spark, args)),
    )


def app_report(spark: SparkSession, args: Namespace) -> None:
    """Write the CSV report of the top phrases of every app and rating."""
    reports.write_app_report(
        spark,
        args.dataset,
        args.output,
        per_app_stop_words(_load_stop_lists(spark, args)),
    )


def sentiment_drivers(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the pain points and success factors in a saved global report."""
    return reports.diverging_list_of(spark, args.report).orderBy("position")


def drilldown(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the top complaints and praises of watched apps in a saved per-app report."""
    return reports.drill_down_into(spark, args.report, _watchlist(spark, args)).orderBy(
        "priority", "rating", "rank"
    )


def run_all(spark: SparkSession, args: Namespace) -> None:
    """Go from CSV exports to all four reports, skipping the stages that an earlier run finished."""
    lists = _load_stop_lists(spark, args), _watchlist(spark, args)
    end_to_end.run_all_stages(
        spark, args.exports, args.output, *lists, **_get_load_options(args)
    )


def update(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge fetched reviews into a stored table, and show what it then holds."""
    if args.store == "reviews":
        store = ReviewStore(spark, args.output)
    else:
        kind = PhraseCountStore if args.store == "phrase-counts" else MonthlyCountStore
        store = kind(
            spark, args.output, global_stop_words(_load_stop_lists(spark, args))
        )
    if args.load:
        store.load(read_table(spark, "reviews", args.load))
    store.merge(read_table(spark, "review_feed", args.feed))
    return store.read()


def watch_exports(spark: SparkSession, args: Namespace) -> None:
    """Append CSV exports to a Parquet dataset as they land."""
    source = read_export_stream(spark, args.exports, args.files_per_batch)
    ExportIngestion(spark, args.output, args.exports).start(
        source, args.interval
    ).awaitTermination()


def watch_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Start or resume a streaming job on the feed, and show its result when it ends."""
    job = FEED_JOBS[args.job](Tables(spark, args.data), args.output)
    job.start(
        read_feed_stream(spark, args.feed, args.files_per_batch), args.interval
    ).awaitTermination()
    return job.result()


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query on a folder of tables."""
    return QUERIES[args.name](spark, args.data)


def build_parser() -> ArgumentParser:
    """The parser of the command line. Each command is named and described by its function."""
    parser = ArgumentParser(prog="starphrase", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(run: Command, *options: str) -> ArgumentParser:
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for option in options:
            command.add_argument(option, **OPTIONS[option])
        return command

    add(
        prepare, "--exports", "--output", "--rejects", "--target-rows", "--infer-schema"
    )
    add(validate, "--exports", "--output", "--save")
    add(global_report, "--dataset", "--output", "--stop-words")
    add(app_report, "--dataset", "--output", "--stop-words")
    add(sentiment_drivers, "--report", "--save")
    whole_chain = add(
        run_all, "--exports", "--output", "--stop-words", "--infer-schema"
    )
    for command in (add(drilldown, "--report", "--save"), whole_chain):
        command.set_defaults(watch=DEFAULT_WATCHLIST)
        watched = command.add_mutually_exclusive_group()
        watched.add_argument(
            "--watch",
            nargs="+",
            metavar="PATTERN",
            help="pieces of app names, best first",
        )
        watched.add_argument(
            "--watchlist", help="Parquet table of priority and pattern"
        )
    stores = ("reviews", "phrase-counts", "monthly-counts")
    add(update, "--feed", "--output", "--load", "--stop-words", "--save").add_argument(
        "store", choices=stores
    )
    add(watch_exports, "--exports", "--output", "--interval", "--files-per-batch")
    streams = add(
        watch_feed,
        "--feed",
        "--data",
        "--output",
        "--interval",
        "--files-per-batch",
        "--save",
    )
    streams.add_argument("job", choices=FEED_JOBS)

    queries = add(query, "--data", "--save")
    queries.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    queries.formatter_class = argparse.RawDescriptionHelpFormatter
    queries.epilog = "\n".join(
        f"{name:27}{inspect.getdoc(function)}" for name, function in QUERIES.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status. The master and all sizing are left to ``spark-submit``."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"starphrase {args.run.__name__}")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )
    try:
        with batched_listing(spark):
            result = args.run(spark, args)
        if result is not None and args.save:
            replace_table(result, args.save)
        elif result is not None:
            result.show(SHOWN_ROWS, truncate=80)
    except (FileNotFoundError, FileExistsError, AnalysisException, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0


def _get_load_options(args: Namespace) -> dict[str, bool]:
    return {"any_layout": args.infer_schema, "require_files": True}


def _load_stop_lists(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        read_table(spark, "stop_words", args.stop_words)
        if args.stop_words
        else default_stop_lists(spark)
    )


def _watchlist(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.watchlist:
        return read_table(spark, "watchlist", args.watchlist)
    entries = pa.table(
        {"priority": range(1, len(args.watch) + 1), "pattern": args.watch}
    )
    return spark.createDataFrame(entries, SCHEMAS["watchlist"])
