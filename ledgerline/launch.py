"""Start one job on its live sources: ``python -m ledgerline.launch JOB ...``.

    python -m ledgerline.launch transfer_batch_report --broker kafka:9092 --topic transfers \
        --store mongodb://db:27017 --as-of 2025-06-18 --checkpoint-dir hdfs:///shared/work
    python -m ledgerline.launch live_bank_totals --broker kafka:9092 --topic transfers \
        --store mongodb://db:27017 --checkpoint-dir hdfs:///shared/work --state totals-1
    python -m ledgerline.launch warehouse_migration --jdbc-url jdbc:postgresql://dwh/bank --table transfers \
        --part "hash = 0" --part "hash = 1" --store mongodb://db:27017 --checkpoint-dir hdfs:///shared/work

Without a broker, ``--topic`` names a file or folder of messages in the Kafka
envelope; without a JDBC address, ``--table`` one of Parquet rows; and a store
that is no MongoDB address is a folder.  A job that fails ends the command with
an error.  In a program, :func:`main` uses the active session.
"""

from __future__ import annotations

import argparse
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerline import settings, tables
from ledgerline.plans import jobs
from ledgerline.sources.documents import DocumentStore
from ledgerline.sources.topics import Topic, read_topic_stream
from ledgerline.sources.warehouse import RelationalTable
from ledgerline.streaming import live
from ledgerline.workspace import checkpoint_root, is_directory, new_folder

LIVE_BANK_TOTALS = "live_bank_totals"

# What each job stores.
RESULTS = {
    "transfer_batch_report": (jobs.BANK_VOLUME, jobs.LAST_WEEK_STATS),
    "live_bank_totals": (LIVE_BANK_TOTALS,),
    "channel_segmentation_job": (jobs.CHANNEL_USAGE, jobs.QR_AUDIENCE, jobs.VIRTUAL_CARD_AUDIENCE),
    "warehouse_migration": (jobs.WAREHOUSE_TRANSFERS,),
}


def _topic(spark: SparkSession, args: argparse.Namespace) -> Topic:
    if args.broker:
        return Topic(args.topic, bootstrap_servers=args.broker, options=dict(args.option))
    if is_directory(spark, args.topic):
        return Topic(args.topic, path=args.topic)
    folder, _, file = args.topic.rpartition("/")
    return Topic(args.topic, path=folder or ".", files=file)


def _store(args: argparse.Namespace) -> DocumentStore:
    if not args.store.startswith(("mongodb://", "mongodb+srv://")):
        return DocumentStore(args.store)
    return DocumentStore(format="mongodb", options={"connection.uri": args.store, "database": args.database})


def _table(args: argparse.Namespace) -> RelationalTable:
    if not args.jdbc_url:
        return RelationalTable(os.path.basename(args.table), path=args.table)
    properties = dict(args.option)
    if args.password_variable:
        properties["password"] = os.environ[args.password_variable]
    split = {"predicates": args.part} if args.part else {}
    if args.split_column:
        split = {"partition_column": args.split_column, "lower_bound": args.split_from, "upper_bound": args.split_to, "num_partitions": args.parts}
    return RelationalTable(args.table, jdbc_url=args.jdbc_url, properties=properties, split=split)


def _bank_totals(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the stream until it is stopped, or with ``--until-now`` until every message present is processed."""
    state = f"{checkpoint_root(spark).rstrip('/')}/{args.state}"
    stream = read_topic_stream(
        spark, _topic(spark, args), args.start, f"{state}/start-offsets", max_files_per_trigger=1_000, max_offsets_per_trigger=50_000_000
    )
    live.start_snapshot(
        live.running_bank_totals(stream), _store(args), LIVE_BANK_TOTALS, f"{state}/checkpoint",
        trigger=args.trigger, available_now=args.until_now, state_partitions=spark.sparkContext.defaultParallelism,
    ).awaitTermination()


def _pair(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{text} is not KEY=VALUE")
    return key, value


def _parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--store", required=True, help="MongoDB address, or a folder")
    common.add_argument("--database", default="bank", help="MongoDB database")
    common.add_argument("--checkpoint-dir", help="folder shared by all executors; needed unless a session is active")
    common.add_argument("--option", type=_pair, action="append", default=[], metavar="KEY=VALUE", help="an option for the source's connection")
    messages = argparse.ArgumentParser(add_help=False)
    messages.add_argument("--broker", help="Kafka bootstrap servers")
    messages.add_argument("--topic", required=True, help="topic name, or a path to stored messages")

    parser = argparse.ArgumentParser(prog="python -m ledgerline.launch", description="Start one job on its live sources.")
    commands = parser.add_subparsers(dest="job", required=True)
    report = commands.add_parser("transfer_batch_report", parents=[common, messages], help="money per bank and last week's totals")
    report.add_argument("--as-of", help="reporting date, today in UTC by default")
    report.set_defaults(run=lambda spark, args: jobs.transfer_batch_report(spark, _topic(spark, args), _store(args), args.as_of))
    segmentation = commands.add_parser("channel_segmentation_job", parents=[common, messages], help="channel usage and campaign audiences")
    segmentation.set_defaults(run=lambda spark, args: jobs.channel_segmentation(spark, _topic(spark, args), _store(args)))
    totals = commands.add_parser("live_bank_totals", parents=[common, messages], help="running totals per bank")
    totals.add_argument("--state", required=True, help="name of the stream's folder below the checkpoint folder; the same name resumes it")
    totals.add_argument("--start", choices=["earliest", "latest"], default="earliest", help="where a new stream begins")
    totals.add_argument("--trigger", help="time between updates")
    totals.add_argument("--until-now", action="store_true", help="end once every message present is processed")
    totals.set_defaults(run=_bank_totals)
    migration = commands.add_parser("warehouse_migration", parents=[common], help="copy the relational transfer table")
    migration.add_argument("--table", required=True, help="table name, or a path to Parquet rows")
    migration.add_argument("--jdbc-url")
    migration.add_argument("--password-variable", help="environment variable that holds the database password")
    migration.add_argument("--part", action="append", help="SQL condition of one part of the read; all parts together cover every row once")
    migration.add_argument("--split-column", help="numeric or date column to split the read on")
    migration.add_argument("--split-from")
    migration.add_argument("--split-to")
    migration.add_argument("--parts", type=int, default=8)
    migration.set_defaults(run=lambda spark, args: jobs.warehouse_migration(spark, _table(args), _store(args)))
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job as its command line says; any failure is raised."""
    parser = _parser()
    args = parser.parse_args(arguments)
    active = SparkSession.getActiveSession()
    if active is None and not args.checkpoint_dir:
        parser.error("--checkpoint-dir is needed to start a session")
    spark = active or settings.configure(SparkSession.builder.appName(f"ledgerline-{args.job}"), args.checkpoint_dir).getOrCreate()
    try:
        args.run(spark, args)
    finally:
        if active is None:
            spark.stop()


def jobs_from_command_line(spark: SparkSession, folder: str, as_of: str = "2025-06-18") -> DataFrame:
    """Start all four jobs by their commands over the tables of ``folder``; rows of every result that they stored."""
    work = new_folder(spark, "launched-jobs")
    path = lambda name: tables.table_path(folder, name)
    sources = {
        "transfer_batch_report": ["--topic", path("transfer_messages"), "--as-of", as_of],
        "live_bank_totals": ["--topic", path("transfer_messages"), "--until-now", "--state", os.path.basename(work)],
        "channel_segmentation_job": ["--topic", path("payment_messages")],
        "warehouse_migration": ["--table", path("dwh_transfers")],
    }
    counts = []
    for job, source in sources.items():
        main([job, "--store", f"{work}/{job}", *source])
        store = DocumentStore(f"{work}/{job}")
        counts += [(job, result, store.read(spark, result).count()) for result in RESULTS[job]]
    return spark.createDataFrame(counts, "job string, result string, row_count long")


if __name__ == "__main__":
    main()
