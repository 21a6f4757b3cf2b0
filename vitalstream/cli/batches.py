"""Subcommands that run batch jobs over a table directory."""

import inspect
from argparse import Namespace
from datetime import date

from pyspark.sql import SparkSession

from vitalstream.batch.backfill import AlertArchive, DateRange
from vitalstream.batch.follow_up import find_dead_tokens, plan_resends
from vitalstream.batch.keyed_relay import LOG_PARTITIONS, relay_keyed_by_device
from vitalstream.batch.log_maintenance import RECENT_DAYS, LogHistory
from vitalstream.catalog import JOBS
from vitalstream.cli.options import (
    DETECTOR_OPTIONS,
    OUTPUT,
    TABLES,
    build_detector,
    command,
    option,
)
from vitalstream.delivery.alerts import RECEIPT_SCHEMA
from vitalstream.sources.tables import HEARTBEAT_RECORDS, SERVICE_OUTAGES, TOKEN_CHANGES
from vitalstream.storage.batch_log import BatchLog
from vitalstream.streaming.push_delivery import LOG_SCHEMA
from vitalstream.training.classifier import (
    MODEL_FAMILIES,
    retrain_and_rescore_log,
    train_and_publish_classifier,
)


@command(
    option("--source", "Parquet path of the retained log", required=True),
    OUTPUT,
    *DETECTOR_OPTIONS,
    option(
        "--first-day",
        "first UTC day to rebuild, as YYYY-MM-DD",
        type=date.fromisoformat,
    ),
    option("--last-day", "last UTC day to rebuild", type=date.fromisoformat),
)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill a date range of the alert table from the retained log without sending alerts."""
    AlertArchive(spark, args.output).backfill(
        HEARTBEAT_RECORDS.read_from(spark, args.source),
        build_detector(spark, args),
        DateRange(args.first_day, args.last_day),
    )


@command(
    TABLES,
    OUTPUT,
    option("--partitions", "number of partitions", type=int, default=LOG_PARTITIONS),
)
def keyed_relay(spark: SparkSession, args: Namespace) -> None:
    """Write captured device messages to a log partitioned by device."""
    relay_keyed_by_device(spark, args.tables, args.output, args.partitions)


@command(
    TABLES,
    OUTPUT,
    option(
        "--family", "kind of classifier", choices=MODEL_FAMILIES, default="logistic"
    ),
    option(
        "--refit-vocabulary",
        "also fit new codes, and rescore the log",
        action="store_true",
    ),
)
def train(spark: SparkSession, args: Namespace) -> None:
    """Train a classifier on the exams and publish it as a model version."""
    job = (
        retrain_and_rescore_log
        if args.refit_vocabulary
        else train_and_publish_classifier
    )
    if job(spark, args.tables, args.output, args.family).isEmpty():
        raise SystemExit(
            "Nothing was published: the training exams need both diagnoses"
        )
    spark.read.parquet(f"{args.output}/holdout_metrics").show()


@command(
    option("--receipts", "folder of the alerts' receipts", required=True),
    TABLES,
    OUTPUT,
)
def resends(spark: SparkSession, args: Namespace) -> None:
    """List the alerts to resend after each notifier outage."""
    receipts = BatchLog(spark, args.receipts, RECEIPT_SCHEMA).read()
    plan_resends(receipts, SERVICE_OUTAGES.read(spark, args.tables)).write.parquet(
        args.output
    )


@command(
    option("--delivery-log", "folder of the delivery log", required=True),
    TABLES,
    OUTPUT,
)
def dead_tokens(spark: SparkSession, args: Namespace) -> None:
    """List the tokens rejected by the gateway, along with their replacements."""
    delivery_log = BatchLog(spark, args.delivery_log, LOG_SCHEMA).read()
    find_dead_tokens(
        delivery_log, TOKEN_CHANGES.read(spark, args.tables)
    ).write.parquet(args.output)


@command(
    option(
        "--source",
        "folder of a log whose detector archives what it has read",
        required=True,
    ),
    OUTPUT,
    *DETECTOR_OPTIONS,
    option(
        "--days", "latest days of which all records stay", type=int, default=RECENT_DAYS
    ),
)
def maintain_log(spark: SparkSession, args: Namespace) -> None:
    """Compact archived log batches by day, expire old records, and print the obsolete folders."""
    log = BatchLog(spark, args.source, HEARTBEAT_RECORDS.schema)
    obsolete_folders = LogHistory(spark, args.output).maintain(
        log, build_detector(spark, args), args.days
    )
    for folder in obsolete_folders:
        print(folder)


@command(
    option("name", "the job; one of %(choices)s", choices=JOBS, metavar="NAME"),
    TABLES,
    option("--output", "folder for the tables or models of a job that keeps any"),
    option(
        "--result",
        "write the result to this new table instead of showing its first rows",
    ),
)
def run(spark: SparkSession, args: Namespace) -> None:
    """Run any job or report by name."""
    job = JOBS[args.name]
    if args.output and "output" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{args.name} takes no --output; use --result to keep what it returns"
        )
    result = (
        job(spark, args.tables, output=args.output)
        if args.output
        else job(spark, args.tables)
    )
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(truncate=40)


COMMANDS = (backfill, keyed_relay, train, resends, dead_tokens, maintain_log, run)
