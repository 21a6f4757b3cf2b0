"""Subcommands that run a streaming query until it is stopped or has processed all available data."""

import dataclasses
from argparse import Namespace
from collections.abc import Callable
from contextlib import ExitStack
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vitalstream.batch.daily_summary import DailySummary
from vitalstream.cli.options import (
    CHECKPOINT,
    DETECTOR_OPTIONS,
    OUTPUT,
    REQUIRED_CHECKPOINT,
    TABLES,
    Command,
    build_detector,
    command,
    option,
    stream_options,
)
from vitalstream.delivery.alerts import POST_POLICY, Outbox
from vitalstream.delivery.clients import ClientFactory, HttpClient
from vitalstream.functions.time import DAY
from vitalstream.models.linear import (
    CANDIDATE_MODEL,
    load_stored_model,
    load_stored_models,
)
from vitalstream.models.vocabulary import Vocabulary
from vitalstream.operators.relay import DEVICE_TOPIC, LOG_TOPIC
from vitalstream.plans.detector import Detector
from vitalstream.plans.notifier import notify as push_messages
from vitalstream.sources.kafka import KafkaTopic
from vitalstream.sources.log import read_records
from vitalstream.sources.progress import FileSourceProgress
from vitalstream.sources.tables import (
    ALERT_REQUESTS,
    CLINIC_EXAMS,
    DEVICE_MESSAGES,
    HEARTBEAT_RECORDS,
    PHONE_MESSAGES,
    Table,
)
from vitalstream.storage.batch_log import BatchLog
from vitalstream.streaming.archive import ARCHIVE_TRIGGER, start_archive
from vitalstream.streaming.bridge import Bridge
from vitalstream.streaming.chain import StreamingPipeline
from vitalstream.streaming.cooldown import Cooldown
from vitalstream.streaming.delivery_match import (
    DeliveryMatchJob,
    union_requests_and_pushes,
)
from vitalstream.streaming.detection import DetectionJob
from vitalstream.streaming.escalations import EscalationJob
from vitalstream.streaming.gap_filling import GapFillingJob
from vitalstream.streaming.lag import LagMonitor
from vitalstream.streaming.latest import LatestAlertsJob, LatestReadingsJob
from vitalstream.streaming.monitor import start_monitor
from vitalstream.streaming.notifier import NotifierJob
from vitalstream.streaming.phones import PhoneNotificationJob
from vitalstream.streaming.posting import OutboxDispatcher
from vitalstream.streaming.push_delivery import PushDeliveryJob
from vitalstream.streaming.redeliveries import RedeliveryFilterJob
from vitalstream.streaming.rollout import RolloutSchedule, start_rollout
from vitalstream.streaming.runner import (
    AVAILABLE_NOW,
    AS_FAST_AS_POSSIBLE,
    StreamJob,
    await_any_termination,
)
from vitalstream.streaming.sessions import DeviceSessionJob
from vitalstream.streaming.shadow import ShadowModelJob
from vitalstream.streaming.silences import SilenceDetectionJob
from vitalstream.streaming.surges import FleetSurgeJob
from vitalstream.streaming.windows import SlidingWindowJob
from vitalstream.training.online import OnlineTrainingJob

LOG_SOURCE_HELP = "the log: a Parquet path, or kafka://host:port/topic"
LOG_SOURCE_OPTIONS = stream_options(LOG_SOURCE_HELP)
BROKER_SOURCE_OPTIONS = stream_options("Parquet path where device messages land")
REQUEST_SOURCE_OPTIONS = stream_options("Parquet path where alert requests land")
OUTPUT_OPTIONS = (OUTPUT, CHECKPOINT)
TOPIC = option(
    "--device-topic", "the topic on which devices publish", default=DEVICE_TOPIC
)
PERIOD = option(
    "--period-seconds",
    "length of the periods by which past rows are stored and compacted",
    type=int,
    default=DAY,
)
KEEP_NORMAL = option(
    "--keep-normal", "also store negative predictions", action="store_true"
)
CONSUME = option(
    "--consume",
    "be the only follower of another job's output, and archive its batches when they are done",
    action="store_true",
)
GATEWAY_OPTIONS = (
    option("--gateway-url", "post each push message here as JSON"),
    option(
        "--client",
        "module:callable that opens your own gateway client",
        type=resolve_name,
    ),
)


def _read_log_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_records(spark, args.source, args.max_intake)


def _read_table_stream(table: Table, spark: SparkSession, args: Namespace) -> DataFrame:
    return table.stream_from(spark, args.source, args.max_intake)


def _run_stream(job: StreamJob, stream_df: DataFrame, args: Namespace) -> None:
    job.start(stream_df, args.checkpoint, args.trigger).awaitTermination()


def _start_stage(
    job: StreamJob,
    table: Table,
    args: Namespace,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Start a live pipeline stage. With ``--consume``, processed source batches are archived."""
    if not args.consume:
        is_log = table is HEARTBEAT_RECORDS
        stream_df = (
            _read_log_stream(job.spark, args)
            if is_log
            else _read_table_stream(table, job.spark, args)
        )
        return job.start(transform(stream_df), args.checkpoint, args.trigger)
    if args.max_intake or KafkaTopic.parse(args.source):
        raise SystemExit("--consume works on a folder, and without --max-intake")
    source = BatchLog(job.spark, args.source, table.schema)
    return job.consume(
        source, transform(source.stream()), args.checkpoint, args.trigger
    )


def _get_client_factory(args: Namespace) -> ClientFactory | None:
    return args.client or (
        HttpClient.factory(args.gateway_url) if args.gateway_url else None
    )


@command(
    *BROKER_SOURCE_OPTIONS,
    *OUTPUT_OPTIONS,
    TOPIC,
    option("--target", f"{LOG_SOURCE_HELP}; by default the folder 'log' in the output"),
    option(
        "--log-topic", "the topic named in a folder log's records", default=LOG_TOPIC
    ),
    option(
        "--device-partitions",
        "key records by device, over this many partitions",
        type=int,
    ),
    CONSUME,
)
def bridge(spark: SparkSession, args: Namespace) -> None:
    """Forward device messages to the log."""
    target = None
    if args.target:
        target = KafkaTopic.parse(args.target)
        target = target or BatchLog(spark, args.target, HEARTBEAT_RECORDS.schema)
    job = Bridge(
        spark,
        args.output,
        target,
        args.device_topic,
        args.log_topic,
        args.device_partitions,
    )
    _start_stage(job, DEVICE_MESSAGES, args).awaitTermination()


@command(
    *LOG_SOURCE_OPTIONS,
    *OUTPUT_OPTIONS,
    *DETECTOR_OPTIONS,
    option("--notifier-url", "post the outbox's alerts here, in a stream of their own"),
    option(
        "--post-delays",
        "seconds after its reading at which an alert is tried",
        nargs="+",
        type=float,
        default=POST_POLICY.delays,
    ),
    KEEP_NORMAL,
    CONSUME,
    option(
        "--record-lag",
        "keep backlog and batch times in the table 'lag'",
        action="store_true",
    ),
)
def detect(spark: SparkSession, args: Namespace) -> None:
    """Score the readings in the log and raise alerts."""
    client_factory = (
        HttpClient.factory(args.notifier_url) if args.notifier_url else None
    )
    outbox = Outbox(spark, f"{args.output}/outbox")
    job = DetectionJob(
        spark, args.output, build_detector(spark, args), outbox, args.keep_normal
    )

    def start_dispatcher() -> StreamingQuery:
        policy = dataclasses.replace(POST_POLICY, delays=args.post_delays)
        dispatcher = OutboxDispatcher(
            spark, f"{args.output}/posting", client_factory, policy
        )
        return dispatcher.consume(outbox.requests, trigger=args.trigger)

    with ExitStack() as stack:
        dispatch_queries = (
            [start_dispatcher()]
            if client_factory and args.trigger != AVAILABLE_NOW
            else []
        )
        for dispatch_query in dispatch_queries:
            stack.callback(dispatch_query.stop)
        query = _start_stage(job, HEARTBEAT_RECORDS, args)
        stack.callback(query.stop)
        if args.record_lag:
            _build_lag_monitor(spark, args).follow(query, dispatch_queries)
        await_any_termination([query, *dispatch_queries])
    if client_factory and not dispatch_queries:
        start_dispatcher()


def _build_lag_monitor(spark: SparkSession, args: Namespace) -> LagMonitor:
    if KafkaTopic.parse(args.source):
        return LagMonitor(spark, f"{args.output}/lag")
    progress = FileSourceProgress(
        spark, args.source, args.checkpoint or f"{args.output}/checkpoint"
    )
    return LagMonitor(spark, f"{args.output}/lag", progress)


@command(
    *stream_options(LOG_SOURCE_HELP, AS_FAST_AS_POSSIBLE),
    REQUIRED_CHECKPOINT,
    option("--output", "append to this table instead of the console"),
)
def monitor(spark: SparkSession, args: Namespace) -> None:
    """Show the vitals of every record in the log."""
    start_monitor(
        _read_log_stream(spark, args), args.checkpoint, args.output, args.trigger
    ).awaitTermination()


@command(*REQUEST_SOURCE_OPTIONS, *OUTPUT_OPTIONS, CONSUME)
def notify(spark: SparkSession, args: Namespace) -> None:
    """Validate alert requests and write a push message for each valid one."""
    _start_stage(
        NotifierJob(spark, args.output), ALERT_REQUESTS, args
    ).awaitTermination()


@command(*REQUEST_SOURCE_OPTIONS, *OUTPUT_OPTIONS, *GATEWAY_OPTIONS, CONSUME)
def push(spark: SparkSession, args: Namespace) -> None:
    """Send a push message for each valid alert request, and log the deliveries."""
    if not (client_factory := _get_client_factory(args)):
        raise SystemExit("Give either --gateway-url or --client")
    job = PushDeliveryJob(spark, args.output, client_factory)
    _start_stage(job, ALERT_REQUESTS, args, push_messages).awaitTermination()


@command(
    *BROKER_SOURCE_OPTIONS,
    OUTPUT,
    *DETECTOR_OPTIONS,
    *GATEWAY_OPTIONS,
    KEEP_NORMAL,
    option(
        "--keep-batches",
        "archive nothing, for other streams to follow",
        action="store_true",
    ),
)
def chain(spark: SparkSession, args: Namespace) -> None:
    """Run the bridge, detector and notifier together, sending pushes if a gateway is configured."""
    client_factory = _get_client_factory(args)
    pipeline = StreamingPipeline(
        spark,
        args.output,
        build_detector(spark, args),
        sending=(
            PushDeliveryJob(spark, f"{args.output}/sending", client_factory)
            if client_factory
            else None
        ),
        keep_normal=args.keep_normal,
        keep_batches=args.keep_batches,
    )
    pipeline.run(_read_table_stream(DEVICE_MESSAGES, spark, args), args.trigger)


@command(*stream_options(LOG_SOURCE_HELP, ARCHIVE_TRIGGER), OUTPUT, REQUIRED_CHECKPOINT)
def archive(spark: SparkSession, args: Namespace) -> None:
    """Archive the log to a Parquet table for the batch jobs."""
    start_archive(
        _read_log_stream(spark, args), args.output, args.checkpoint, args.trigger
    ).awaitTermination()


@command(*BROKER_SOURCE_OPTIONS, *OUTPUT_OPTIONS, TOPIC, PERIOD)
def redeliveries(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate device messages redelivered by the broker."""
    job = RedeliveryFilterJob(
        spark, args.output, args.device_topic, args.period_seconds
    )
    _run_stream(job, _read_table_stream(DEVICE_MESSAGES, spark, args), args)


@command(
    *stream_options("Parquet path where phone messages land"), *OUTPUT_OPTIONS, PERIOD
)
def phones(spark: SparkSession, args: Namespace) -> None:
    """Track the notifications displayed on phones."""
    job = PhoneNotificationJob(spark, args.output, args.period_seconds)
    _run_stream(job, _read_table_stream(PHONE_MESSAGES, spark, args), args)


@command(
    *REQUEST_SOURCE_OPTIONS,
    *OUTPUT_OPTIONS,
    PERIOD,
    option("--phone-messages", "Parquet path where phone messages land", required=True),
)
def delivery_match(spark: SparkSession, args: Namespace) -> None:
    """Track whether each alert request was delivered to its phone."""
    messages = PHONE_MESSAGES.stream_from(spark, args.phone_messages, args.max_intake)
    events = union_requests_and_pushes(
        _read_table_stream(ALERT_REQUESTS, spark, args), messages
    )
    _run_stream(DeliveryMatchJob(spark, args.output, args.period_seconds), events, args)


@command(*LOG_SOURCE_OPTIONS, *OUTPUT_OPTIONS)
def latest_readings(spark: SparkSession, args: Namespace) -> None:
    """Upsert the latest vitals for each device."""
    _run_stream(
        LatestReadingsJob(spark, args.output), _read_log_stream(spark, args), args
    )


@command(*LOG_SOURCE_OPTIONS, OUTPUT, REQUIRED_CHECKPOINT, TABLES)
def rollout(spark: SparkSession, args: Namespace) -> None:
    """Score each reading with the model scheduled for its timestamp."""
    vocabulary = Vocabulary.in_use(spark, args.tables)
    schedule = RolloutSchedule(load_stored_models(spark, args.tables))
    start_rollout(
        _read_log_stream(spark, args),
        vocabulary,
        schedule,
        args.output,
        args.checkpoint,
        args.trigger,
    ).awaitTermination()


@command(
    *LOG_SOURCE_OPTIONS,
    *OUTPUT_OPTIONS,
    TABLES,
    option("--candidate", "name of the model on trial", default=CANDIDATE_MODEL),
)
def shadow(spark: SparkSession, args: Namespace) -> None:
    """Run a candidate model in shadow mode and record where it disagrees with the deployed one."""
    candidate = load_stored_model(spark, args.tables, args.candidate)
    job = ShadowModelJob(
        spark, args.output, Detector.stored(spark, args.tables), candidate
    )
    _run_stream(job, _read_log_stream(spark, args), args)


@command(
    *stream_options("Parquet path where exams land", "1 minute"),
    *OUTPUT_OPTIONS,
    TABLES,
)
def learn(spark: SparkSession, args: Namespace) -> None:
    """Update a classifier as diagnosed exams arrive."""
    job = OnlineTrainingJob(spark, args.output, Vocabulary.in_use(spark, args.tables))
    _run_stream(job, _read_table_stream(CLINIC_EXAMS, spark, args), args)


def _build_scoring_command(
    name: str,
    job_factory: Callable[[SparkSession, str, Detector], StreamJob],
    summary: str,
) -> Command:
    """Build the subcommand for a job that needs only the log and a detector."""

    def run(spark: SparkSession, args: Namespace) -> None:
        _run_stream(
            job_factory(spark, args.output, build_detector(spark, args)),
            _read_log_stream(spark, args),
            args,
        )

    return Command(
        name, summary, (*LOG_SOURCE_OPTIONS, *OUTPUT_OPTIONS, *DETECTOR_OPTIONS), run
    )


COMMANDS = (
    bridge,
    detect,
    monitor,
    notify,
    push,
    chain,
    archive,
    redeliveries,
    phones,
    delivery_match,
    latest_readings,
    _build_scoring_command(
        "latest-alerts", LatestAlertsJob, "Keep each device's newest alert."
    ),
    _build_scoring_command(
        "windows", SlidingWindowJob, "Keep rolling one-minute vitals for each device."
    ),
    _build_scoring_command(
        "sessions", DeviceSessionJob, "Keep each device's wearing sessions."
    ),
    _build_scoring_command(
        "cooldown", Cooldown, "Let through one alert a minute for each device."
    ),
    _build_scoring_command(
        "escalations", EscalationJob, "Escalate three alerts in five readings."
    ),
    _build_scoring_command(
        "silences", SilenceDetectionJob, "Find devices that fall silent after an alert."
    ),
    _build_scoring_command(
        "fill-gaps", GapFillingJob, "Score incomplete readings by filling their gaps."
    ),
    _build_scoring_command(
        "surges", FleetSurgeJob, "Watch the hourly share of devices that alert."
    ),
    _build_scoring_command(
        "daily-summary", DailySummary, "Keep a summary of each device's day."
    ),
    rollout,
    shadow,
    learn,
)
