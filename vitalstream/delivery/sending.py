"""Send messages from executors with bounded retries, returning one result row per message."""

import threading
import time
from collections import defaultdict
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, closing
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, desc, lit, nullif, pmod
from pyspark.sql.pandas.types import from_arrow_schema

from vitalstream.delivery.clients import UNAVAILABLE, SendResult, ClientFactory, Message
from vitalstream.functions.literals import typed_literal
from vitalstream.functions.time import MICROS_PER_SECOND, current_time_micros
from vitalstream.session import register_pickle_by_value

MESSAGE_SCHEMA = (
    "source_id BIGINT, message_key STRING, token STRING, body STRING, due_at TIMESTAMP"
)

_RESULT_SCHEMA = pa.schema(
    {
        "source_id": pa.int64(),
        "message_key": pa.string(),
        "token": pa.string(),
        "body": pa.string(),
        "due_micros": pa.int64(),
        "attempts": pa.int32(),
        "ok": pa.bool_(),
        "called_micros": pa.int64(),
        "error_code": pa.string(),
        "reply_id": pa.string(),
        "retry_micros": pa.int64(),
    }
)


@dataclass(frozen=True)
class SendPolicy:
    """Retry, ordering and concurrency settings for message delivery.

    ``delays`` is the attempt schedule, in seconds after a message's due time. Only ``UNAVAILABLE``
    errors are retried. Tasks never sleep: a message whose next attempt is in the future is
    deferred, as are a token's remaining messages once it exceeds its ``turn_seconds`` time budget.
    With ``dry_run``, all attempts run immediately, using their scheduled timestamps.

    With ``in_order``, each token's messages are sent sequentially, ordered by due time.
    Each of the ``tasks`` (one per core by default) processes ``connections`` tokens concurrently.
    """

    delays: Sequence[float] = (0,)
    timeout: float = 5.0
    dry_run: bool = False
    in_order: bool = True
    turn_seconds: float | None = None
    tasks: int | None = None
    connections: int = 8

    @property
    def defers(self) -> bool:
        """Whether messages can be deferred to a later run."""
        return not self.dry_run and (any(self.delays) or self.turn_seconds is not None)


def deliver(
    messages_df: DataFrame, open_client: ClientFactory, policy: SendPolicy
) -> DataFrame:
    """Send messages and return one result row for each. Send errors do not fail the job.

    Each message needs the ``source_id`` of its source row, a ``message_key`` that is stable across
    runs, a ``token``, a ``body`` and a ``due_at`` timestamp. Extra columns are passed to the client.
    Rows with a non-null ``retry_at`` were deferred; resubmit them with ``retry_at`` and ``attempts``.

    Every evaluation of the result sends the messages again, so write it once and read it back.
    Spark retries lost tasks, so delivery is at-least-once.
    """
    register_pickle_by_value()

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ExitStack() as exit_stack, ThreadPoolExecutor(policy.connections) as pool:
            sender = _Sender(open_client, policy, exit_stack)
            for batch in batches:
                queues = defaultdict(list)
                for message in batch.to_pylist():
                    queues[sender.queue_of(message)].append(message)
                results = [
                    row
                    for rows in pool.map(sender.serve, queues.values())
                    for row in rows
                ]
                yield pa.RecordBatch.from_pylist(results, _RESULT_SCHEMA)

    if "retry_at" not in messages_df.columns:
        messages_df = messages_df.selectExpr(
            "*", "0 AS attempts", "timestamp(NULL) AS retry_at"
        )
    micros_df = messages_df.selectExpr(
        "* EXCEPT (due_at, retry_at)",
        *(f"unix_micros({name}_at) AS {name}_micros" for name in ("due", "retry")),
    )
    time_prefixes = ("due", "called", "retry")
    results_df = _repartition_messages(micros_df, policy).mapInArrow(
        send_partition, from_arrow_schema(_RESULT_SCHEMA)
    )
    return results_df.selectExpr(
        f"* EXCEPT ({', '.join(f'{name}_micros' for name in time_prefixes)})",
        *(f"timestamp_micros({name}_micros) AS {name}_at" for name in time_prefixes),
    )


def _repartition_messages(messages_df: DataFrame, policy: SendPolicy) -> DataFrame:
    """Repartition messages with an explicit count so Spark does not coalesce small partitions.

    For ordered delivery, a hot token (more than one task's share of messages) gets its own partition.
    """
    num_tasks = policy.tasks or messages_df.sparkSession.sparkContext.defaultParallelism
    if not policy.in_order:
        return messages_df.repartition(num_tasks, "source_id")
    top_counts = (
        messages_df.rollup("token").count().orderBy(desc("count")).take(num_tasks + 1)
    )
    hot_tokens = [
        token
        for token, count in top_counts
        if token and count * num_tasks > top_counts[0]["count"]
    ]
    hot_position = nullif(
        array_position(typed_literal(hot_tokens, "ARRAY<STRING>"), col("token")), lit(0)
    )
    partition_id = coalesce(
        hot_position - 1, len(hot_tokens) + pmod(F.hash("token"), lit(num_tasks))
    )
    partitioned_df = messages_df.repartitionById(
        len(hot_tokens) + num_tasks, partition_id.cast("int")
    )
    return partitioned_df.sortWithinPartitions("due_micros", "source_id")


class _Sender:
    """Processes the message queues of one task, lazily opening one client per thread."""

    def __init__(
        self, open_client: ClientFactory, policy: SendPolicy, exit_stack: ExitStack
    ):
        self._open_client = open_client
        self._policy = policy
        self._clients = exit_stack
        self._thread = threading.local()
        self._turn_starts: dict[str | int, float] = {}
        self._held_until: dict[str | int, int] = {}

    def queue_of(self, message: Message) -> str | int:
        return message["token" if self._policy.in_order else "source_id"]

    def serve(self, messages: list[Message]) -> list[dict]:
        return [self._send(message) for message in messages]

    def _send(self, message: Message) -> dict:
        policy = self._policy
        queue_key = self.queue_of(message)
        attempts = message["attempts"] or 0
        scheduled_micros = message["retry_micros"]
        while True:
            delay_micros = int(
                policy.delays[min(attempts, len(policy.delays) - 1)] * MICROS_PER_SECOND
            )
            now_micros = (
                message["due_micros"] + delay_micros
                if policy.dry_run
                else current_time_micros()
            )
            # Treat a future-dated message as due now.
            scheduled_micros = (
                scheduled_micros
                or min(message["due_micros"], now_micros) + delay_micros
            )
            if policy.defers and (
                scheduled_micros > now_micros
                or queue_key in self._held_until
                or self._had_turn(queue_key)
            ):
                retry_micros = self._held_until[queue_key] = max(
                    scheduled_micros, self._held_until.get(queue_key, now_micros)
                )
                return {**message, "attempts": attempts, "retry_micros": retry_micros}

            result = self._call(message, now_micros)
            attempts = attempts + 1
            scheduled_micros = None
            if result.error_code != UNAVAILABLE or attempts >= len(policy.delays):
                outcome = {
                    "ok": result.error_code is None,
                    "called_micros": now_micros,
                    **vars(result),
                }
                return {
                    **message,
                    **outcome,
                    "attempts": attempts,
                    "retry_micros": None,
                }

    def _had_turn(self, queue_key: str | int) -> bool:
        now = time.monotonic()
        budget_seconds = self._policy.turn_seconds
        return (
            budget_seconds is not None
            and now - self._turn_starts.setdefault(queue_key, now) > budget_seconds
        )

    def _call(self, message: Message, at_micros: int) -> SendResult:
        if not hasattr(self._thread, "client"):
            self._thread.client = self._clients.enter_context(
                closing(self._open_client())
            )
        try:
            return self._thread.client.send(message, at_micros, self._policy.timeout)
        except OSError:
            return SendResult(UNAVAILABLE)
        except Exception as error:
            return SendResult(type(error).__name__)
