"""Stub client for dry runs that simulates a service from its outage records."""

import bisect
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from vitalstream.delivery.clients import (
    UNAVAILABLE,
    UNREGISTERED,
    SendResult,
    ClientFactory,
    Message,
)
from vitalstream.delivery.outages import TimeInterval, collect_downtime_intervals


class StubClient:
    """Rejects requests made during an outage and messages whose ``is_registered`` is false.

    Never opens a connection or blocks.
    """

    def __init__(self, downtime_intervals: Sequence[TimeInterval]):
        self._down = downtime_intervals

    def send(self, message: Message, at_micros: int, timeout: float) -> SendResult:
        num_started = bisect.bisect_right(
            self._down, at_micros, key=lambda interval: interval[0]
        )
        if num_started and at_micros < self._down[num_started - 1][1]:
            return SendResult(UNAVAILABLE)
        if not message.get("is_registered", True):
            return SendResult(UNREGISTERED)
        return SendResult(reply_id=f"stand-in/{message['message_key']}")

    def close(self) -> None:
        pass


def make_stub_client_factory(service: str, outages_df: DataFrame) -> ClientFactory:
    """Return a factory for stub clients that replay the given service's outages."""
    return partial(StubClient, collect_downtime_intervals(service, outages_df))
