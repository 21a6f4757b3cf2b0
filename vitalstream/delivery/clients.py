"""Clients for external services. Each task opens several, and each is used by a single thread."""

import http.client
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any, Protocol
from urllib.parse import urlsplit

UNAVAILABLE = "unavailable"
UNREGISTERED = "unregistered"

_UNREGISTERED_TOKEN_PATTERN = re.compile(
    r"unregistered|not[ _-]?registered", re.IGNORECASE
)

# One row to send, with at least ``message_key``, ``token`` and ``body``.
Message = Mapping[str, Any]


@dataclass(frozen=True)
class SendResult:
    """Outcome of a request: an error code, or success with an optional service-assigned ID."""

    error_code: str | None = None
    reply_id: str | None = None


class Client(Protocol):
    """A connection to the notifier or to a push gateway."""

    def send(
        self, message: Message, timestamp_micros: int, timeout: float
    ) -> SendResult:
        """Send one request at the given time, waiting at most ``timeout`` seconds.

        Only ``UNAVAILABLE`` results and raised ``OSError``s, such as timeouts, are retried.
        """

    def close(self) -> None: ...


ClientFactory = Callable[[], Client]


class HttpClient:
    """Posts each message body as JSON over a single keep-alive connection.

    The message key is sent as the ``Idempotency-Key`` header so the receiver can deduplicate
    requests from a retried task. A token is treated as unregistered on status 410, or if an error
    response body says so. A bare 404 isn't enough, as a wrong URL would invalidate every token.
    """

    def __init__(self, url: str):
        parts = urlsplit(url)
        connection_classes = {
            "http": http.client.HTTPConnection,
            "https": http.client.HTTPSConnection,
        }
        if parts.scheme not in connection_classes or not parts.hostname:
            raise ValueError(f"Expected an http or https address, but got {url}")
        self._connection = connection_classes[parts.scheme](parts.hostname, parts.port)
        self._path = parts._replace(scheme="", netloc="", fragment="").geturl() or "/"

    @classmethod
    def factory(cls, url: str) -> ClientFactory:
        """Return a client factory, validating ``url`` now so it fails before any task runs."""
        cls(url).close()
        return partial(cls, url)

    def send(
        self, message: Message, timestamp_micros: int, timeout: float
    ) -> SendResult:
        headers = {
            "Content-Type": "application/json",
            "Idempotency-Key": message["message_key"],
        }
        self._connection.timeout = timeout
        try:
            self._connection.request(
                "POST", self._path, message["body"].encode(), headers
            )
            response = self._connection.getresponse()
            response_body = response.read().decode(errors="replace")
        except (OSError, http.client.HTTPException):
            self._connection.close()
            return SendResult(UNAVAILABLE)
        if response.status < 300:
            return SendResult(reply_id=response_body or None)
        if response.status >= 500 or response.status in (408, 429):
            return SendResult(UNAVAILABLE)
        is_unregistered = response.status == 410 or _UNREGISTERED_TOKEN_PATTERN.search(
            response_body
        )
        return SendResult(
            UNREGISTERED if is_unregistered else f"http_{response.status}"
        )

    def close(self) -> None:
        self._connection.close()
