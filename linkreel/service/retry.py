"""Retries for outages and connection resets, and failover for rejected API keys."""

import logging
from collections import Counter, deque
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from linkreel.service.clock import Clock
from linkreel.service.protocol import (
    ServiceResponse,
    ApiKey,
    Client,
    KeyRejectedError,
    OutageError,
    Request,
    Service,
    ServiceError,
)

logger = logging.getLogger(__name__)


class KeysExhaustedError(ServiceError):
    """The service has rejected all of the caller's API keys."""


@dataclass(frozen=True)
class RetryPolicy:
    """Backoff in seconds for each transient error type, and the retry limit per type and id."""

    outage_wait: int = 30
    reset_wait: int = 60
    max_retries: int = 10

    @property
    def max_attempts(self) -> int:
        """Maximum number of attempts for one id with an accepted key."""
        return 2 * self.max_retries + 1


class RetryResult(NamedTuple):
    """A response with its retry metrics and the id of the key that was used."""

    body: str | None
    answered_at: datetime
    outage_retries: int
    reset_retries: int
    wait_seconds: int
    key_id: int


class RetryingClient:
    """Per-task client that holds one connection and fails over through its API keys in order.

    Failures are always raised, never returned as responses, so they cannot become tombstones.
    """

    def __init__(
        self,
        service: Service,
        keys: Iterable[ApiKey],
        policy: RetryPolicy,
        clock: Clock,
    ):
        self._service = service
        self._keys = deque(keys)
        self._policy = policy
        self._clock = clock
        self._client: Client | None = None

    def ask(self, request: Request) -> RetryResult:
        """Look up one video, retrying transient errors according to the retry policy."""
        return self._retrying(lambda client: client.lookup(request))

    def ask_together(self, requests: Sequence[Request]) -> RetryResult:
        """Look up several videos in one batch request, with the same retries as `ask`."""
        return self._retrying(lambda client: client.lookup_many(requests))

    def close(self) -> None:
        """Close the connection. The next request reconnects."""
        if self._client is not None:
            self._client.close()
            self._client = None

    def _retrying(self, send: Callable[[Client], ServiceResponse]) -> RetryResult:
        backoffs = {
            "outage": self._policy.outage_wait,
            "reset": self._policy.reset_wait,
        }
        retries: Counter[str] = Counter()
        while True:
            try:
                response = self._ask_with_accepted_key(send)
            except (OutageError, ConnectionResetError) as error:
                error_type = "outage" if isinstance(error, OutageError) else "reset"
                if retries[error_type] == self._policy.max_retries:
                    raise
                retries[error_type] += 1
                if error_type == "reset":
                    self.close()
                self._clock.sleep(backoffs[error_type])
            else:
                wait_time = sum(
                    backoffs[error_type] for error_type in retries.elements()
                )
                key_id = self._keys[0].key_id
                return RetryResult(
                    *response, retries["outage"], retries["reset"], wait_time, key_id
                )

    def _ask_with_accepted_key(
        self, send: Callable[[Client], ServiceResponse]
    ) -> ServiceResponse:
        while self._keys:
            try:
                self._client = self._client or self._service.connect(self._keys[0])
                return send(self._client)
            except KeyRejectedError:
                logger.info("Key %d was rejected", self._keys.popleft().key_id)
                self.close()
        raise KeysExhaustedError("the service rejected every key")
