"""Rate limiting that keeps each task within its share of an API key's rate and daily quota."""

import math
from dataclasses import dataclass

from linkreel.service.clock import Clock
from linkreel.service.protocol import ServiceResponse, ApiKey, Client, Request, Service


@dataclass(frozen=True)
class Quota:
    """Per-key limits on request rate, daily requests and concurrent tasks (lanes)."""

    requests_per_second: float = 10.0
    requests_per_day: int = 10_000
    lanes_per_key: int = 2

    def __post_init__(self) -> None:
        if (
            min(self.requests_per_second, self.requests_per_day, self.lanes_per_key)
            <= 0
        ):
            raise ValueError("rate, daily quota and lanes must be positive")


class QuotaExhaustedError(Exception):
    """Raised when a lane has used up its request allowance or reached its deadline."""


@dataclass(frozen=True)
class RateLimiter:
    """One task's share of a key (a lane): at most ``allowance`` requests, all before ``deadline``.

    Time is divided into slots at the key's request rate. Slots are assigned round-robin to the
    key's lanes, with ``turn`` as this lane's offset. This lets tasks share a key without
    coordination, provided their clocks are synchronized.
    """

    key: ApiKey
    turn: int
    allowance: int
    deadline: float


class RateLimitedService(Service):
    """Service wrapper that restricts all requests, including retries, to its lane's time slots."""

    def __init__(self, service: Service, lane: RateLimiter, quota: Quota, clock: Clock):
        self._service = service
        self._lane = lane
        self._quota = quota
        self._tick = 0
        self.clock = clock
        self.sent = 0

    @property
    def last_sent_at(self) -> float:
        """Time of the most recent request, in seconds since the epoch."""
        return self._tick / self._quota.requests_per_second

    def connect(self, key: ApiKey) -> Client:
        """Create a rate-limited client for the underlying service."""
        return _RateLimitedClient(self._service.connect(key), self)

    def wait_for_turn(self) -> None:
        """Wait for the lane's next time slot and count one request against its allowance."""
        rate = self._quota.requests_per_second
        now = self.clock.now()
        earliest_slot = max(self._tick, math.ceil(now * rate)) + 1
        slot = (
            earliest_slot
            + (self._lane.turn - earliest_slot) % self._quota.lanes_per_key
        )
        if self.sent == self._lane.allowance or slot / rate >= self._lane.deadline:
            raise QuotaExhaustedError
        self.clock.sleep(slot / rate - now)
        self._tick = slot
        self.sent += 1


@dataclass(frozen=True)
class _RateLimitedClient(Client):
    client: Client
    service: RateLimitedService

    def lookup(self, request: Request) -> ServiceResponse:
        self.service.wait_for_turn()
        return self.client.lookup(request)

    def close(self) -> None:
        self.client.close()
