"""Fake services for tests. Spark workers import this module, so it avoids test dependencies."""

import json
import os
from collections import Counter
from dataclasses import dataclass, field, replace
from datetime import datetime
from pathlib import Path

from linkreel.operators.lookup import Lookup
from linkreel.service.clock import VirtualClock
from linkreel.service.protocol import (
    ServiceResponse,
    ApiKey,
    Client,
    KeyRejectedError,
    OutageError,
    Service,
    ServiceError,
)

NOON = datetime(2024, 2, 1, 12)
# Dummy API keys for tests; these are not real credentials.
API_KEYS = [ApiKey(key_id, f"made-up-key-{key_id}") for key_id in (1, 2, 3)]


def body(*video_ids: str, etag: str = "new") -> str:
    """Build a JSON response body with one item per video ID."""
    snippets = [{"title": f"title {index}"} for index, _ in enumerate(video_ids)]
    items = [{"id": i, "etag": etag, "snippet": s} for i, s in zip(video_ids, snippets)]
    return json.dumps({"items": items})


@dataclass(frozen=True)
class EchoService(Service):
    """Fake service that returns an item for each requested ID and logs every request to a file."""

    log: Path
    bodies: dict[str, str | None] = field(default_factory=dict)
    outages: dict[str, int] = field(default_factory=dict)
    broken_ids: frozenset[str] = frozenset()
    rejected_key_ids: frozenset[int] = frozenset()
    clock: VirtualClock = field(default_factory=VirtualClock)

    def connect(self, key: ApiKey) -> Client:
        return _EchoClient(self, key)

    def lookup(self, **overrides) -> Lookup:
        return Lookup(self, API_KEYS, clock=self.clock, **({"workers": 2} | overrides))

    def requests(self) -> list[dict]:
        lines = self.log.read_text().splitlines() if self.log.exists() else []
        return [json.loads(line) for line in lines]

    def requested_ids(self) -> list[str]:
        return sorted(request["video_id"] for request in self.requests())


@dataclass
class _EchoClient(Client):
    service: EchoService
    key: ApiKey
    attempts: Counter = field(default_factory=Counter)

    def lookup(self, request: dict) -> ServiceResponse:
        service = self.service
        video_id = request["video_id"]
        entry = {
            "video_id": video_id,
            "key_id": self.key.key_id,
            "time": service.clock.now(),
        }
        with service.log.open("a") as log:
            log.write(f"{json.dumps(entry)}\n")
        self.attempts[video_id] += 1
        if self.key.key_id in service.rejected_key_ids:
            raise KeyRejectedError("HTTP 403")
        if video_id in service.broken_ids:
            raise ServiceError("HTTP 500")
        if self.attempts[video_id] <= service.outages.get(video_id, 0):
            raise OutageError("HTTP 503")
        return ServiceResponse(service.bodies.get(video_id, body(video_id)), NOON)


@dataclass(frozen=True)
class CrashingService(Service, Client):
    """Fake service that kills its own process after the first request for video "v50"."""

    service: EchoService
    key: ApiKey | None = None

    def connect(self, key: ApiKey) -> Client:
        return replace(self, key=key)

    def lookup(self, request: dict) -> ServiceResponse:
        response = self.service.connect(self.key).lookup(request)
        if (
            request["video_id"] == "v50"
            and self.service.requested_ids().count("v50") == 1
        ):
            os._exit(1)
        return response
