"""Metadata service interface used by the lookup stage. Implement it to add another service."""

import json
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

# One worklist row: its ``video_id`` plus any columns added by `Service.prepare`.
Request = dict[str, Any]

# The id separator for batch requests, and the service's maximum batch size.
ID_SEPARATOR = ","
MAX_IDS_PER_REQUEST = 50


@dataclass(frozen=True)
class ApiKey:
    """An API credential. Results, logs and errors refer to it by ``key_id`` only."""

    key_id: int
    secret: str = field(repr=False)


class ServiceResponse(NamedTuple):
    """A raw response body and its timestamp, as a naive UTC datetime."""

    body: str | None
    answered_at: datetime


class ServiceError(Exception):
    """A request failed. Not retryable unless a subclass specifies otherwise."""


class KeyRejectedError(ServiceError):
    """The API key was rejected or its quota is exhausted (HTTP 403)."""


class OutageError(ServiceError):
    """The service is temporarily unavailable (HTTP 503)."""


class Client(ABC):
    """A connection that uses one API key and is scoped to a single task."""

    @abstractmethod
    def lookup(self, request: Request) -> ServiceResponse:
        """Look up one video. Raises `ServiceError` or `ConnectionResetError` on failure."""

    def lookup_many(self, requests: Sequence[Request]) -> ServiceResponse:
        """Look up several videos in one request. The response contains all of their items."""
        return self.lookup(
            {"video_id": ID_SEPARATOR.join(req["video_id"] for req in requests)}
        )

    def close(self) -> None:
        """Release the connection."""


class Service(ABC):
    """Client factory. Instances are pickled and sent to the executors."""

    def prepare(self, requests: DataFrame) -> DataFrame:
        """Add any columns that the clients need besides ``video_id``, keeping every row."""
        return requests

    @abstractmethod
    def connect(self, key: ApiKey) -> Client:
        """Create a client that uses the given API key."""


def read_items(body: str | None) -> list[dict] | None:
    """Parse the items from a response body, or return None if the body is malformed.

    Missing or null ``items`` yield an empty list. Otherwise they must be a list of objects with
    non-null ids.
    """
    try:
        envelope = json.loads(body or "", parse_constant=_reject_json_constant)
    except (ValueError, RecursionError):
        return None
    if not isinstance(envelope, dict):
        return None
    items = [] if envelope.get("items") is None else envelope["items"]
    if not isinstance(items, list):
        return None
    all_have_ids = all(
        isinstance(item, dict) and item.get("id") is not None for item in items
    )
    return items if all_have_ids else None


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")
