"""Replay recorded responses in place of the live service, to test a run without using quota."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkreel.service.protocol import (
    ServiceResponse,
    ApiKey,
    Client,
    KeyRejectedError,
    OutageError,
    Request,
    Service,
    ServiceError,
    read_items,
)
from linkreel.sources import schemas
from linkreel.sources.tables import read_table

# Maps the fault codes recorded before a response to exception types.
_FAULTS = {"503": OutageError, "reset": ConnectionResetError}


@dataclass(frozen=True)
class RecordedService(Service):
    """Replays the response table at ``location``, including recorded faults.

    Requests are joined to their recordings, so the table is never collected or broadcast.
    An id with no recording gets an empty response timestamped ``recorded_at``.
    """

    location: str
    rejected_key_ids: frozenset[int]
    recorded_at: datetime

    def prepare(self, requests: DataFrame) -> DataFrame:
        """Add a ``recording`` column, which is null for requests with no recorded response."""
        responses = read_table(
            requests.sparkSession, self.location, schemas.TABLES["api_responses"]
        )
        recording = F.struct(
            "body", "answered_at", F.array_compact("faults").alias("faults")
        )
        recordings = responses.select("video_id", recording.alias("recording"))
        return requests.join(recordings, "video_id", "left")

    def connect(self, key: ApiKey) -> Client:
        """Create a client that replays the recording attached to each request."""
        return _ReplayClient(key.key_id in self.rejected_key_ids, self.recorded_at)


@dataclass(frozen=True)
class _ReplayClient(Client):
    is_rejected: bool
    recorded_at: datetime

    def lookup(self, request: Request) -> ServiceResponse:
        if self.is_rejected:
            raise KeyRejectedError("HTTP 403")
        recording = request["recording"]
        if recording is None:
            return ServiceResponse("{}", self.recorded_at)
        if recording["faults"]:
            fault = recording["faults"].pop(0)
            raise _FAULTS.get(fault, ServiceError)(f"recorded fault {fault}")
        return ServiceResponse(recording["body"], recording["answered_at"])

    def lookup_many(self, requests: Sequence[Request]) -> ServiceResponse:
        """Combine the recorded items that match each requested id into one response.

        Only the first id's faults are replayed. If a body is malformed, it is returned as is.
        """
        answered_at = self.lookup(requests[0]).answered_at
        matched_items = []
        for request in requests:
            body = request["recording"]["body"] if request["recording"] else "{}"
            if (items := read_items(body)) is None:
                return ServiceResponse(body, answered_at)
            matched_items += [
                item for item in items if str(item["id"]) == request["video_id"]
            ]
        return ServiceResponse(json.dumps({"items": matched_items}), answered_at)
