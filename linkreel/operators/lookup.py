"""Fetch the service's response for each id in a worklist."""

import math
import random
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from linkreel import cluster
from linkreel.service.clock import Clock, SystemClock
from linkreel.service.protocol import ApiKey, Service
from linkreel.service.retry import RetryingClient, RetryPolicy

REPLY_SCHEMA = pa.schema(
    {
        "body": pa.string(),
        "answered_at": pa.timestamp("us"),
        "outage_retries": pa.int32(),
        "reset_retries": pa.int32(),
        "wait_seconds": pa.int32(),
        "key_id": pa.int64(),
    }
)


def join_responses(worklist: DataFrame, responses: DataFrame) -> DataFrame:
    """Left-join stored responses to a worklist; ids with ``has_response`` false need a request."""
    stored = responses.select(
        "video_id", F.lit(True).alias("has_response"), "body", "answered_at"
    )
    return worklist.join(stored, "video_id", "left").fillna({"has_response": False})


@dataclass(frozen=True)
class Lookup:
    """Distributed API lookup used by every job: one connection per task, one id per request.

    Runs at least ``workers`` tasks, and more if each would exceed ``ids_per_task`` ids. This limits
    the requests that Spark repeats after losing an executor. Each task tries the API keys in its
    own random order to balance load across the pool.
    """

    service: Service
    keys: Sequence[ApiKey]
    policy: RetryPolicy = RetryPolicy()
    clock: Clock = field(default_factory=SystemClock)
    workers: int = 8
    ids_per_task: int = 20_000
    seed: int = field(default_factory=lambda: random.getrandbits(32))

    def fetch(self, requests: DataFrame, request_count: int) -> DataFrame:
        """Append the `REPLY_SCHEMA` columns to requests, which must be unique by ``video_id``.

        The result is lazy and every evaluation calls the service, so materialise it before use.
        """
        input_cols = requests.columns

        def fetch_batch(
            client: RetryingClient, batch: pa.RecordBatch
        ) -> pa.RecordBatch:
            responses = [client.ask(request)._asdict() for request in batch.to_pylist()]
            return extend_batch(batch.select(input_cols), responses, REPLY_SCHEMA)

        schema = extend_schema(requests.schema, REPLY_SCHEMA)
        return self.in_tasks(requests, request_count, fetch_batch, schema)

    def in_tasks(
        self,
        requests: DataFrame,
        request_count: int,
        send_batch: Callable[[RetryingClient, pa.RecordBatch], pa.RecordBatch],
        schema: StructType,
    ) -> DataFrame:
        """Map ``send_batch`` over prepared request batches, with one `RetryingClient` per task."""
        cluster.ship_package(requests.sparkSession)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rng = random.Random(f"{self.seed}/{TaskContext.get().partitionId()}")
            keys = rng.sample(self.keys, len(self.keys))
            with closing(
                RetryingClient(self.service, keys, self.policy, self.clock)
            ) as client:
                for batch in batches:
                    yield send_batch(client, batch)

        num_partitions = max(self.workers, math.ceil(request_count / self.ids_per_task))
        partitioned = self.service.prepare(requests).repartition(
            num_partitions, "video_id"
        )
        return partitioned.mapInArrow(process_partition, schema)

    def answers(self, requests: DataFrame) -> DataFrame:
        """Eagerly fetch and checkpoint responses so that later actions do not repeat requests."""
        return cluster.checkpoint(self.fetch(*cluster.checkpoint_with_count(requests)))


def extend_schema(schema: StructType, extra_schema: pa.Schema) -> StructType:
    """Return the Spark schema of the batches produced by `extend_batch`."""
    return StructType(
        [*schema, *from_arrow_schema(extra_schema, prefer_timestamp_ntz=True)]
    )


def extend_batch(
    batch: pa.RecordBatch, rows: list[dict], extra_schema: pa.Schema
) -> pa.RecordBatch:
    """Append columns to the batch, given their values as one dict per row."""
    columns = pa.RecordBatch.from_pylist(rows, extra_schema).columns
    return pa.RecordBatch.from_arrays(
        batch.columns + columns, batch.schema.names + extra_schema.names
    )
