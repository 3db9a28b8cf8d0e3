"""Test lookups that batch multiple IDs per request. The malformed responses are synthetic."""

import logging

import pytest

from linkreel import sql
from linkreel.operators import records
from linkreel.plans.lookup_queries import enrich_batched
from linkreel.service.protocol import read_items
from tests.services import NOON, body
from tests.support import (
    assert_matches_sql,
    multiset,
    make_df,
    make_link,
    rows,
    write_snapshot,
)

VALID_BODIES = [
    "{}",
    '{"items":null}',
    '{"items":[]}',
    '{"items":[{"id":7}]}',
    '{"k":1,"k":2}',
]
INVALID_BODIES = [
    None,
    "",
    "[]",
    "{",
    "{} {}",
    '{"n":NaN}',
    '{"items":[{}]}',
    '{"items":[null]}',
]
INVALID_BODIES += [
    '{"items":{"id":"a"}}',
    '{"items":["a"]}',
    '{"items":0}',
    '{"items":[{"id":null}]}',
]


@pytest.mark.parametrize("ids_per_request", [7, 50])
def test_outcomes_are_independent_of_batch_size(spark, sample, ids_per_request):
    result_df = enrich_batched(spark, sample, ids_per_request)
    assert_matches_sql(
        result_df.drop("request_id"), sample, sql.render_statement("own_item_outcomes")
    )
    batch_sizes = rows(result_df, "request_id")
    num_isolated_ids = result_df.filter(
        "outcome = 'unanswered' OR contains(video_id, ',')"
    ).count()
    assert max(batch_sizes.values()) <= ids_per_request
    assert (
        len(batch_sizes)
        <= batch_sizes.total() / ids_per_request + 7 * num_isolated_ids + 8
    )


def test_malformed_response_does_not_affect_other_ids(spark, tmp_path, caplog):
    video_ids = [f"v{i}" for i in range(200)]
    bodies = {video_id: body(video_id) for video_id in video_ids} | {
        "v7": '{"items":[',
        "v8": body("v9"),
    }
    responses = [
        {
            "video_id": video_id,
            "body": text,
            "answered_at": NOON,
            "faults": ["503", "reset"],
        }
        for video_id, text in bodies.items()
    ]
    links = [
        make_link(i, video_id) for i, video_id in enumerate([*video_ids, "unrecorded"])
    ]
    folder = write_snapshot(tmp_path, validated_links=links, api_responses=responses)
    with caplog.at_level(logging.INFO, "linkreel"):
        outcomes = dict(
            enrich_batched(spark, folder).select("video_id", "outcome").collect()
        )
    expected_failures = {
        "v7": "unanswered",
        "v8": "unavailable",
        "unrecorded": "unavailable",
    }
    assert outcomes == dict.fromkeys(video_ids, "found") | expected_failures
    num_ids, num_requests = next(
        entry.args for entry in caplog.records if "Asked about" in entry.msg
    )
    assert num_ids == 201 and 8 < num_requests <= 8 + 2 * 6


def test_python_and_spark_parsers_accept_same_bodies(spark):
    bodies_df = make_df(
        spark, [(text,) for text in VALID_BODIES + INVALID_BODIES], "body string"
    )
    parsed_df = records.parse_envelopes(bodies_df).filter("envelope IS NOT NULL")
    assert rows(parsed_df, "body") == multiset(*zip(VALID_BODIES))
    assert [
        text for text in VALID_BODIES + INVALID_BODIES if read_items(text) is not None
    ] == VALID_BODIES
