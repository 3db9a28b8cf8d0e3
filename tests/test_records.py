"""Tests for converting API responses to records. The malformed response bodies are synthetic."""

import json
from datetime import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from linkreel.operators import records
from linkreel.plans.lookup_queries import serialize_record_json
from tests.services import body
from tests.support import multiset, make_df, rows, run_sql

ANSWERED_AT = datetime(2024, 2, 1, 12, 0, 0, 123999)
FORMATTED_TIMESTAMP = "2024-02-01 12:00:00.123"


def shape(spark, *bodies):
    responses = [
        (str(index), response_body, ANSWERED_AT)
        for index, response_body in enumerate(bodies)
    ]
    schema = "video_id string, body string, answered_at timestamp_ntz"
    return records.responses_to_outcomes(make_df(spark, responses, schema))


def expected_lines(
    video_id: str, response_body: str, retrieved_at: str = FORMATTED_TIMESTAMP
) -> list[dict]:
    envelope = json.loads(response_body)
    lines = envelope.get("items") or [
        envelope | {"id": video_id, "description": records.TOMBSTONE_NOTE}
    ]
    for item in envelope.get("items") or []:
        snippet = item.get("snippet")
        if isinstance(snippet, dict) and isinstance(snippet.get("publishedAt"), str):
            snippet["publishedAt"] = " ".join(
                snippet["publishedAt"].rstrip("Z").split("T")
            )
    return [line | {"retrieved_at": retrieved_at} for line in lines]


def parse_json_with_unique_keys(line: str) -> dict:
    def reject_duplicate_keys(pairs):
        assert len(pairs) == len(dict(pairs))
        return dict(pairs)

    assert "\n" not in line and "\r" not in line
    return json.loads(line, object_pairs_hook=reject_duplicate_keys)


def assert_lines_match_expected(spark, bodies):
    outcomes = shape(spark, *bodies).collect()
    lines = {
        (r.requested_id, r.item_no): parse_json_with_unique_keys(r.line)
        for r in outcomes
    }
    assert lines == {
        (str(index), item_no): line
        for index, response_body in enumerate(bodies)
        for item_no, line in enumerate(expected_lines(str(index), response_body))
    }


def test_each_item_produces_record_with_its_own_id(spark):
    outcomes_df = shape(spark, body("other", "other"))
    assert rows(
        outcomes_df, "requested_id", "item_no", "id", "is_tombstone", "title", "note"
    ) == multiset(
        ("0", 0, "other", False, "title 0", None),
        ("0", 1, "other", False, "title 1", None),
    )
    assert outcomes_df.first().retrieved_at == ANSWERED_AT.replace(microsecond=123000)


def test_empty_response_produces_tombstone_with_envelope_metadata(spark):
    outcomes_df = shape(
        spark, "{}", '{"items": null}', ' {"kind": "k", "etag": "e", "items": []}\n'
    )
    assert rows(outcomes_df, "id", "kind", "etag", "is_tombstone", "note") == multiset(
        ("0", None, None, True, records.TOMBSTONE_NOTE),
        ("1", None, None, True, records.TOMBSTONE_NOTE),
        ("2", "k", "e", True, records.TOMBSTONE_NOTE),
    )


def test_malformed_bodies_produce_no_record(spark):
    malformed_bodies = [
        None,
        "",
        "null",
        "17",
        "[]",
        "[{}]",
        "<html>",
        '{"items": [',
        "{} trailing",
        "{}, {}",
        '{}], "more": [{}',
        "{'items': []}",
        '{"share": NaN}',
        '{"items": ""}',
        '{"items": {}}',
        '{"items": [null]}',
        '{"items": ["{\\"id\\": \\"a\\"}"]}',
        '{"items": [{"id": "a"}, {"ID": "b"}]}',
        '{"items": [{"id": null}]}',
    ]
    outcomes_df = shape(spark, *malformed_bodies)
    assert rows(outcomes_df, "id", "is_tombstone", "line") == {
        (None, None, None): len(malformed_bodies)
    }


def test_snippet_type_mismatch_nulls_only_affected_columns(spark):
    items = [
        {"snippet": "gone", "id": "a", "etag": "e"},
        {
            "snippet": {"publishedAt": "unknown", "Title": "x", "channelId": "c"},
            "id": "b",
        },
    ]
    outcomes_df = shape(spark, json.dumps({"items": items}))
    assert rows(
        outcomes_df, "id", "etag", "published_at", "title", "channel_id"
    ) == multiset(("a", "e", None, None, None), ("b", None, None, None, "c"))


def test_outcome_counts_distinguish_requests_from_records(spark):
    outcomes_df = shape(spark, body("a", "b"), "{}", "<html>")
    counts = outcomes_df.agg(
        *(expr.alias(name) for name, expr in records.outcome_counts().items())
    ).first()
    assert counts.asDict() == {
        "requested": 3,
        "hits": 2,
        "tombstones": 1,
        "unanswered": 1,
    }


@pytest.mark.parametrize("indent", [None, 2])
def test_serialization_preserves_all_fields(spark, indent):
    published_at = "2020-01-01T10:00:00Z"
    extra_fields = {
        "big": 2**64 + 1,
        "nothing": None,
        "deep": [{"a": [0.25, True, 'x\n"😀']}],
        "": {},
    }
    items = [
        {
            "id": "a",
            "snippet": {"publishedAt": published_at, **extra_fields},
            **extra_fields,
        },
        {
            "id": "a",
            "snippet": {
                "publishedAt": published_at,
                "title": f'"publishedAt":"{published_at}"',
            },
        },
        {
            "id": "a",
            "snippet": {"publishedAt": published_at, **extra_fields},
            "copy": {"publishedAt": published_at},
        },
        {
            "id": "a",
            "snippet": {"publishedAt": published_at},
            "retrieved_at": {"old": 1},
            **extra_fields,
        },
        {"id": "a", "snippet": {"publishedAt": 'T"\tZZ'}},
        {"id": "a", "snippet": {"publishedAt": 17}},
        {"id": "a", "snippet": {"publishedAt": None}},
        {"id": "a", "snippet": None, "publishedAt": published_at},
        {"id": "a"},
    ]
    envelopes = [
        {"items": items},
        {"id": 1, "description": None, "items": None, **extra_fields},
    ]
    assert_lines_match_expected(
        spark, [json.dumps(envelope, indent=indent) for envelope in envelopes]
    )


def test_serialization_handles_duplicate_keys_long_numbers_and_deep_nesting(spark):
    edge_case_fields = (
        f'"kind": "k", "kind": "k", "page": {{"n": 0, "n": 1}}, "big": {10**40 + 1}, '
        f'"fine": 0.12345678901234567890123, "huge": 1e400, "retrieved_\\u0061t": "old", '
        f'"deep": {"[1, " * 20}"]}},{{"{"]" * 20}'
    )
    timestamp_fields = '"publishedAt": "first", "publishedAt": "2020-01-01T10:00:00Z"'
    items = f'{{"id": "a", {edge_case_fields}}}, {{"id": "b", "snippet": 1, "snippet": {{{timestamp_fields}, {edge_case_fields}}}}}'
    bodies = [
        f'{{{edge_case_fields}, "items": []}}',
        f'{{"items": [], {edge_case_fields},\r\n"items": [{items}]}}',
    ]
    lines = [
        row.line
        for row in shape(spark, *bodies).orderBy("requested_id", "item_no").collect()
    ]
    expected = [
        line
        for index, response_body in enumerate(bodies)
        for line in expected_lines(str(index), response_body)
    ]
    assert list(map(json.loads, lines)) == expected
    assert all("0.12345678901234567890123" in line for line in lines)
    assert ["old" in line for line in lines] == [False, False, True]


JSON_KEYS = st.sampled_from(["publishedAt", "retrieved_at", "snippet", "x"]) | st.text(
    max_size=3
)
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-(10**30), 10**30)
    | st.text('TZ"\\\n:é ', max_size=5),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(JSON_KEYS, inner, max_size=3),
    max_leaves=6,
)
JSON_OBJECTS = st.dictionaries(JSON_KEYS, JSON_VALUES, max_size=3)


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.tuples(JSON_OBJECTS, JSON_OBJECTS), min_size=15, max_size=25))
def test_serialization_preserves_arbitrary_fields(spark, object_pairs):
    snippet = {"publishedAt": "aTbZ"}
    items = [
        outer | {"id": "a", "snippet": snippet | inner} for outer, inner in object_pairs
    ]
    envelopes = [{"items": items}, *(outer for outer, _ in object_pairs)]
    assert_lines_match_expected(spark, [json.dumps(envelope) for envelope in envelopes])


def test_serialized_sample_records_match_api_responses(spark, sample):
    responses_by_id = {
        row["video_id"]: row
        for row in run_sql(sample, "FROM api_responses").to_pylist()
    }
    serialized_rows = serialize_record_json(spark, sample).collect()
    assert len(serialized_rows) > 1000
    for row in serialized_rows:
        response = responses_by_id[row.requested_id]
        record = parse_json_with_unique_keys(row.line)
        retrieved_at = response["answered_at"].isoformat(" ", "milliseconds")
        assert record in expected_lines(
            row.requested_id, response["body"], retrieved_at
        )
        assert (row.id, row.retrieved_text) == (record["id"], retrieved_at)
        assert row.members == ",".join(sorted(record))
        assert row.published_text == record.get("snippet", {}).get("publishedAt")
