"""Test crawling links in video descriptions. The truncated response is synthetic."""

import json
from dataclasses import replace

import pytest

from linkreel.functions.urls import LinkRules
from linkreel.plans.crawl import crawl_description_links
from tests.support import (
    timestamp_at,
    multiset,
    make_video_record,
    rows,
    table,
    make_tombstone,
    watch_url,
)


def make_description_with_links(*video_ids: str) -> str:
    return "\n".join(f"see\t{watch_url(video_id)}" for video_id in video_ids)


def make_response_body(**descriptions: str) -> str:
    items = [
        {"id": video_id, "snippet": {"description": text}}
        for video_id, text in descriptions.items()
    ]
    return json.dumps({"items": items})


def run_crawl(store, service):
    stored_df = store.records().selectExpr("*", "'complementary' AS store")
    return crawl_description_links(
        stored_df, store, service.lookup(), LinkRules(), "2024-02-01"
    )


def test_every_linked_video_is_requested_once(spark, store, service):
    existing_records = [
        make_video_record(
            "seed",
            timestamp_at(1),
            description=make_description_with_links("a", "a", "cut", "gone"),
        ),
        make_video_record(
            "seed", timestamp_at(0), description=make_description_with_links("outdated")
        ),
        make_video_record(
            "zed",
            timestamp_at(0),
            description=f"{make_description_with_links('a')} https://vd.example/b",
        ),
        make_video_record(
            "gone",
            timestamp_at(0),
            description=make_description_with_links("forgotten"),
        ),
        make_tombstone("gone", timestamp_at(1)),
    ]
    store.append_records(table(spark, "complementary_snippets", existing_records))
    bodies = {
        "a": make_response_body(
            a=make_description_with_links("a", "b", "seed", "cut", "alias")
        ),
        "b": make_response_body(
            b=make_description_with_links("c"), alias=make_description_with_links("c")
        ),
        "c": make_response_body(
            c=make_description_with_links("a", "cut", "alias", "d")
        ),
        "d": "{}",
        "cut": '{"items":[',
    }
    assert rows(run_crawl(store, replace(service, bodies=bodies))) == multiset(
        ("a", 1, "seed", 1, 0),
        ("b", 1, "zed", 2, 0),
        ("cut", 1, "seed", 0, 0),
        ("c", 2, "alias", 1, 0),
        ("d", 3, "c", 0, 1),
    )
    assert service.requested_ids() == ["a", "b", "c", "cut", "d"]
    appended_df = store.published().filter("creation_date = '2024-02-01'")
    assert rows(appended_df, "id") == multiset(*zip(["a", "b", "alias", "c", "d"]))


def test_interrupted_crawl_resumes_from_last_round(spark, store, service):
    seed = make_video_record(
        "seed", timestamp_at(0), description=make_description_with_links("a")
    )
    store.append_records(table(spark, "complementary_snippets", [seed]))
    service = replace(
        service, bodies={"a": make_response_body(a=make_description_with_links("b"))}
    )
    with pytest.raises(Exception, match="HTTP 500"):
        run_crawl(store, replace(service, broken_ids=frozenset("b")))
    assert rows(run_crawl(store, service)) == multiset(("b", 1, "a", 1, 0))
    assert service.requested_ids() == ["a", "b", "b"]


def test_empty_store_triggers_no_requests(store, service):
    assert run_crawl(store, service).isEmpty()
    assert service.requests() == []
