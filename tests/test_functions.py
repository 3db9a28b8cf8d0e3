"""Edge-case tests for the URL, timestamp and text column expressions."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from linkreel.functions import text, times, urls
from linkreel.functions.urls import LinkRules
from tests.support import make_df

BASE_URL = "https://www.videos.example"


def evaluate(spark, values, value_type, expression) -> dict:
    input_df = make_df(spark, [(value,) for value in values], f"value {value_type}")
    return dict(input_df.select("value", expression(F.col("value"))).collect())


def test_watch_ids(spark):
    expected = {
        f"{BASE_URL}/watch?v=AAAAAAAAAA1": "AAAAAAAAAA1",
        f"{BASE_URL}/watch?t=5&v=AAAAAAAAAA2#x": "AAAAAAAAAA2",
        f"{BASE_URL}/watch?v=AAAAAAAAAA3junk": "AAAAAAAAAA3junk",
        f"{BASE_URL}/watch?v=first&v=second": "first",
        f"{BASE_URL}/watch?v&v=second": "second",
        f"{BASE_URL}/watch?v=a%2Db+c%2B%0A%E2%80%A6": "a-b c+\n…",
        f"{BASE_URL}/watch?v=a?t=3": "a?t=3",
        f"{BASE_URL}:443/watch?v=port": "port",
        "https://someone@www.videos.example?v=user": "user",
        "//www.videos.example/?v=relative": "relative",
        f"{BASE_URL}/watch?v=": "",
        f"{BASE_URL}/watch?v": None,
        f"{BASE_URL}/watch?V=upper&vv=double": None,
        f"{BASE_URL}/watch#v=fragment": None,
        f"{BASE_URL}/watch?v=a b": None,
        f"{BASE_URL}/watch?v=%zz": None,
        f"{BASE_URL}/watch?v=a&from=b|c": None,
        f"{BASE_URL}.mirror.test/watch?v=a": None,
        "https://WWW.VIDEOS.EXAMPLE/watch?v=a": None,
        "https://m.videos.example/watch?v=a": None,
        "https://out.example/?v=a&u=www.videos.example": None,
        "www.videos.example/watch?v=a": None,
        "": None,
        None: None,
    }
    assert evaluate(spark, expected, "string", LinkRules().watch_id) == expected


def test_simple_link_regex_matches_url_parser(spark):
    rng = random.Random(0)
    tokens = ["v=", "v=a", "a-_1", "%41", *"&&.=?#/%+ \né"]
    prefixes = [
        f"{BASE_URL}/watch?v=",
        f"{BASE_URL}/?",
        f"{BASE_URL}/",
        BASE_URL,
        "http://wwwXvideos.example/watch?v=",
    ]
    links = {
        rng.choice(prefixes) + "".join(rng.choices(tokens, k=n % 5))
        for n in range(20_000)
    }
    rules = LinkRules()

    def parse_video_id(url):
        return F.when(rules.is_watch_link(url), rules.parameter_id(url))

    expected = evaluate(spark, links, "string", parse_video_id)
    assert evaluate(spark, links, "string", rules.watch_id) == expected


def test_short_ids(spark):
    expected = {
        "https://vd.example/BBBBBBBBBB2?t=3": "BBBBBBBBBB2",
        "https://vd.example/BBBBB/BBBBB3/x": "BBBBBBBBBB3",
        "https://vd.example/a+b%2Fc%20d": "a+bc d",
        "https://vd.example/" + "😀" * 12: "😀" * 11,
        "https://vd.example/": "",
        "vd.example/BBBBBBBBBB4": "vd.exampleB",
        "https://out.example/r?u=vd.example/BBBBBBBBBB5": "r",
        "https://vd.example": None,
        "https://vd.example/a b": None,
    }
    assert evaluate(spark, expected, "string", LinkRules().short_id) == expected


def test_link_rules_are_configurable(spark):
    rules = LinkRules("clips.test", "clip.id", "c.test/", 3)
    expected = {
        "http://clips.test/?clipXid=no&clip.id=abcd": "abcd",
        f"{BASE_URL}/?v=a": None,
    }
    assert evaluate(spark, expected, "string", rules.watch_id) == expected
    assert (
        evaluate(spark, ["http://c.test/abcd"], "string", rules.short_id).popitem()[1]
        == "abc"
    )


def test_url_hosts_are_not_normalized(spark):
    expected = {
        "HTTP://Mixed.Example:80/a": "Mixed.Example",
        "http://me@under_score.example:80/a": "under_score.example",
        "http://пример.example/a": "пример.example",
        "http://[::1]:80/a": "[::1]",
        "file:///a": None,
        "mailto:someone@mail.example": None,
    }
    assert evaluate(spark, expected, "string", urls.url_host) == expected


def test_url_validation(spark):
    expected = {
        "": True,
        "mailto:a@b.example": True,
        "a…": True,
        "a b": False,
        None: False,
    }
    assert evaluate(spark, expected, "string", urls.is_valid_url) == expected


def test_well_formed_ids(spark):
    expected = {
        "aZ09_-aZ09_": True,
        "aZ09_-aZ09_\n": False,
        "aZ09_-aZ09": False,
        "é" * 11: False,
    }
    assert evaluate(spark, expected, "string", LinkRules().is_well_formed) == expected


def test_timestamps_are_truncated_and_ignore_dst(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 123999)
    expected = {
        dst_gap_time: "2024-03-10 02:30:00.123",
        datetime(2024, 1, 1): "2024-01-01 00:00:00.000",
        datetime(1969, 12, 31, 23, 59, 59, 500000): "1969-12-31 23:59:59.500",
    }
    assert evaluate(spark, expected, "timestamp_ntz", times.format_time) == expected
    hour = timedelta(hours=1)
    floored = evaluate(
        spark, expected, "timestamp_ntz", lambda t: times.floor_time(t, hour)
    )
    assert floored == {
        time: time.replace(minute=0, second=0, microsecond=0) for time in expected
    }


def test_parses_only_complete_valid_utc_timestamps(spark):
    expected = {
        "2020-01-01T10:00:00Z": datetime(2020, 1, 1, 10),
        "2020-01-01T10:00:00.25ZZ": datetime(2020, 1, 1, 10, 0, 0, 250000),
        "2020-01-01T10:00:00+02:00": None,
        "2020-02-30T10:00:00Z": None,
        "2020": None,
    }
    parsed = evaluate(
        spark,
        expected,
        "string",
        lambda t: times.parse_time(times.normalize_service_time(t)),
    )
    assert parsed == expected


def test_seconds_between_truncates_toward_zero(spark):
    start = datetime(2024, 3, 10, 1)
    expected = {
        start + timedelta(seconds=s): int(s) for s in (-1.9, -0.5, 0.5, 1.9, 7200)
    }
    start_col = F.lit(str(start)).cast("timestamp_ntz")
    seconds = evaluate(
        spark, expected, "timestamp_ntz", lambda t: times.seconds_between(start_col, t)
    )
    assert seconds == expected


def test_words_and_tags_are_normalized_and_deduplicated(spark):
    video = ("B, a\tÉ\r\nb,", [" X ", "x", "", None, "\ty"])
    input_df = make_df(spark, [video], "t string, tags array<string>")
    words, tags = input_df.select(
        text.word_set(F.col("t")), text.tag_set(F.col("tags"))
    ).first()
    assert (words, tags) == (["a", "b,", "é"], ["x", "\ty"])
