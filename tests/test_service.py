"""Test the retry policy and HTTP client without Spark or network access."""

import io
from http.client import IncompleteRead
from urllib.parse import parse_qs, urlsplit

import pytest

from linkreel.service.clock import VirtualClock
from linkreel.service.http import HttpService
from linkreel.service.protocol import OutageError, ServiceError
from linkreel.service.retry import RetryingClient, KeysExhaustedError, RetryPolicy
from tests.services import API_KEYS

CONNECTION_RESET = ConnectionResetError()


class FakeHttpsTransport:
    """Fake HTTPS connection that replays a scripted sequence of status codes and exceptions."""

    def __init__(self, *script):
        self.script = list(script)
        self.opened = self.closed = 0
        self.targets = []
        self.clock = VirtualClock()
        service = HttpService(
            "https://api.videos.example/v3/videos", open_connection=self.open
        )
        self.caller = RetryingClient(service, API_KEYS, RetryPolicy(), self.clock)

    def ask(self, video_id="a"):
        return self.caller.ask({"video_id": video_id})

    def open(self, host, timeout):
        self.opened += 1
        return self

    def close(self):
        self.closed += 1

    def request(self, method, target):
        self.targets.append(target)

    def getresponse(self):
        outcome = self.script.pop(0)
        if isinstance(outcome, Exception):
            raise outcome
        response = io.BytesIO(
            "{…}".encode() if outcome == 200 else self.targets[-1].encode()
        )
        response.status = outcome
        return response


def test_request_specifies_single_id_and_snippet_part():
    transport = FakeHttpsTransport(200)
    response = transport.ask("a b&c")
    url = urlsplit(transport.targets[0])
    assert url.path == "/v3/videos"
    assert parse_qs(url.query) == {
        "part": ["snippet"],
        "id": ["a b&c"],
        "key": [API_KEYS[0].secret],
    }
    assert (response.body, response.wait_seconds, response.key_id) == ("{…}", 0, 1)


def test_rejected_api_key_is_permanently_dropped_without_backoff():
    transport = FakeHttpsTransport(403, 200, 200)
    assert [transport.ask().key_id, transport.ask().key_id] == [2, 2]
    assert (transport.clock.now(), transport.opened, transport.closed) == (0, 2, 1)


def test_api_key_rotation_does_not_wrap_around():
    transport = FakeHttpsTransport(403, 200, 403, 403, 200)
    transport.ask()
    with pytest.raises(KeysExhaustedError):
        transport.ask()


def test_each_transient_error_type_is_retried_ten_times_per_id():
    transport = FakeHttpsTransport(*([503, CONNECTION_RESET] * 10 + [200]) * 2)
    for _ in range(2):
        response = transport.ask()
        assert (
            response.outage_retries,
            response.reset_retries,
            response.wait_seconds,
        ) == (10, 10, 900)
    assert (transport.clock.now(), transport.opened) == (1800, 21)


@pytest.mark.parametrize(
    ("fault", "error", "waited"),
    [(503, OutageError, 300), (CONNECTION_RESET, ConnectionResetError, 600)],
)
def test_raises_when_retries_are_exhausted(fault, error, waited):
    transport = FakeHttpsTransport(*[fault] * 11, 200)
    with pytest.raises(error):
        transport.ask()
    assert transport.clock.now() == waited


def test_incomplete_read_counts_as_connection_reset():
    assert FakeHttpsTransport(IncompleteRead(b"{"), 200).ask().reset_retries == 1


@pytest.mark.parametrize(
    ("fault", "error"), [(500, ServiceError), (TimeoutError(), TimeoutError)]
)
def test_non_retryable_error_fails_immediately(fault, error):
    transport = FakeHttpsTransport(fault, 200)
    with pytest.raises(error):
        transport.ask()
    assert len(transport.targets) == 1


def test_api_keys_do_not_leak_into_logs_or_errors(caplog):
    caplog.set_level("DEBUG", "linkreel")
    with pytest.raises(ServiceError) as exc_info:
        FakeHttpsTransport(403, 400).ask()
    assert "Key 1 was rejected" in caplog.text
    assert "made-up-key" not in f"{caplog.text} {exc_info.value!r} {API_KEYS}"


def test_api_keys_are_only_sent_over_https():
    with pytest.raises(ValueError, match="https"):
        HttpService("http://api.videos.example/v3/videos")
