"""HTTPS client for the live metadata service."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from http import HTTPStatus
from http.client import HTTPConnection, HTTPSConnection, IncompleteRead
from ssl import SSLEOFError
from urllib.parse import quote, urlencode, urlsplit

from linkreel.service.protocol import (
    ServiceResponse,
    ApiKey,
    Client,
    KeyRejectedError,
    OutageError,
    Request,
    Service,
    ServiceError,
)

_ERRORS = {
    HTTPStatus.FORBIDDEN: KeyRejectedError,
    HTTPStatus.SERVICE_UNAVAILABLE: OutageError,
}


@dataclass(frozen=True)
class HttpService(Service):
    """Sends ``GET <endpoint>?part=snippet&id=<id>&key=<key>`` over a keep-alive connection."""

    endpoint: str
    timeout_seconds: float = 60.0
    open_connection: Callable[..., HTTPConnection] = HTTPSConnection

    def __post_init__(self) -> None:
        url_parts = urlsplit(self.endpoint)
        if url_parts.scheme != "https" or not url_parts.netloc or url_parts.query:
            raise ValueError("the endpoint must be an https URL without a query")

    def connect(self, key: ApiKey) -> Client:
        """Create a client with a dedicated connection."""
        url_parts = urlsplit(self.endpoint)
        connection = self.open_connection(
            url_parts.netloc, timeout=self.timeout_seconds
        )
        return _HttpClient(connection, quote(url_parts.path or "/", safe="/%"), key)


@dataclass(frozen=True)
class _HttpClient(Client):
    connection: HTTPConnection
    path: str
    key: ApiKey

    def lookup(self, request: Request) -> ServiceResponse:
        query = urlencode(
            {"part": "snippet", "id": request["video_id"], "key": self.key.secret}
        )
        try:
            self.connection.request("GET", f"{self.path}?{query}")
            response = self.connection.getresponse()
            body = response.read()
        except (BrokenPipeError, IncompleteRead, SSLEOFError) as error:
            raise ConnectionResetError("the service dropped the connection") from error
        if response.status != HTTPStatus.OK:
            # Report only the status code: the error body may echo the request and leak the API key.
            raise _ERRORS.get(response.status, ServiceError)(f"HTTP {response.status}")
        return ServiceResponse(
            body.decode(errors="replace"), datetime.now(UTC).replace(tzinfo=None)
        )

    def close(self) -> None:
        self.connection.close()
