"""URL parsing functions and the two rules for extracting a video id from a link.

A URL is valid if it is a URI reference under RFC 2396, with visible non-ASCII characters allowed.
Every component of a null or invalid URL is null; malformed URLs never fail a query.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def _parse_url_part(url: Column, part: str) -> Column:
    return F.try_parse_url(url, F.lit(part))


def is_valid_url(url: Column) -> Column:
    """Check whether the URL parses. Only opaque URLs such as ``mailto:`` have no path."""
    return F.coalesce(
        _parse_url_part(url, "PATH"), _parse_url_part(url, "PROTOCOL")
    ).isNotNull()


def url_host(url: Column) -> Column:
    """Return the host as written, without user info or port, or null if the URL has none.

    Spark only recognises DNS names and IP addresses as hosts. Names with underscores or non-ASCII
    letters are extracted from the authority instead.
    """
    bare_authority = F.regexp_replace(
        _parse_url_part(url, "AUTHORITY"), r"^.*@|:\d*$", ""
    )
    return F.coalesce(
        _parse_url_part(url, "HOST"), F.when(bare_authority != "", bare_authority)
    )


def url_path(url: Column) -> Column:
    """Return the percent-decoded path. Unlike in a query string, ``+`` is preserved."""
    return F.try_url_decode(
        F.replace(_parse_url_part(url, "PATH"), F.lit("+"), F.lit("%2B"))
    )


def url_parameter(url: Column, name: str) -> Column:
    """Return the decoded value of the first ``name=`` query parameter, or null if absent."""
    return F.try_url_decode(
        F.try_parse_url(url, F.lit("QUERY"), F.lit(re.escape(name)))
    )


def remove_slashes(text: Column) -> Column:
    """Remove all slashes from the text."""
    return F.replace(text, F.lit("/"), F.lit(""))


@dataclass(frozen=True)
class LinkRules:
    """Rules for extracting video ids from the platform's links.

    A *watch link* is on ``watch_host`` and has the id in the query parameter ``id_parameter``.
    A *short link* contains ``short_marker`` anywhere and has the id in its path. The rules are
    independent, so one URL can match both.
    """

    watch_host: str = "www.videos.example"
    id_parameter: str = "v"
    short_marker: str = "vd.example/"
    id_length: int = 11

    def is_watch_link(self, url: Column) -> Column:
        """Check whether the host exactly matches the watch host.

        The substring predicate is pushed down to the file scan and avoids parsing other URLs.
        """
        return url.contains(self.watch_host) & (url_host(url) == self.watch_host)

    def is_short_link(self, url: Column) -> Column:
        """Check whether the short-link marker appears anywhere in the URL."""
        return url.contains(self.short_marker)

    def parameter_id(self, url: Column) -> Column:
        """Return the value of the id parameter, regardless of host."""
        return url_parameter(url, self.id_parameter)

    def watch_id(self, url: Column) -> Column:
        """Extract the untruncated id from a watch link. Return null for any other URL.

        Most watch links start their query with the id and need no decoding. A regex fast path
        handles those at a fraction of the cost, and the rest fall back to the URL parser.
        """
        host = re.escape(self.watch_host)
        name = re.escape(self.id_parameter)
        pattern = rf"\Ahttps?://{host}/\w*+\?{name}=([\w-]++)(?:&[\w&=.-]*+)?\z"
        parsed = F.when(self.is_watch_link(url), self.parameter_id(url))
        return F.coalesce(
            F.nullif(F.regexp_extract(url, pattern, 1), F.lit("")), parsed
        )

    def short_id(self, url: Column) -> Column:
        """Extract the id from a short link using `path_id`. Return null for any other URL."""
        return F.when(self.is_short_link(url), self.path_id(url_path(url)))

    def path_id(self, path: Column) -> Column:
        """Extract the id from a decoded short-link path by removing slashes and truncating."""
        return self.cut(remove_slashes(path))

    def cut(self, text: Column) -> Column:
        """Truncate the text to the id length, dropping any characters appended to the link."""
        return F.substring(text, 1, self.id_length)

    def is_well_formed(self, video_id: Column) -> Column:
        """Check whether the id has the expected length and character set."""
        return video_id.rlike(rf"\A[A-Za-z0-9_-]{{{self.id_length}}}\z")
