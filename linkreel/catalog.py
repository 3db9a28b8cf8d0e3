"""Query registry for the command-line interface.

A query is any public function in these modules whose first two parameters are ``spark`` and
``location``.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from linkreel.analytics import (
    channels,
    coordination,
    coverage,
    duplicates,
    history,
    link_audits,
    related_lists,
    sharing,
    store_audits,
    survival,
    tags,
)
from linkreel.graph import communities, components, depth, pagerank, redirects
from linkreel.models import availability, text_labels, topics
from linkreel.plans import lookup_queries, step_queries, store_queries, worklist_queries
from linkreel.sketches import distinct, seen_filter, shares

QUERY_MODULES = (
    worklist_queries,
    lookup_queries,
    store_queries,
    coverage,
    link_audits,
    store_audits,
    history,
    survival,
    sharing,
    channels,
    related_lists,
    tags,
    coordination,
    duplicates,
    redirects,
    depth,
    components,
    pagerank,
    communities,
    distinct,
    seen_filter,
    shares,
    availability,
    text_labels,
    topics,
    step_queries,
)


def queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries, keyed by function name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "location"]
    }
