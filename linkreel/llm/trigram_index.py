"""An inverted index from trigrams to documents, using only built-in DataFrame functions.

Posting lists are stored as 64-bit bitmasks: the row ``(trigram, block, postings)`` has bit ``b``
set if document ``64 * block + b`` contains the trigram. Intersection and union are bitwise
operations. Rows with the same id share a bit, and a null id is treated as 0; this can only add
false-positive candidates.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkreel.llm.frames import text_or_empty
from linkreel.llm.trigram_query import AllOf, Query, collect_trigrams

# Split long texts into segments to bound the size of the position arrays.
_SEGMENT_BYTES = 8192


def build_trigram_index(documents: DataFrame) -> DataFrame:
    """Build posting lists for every byte trigram in the lowercased texts.

    Store the result sorted by ``trigram`` to reuse it across searches. If it is queried without
    being materialized, Spark pushes the trigram filter below the aggregation and builds only the
    posting lists that the search needs.
    """
    content = F.lower(text_or_empty()).cast("binary")
    starts = F.sequence(
        F.lit(1), F.greatest(F.length("content"), F.lit(1)), F.lit(_SEGMENT_BYTES)
    )
    segment = F.substring("content", F.col("start"), _SEGMENT_BYTES + 2)
    positions = F.when(
        F.length("stretch") > 2, F.sequence(F.lit(1), F.length("stretch") - 2)
    )
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), _bit_number())
    return (
        documents.select(
            block_number().alias("block"), bit.alias("bit"), content.alias("content")
        )
        .select("*", F.explode(starts).alias("start"))
        .select("block", "bit", segment.alias("stretch"))
        .select("*", F.explode(positions).alias("place"))
        .groupBy(
            F.substring("stretch", F.col("place"), 3).cast("string").alias("trigram"),
            "block",
        )
        .agg(F.bit_or("bit").alias("postings"))
    )


def find_candidate_blocks(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each ``block`` that has candidates, with a bitmask column named after each query.

    ``queries`` must be non-empty, and each query must reference at least one trigram.
    """
    query_trigrams = sorted(set().union(*map(collect_trigrams, queries.values())))
    return (
        index.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(
            *(_candidate_bitmask(query).alias(name) for name, query in queries.items())
        )
        .filter(reduce(lambda a, b: a | b, (F.col(name) != 0 for name in queries)))
    )


def block_number() -> Column:
    """Return the number of the 64-document block that contains ``doc_id``."""
    return F.shiftright(_document_number(), 6)


def is_candidate(bitmask: Column) -> Column:
    """Check whether a document's bit is set in its block's bitmask. False for a null bitmask."""
    return F.getbit(bitmask, _bit_number()).eqNullSafe(1)


def _candidate_bitmask(query: Query) -> Column:
    if isinstance(query, str):
        return F.bit_or(
            F.when(F.col("trigram") == query, F.col("postings")).otherwise(0)
        )
    bitmasks = map(_candidate_bitmask, query.parts)
    if isinstance(query, AllOf):
        return reduce(lambda a, b: a.bitwiseAND(b), bitmasks)
    return reduce(lambda a, b: a.bitwiseOR(b), bitmasks)


def _document_number() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(0))


def _bit_number() -> Column:
    return _document_number().bitwiseAND(63).cast("int")
