"""Find and redact credentials with a trigram index, using only DataFrame functions.

Each rule's regex is converted to a Boolean trigram query. The index returns candidate documents
for that query, and the regex runs only on those. A rule without a required trigram runs on every
document.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkreel.functions.columns import let
from linkreel.llm import trigram_index
from linkreel.llm.frames import (
    select_id_and_text,
    prepare_lookup_table,
    unique_column_name,
)
from linkreel.llm.trigram_query import MATCH_ALL, trigram_query

_SPANS_SCHEMA = "array<struct<start: int, rule: int, end: int, kind: string>>"
_SCAN_CHUNK_SIZE = 256
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret, as a Java regex that must not match the empty string.

    The secret is the capturing ``group``, which must end where the match ends; put trailing
    context in a lookahead. A match whose secret is shorter than ``min_length`` is dropped.
    The span covers only the secret, or the entire match if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


# Generic secrets and cloud access key ids.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Credentials with a documented format.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]{1,31}-----",
    ),
    SecretRule("web_token", r"\beyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)\bauthorization: *bearer +([\w.~+/=-]{16,})", group=1),
    SecretRule("github_token", r"\bgh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s:/@]+)(?=@)", group=1),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id`` and the secret ``spans`` (``start``, ``end``, ``kind``) of each input row.

    Positions are zero-based code point offsets with exclusive ends. Spans are sorted by start and
    then by ``rule``, the rule's position in ``rules``. Each rule yields its leftmost
    non-overlapping matches; matches of different rules may overlap. ``index`` is a precomputed
    `build_trigram_index` result for these documents.

    Null or empty texts have no spans, and long texts are scanned in full. Rows with a null or
    duplicate id each get their own spans. Other columns are ignored. Empty input returns no rows.
    """
    return _with_spans(select_id_and_text(documents), "spans", rules, index).select(
        "doc_id", "spans"
    )


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace each `find_secrets` span in ``text`` with a placeholder, keeping all rows and columns.

    Overlapping or adjacent spans share one placeholder. Texts without secrets, including nulls,
    are unchanged.
    """
    spans_col = unique_column_name(documents, "spans")
    text, spans = F.col("text"), F.col(spans_col)
    redacted = F.when(
        F.size(spans) > 0, _redact_spans(text, spans, placeholder)
    ).otherwise(text)
    return (
        _with_spans(documents, spans_col, rules, index)
        .withColumn("text", redacted)
        .drop(spans_col)
    )


def _with_spans(
    documents: DataFrame,
    spans_col: str,
    rules: Sequence[SecretRule],
    index: DataFrame | None,
) -> DataFrame:
    candidate_cols = [
        unique_column_name(documents, f"candidates_{rule_id}")
        for rule_id in range(len(rules))
    ]
    all_queries = {
        column: trigram_query(rule.pattern)
        for column, rule in zip(candidate_cols, rules)
    }
    index_queries = {
        column: query for column, query in all_queries.items() if query != MATCH_ALL
    }
    block_col = unique_column_name(documents, "candidate_block")
    if index_queries:
        index = trigram_index.build_trigram_index(documents) if index is None else index
        blocks = trigram_index.find_candidate_blocks(
            index, index_queries
        ).withColumnRenamed("block", block_col)
        join_condition = trigram_index.block_number() == F.col(block_col)
        documents = documents.join(prepare_lookup_table(blocks), join_condition, "left")

    text = F.col("text")
    empty_spans = F.array().cast(_SPANS_SCHEMA)
    span_arrays = [empty_spans]
    for rule_id, (column, rule) in enumerate(zip(candidate_cols, rules)):
        is_candidate = (
            trigram_index.is_candidate(F.col(column))
            if column in index_queries
            else F.lit(True)
        )
        has_match = is_candidate & text.rlike(rule.pattern)
        span_arrays.append(
            F.when(has_match, _find_spans(text, rule, rule_id)).otherwise(empty_spans)
        )
    return documents.withColumn(spans_col, F.sort_array(F.concat(*span_arrays))).drop(
        block_col, *index_queries
    )


def _find_spans(text: Column, rule: SecretRule, rule_id: int) -> Column:
    """Return a rule's spans, deriving positions from the cumulative lengths of gaps and matches."""
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), 0)
    segment_lengths = F.zip_with(
        F.split(text, rule.pattern), matches, lambda a, b: F.length(a) + F.length(b)
    )
    spans = F.zip_with(
        _prefix_scan(segment_lengths, lambda acc, length: acc + length),
        _span_lengths(
            matches, F.regexp_extract_all(text, F.lit(rule.pattern), rule.group), rule
        ),
        lambda end, length: F.struct(
            end - length, F.lit(rule_id), end, F.lit(rule.kind)
        ),
    )
    return F.filter(spans.cast(_SPANS_SCHEMA), lambda span: span["start"].isNotNull())


def _span_lengths(matches: Column, secrets: Column, rule: SecretRule) -> Column:
    """Return the length of each match's span, or null if its secret is too short."""

    def span_length(span_text: Column, secret: Column) -> Column:
        return F.when(F.length(secret) >= rule.min_length, F.length(span_text))

    if rule.whole_match:
        return F.zip_with(matches, secrets, span_length)
    return F.transform(secrets, lambda secret: span_length(secret, secret))


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    gap_starts = F.array_prepend(_prefix_scan(spans["end"], F.greatest), 0)
    gap_ends = F.array_append(spans["start"], F.length(text))
    gaps = F.filter(
        F.arrays_zip(gap_starts.alias("start"), gap_ends.alias("end")),
        lambda gap, i: (gap["start"] < gap["end"]) | i.isin(0, F.size(spans)),
    )

    # UTF-32 is fixed-width, so a gap can be sliced by byte offset without scanning from the start.
    def extract_gap(encoded: Column, gap: Column) -> Column:
        gap_bytes = F.substring(
            encoded, 4 * gap["start"] + 1, 4 * (gap["end"] - gap["start"])
        )
        return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), gap_bytes), "UTF-32")

    gap_texts = let(
        F.encode(text, "UTF-32"),
        lambda encoded: F.transform(gaps, lambda gap: extract_gap(encoded, gap)),
    )
    return F.array_join(gap_texts, placeholder)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running sums or maxima of an array of non-negative integers.

    Each append copies the array, so values are scanned in small chunks and the chunk totals are
    carried forward.
    """

    def scan_from_zero(chunk: Column) -> Column:
        def append_total(acc: Column, value: Column) -> Column:
            return F.array_append(acc, combine(F.element_at(acc, -1), value))

        return F.aggregate(chunk, F.array(F.lit(0)).cast("array<int>"), append_total)

    def scan_chunks(array: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(array) + 1, F.lit(_SCAN_CHUNK_SIZE))
        return F.transform(
            starts,
            lambda start: scan_from_zero(F.slice(array, start, _SCAN_CHUNK_SIZE)),
        )

    def apply_carry(chunk: Column, carry: Column) -> Column:
        return F.transform(
            F.slice(chunk, 2, _SCAN_CHUNK_SIZE), lambda total: combine(carry, total)
        )

    def merge_chunks(chunks: Column) -> Column:
        carries = scan_from_zero(
            F.transform(chunks, lambda chunk: F.element_at(chunk, -1))
        )
        return F.flatten(
            F.zip_with(chunks, F.slice(carries, 1, F.size(chunks)), apply_carry)
        )

    return let(let(values, scan_chunks), merge_chunks)
