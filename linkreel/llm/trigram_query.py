"""Derive the trigrams that a text must contain to match a regular expression (Cox, 2012).

A query is a necessary but not sufficient condition on the lowercased text. Unsupported syntax is
conservatively treated as matching anything.
"""

import re
import warnings
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from re import _parser as syntax

# Above these limits, expanding a character class or exact-string set is not selective enough.
_MAX_CLASS_SIZE = 8
_MAX_EXACT_STRINGS = 64
# Syntax that differs between Java, which runs the patterns, and Python, which parses them here.
_DIALECT_SPECIFIC_SYNTAX = re.compile(r"\\v|\\\d\d|&&|\[[^]]*\[|\{,")
_WILDCARD_NODE = (syntax.ANY, None)


@dataclass(frozen=True)
class AllOf:
    """Conjunction (AND) of subqueries. An empty conjunction matches every text."""

    parts: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    """Disjunction (OR) of subqueries."""

    parts: frozenset["Query"]


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())


def trigram_query(pattern: str) -> Query:
    """Build the trigram query for a pattern, or return `MATCH_ALL` if no trigram is required."""
    if _DIALECT_SPECIFIC_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="error", category=FutureWarning):
            parsed = syntax.parse(pattern, re.ASCII)
    except (re.error, ValueError, FutureWarning):
        return MATCH_ALL
    return (
        MATCH_ALL
        if parsed.state.flags & re.VERBOSE
        else _to_query(_analyze_sequence(parsed))
    )


def collect_trigrams(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(collect_trigrams, query.parts))
    )


def all_of(parts: Iterable[Query]) -> Query:
    """Combine subqueries with AND, flattening nested conjunctions."""
    flat = frozenset(
        p for part in parts for p in (part.parts if type(part) is AllOf else [part])
    )
    return next(iter(flat)) if len(flat) == 1 else AllOf(flat)


def any_of(parts: Iterable[Query]) -> Query:
    """Combine subqueries with OR, flattening nested disjunctions."""
    flat = frozenset(
        p for part in parts for p in (part.parts if type(part) is AnyOf else [part])
    )
    if MATCH_ALL in flat:
        return MATCH_ALL
    return next(iter(flat)) if len(flat) == 1 else AnyOf(flat)


# Analysis result for a subpattern: the set of all strings it can match, or a query as a fallback.
_MatchInfo = set[str] | Query


def _to_query(known: _MatchInfo) -> Query:
    if not isinstance(known, set):
        return known
    minimal_strings = [
        text for text in known if not any(other in text for other in known - {text})
    ]
    return any_of(
        all_of(text[i : i + 3] for i in range(len(text) - 2))
        for text in minimal_strings
    )


def _analyze_sequence(items: Iterable[tuple]) -> _MatchInfo:
    exact_strings, conjuncts = {""}, []
    for match_info in map(_analyze_node, _unroll_nodes(items)):
        if not isinstance(match_info, set):
            exact_strings, conjuncts = {""}, [*conjuncts, exact_strings, match_info]
        elif len(exact_strings) * len(match_info) > _MAX_EXACT_STRINGS:
            exact_strings, conjuncts = match_info, [*conjuncts, exact_strings]
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in match_info
            }
    return (
        all_of(map(_to_query, [*conjuncts, exact_strings]))
        if conjuncts
        else exact_strings
    )


def _unroll_nodes(items: Iterable[tuple]) -> Iterator[tuple]:
    """Yield parse nodes with groups inlined and up to three required repetitions unrolled."""
    for opcode, argument in items:
        if opcode is syntax.SUBPATTERN and not argument[1] & (re.UNICODE | re.VERBOSE):
            yield from _unroll_nodes(argument[-1])
        elif opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
            min_repeats, max_repeats, body = argument
            if (min_repeats, max_repeats) == (0, 1):
                yield syntax.BRANCH, (None, [[], body])
                continue
            for _ in range(min(min_repeats, 3)):
                yield from _unroll_nodes(body)
            if max_repeats > min(min_repeats, 3):
                yield _WILDCARD_NODE
        else:
            yield opcode, argument


def _analyze_node(item: tuple) -> _MatchInfo:
    opcode, argument = item
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    if opcode is syntax.LITERAL:
        return _expand_char_class([item])
    if opcode is syntax.IN:
        return _expand_char_class(argument)
    if opcode is syntax.BRANCH:
        branches = [_analyze_sequence(branch) for branch in argument[1]]
        if all(isinstance(branch, set) for branch in branches):
            return set().union(*branches)
        return any_of(map(_to_query, branches))
    return MATCH_ALL


def _expand_char_class(members: list[tuple]) -> _MatchInfo:
    characters = set()
    for opcode, argument in members:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return MATCH_ALL
        first, last = argument if opcode is syntax.RANGE else (argument, argument)
        if last > 127:
            return MATCH_ALL
        characters |= {chr(code).lower() for code in range(first, last + 1)}
    return characters if len(characters) <= _MAX_CLASS_SIZE else MATCH_ALL
