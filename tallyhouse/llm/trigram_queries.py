"""Derive the trigrams a text must contain to match a regular expression.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). A query is a set of
alternatives, each a set of lowercase trigrams that must all occur. Unsupported constructs make the
query less selective but never cause false negatives; the least selective query, `MATCH_ALL`,
matches every text.
"""

import re
from collections.abc import Iterable
from re import _constants as ops
from re import _parser

type Query = frozenset[frozenset[str]]
type _Element = tuple[object, object]

MATCH_ALL: Query = frozenset({frozenset()})

_MAX_ALTERNATIVES = 64
_MAX_CLASS_SIZE = 8
# Spark and `re` interpret nested classes, intersections, \v and the u and x flags differently.
_INCOMPATIBLE_REGEX_SYNTAX = re.compile(r"\[(?:\\.|[^\]\\])*\[|&&|\\v|\(\?[a-z]*[ux]")


def build_trigram_query(pattern: str) -> Query:
    """Build a query satisfied by the lowercased form of every text that matches `pattern`."""
    if _INCOMPATIBLE_REGEX_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _query_from_sequence(_parser.parse(pattern))
    except re.error:
        return MATCH_ALL


def _or_query(alternatives: Iterable[frozenset[str]]) -> Query:
    """Combine alternatives with OR, dropping any that is a strict superset of another."""
    alternatives = set(alternatives)
    return frozenset(
        alt for alt in alternatives if not any(other < alt for other in alternatives)
    )


def _and_query(left: Query, right: Query) -> Query:
    if len(left) * len(right) > _MAX_ALTERNATIVES:
        return right if left == MATCH_ALL else left
    return _or_query(left_alt | right_alt for left_alt in left for right_alt in right)


def _query_from_strings(strings: set[str]) -> Query:
    return _or_query(
        frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in strings
    )


def _query_from_sequence(sequence: Iterable[_Element]) -> Query:
    """Expand runs of elements that match only a few strings, and require one string per run."""
    query, run = MATCH_ALL, {""}
    for element in sequence:
        strings = _expand_element(*element)
        if extended_run := _concat_string_sets(run, strings):
            run = extended_run
            continue
        query = _and_query(query, _query_from_strings(run))
        run = strings or {""}
        if not strings:
            query = _and_query(query, _query_from_element(*element))
    return _and_query(query, _query_from_strings(run))


def _query_from_element(opcode: object, argument: object) -> Query:
    match opcode, argument:
        case ops.SUBPATTERN, (*_, inner):
            return _query_from_sequence(inner)
        case ops.BRANCH, (_, branches):
            return _or_query(
                alt for branch in branches for alt in _query_from_sequence(branch)
            )
        case ops.MAX_REPEAT | ops.MIN_REPEAT | ops.POSSESSIVE_REPEAT, (
            min_count,
            _,
            inner,
        ):
            return _query_from_sequence(list(inner) * min(min_count, 3))
    return MATCH_ALL


def _concat_string_sets(
    prefixes: set[str] | None, suffixes: set[str] | None
) -> set[str] | None:
    if prefixes and suffixes and len(prefixes) * len(suffixes) <= _MAX_ALTERNATIVES:
        return {prefix + suffix for prefix in prefixes for suffix in suffixes}
    return None


def _expand_sequence(sequence: Iterable[_Element]) -> set[str] | None:
    strings = {""}
    for element in sequence:
        strings = _concat_string_sets(strings, _expand_element(*element))
    return strings


def _union_string_sets(
    string_sets: list[set[str] | None], limit: int
) -> set[str] | None:
    strings = set().union(*string_sets) if all(string_sets) else None
    return strings if strings and len(strings) <= limit else None


def _expand_element(opcode: object, argument: object) -> set[str] | None:
    """Return all strings an element matches, lowercased, or None if too many or non-ASCII."""
    match opcode, argument:
        case ops.LITERAL, code if code < 128:
            return {chr(code).lower()}
        case ops.RANGE, (first, last) if last < 128:
            return {chr(code).lower() for code in range(first, last + 1)}
        case ops.IN, members:
            return _union_string_sets(
                [_expand_element(*member) for member in members], _MAX_CLASS_SIZE
            )
        case ops.AT | ops.ASSERT | ops.ASSERT_NOT, _:
            return {""}
        case ops.SUBPATTERN, (*_, inner):
            return _expand_sequence(inner)
        case ops.BRANCH, (_, branches):
            return _union_string_sets(
                [_expand_sequence(branch) for branch in branches], _MAX_ALTERNATIVES
            )
        case ops.MAX_REPEAT | ops.MIN_REPEAT, (min_count, max_count, inner) if (
            max_count <= 3
        ):
            repeats = [
                _expand_sequence(list(inner) * n)
                for n in range(min_count, max_count + 1)
            ]
            return _union_string_sets(repeats, _MAX_ALTERNATIVES)
    return None
