"""Derive the trigrams that a text must contain to match a regular expression (after Cox, 2012).

Trigrams are lowercase ASCII, so one index serves both case-sensitive and case-insensitive rules.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from re import _parser as syntax

MAX_EXPANSIONS = 16

_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)

# Syntax that Python accepts but interprets differently from Java, which evaluates the rules: nested and
# intersected character classes, \v, octal escapes and free-spacing mode.
_INCOMPATIBLE_SYNTAX = re.compile(r"\[(?:\\.|[^\]\\])*(?:\[|&&)|\\[v0]|\(\?[a-z]*x")


@dataclass(frozen=True)
class AllOf:
    """Logical AND of the terms; always true if there are none."""

    terms: tuple["Query", ...]


@dataclass(frozen=True)
class AnyOf:
    """Logical OR of the terms."""

    terms: tuple["Query", ...]


Query = str | AllOf | AnyOf

MATCH_ALL = AllOf(())


def _all_of(terms: Iterable[Query]) -> Query:
    required = tuple(dict.fromkeys(term for term in terms if term != MATCH_ALL))
    return required[0] if len(required) == 1 else AllOf(required)


def _any_of(terms: Iterable[Query]) -> Query:
    alternatives = tuple(dict.fromkeys(terms))
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return alternatives[0] if len(alternatives) == 1 else AnyOf(alternatives)


def _literals_query(literals: set[str]) -> Query:
    """Match any of the literals by a minimal covering set of trigrams; the rest would add little selectivity."""

    def covering_trigrams(literal: str) -> list[str]:
        return (
            [literal[i : i + 3] for i in range(0, len(literal) - 2, 3)] + [literal[-3:]]
            if len(literal) >= 3
            else []
        )

    return _any_of(_all_of(covering_trigrams(literal)) for literal in sorted(literals))


def _concat_expansions(
    prefixes: set[str] | None, suffixes: set[str] | None
) -> set[str] | None:
    if (
        prefixes is None
        or suffixes is None
        or len(prefixes) * len(suffixes) > MAX_EXPANSIONS
    ):
        return None
    return {prefix + suffix for prefix in prefixes for suffix in suffixes}


def _union_expansions(alternatives: Sequence[set[str] | None]) -> set[str] | None:
    return (
        None
        if None in alternatives
        else _concat_expansions({""}, set().union(*alternatives))
    )


def _expand_sequence(sequence: Iterable[tuple]) -> set[str] | None:
    expansions = {""}
    for element in sequence:
        expansions = _concat_expansions(expansions, _expand_element(element))
    return expansions


def _expand_element(element: tuple) -> set[str] | None:
    """Return all strings that an element of a parsed pattern can match, or None if they cannot be enumerated."""
    opcode, value = element
    if opcode == syntax.LITERAL:
        return {chr(value).lower()} if value < 128 else None
    if opcode == syntax.RANGE and value[1] - value[0] < MAX_EXPANSIONS:
        return _union_expansions(
            [
                _expand_element((syntax.LITERAL, code))
                for code in range(value[0], value[1] + 1)
            ]
        )
    if opcode == syntax.IN:
        return _union_expansions([_expand_element(member) for member in value])
    if opcode == syntax.BRANCH:
        return _union_expansions([_expand_sequence(branch) for branch in value[1]])
    if opcode == syntax.SUBPATTERN:
        return _expand_sequence(value[-1])
    if opcode in _REPEAT_OPCODES and value[1] <= MAX_EXPANSIONS:
        min_repeats, max_repeats, body = value
        return _union_expansions(
            [
                _expand_sequence(list(body) * n)
                for n in range(min_repeats, max_repeats + 1)
            ]
        )
    return {""} if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT) else None


def _element_query(element: tuple) -> Query:
    opcode, value = element
    if opcode == syntax.BRANCH:
        return _any_of(_sequence_query(branch) for branch in value[1])
    if opcode == syntax.SUBPATTERN or (opcode in _REPEAT_OPCODES and value[0] > 0):
        return _sequence_query(value[-1])
    return MATCH_ALL


def _sequence_query(sequence: Iterable[tuple]) -> Query:
    """Split the sequence into runs that expand to at most ``MAX_EXPANSIONS`` literals, and AND their queries."""
    terms, run_literals = [], {""}
    for element in sequence:
        element_literals = _expand_element(element)
        if extended := _concat_expansions(run_literals, element_literals):
            run_literals = extended
        else:
            terms += [
                _literals_query(run_literals),
                MATCH_ALL if element_literals else _element_query(element),
            ]
            run_literals = element_literals or {""}
    return _all_of([*terms, _literals_query(run_literals)])


def build_trigram_query(pattern: str) -> Query:
    """Build a trigram query satisfied by every text that contains a match of the Java regex ``pattern``.

    Returns ``MATCH_ALL`` if no trigram is required, or if the pattern uses syntax that is incompatible with Python.
    """
    try:
        return (
            MATCH_ALL
            if _INCOMPATIBLE_SYNTAX.search(pattern)
            else _sequence_query(syntax.parse(pattern))
        )
    except re.error:
        return MATCH_ALL


def trigrams_in(query: Query) -> set[str]:
    """Return the trigrams whose posting lists are needed to evaluate ``query``."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.terms))
    )
