"""Which trigrams a text must hold for a regular expression to match it."""

from __future__ import annotations

from itertools import product
from re import _constants as ops
from re import _parser as parser

#: All trigrams of at least one set must occur.
Clause = frozenset[frozenset[str]]
_MOST_STRINGS = 64


def required_trigrams(pattern: str) -> list[Clause]:
    """Clauses that hold for every text with a match, in lower case; none if nothing is mandatory.

    Strings that must occur as they are become their trigrams. Open repeats, large
    character classes and everything else that is not understood end a string.
    """
    return _clauses(parser.parse(pattern))[1]


def _clauses(items) -> tuple[set[str] | None, list[Clause]]:
    """The strings the items match, if few, and the clauses found in them."""
    strings, whole, found = {""}, True, []
    for op, value in items:
        options, inner = _options(op, value)
        if options is not None and len(strings) * len(options) <= _MOST_STRINGS:
            strings = {a + b for a, b in product(strings, options)}
            continue
        found += _clause(strings) + inner + (_clause(options) if options else [])
        strings, whole = {""}, False
    found += _clause(strings)
    return (strings if whole else None), found


def _options(op, value) -> tuple[set[str] | None, list[Clause]]:
    if op is ops.LITERAL:
        return {chr(value).lower()}, []
    if op is ops.IN and all(kind is ops.LITERAL for kind, _ in value):
        return {chr(x).lower() for _, x in value}, []
    if op is ops.SUBPATTERN:
        return _clauses(value[-1])
    if op is ops.BRANCH:
        parts = [_clauses(x) for x in value[1]]
        if all(strings is not None for strings, _ in parts):
            return set().union(*(strings for strings, _ in parts)), []
        if all(clauses for _, clauses in parts):
            return None, [_least(frozenset().union(*(clauses[0] for _, clauses in parts)))]
    if op is ops.MAX_REPEAT:
        low, high, inner = value
        strings, clauses = _clauses(inner)
        if strings is not None and (low, high) == (0, 1):
            return strings | {""}, []
        if strings is not None and low == high == 1:
            return strings, []
        return None, clauses if low else []
    return None, []


def _clause(strings: set[str]) -> list[Clause]:
    if any(len(s) < 3 for s in strings):
        return []
    return [_least(frozenset(frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings))]


def _least(clause: Clause) -> Clause:
    """Without sets that another one makes needless."""
    return frozenset(x for x in clause if not any(y < x for y in clause))
