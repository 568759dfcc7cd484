"""Build a Boolean trigram query that every match of a regular expression satisfies (Cox, 2012)."""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

# Size limits for expanding alternatives into explicit sets of strings.
_MAX_STRINGS = 64
_MAX_CHAR_CLASS_SIZE = 6

# Syntax that Java parses differently from Python: class operations, \v, octals, and some flags.
_JAVA_ONLY_SYNTAX = re.compile(r"&&|\[(?:\\.|[^\]\\])*\[|\\[v0]|\(\?[a-zA-Z]*[uUx]")


@dataclass(frozen=True)
class TrigramQuery:
    """An AND or OR over `terms`, each of which is a lowercase trigram or a nested query."""

    needs_all: bool
    terms: frozenset

    @property
    def trigrams(self) -> frozenset[str]:
        """All trigrams in the query, including those in nested queries."""
        nested = (
            {term} if isinstance(term, str) else term.trigrams for term in self.terms
        )
        return frozenset().union(*nested)


MATCH_ALL = TrigramQuery(True, frozenset())


def trigram_query(pattern: str) -> TrigramQuery:
    """Return the query that lowercased text must satisfy; `MATCH_ALL` if no trigram is required."""
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _as_query(_analyse_sequence(syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL


def _all_of(terms: Iterable) -> TrigramQuery:
    return TrigramQuery(True, frozenset(terms) - {MATCH_ALL})


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    queries = frozenset(queries)
    return MATCH_ALL if MATCH_ALL in queries else TrigramQuery(False, queries)


# Analysis result for a subpattern: the set of strings it can match, or a query as a fallback.
_MatchInfo = set[str] | TrigramQuery


def _as_query(known: _MatchInfo) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    minimal = (
        text for text in known if not any(other in text for other in known - {text})
    )
    return _any_of(
        _all_of(text[k : k + 3] for k in range(len(text) - 2)) for text in minimal
    )


def _analyse_sequence(elements: Iterable) -> _MatchInfo:
    segments, current = [], {""}
    for info in (_analyse_element(*element) for element in elements):
        if isinstance(info, TrigramQuery):
            segments, current = [*segments, current, info], {""}
        elif len(current) * len(info) > _MAX_STRINGS:
            segments, current = [*segments, current], info
        else:
            current = {prefix + suffix for prefix in current for suffix in info}
    return _all_of(map(_as_query, [*segments, current])) if segments else current


def _analyse_alternatives(branches: list[_MatchInfo]) -> _MatchInfo:
    if all(isinstance(branch, set) for branch in branches):
        return set().union(*branches)
    return _any_of(map(_as_query, branches))


def _analyse_element(opcode: int, value) -> _MatchInfo:
    match opcode:
        case syntax.LITERAL if value < 128:
            return {chr(value).lower()}
        case syntax.IN if len(value) <= _MAX_CHAR_CLASS_SIZE:
            return _analyse_alternatives(
                [_analyse_element(*member) for member in value]
            )
        case syntax.BRANCH:
            return _analyse_alternatives(
                [_analyse_sequence(branch) for branch in value[1]]
            )
        case syntax.SUBPATTERN:
            return _analyse_sequence(value[3])
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = value
            if (min_repeats, max_repeats) == (0, 1):
                return _analyse_alternatives([_analyse_sequence(body), {""}])
            if min_repeats > 0:
                return _as_query(_analyse_sequence(body))
    return MATCH_ALL
