"""Boolean trigram queries of regular expressions: what every match of a pattern must contain."""

from __future__ import annotations

import re
from itertools import product

#: A list of stretches of the pattern, for each its spellings, for each spelling its trigrams. Every match has,
#: for each stretch, all trigrams of one spelling at least.
Query = list[list[list[str]]]

_GROUPS = re._constants.SUBPATTERN, re._constants.ATOMIC_GROUP
_REPEATS = re._constants.MAX_REPEAT, re._constants.MIN_REPEAT, re._constants.POSSESSIVE_REPEAT

#: Most spellings that one stretch of a pattern is expanded into.
MAX_SPELLINGS = 64


def trigram_query(pattern: str) -> Query:
    """The lower-case trigrams that a match of `pattern` needs; empty if it needs none and texts must be scanned in full."""
    spellings, query = [""], []
    for part in [*_spelled(re._parser.parse(pattern)), None]:
        if part is not None and len(spellings) * len(part) <= MAX_SPELLINGS:
            spellings = [a + b for a, b in product(spellings, part)]
            continue
        query += _clauses(spellings)
        spellings = part if part is not None and len(part) <= MAX_SPELLINGS else [""]
    return query


def _clauses(spellings: list[str]) -> Query:
    if any(len(s) < 3 for s in spellings):
        return []
    return [[sorted({s[i : i + 3].lower() for i in range(len(s) - 2)}) for s in spellings]]


def _spelled(items) -> list[list[str] | None]:
    """For each part of a parsed pattern the texts it can stand for, or None where they are too many."""
    out: list[list[str] | None] = []
    for kind, value in items:
        if kind is re._constants.LITERAL:
            out.append([chr(value)])
        elif kind in _GROUPS:
            out += _spelled(value[-1] if kind is re._constants.SUBPATTERN else value)
        elif kind is re._constants.BRANCH:
            choices = [_whole(branch) for branch in value[1]]
            out.append(None if None in choices else [text for choice in choices for text in choice])
        elif kind in _REPEATS and value[1] == 1:
            choice = _whole(value[2])
            out.append(None if choice is None else [*([""] if value[0] == 0 else []), *choice])
        else:
            out.append(None)
    return out


def _whole(items) -> list[str] | None:
    texts = [""]
    for part in _spelled(items):
        if part is None or len(texts) * len(part) > MAX_SPELLINGS:
            return None
        texts = [a + b for a, b in product(texts, part)]
    return texts
