"""Address vocabularies, compiled into regular expressions and map literals."""

import re
from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import DataFrame

from curbline.functions.expressions import literal, matches, replace, string_map

# The kinds whose terms map to a postal abbreviation.
ABBREVIATED_KINDS = ("direction", "qualifier", "prefix", "suffix")

# Capped because terms are inlined into query plans. A national postal lexicon has under a thousand.
MAX_TERMS = 50_000

WORD_START = "(?<![a-z0-9])"
WORD_END = "(?![a-z0-9])"

_TERM_MARKER = "\x01"


class Lexicon:
    """A mapping from lower-case terms to their standard forms, grouped by kind.

    ``direction``, ``qualifier``, ``prefix`` and ``suffix`` terms map to abbreviations, ``name`` terms
    to full spellings and ``state`` terms to state codes. ``institution`` and ``placeholder`` are
    plain phrase lists.
    """

    def __init__(self, entries: Iterable[tuple[str, str, str]]):
        self._by_kind: dict[str, dict[str, str]] = {}
        for kind, term, standard in sorted(entries):
            self._by_kind.setdefault(kind, {})[term] = standard

    @classmethod
    def from_table(cls, df: DataFrame, max_terms: int = MAX_TERMS) -> "Lexicon":
        """Load a table of ``kind``, ``term`` and ``standard``. Raise ``ValueError`` if it exceeds ``max_terms`` rows."""
        rows = df.select("kind", "term", "standard").take(max_terms + 1)
        if len(rows) > max_terms:
            raise ValueError(f"a lexicon may hold at most {max_terms} terms")
        return cls(map(tuple, rows))

    def pattern(self, *kinds: str) -> str:
        """Return a regex that matches any term of the given kinds, trying longer terms first."""
        terms = self.terms(*kinds)
        return f"(?:{_build_trie_pattern(terms)})" if terms else "(?!)"

    def terms(self, *kinds: str) -> list[str]:
        """Return the sorted terms of the given kinds."""
        return sorted(filter(None, self._standards(kinds)))

    def is_term(self, text: str, *kinds: str) -> str:
        """Return SQL that tests whether the entire text is a term of the given kinds."""
        return matches(text, rf"^{self.pattern(*kinds)}\z")

    def contains_term(self, text: str, *kinds: str) -> str:
        """Return SQL that tests whether a term of the given kinds occurs with no adjacent letter or digit."""
        return matches(text, WORD_START + self.pattern(*kinds) + WORD_END)

    def standard(self, term: str, *kinds: str) -> str:
        """Return SQL for a term's standard form, or null if it is not a term of the given kinds."""
        return f"{string_map(self._standards(kinds))}[{term}]"

    def rewrite(self, text: str, *kinds: str) -> str:
        """Return SQL that replaces every term with its standard form in a single left-to-right pass."""
        delimited = replace(
            text,
            WORD_START + self.pattern(*kinds) + WORD_END,
            f"{_TERM_MARKER}$0{_TERM_MARKER}",
        )
        return (
            f"array_join(transform(split({delimited}, {literal(_TERM_MARKER)}),"
            f" (piece, i) -> IF(i % 2 = 1, {self.standard('piece', *kinds)}, piece)), '')"
        )

    def strip_ends(self, text: str, leading_kind: str, trailing_kind: str) -> str:
        """Return SQL that strips the longest leading term of one kind and the longest trailing term of another."""
        leading_pattern = f"^{self.pattern(leading_kind)}{WORD_END}"
        trailing_pattern = rf"{self.pattern(trailing_kind)}\z"
        return f"trim({replace(text, f'{WORD_START}(?:{leading_pattern}|{trailing_pattern})')})"

    def _standards(self, kinds: Iterable[str]) -> dict[str, str]:
        return {
            term: standard
            for kind in kinds
            for term, standard in self._by_kind.get(kind, {}).items()
        }


def _build_trie_pattern(terms: list[str]) -> str:
    """Build a regex alternation from sorted terms, factoring out common prefixes to avoid trying every term."""
    branches = [
        re.escape(first_char) + _build_trie_pattern([term[1:] for term in group])
        for first_char, group in groupby(filter(None, terms), key=lambda term: term[0])
    ]
    if "" in terms:
        branches.append("")
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"
