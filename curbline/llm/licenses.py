"""Licence notice detection with a positional inverted index of rare words, using only built-in Spark functions.

The first pass computes the document frequency of each template word. Every template is then indexed by its
words with the highest inverse document frequency (IDF), along with their offsets. The second pass looks up each
document's rare words, and each posting votes for a template starting at the word's position minus its offset.
Candidates with enough votes are verified word by word. A template that allows d missing words is indexed by its
d + 2 rarest, so two always remain: word frequencies affect the cost of a scan, never which matches it finds.
"""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from math import log
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from curbline.functions.expressions import (
    double,
    extract_all,
    let,
    literal,
    string_array,
    struct,
)
from curbline.llm.license_templates import TEMPLATES, LicenseTemplate
from curbline.operators.frames import with_columns_no_pushdown

# Applied after ASCII lowercasing: a word is a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_WORDS_SQL = extract_all(
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')",
    WORD_PATTERN,
)
_MIN_VOTES = 2


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_percent: int = 80,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``matches``, their sorted distinct ``labels`` and best ``score``.

    A template matches where its key phrases and at least ``min_percent`` of its words appear at the expected
    offsets. Each match has a zero-based ``start`` word position, the ``template`` index and ``label``, and a
    ``score``: the fraction of the template's total IDF that matched. All matches are returned, including overlapping
    ones, for texts of any length. A null or empty text has no words, no matches and a score of 0. Rows are scanned
    independently regardless of id, other columns are ignored, and empty input gives empty output. No text is shuffled.
    """
    template_words = [_tokenize(template.wording) for template in templates]
    if not template_words or not all(template_words):
        raise ValueError("at least one template is needed, and each must have words")
    idf = _compute_idf(
        docs, sorted({word for words in template_words for word in words})
    )
    missing_limits = [
        len(words) * (100 - min_percent) // 100 for words in template_words
    ]
    templates_sql = ", ".join(
        _template_struct_sql(*entry, idf)
        for entry in zip(templates, template_words, missing_limits)
    )

    tokenized_df = with_columns_no_pushdown(
        docs.select("doc_id", "text"), words=_WORDS_SQL
    ).drop("text")
    matches_sql = let(
        "sort_array(filter(verified, found -> found IS NOT NULL))",
        catalogue=f"array({templates_sql})",
        votes=_votes_sql(_build_postings(template_words, missing_limits, idf)),
        agreed="filter(votes, (vote, i) -> "
        "NOT vote <=> get(votes, i - 1) AND vote <=> get(votes, i + catalogue[vote.template].votes - 1))",
        verified=f"transform(agreed, vote -> {_verify_match_sql()})",
    )
    return with_columns_no_pushdown(tokenized_df, matches=matches_sql).selectExpr(
        "doc_id",
        "CAST(size(words) AS bigint) AS n_words",
        "matches",
        "sort_array(array_distinct(matches.label)) AS labels",
        "coalesce(array_max(matches.score), 0D) AS score",
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(
        WORD_PATTERN, text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def _compute_idf(docs: DataFrame, vocabulary: Sequence[str]) -> dict[str, float]:
    """Compute the smoothed IDF of each vocabulary word. An empty-string sentinel counts the total documents."""
    doc_terms_sql = (
        f"array_append(array_intersect({_WORDS_SQL}, {string_array(vocabulary)}), '')"
    )
    doc_freqs = dict(
        docs.selectExpr(f"explode({doc_terms_sql}) AS word")
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: 1 + log((1 + doc_freqs.get("", 0)) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


def _build_postings(
    template_words: Sequence[list[str]],
    missing_limits: Sequence[int],
    idf: Mapping[str, float],
) -> dict[str, list[str]]:
    """Map each rare word to its postings list of (template index, word offset) SQL structs."""
    postings = defaultdict(list)
    for template_index, (words, max_missing) in enumerate(
        zip(template_words, missing_limits)
    ):
        for offset, word in sorted(enumerate(words), key=lambda item: -idf[item[1]])[
            : max_missing + _MIN_VOTES
        ]:
            postings[word].append(
                struct(template=str(template_index), offset=str(offset))
            )
    return postings


def _template_struct_sql(
    template: LicenseTemplate,
    words: list[str],
    max_missing: int,
    idf: Mapping[str, float],
) -> str:
    """Build a SQL struct with the fields needed to verify a template match."""
    required_offsets = set()
    for phrase in map(_tokenize, template.key_phrases or [template.wording]):
        starts = [
            start
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        ]
        if not starts:
            raise ValueError(
                f"the key phrase {' '.join(phrase)!r} is not in the wording of {template.label}"
            )
        required_offsets.update(range(starts[0], starts[0] + len(phrase)))
    word_structs = (
        struct(
            word=literal(word),
            idf=double(idf[word]),
            mandatory=str(offset in required_offsets),
        )
        for offset, word in enumerate(words)
    )
    return struct(
        label=literal(template.label),
        places=f"array({', '.join(word_structs)})",
        idf=double(sum(map(idf.get, words))),
        may_lose=str(max_missing),
        not_after=string_array(template.not_after),
        votes=str(max(min(_MIN_VOTES, len(words) - max_missing), 1)),
    )


def _votes_sql(postings: Mapping[str, list[str]]) -> str:
    """Build SQL for the sorted (template, start) votes produced by looking up ``words`` in the index."""
    map_entries = ", ".join(
        f"{literal(word)}, array({', '.join(word_postings)})"
        for word, word_postings in postings.items()
    )
    is_indexed = f"word IN ({', '.join(map(literal, postings))})"
    positions_sql = (
        f"array_remove(transform(words, (word, i) -> IF({is_indexed}, i, -1)), -1)"
    )
    vote_sql = struct(template="posting.template", start="i - posting.offset")
    return f"sort_array(flatten(transform({positions_sql}, i -> transform(map({map_entries})[words[i]], posting -> {vote_sql}))))"


def _verify_match_sql() -> str:
    """Build SQL for the match at candidate ``vote``, or null if a key phrase or too many words are missing."""
    score_sql = (
        "1 - aggregate(missing, 0D, (lost, place) -> lost + place.idf) / template.idf"
    )
    match_sql = struct(
        start="CAST(vote.start AS bigint)",
        template="vote.template",
        label="template.label",
        score=score_sql,
    )
    has_excluded_prefix = (
        "array_contains(template.not_after, get(words, vote.start - 1))"
    )
    is_mismatch = (
        "size(missing) > template.may_lose OR exists(missing, place -> place.mandatory)"
    )
    return let(
        f"IF({is_mismatch} OR {has_excluded_prefix}, NULL, {match_sql})",
        template="catalogue[vote.template]",
        missing="filter(template.places, (place, i) -> NOT place.word <=> get(words, vote.start + i))",
    )
