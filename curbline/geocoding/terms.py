"""Generate the spelling variants and word n-grams used to look up a parsed address's street and city."""

from pyspark.sql import DataFrame

from curbline.functions.expressions import extract_all, let, matches, replace
from curbline.functions.lexicon import ABBREVIATED_KINDS, Lexicon
from curbline.functions.number_words import number_variants
from curbline.functions.phonetic import KEY_DETERMINING_PREFIX
from curbline.functions.text import ascii_trim, shortest_text, word_ngrams
from curbline.operators.frames import with_columns, with_columns_no_pushdown

# Match contiguous sequences of words that are valid in a street name or a city name.
_STREET_WORDS_PATTERN = r"(?:\b(?:\d+\w*|[a-z'-]+)\s*)++"
_CITY_WORDS_PATTERN = r"(?:\b[a-z'-]+\s*)++"

# A full state name may actually be the street or the city, as in '1600 Pennsylvania'.
_STATE_NAME_EXPR = "IF(length(state_text) > 2, array(state_text), array())"


def expand_spellings(texts: str, lexicon: Lexicon) -> str:
    """Return SQL that expands an array of strings with their spelled-out, abbreviated and number-word variants."""
    for variants in (
        f"array(text, {lexicon.rewrite('text', 'name')})",
        f"array(text, {lexicon.rewrite('text', *ABBREVIATED_KINDS)})",
        number_variants("text"),
    ):
        texts = f"array_distinct(flatten(transform({texts}, text -> {variants})))"
    return texts


def street_variants(lexicon: Lexicon) -> str:
    """Return SQL for all spelling variants of the possible street names in a parsed address."""
    word_sequences = _extract_word_sequences(
        replace("rest", r"\P{ASCII}", ","), _STREET_WORDS_PATTERN
    )
    return _coalesce_empty_array(
        expand_spellings(word_sequences, lexicon), _STATE_NAME_EXPR
    )


def city_strings(lexicon: Lexicon) -> str:
    """Return SQL for the possible city names in a parsed address."""
    last_sequence = (
        f"slice({_extract_word_sequences('rest', _CITY_WORDS_PATTERN)}, -1, 1)"
    )
    spellings = f"flatten(transform({last_sequence}, text -> array(text, {lexicon.rewrite('text', 'name')})))"
    return f"array_union({spellings}, {_STATE_NAME_EXPR})"


def city_terms(texts: str, lexicon: Lexicon, only_for_keys: bool = False) -> str:
    """Return SQL for the word n-grams of city strings. Standalone abbreviations are kept only if nothing else remains."""
    significant_ngrams = (
        f"filter(runs, run -> NOT {lexicon.is_term('run', *ABBREVIATED_KINDS)})"
    )
    return let(
        _coalesce_empty_array(significant_ngrams, "runs"),
        runs=_search_ngrams(texts, lexicon, only_for_keys),
    )


def add_street_terms(
    addresses: DataFrame, lexicon: Lexicon, only_for_keys: bool = False
) -> DataFrame:
    """Derive street search terms by stripping the city from ``variants``. Requires ``city_forms`` and ``number``.

    Adds ``street_text``, which candidates are compared with, and ``street_terms``, the word n-grams
    without directions and street types. For city-only addresses they are null and empty, respectively.
    """
    streets = with_columns(
        addresses, _streets=let(_strip_city("variants", "forms"), forms="city_forms")
    )
    stripped_ngram = lexicon.strip_ends(
        lexicon.strip_ends("run", "direction", "direction"), "prefix", "suffix"
    )
    stripped_ngrams = (
        f"array_except(transform(runs, run -> {stripped_ngram}), array(''))"
    )
    # If only abbreviations remain, as in '12 St', the number is probably the street name.
    only_abbreviations = (
        f"forall(spans, span -> {lexicon.is_term('span', *ABBREVIATED_KINDS, 'name')})"
    )
    terms = let(
        f"IF(size(spans) > 0 AND {only_abbreviations}, array_union(spans, array(number)), spans)",
        runs=_search_ngrams("_streets", lexicon, only_for_keys),
        spans=_coalesce_empty_array(stripped_ngrams, "runs"),
    )
    return with_columns_no_pushdown(
        streets, street_text=shortest_text("_streets"), street_terms=terms
    ).drop("_streets")


def _search_ngrams(texts: str, lexicon: Lexicon, only_for_keys: bool) -> str:
    """Return SQL for all word n-grams or, with ``only_for_keys``, a subset that yields the same phonetic keys.

    Once an n-gram is long enough to determine its key, with padding on both sides for terms that get stripped,
    longer n-grams starting at the same word only duplicate that key. Skipping them reduces the cost of long
    free-text input from cubic to linear.
    """
    if not only_for_keys:
        return word_ngrams(texts)
    padding_words = 3 * max(
        (len(term.split()) for term in lexicon.terms(*ABBREVIATED_KINDS, "name")),
        default=0,
    )
    return word_ngrams(
        texts,
        f"(?:[^ ]++ ){{{padding_words}}}{KEY_DETERMINING_PREFIX}[^ ]*(?: [^ ]+){{0,{padding_words}}}|.*",
    )


def _strip_city(variants: str, city_forms: str) -> str:
    prefix = "left(variant, length(variant) - length(form))"
    ends_with_city = (
        f"endswith(variant, form) AND NOT {matches(f'right({prefix}, 1)', '[a-z0-9]')}"
    )
    # The longest city form leaves the shortest prefix, which also sorts first, so array_min selects it.
    remainder = f"array_min(transform(filter({city_forms}, form -> {ends_with_city}), form -> trim({prefix})))"
    return f"array_except(transform({variants}, variant -> coalesce({remainder}, variant)), array(''))"


def _extract_word_sequences(text: str, pattern: str) -> str:
    return f"transform({extract_all(text, pattern)}, found -> {ascii_trim('found')})"


def _coalesce_empty_array(preferred: str, fallback: str) -> str:
    return let(f"IF(size(preferred) > 0, preferred, {fallback})", preferred=preferred)
