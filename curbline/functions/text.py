"""SQL expressions for normalizing address text and extracting substrings."""

from string import ascii_lowercase, ascii_uppercase

from curbline.functions.expressions import extract, extract_all, matches, replace

# The maximum number of digits guaranteed to fit in a bigint.
MAX_NUMBER_DIGITS = 18

_TRAILING_DIGITS_PATTERN = r"(?<![0-9])[0-9]++\z"


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def ascii_trim(text: str) -> str:
    """Remove leading and trailing ASCII whitespace."""
    return rf"btrim({text}, ' \t\n\u000B\u000C\r')"


def clean_address(address: str) -> str:
    """Normalize an address to the lowercase form used for all parsing and matching."""
    sanitized = replace(ascii_trim(address), r"[^a-zA-Z0-9 ,'&@/-]+")
    return f"lower({replace(sanitized, '  +', ' ')})"


def is_blank(text: str) -> str:
    """Check whether the text is null, empty or only Unicode whitespace."""
    return f"({text} IS NULL OR NOT " + matches(text, r"\P{IsWhite_Space}") + ")"


def digit_suffix(text: str) -> str:
    """Return the trailing ASCII digits, or '' if there are none."""
    return extract(text, _TRAILING_DIGITS_PATTERN)


def nondigit_prefix(text: str) -> str:
    """Return the text with its :func:`digit_suffix` removed."""
    return replace(text, _TRAILING_DIGITS_PATTERN)


def trailing_number(text: str) -> str:
    """Parse the trailing digits as a bigint; null if there are none or too many."""
    digits = extract(text, rf"(?<![0-9])[0-9]{{1,{MAX_NUMBER_DIGITS}}}\z")
    return f"try_cast({digits} AS bigint)"


def leading_number(text: str) -> str:
    """Parse the leading digits as a bigint; 0 if there are none or too many."""
    digits = extract(text, rf"^[0-9]{{1,{MAX_NUMBER_DIGITS}}}(?![0-9])")
    return f"CAST(concat('0', {digits}) AS bigint)"


def shortest_text(texts: str) -> str:
    """Return the shortest string in an array, breaking ties by code point; null if the array is empty."""
    return f"array_min(transform({texts}, text -> struct(length(text), text))).text"


def word_ngrams(texts: str, extent_pattern: str = ".*") -> str:
    """Return the distinct word n-grams of all lengths in an array of strings.

    The longest n-gram at each word is the match of ``extent_pattern`` there, by default the rest of the string.
    """
    longest_ngrams = extract_all(
        f"trim({replace('text', '  +', ' ')})",
        f"(?s)(?:^| )(?=[^ ])(?=({extent_pattern}))",
        1,
    )
    prefixes = (
        "transform(split(run, ' '), (word, i) -> substring_index(run, ' ', i + 1))"
    )
    all_longest_ngrams = f"flatten(transform({texts}, text -> {longest_ngrams}))"
    return (
        f"array_distinct(flatten(transform({all_longest_ngrams}, run -> {prefixes})))"
    )
