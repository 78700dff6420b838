"""Phonetic keys for matching names despite misspellings."""

from curbline.functions.expressions import extract, let, literal, matches, replace
from curbline.functions.text import ascii_trim

KEY_LENGTH = 5

# Metaphone rules as (phoneme, pattern). The first matching rule applies to each letter, and letters
# that match no rule are left unchanged. '0' encodes TH.
_PHONEME_RULES = (
    ("K", "(?<=S)C(?=H)|^C(?=H(?![AEIOU]))"),
    ("X", "C(?=IA|H)|S(?=H|I[OA])|T(?=I[OA])"),
    ("S", "C(?=[EIY])|Z"),
    ("J", "D(?=G[EIY])|G(?=[EIY](?!G))"),
    ("F", "G(?=H(?![AEIOU]))|P(?=H)|V"),
    ("0", "T(?=H)"),
    ("T", "D"),
    ("K", "[CGQX]"),
)

# Metaphone patterns for silent letters. These take precedence over the phoneme rules.
_SILENT_INITIALS = "[KGP](?=N)|A(?=E)|W(?=R)"
_ALWAYS_SILENT = r"(?!^)[AEIOU]|(?<=([ABD-Z]))\1"
_SILENT_CONSONANTS = (
    "(?<=S)C(?=[EIY])",
    "(?<=[BDH]..|H...)G(?=H(?![AEIOU]))|G(?=NED)|(?<=D)G(?=[EIY])",
    "(?<=[CGPST])H|(?<=[AEIOU])H(?![AEIOU])",
    "(?<=C)K",
    "T(?=CH)",
    "[WY](?![AEIOU])",
)

# Consonants that no Metaphone rule changes.
_PLAIN_CONSONANTS = "BFJLMNR"

# Matches a prefix of lowercase text long enough to fully determine the truncated key. It counts
# characters that are never silent (doubled letters once), plus five extra for lookaround rules.
KEY_DETERMINING_PREFIX = (
    r"(?>.*?(?:[0-9]|(?<sure>[bdfjlmnpqrsvxz])(?![^a-z0-9]*\k<sure>)))"
    + f"{{{KEY_LENGTH + 5}}}"
)

# The rule-based Metaphone variant, as (pattern, replacement) pairs applied in order.
_STANDARD_RULES = (
    (r"([bcdfhjklmnpqrstvwxyz])\1+", "$1"),
    ("^ae", "E"),
    ("^[gkp]n", "N"),
    ("^wr", "R"),
    ("^x", "S"),
    ("^wh", "W"),
    ("mb$", "M"),
    ("(?!^)sch", "SK"),
    ("th", "0"),
    ("t?ch|sh", "X"),
    ("c(?=ia)", "X"),
    ("[st](?=i[ao])", "X"),
    ("s?c(?=[iey])", "S"),
    ("[cq]", "K"),
    ("dg(?=[iey])", "J"),
    ("d", "T"),
    ("g(?=h[^aeiou])", ""),
    ("gn(ed)?", "N"),
    ("([^g]|^)g(?=[iey])", "$1J"),
    ("g+", "K"),
    ("ph", "F"),
    (r"([aeiou])h(?=\b|[^aeiou])", "$1"),
    ("[wy](?![aeiou])", ""),
    ("z", "S"),
    ("v", "F"),
    ("(?!^)[aeiou]+", ""),
)

# Pattern overrides for the alternate rule set: 'cc' is not collapsed and 'mb' matches anywhere.
_ALTERNATE_PATTERNS = {
    r"([bcdfhjklmnpqrstvwxyz])\1+": r"([bdfhjklmnpqrstvwxyz])\1+",
    "mb$": "mb",
}


def metaphone(name: str) -> str:
    """Return the full Metaphone key of a name, or the digits before its first letter if it starts with a digit."""
    semivowel = f"upper({extract(name, '^[^A-Za-z0-9]*([WYwy])', 1)})"
    phonemes = _encode_phonemes(f"upper({replace(name, '[^A-Za-z0-9]+')})")
    digits = replace(name, "(?s)[A-Za-z].*|[^0-9]")
    key = let(f"IF(sounds = '', {semivowel}, sounds)", sounds=phonemes)
    return f"IF(ascii({name}) >= ascii('0') AND ascii({name}) <= ascii('9'), {digits}, {key})"


def _encode_phonemes(letters: str) -> str:
    """Encode all letters as phonemes in a single pass, so each rule sees the original adjacent letters.

    A regex replacement can only vary its output through backreferences. The phonemes are therefore appended
    to the word as a suffix. Each rule captures its phoneme with a lookahead, and the last alternative strips the suffix.
    """
    phoneme_suffix = "#" + "".join(sorted({phoneme for phoneme, _ in _PHONEME_RULES}))
    word = replace(
        f"concat({letters}, {literal(phoneme_suffix)})",
        f"^(?:{_SILENT_INITIALS}|(W)H|X(?=.*(S)))",
        "$1$2",
    )
    consonants = "|".join(
        [
            *_SILENT_CONSONANTS,
            *(
                f"(?:{rule_pattern})(?=.*({phoneme}))"
                for phoneme, rule_pattern in _PHONEME_RULES
            ),
        ]
    )
    # The character after an X is left unchanged.
    pattern = (
        f"(?<![^X]X)(?:{_ALWAYS_SILENT}|(?![{_PLAIN_CONSONANTS}])(?:{consonants}))|#.*"
    )
    first_phoneme_group = 2
    return replace(
        word,
        pattern,
        "".join(
            f"${first_phoneme_group + rule_index}"
            for rule_index in range(len(_PHONEME_RULES))
        ),
    )


def phonetic_key(name: str) -> str:
    """Return the truncated Metaphone key used as the lookup key for streets and cities."""
    return f"left({metaphone(name)}, {KEY_LENGTH})"


def phonetic_keys(names: str) -> str:
    """Return the distinct phonetic keys of an array of names."""
    return f"array_distinct(transform({names}, name -> {phonetic_key('name')}))"


def rule_based_key(text: str, alternate: bool = False) -> str:
    """Return the untruncated rule-based key of each word in the text, joined by spaces."""
    words = f"split({ascii_trim(text)}, " + literal(r"\s+") + ")"
    return f"array_join(transform({words}, word -> {_rule_based_word_key('word', alternate)}), ' ')"


def _rule_based_word_key(word: str, alternate: bool) -> str:
    key = f"lower({replace(word, '[^A-Za-z]+')})"
    for pattern, replacement in _STANDARD_RULES:
        key = replace(
            key,
            _ALTERNATE_PATTERNS.get(pattern, pattern) if alternate else pattern,
            replacement,
        )
    return f"upper({key})"


def rule_based_place_key(city: str) -> str:
    """Return the truncated rule-based key of a city, treating its full name as one word."""
    word = replace(city, r"\W+")
    passthrough_pattern = "^(?:[0-9]+|[WYwy]$)"
    key = f"IF({matches(word, passthrough_pattern)}, {extract(word, passthrough_pattern)}, {_rule_based_word_key(city, False)})"
    return f"left({key}, {KEY_LENGTH})"
