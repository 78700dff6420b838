"""Conversion of numbers in street names between digits, ordinal words and cardinal words."""

from curbline.functions.expressions import extract, let, literal, matches, regex_literal

# English number words from 0 to 19, and the tens from 20 to 90.
_SMALL_CARDINALS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen "
    "fifteen sixteen seventeen eighteen nineteen"
).split()
_SMALL_ORDINALS = (
    "zeroth first second third fourth fifth sixth seventh eighth ninth tenth eleventh twelfth "
    "thirteenth fourteenth fifteenth sixteenth seventeenth eighteenth nineteenth"
).split()
_TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()


def _number_to_words(value: int, ordinal: bool) -> str:
    small_words = _SMALL_ORDINALS if ordinal else _SMALL_CARDINALS
    if value < len(small_words):
        return small_words[value]
    tens_word = _TENS[value // 10 - 2]
    units = value % 10
    if units:
        return f"{tens_word}-{small_words[units]}"
    return tens_word[:-1] + "ieth" if ordinal else tens_word


def _number_words_array(ordinal: bool) -> str:
    """Return a SQL array of the words for 0 to 99, indexed by value."""
    return f"split({literal(' '.join(_number_to_words(value, ordinal) for value in range(100)))}, ' ')"


def _build_number_pattern() -> str:
    """Build a regex that finds a number in a string, preferring digits, then ordinals, then cardinals."""
    digits = r"[0-9]+(?:st|nd|rd|th)?(?!\w)"
    ordinal = "(?:" + "|".join(_SMALL_ORDINALS) + r")(?!\w)"
    cardinal = "(?:" + "|".join(_SMALL_CARDINALS) + r")(?!\w)"
    return (
        rf"(?s)(?<!\w)(?:{digits}"
        rf"|{ordinal}(?!.*\W{digits})"
        rf"|{cardinal}(?!.*\W(?:{digits}|{ordinal})))"
    )


_NUMBER_PATTERN = _build_number_pattern()
_ORDINALS = _number_words_array(ordinal=True)
_CARDINALS = _number_words_array(ordinal=False)


def number_variants(text: str) -> str:
    """Return variants of a lower-case string with its number written as digits, an ordinal and a cardinal.

    For example, '21st rd' yields '21 rd', 'twenty-first rd' and 'twenty-one rd'. A string with no
    number below 100 yields only itself.
    """
    value = (
        f"IF(ascii(word) <= ascii('9'), try_cast({extract('word', '[0-9]+')} AS int),"
        f" int(array_position({_ORDINALS}, word) + array_position({_CARDINALS}, word)) - 1)"
    )
    spellings = f"array(string(value), {_ORDINALS}[value], {_CARDINALS}[value])"
    variants = let(
        f"IF(value < 100, transform({spellings}, new -> overlay({text}, new, start, length(word))), array({text}))",
        word=extract(text, _NUMBER_PATTERN),
        start=f"regexp_instr({text}, {regex_literal(_NUMBER_PATTERN)})",
        value=value,
    )
    return f"IF({matches(text, _NUMBER_PATTERN)}, {variants}, array({text}))"
