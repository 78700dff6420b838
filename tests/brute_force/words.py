"""Pure-Python implementations of phonetic keys, edit distance and number-word variants."""

import re
from functools import cache
from itertools import product

CARDINALS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen "
    "seventeen eighteen nineteen"
).split()
TENS = "- - twenty thirty forty fifty sixty seventy eighty ninety".split()
IRREGULAR_ORDINALS = {
    1: "first",
    2: "second",
    3: "third",
    5: "fifth",
    8: "eighth",
    9: "ninth",
    12: "twelfth",
}
ORDINALS = [
    IRREGULAR_ORDINALS.get(value, word + "th") for value, word in enumerate(CARDINALS)
]

# Metaphone as regex rewrite rules, written as pattern:replacement and applied in order.
REWRITE_RULES = r"""([bcdfhjklmnpqrstvwxyz])\1+:\1 ^ae:E ^[gkp]n:N ^wr:R ^x:S ^wh:W mb$:M (?!^)sch:SK th:0
    t?ch|sh:X c(?=ia):X [st](?=i[ao]):X s?c(?=[iey]):S [cq]:K dg(?=[iey]):J d:T g(?=h[^aeiou]): gn(ed)?:N
    ([^g]|^)g(?=[iey]):\1J g+:K ph:F ([aeiou])h(?=\b|[^aeiou]):\1 [wy](?![aeiou]): z:S v:F (?!^)[aeiou]+:"""


def ascii_lower(text):
    return text.encode().lower().decode()


@cache
def metaphone(name):
    if re.match("[0-9]", name):
        return re.sub("[^0-9]", "", re.match("[^A-Za-z]*", name)[0])
    letters = word = re.sub("[^A-Za-z0-9]", "", name).upper()
    if word[:2] in ("KN", "GN", "PN", "AE", "WR"):
        word = word[1:]
    elif word[:2] == "WH":
        word = "W" + word[2:]
    elif word[:1] == "X":
        word = "S" + word[1:]
    key, skip_encoding = "", False
    for i, letter in enumerate(word):
        code = (
            letter if skip_encoding else _encode_letter(word[:i], letter, word[i + 1 :])
        )
        skip_encoding = letter == "X" and code == "K"
        key += code
    return key or (letters[:1] if letters[:1] in ("W", "Y") else "")


def _encode_letter(before, letter, after):
    vowels = tuple("AEIOU")
    front_vowels = tuple("EIY")
    hard_h = after.startswith("H") and not after[1:].startswith(vowels)
    if before.endswith(letter) and letter.isalpha() and letter != "C":
        return ""
    rules = {
        "C": [
            (before.endswith("S") and after.startswith(front_vowels), ""),
            (after.startswith("IA"), "X"),
            (after.startswith(front_vowels), "S"),
            (
                after.startswith("H")
                and not before.endswith("S")
                and not (hard_h and not before),
                "X",
            ),
            (True, "K"),
        ],
        "D": [(after.startswith(("GE", "GI", "GY")), "J"), (True, "T")],
        "G": [
            (hard_h and (before[-3:-2] in ("B", "D", "H") or before[-4:-3] == "H"), ""),
            (hard_h, "F"),
            (
                after.startswith("NED")
                or before.endswith("D")
                and after.startswith(front_vowels),
                "",
            ),
            (after.startswith(front_vowels) and after[1:2] != "G", "J"),
            (True, "K"),
        ],
        "H": [
            (
                before.endswith(tuple("CGPST"))
                or before.endswith(vowels)
                and not after.startswith(vowels),
                "",
            )
        ],
        "K": [(before.endswith("C"), "")],
        "P": [(after.startswith("H"), "F")],
        "S": [(after.startswith(("H", "IO", "IA")), "X")],
        "T": [
            (after.startswith(("IO", "IA")), "X"),
            (after.startswith("H"), "0"),
            (after.startswith("CH"), ""),
        ],
        **dict.fromkeys("WY", [(not after.startswith(vowels), "")]),
        **dict.fromkeys(vowels, [(bool(before), "")]),
    }
    default_code = {"Q": "K", "V": "F", "X": "K", "Z": "S"}.get(letter, letter)
    return next(
        (code for condition, code in rules.get(letter, []) if condition), default_code
    )


def phonetic_key(name):
    return metaphone(name)[:5]


@cache
def rule_key(text, alternate=False):
    rules = (
        REWRITE_RULES.replace("[bcdf", "[bdf").replace("mb$", "mb")
        if alternate
        else REWRITE_RULES
    )
    keys = []
    for word in text.encode().split():
        word = re.sub(b"[^a-z]", b"", word.lower()).decode()
        for rule in rules.split():
            word = re.sub(*rule.split(":"), word)
        keys.append(word.upper())
    return " ".join(keys)


def place_key(city):
    cleaned = re.sub("[^A-Za-z0-9_]", "", city)
    if cleaned[:1].isdigit():
        return re.match("[0-9]+", cleaned)[0][:5]
    return cleaned if cleaned.lower() in ("w", "y") else rule_key(cleaned)[:5]


@cache
def edits(first, second):
    a = first.encode()[:255].lower()
    b = second.encode()[:255].lower()
    costs = {(i, -1): i + 1 for i in range(-1, len(a))} | {
        (-1, j): j + 1 for j in range(len(b))
    }
    for i, j in product(range(len(a)), range(len(b))):
        transposition = (
            [costs[i - 2, j - 2]]
            if i and j and (a[i - 1], a[i]) == (b[j], b[j - 1])
            else []
        )
        costs[i, j] = 1 + min(
            costs[i - 1, j - 1] - (a[i] == b[j]),
            costs[i - 1, j],
            costs[i, j - 1],
            *transposition,
        )
    return costs[len(a) - 1, len(b) - 1]


def spelling_distance(first, second):
    if first is None or second is None or first == second == "":
        return None
    return edits(first, second) / min(
        255, max(len(first.encode()), len(second.encode()))
    )


def number_variants(text):
    words = list(re.finditer(r"\w+", text, re.ASCII))
    numbers = [
        (w, int(re.match("[0-9]+", w[0])[0]))
        for w in words
        if re.fullmatch("[0-9]+(st|nd|rd|th)?", w[0])
    ]
    for names in (ORDINALS, CARDINALS):
        numbers += [(word, names.index(word[0])) for word in words if word[0] in names]
    if not numbers or numbers[0][1] >= 100:
        return [text]
    word, value = numbers[0]
    if value < 20:
        spellings = [ORDINALS[value], CARDINALS[value]]
    elif value % 10:
        spellings = [
            f"{TENS[value // 10]}-{names[value % 10]}"
            for names in (ORDINALS, CARDINALS)
        ]
    else:
        spellings = [TENS[value // 10].replace("y", "ieth"), TENS[value // 10]]
    return sorted(
        text[: word.start()] + spelling + text[word.end() :]
        for spelling in [str(value), *spellings]
    )


def split_digits(text):
    """Split the text into its prefix and trailing digits."""
    if text is None:
        return None, None
    prefix = text.rstrip("0123456789")
    return prefix, text[len(prefix) :]
