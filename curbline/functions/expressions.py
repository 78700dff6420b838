"""Helpers for building Spark SQL literals and expressions from Python values."""

import re
from collections.abc import Iterable, Mapping
from string import ascii_lowercase, ascii_uppercase, digits

_CHAR_RANGES = {"a-z": ascii_lowercase, "A-Z": ascii_uppercase, "0-9": digits}
_CHAR_RANGE_PATTERN = re.compile("|".join(_CHAR_RANGES))
_CHAR_CLASS_PATTERN = re.compile(r"(?<!\\)\[[^]]+]")


def literal(text: str) -> str:
    """Return an escaped string literal that evaluates to exactly ``text``."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def identifier(name: str) -> str:
    """Quote a column name so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def regex_literal(pattern: str) -> str:
    """Return a regex literal with the letter and digit ranges in its character classes expanded.

    The JVM tests listed characters with a single table lookup but tests ranges sequentially, which
    makes a class such as ``[^a-zA-Z0-9]`` several times slower.
    """
    return literal(
        _CHAR_CLASS_PATTERN.sub(
            lambda class_match: _CHAR_RANGE_PATTERN.sub(
                lambda range_match: _CHAR_RANGES[range_match[0]], class_match[0]
            ),
            pattern,
        )
    )


def double(value: float) -> str:
    """Return a double literal; Spark would parse a bare ``0.5`` as a decimal."""
    return f"{float(value)!r}D"


def string_array(values: Iterable[str]) -> str:
    """Return an ``array<string>`` literal."""
    return f"CAST(array({', '.join(map(literal, values))}) AS array<string>)"


def string_map(entries: Mapping[str, str]) -> str:
    """Return a ``map<string, string>`` literal."""
    return f"map_from_arrays({string_array(entries)}, {string_array(entries.values())})"


def struct(**fields: str) -> str:
    """Build a struct from the given field names and expressions."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in fields.items())
        + ")"
    )


def let(body: str, /, **bindings: str) -> str:
    """Bind names to values, in order, for use in ``body``. Each value is evaluated once, even inside a lambda."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def matches(text: str, pattern: str) -> str:
    """Test whether ``text`` contains a match of the regex."""
    return f"regexp_like({text}, {regex_literal(pattern)})"


def extract(text: str, pattern: str, group: int = 0) -> str:
    """Extract a group from the first regex match, or '' if there is no match."""
    return f"regexp_extract({text}, {regex_literal(pattern)}, {group})"


def extract_all(text: str, pattern: str, group: int = 0) -> str:
    """Extract a group from every regex match, in order."""
    return f"regexp_extract_all({text}, {regex_literal(pattern)}, {group})"


def replace(text: str, pattern: str, replacement: str = "") -> str:
    """Replace every regex match in ``text``. By default, matches are removed."""
    return f"regexp_replace({text}, {regex_literal(pattern)}, {literal(replacement)})"
