"""Parse addresses into ZIP, state, house number and remaining text, and flag unusable ones."""

from pyspark.sql import DataFrame

from curbline.functions.expressions import extract, matches, replace
from curbline.functions.lexicon import WORD_START, Lexicon
from curbline.functions.text import ascii_lower
from curbline.operators.frames import with_columns

FORM_FIELDS = [
    "prenum",
    "house_number",
    "sufnum",
    "street",
    "city",
    "region_name",
    "postal_code",
    "plus4",
]

# Address patterns: a trailing ZIP with optional +4, a leading house number with prefix and suffix,
# a PO box, and the separators between the two streets of an intersection.
_ZIP_PATTERN = r"\d{5}(?:-\d{4})?$"
_HOUSE_NUMBER_PATTERN = r"^(\d+\W|[a-z]+)?(\d+)([a-z]?)(?!\w)"
_PO_BOX_PATTERN = r"\bp*(ost)*[o0]*(ffice)*b[o0]x\b"
_INTERSECTION_PATTERN = " (at|@|and|&) "


def parse_text(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Parse the ``cleaned`` column into address components; missing components are empty strings.

    Adds ``zip``, ``plus4``, ``state_text``, ``state``, ``prenum``, ``number``, ``sufnum`` and
    ``rest``, which holds the street and city. ``prenum`` is null for a number without a prefix.
    """
    without_zip = _split_trailing_match(
        with_columns(texts, rest="rtrim(cleaned)"),
        "zip",
        _ZIP_PATTERN,
        len("12345-6789"),
    )
    state_pattern = f"{WORD_START}{lexicon.pattern('state')}$"
    return with_columns(
        _split_trailing_match(
            without_zip,
            "state_text",
            state_pattern,
            max(map(len, lexicon.terms("state")), default=0),
        ),
        zip="left(zip, 5)",
        plus4="substr(zip, 7)",
        state=_state_code("state_text", lexicon),
        **_house_number_exprs("rest"),
    )


def _split_trailing_match(
    texts: DataFrame, output_col: str, pattern: str, max_length: int
) -> DataFrame:
    """Move a trailing match from ``rest`` to ``output_col``, searching only the last ``max_length + 1`` characters."""
    extracted = with_columns(
        texts, **{output_col: extract(f"right(rest, {max_length + 1})", pattern)}
    )
    trimmed = with_columns(
        extracted, rest=f"rtrim(left(rest, length(rest) - length({output_col})))"
    )
    has_comma = f"{output_col} != '' AND endswith(rest, ',')"
    return with_columns(
        trimmed, rest=f"IF({has_comma}, rtrim(left(rest, length(rest) - 1)), rest)"
    )


def parse_fields(forms: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Normalize addresses given as :data:`FORM_FIELDS` into the same components as :func:`parse_text`.

    Missing columns are treated as null. If ``house_number`` is null, the number is extracted from the
    start of ``street``. A null ``region_name`` falls back to ``country``, then ``state``.
    """
    missing_columns = [
        field
        for field in [*FORM_FIELDS, "country", "state"]
        if field not in forms.columns
    ]
    normalized = with_columns(
        with_columns(forms, **dict.fromkeys(missing_columns, "string(NULL)")),
        street=ascii_lower("coalesce(street, '')"),
        city=ascii_lower("coalesce(city, '')"),
        region_name="coalesce(region_name, country, state)",
    )
    source_columns = {
        "prenum": "prenum",
        "number": "house_number",
        "sufnum": "sufnum",
        "rest": "street",
    }
    parsed_exprs = _house_number_exprs("street")
    state_code_expr = _state_code(ascii_lower("region_name"), lexicon)
    return with_columns(
        normalized,
        **{
            column: f"IF(house_number IS NULL, {parsed_exprs[column]}, {source_columns[column]})"
            for column in source_columns
        },
        state=f"IF(length(region_name) <= 2, region_name, {state_code_expr})",
        state_text="''",
        zip="coalesce(postal_code, '')",
        plus4="IF(postal_code IS NULL, '', plus4)",
    )


def _house_number_exprs(text: str) -> dict[str, str]:
    prefix, digits, suffix = (
        extract(text, _HOUSE_NUMBER_PATTERN, group) for group in (1, 2, 3)
    )
    return {
        "prenum": f"IF({digits} != '' AND {prefix} = '', NULL, trim({prefix}))",
        "number": digits,
        "sufnum": suffix,
        "rest": f"trim({replace(text, _HOUSE_NUMBER_PATTERN + ' *,? *')})",
    }


def _state_code(term: str, lexicon: Lexicon) -> str:
    return f"upper(coalesce({lexicon.standard(term, 'state')}, ''))"


def is_po_box(cleaned: str) -> str:
    """Return a SQL predicate for whether a cleaned address is a PO box."""
    return matches(cleaned, _PO_BOX_PATTERN)


def is_intersection_address(cleaned: str) -> str:
    """Return a SQL predicate for whether a cleaned address has the form 'A and B'."""
    return matches(cleaned, _INTERSECTION_PATTERN)


def warning_flag_exprs(cleaned: str, lexicon: Lexicon) -> dict[str, str]:
    """Return a SQL predicate for each reason a cleaned address is not residential, in order of precedence."""
    is_placeholder = lexicon.is_term(f"trim({cleaned})", "placeholder")
    return {
        "po_box": f"coalesce({is_po_box(cleaned)}, false)",
        "institutional": f"coalesce({lexicon.contains_term(cleaned, 'institution')}, false)",
        "non_address_text": f"coalesce(NOT {matches(cleaned, '[a-z0-9]')} OR {is_placeholder}, true)",
    }
