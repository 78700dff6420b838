"""Order-insensitive row comparison with floating-point tolerances."""

import math

# Absolute tolerances for columns that are rounded or measured in metres.
_TOLERANCES = {
    "lat": 1.1e-6,
    "lon": 1.1e-6,
    "first_lat": 1.1e-6,
    "first_lon": 1.1e-6,
    "scored_lat": 1.1e-6,
    "scored_lon": 1.1e-6,
    "scored_meters": 0.2,
    "avg_dist_meters": 1e-3,
    "best_meters": 1e-6,
    "worst_meters": 1e-6,
    "fraction": 1e-8,
    "rmse": 1e-7,
}
_DEFAULT_TOLERANCE = 1e-12
_RELATIVE_TOLERANCE = {"distance": 1e-8, "intercept": 1e-8, "slope": 1e-8}


class Rounded:
    """A matcher that equals the integer nearest to a value, accepting either rounding direction on a .5 tie."""

    def __init__(self, value):
        self.value = value

    def __eq__(self, other):
        return isinstance(other, int) and abs(other - self.value) < 0.5 + 1e-6

    def __repr__(self):
        return str(round(self.value))


def assert_same_rows(actual, expected):
    """Assert that a DataFrame or list of dicts matches the expected rows, comparing only the expected columns."""
    expected = list(expected)
    actual = actual if isinstance(actual, list) else actual.toArrow().to_pylist()
    assert expected, "an empty expectation proves nothing"
    columns = list(expected[0])
    actual_rows, expected_rows = (
        sorted(
            ([_normalize_value(row[c]) for c in columns] for row in rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        mismatched_columns = [
            c
            for c, a, b in zip(columns, actual_row, expected_row)
            if not _is_close(a, b, c)
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ in rows of {columns}:\n{actual_row}\n{expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        [_normalize_value(item) for item in value]
        if isinstance(value, (list, tuple))
        else value
    )


def _row_sort_key(row):
    exact_values = [
        "" if isinstance(value, (float, list)) else repr(value) for value in row
    ]
    return exact_values, [round(value, 7) for value in row if isinstance(value, float)]


def _is_close(a, b, column):
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_is_close(x, y, column) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        rel_tol = _RELATIVE_TOLERANCE.get(column, 1e-11)
        abs_tol = _TOLERANCES.get(column, _DEFAULT_TOLERANCE)
        return math.isclose(a, b, rel_tol=rel_tol, abs_tol=abs_tol)
    return a == b
