"""Score how well a candidate matches the requested address (the ``asked`` column), from 0 to 1."""

from pyspark.sql import DataFrame

from curbline.functions.expressions import double
from curbline.geocoding.series import get_request_group_keys
from curbline.operators.frames import min_with_ties, window_clause, with_columns

# Maximum points for the street name, city name, house number and house-number parity.
# FIELD_WEIGHT applies to each of house-number prefix, state and ZIP.
STREET_WEIGHT = 3.0
CITY_WEIGHT = 1.0
NUMBER_WEIGHT = 2.0
PARITY_WEIGHT = 1.25
FIELD_WEIGHT = 1

SCORE_TOLERANCE = 1e-9
SCORE_DECIMALS = 3


def spelling_points(distance: str, weight: float) -> str:
    """Return SQL that scores a name by its spelling distance. A null distance gets full points."""
    return f"{double(weight)} * (1 - coalesce({distance}, 0D))"


def field_points(prenum: str, state: str, zip_code: str) -> str:
    """Return SQL that awards points for each candidate field that equals the requested value, ignoring case."""
    candidate_fields = {"prenum": prenum, "state": state, "zip": zip_code}
    return " + ".join(
        f"IF(lower(coalesce(asked.{field}, '')) = lower(coalesce({value}, '')), {FIELD_WEIGHT}, 0)"
        for field, value in candidate_fields.items()
    )


def number_points() -> str:
    """Return SQL that scores a range match by whether it contains, or how close it is to, the requested number."""
    return f"""CASE
        WHEN NOT asked.has_number THEN 0D
        WHEN precision = 'range' THEN {double(NUMBER_WEIGHT)}
        WHEN assigned > 0 THEN {double(NUMBER_WEIGHT)} / abs(assigned - asked.number)
        ELSE 0D END"""


def parity_points() -> str:
    """Return SQL that awards a range match points for each bound with the same parity as the requested number."""
    parity_match_count = " + ".join(
        f"int(coalesce({bound}, 0) % 2 = asked.number % 2)"
        for bound in ("fromhn", "tohn")
    )
    return f"IF(asked.number > 0 AND assigned > 0, {double(PARITY_WEIGHT / 2)} * ({parity_match_count}), 0D)"


def score(*point_exprs: str) -> str:
    """Return SQL that sums the given points and normalizes by the maximum possible for the address."""
    max_without_number = STREET_WEIGHT + CITY_WEIGHT + 3 * FIELD_WEIGHT
    max_with_number = max_without_number + NUMBER_WEIGHT + PARITY_WEIGHT
    total_points = " + ".join(f"({expr})" for expr in point_exprs)
    return f"({total_points}) / IF(asked.has_number, {double(max_with_number)}, {double(max_without_number)})"


def filter_top_scoring(candidates: DataFrame) -> DataFrame:
    """Keep the candidates with the highest ``score`` per request, including ties."""
    return min_with_ties(
        candidates, get_request_group_keys(candidates), "-score", SCORE_TOLERANCE
    )


def best_streets(candidates: DataFrame, also: str = "false") -> DataFrame:
    """Score street candidates before house-number matching and keep the top scorers per request.

    Rows matching the SQL predicate ``also`` are kept too. ``is_best`` flags the top scorers and ``n_features`` counts
    their distinct features. A feature has one row per place in its ZIP; ``leads_feature`` flags one of those rows,
    preferring a top scorer.
    """
    with_points = with_columns(
        candidates,
        street_points=spelling_points("street_distance", STREET_WEIGHT),
        city_points=spelling_points("city_distance", CITY_WEIGHT),
        field_points=field_points("''", "state", "zip"),
    )
    score_expr = score("street_points", "city_points", "field_points")
    scored = with_columns(with_points, score=f"IF(street IS NULL, NULL, {score_expr})")
    request_window = window_clause(get_request_group_keys(scored))
    is_best = f"coalesce(max(score) {request_window} - score <= {double(SCORE_TOLERANCE)}, false)"
    filtered = with_columns(scored, is_best=is_best).where(f"is_best OR {also}")
    return with_columns(
        with_columns(
            filtered,
            n_features=f"size(collect_set(IF(is_best, fid, NULL)) {request_window})",
        ),
        leads_feature=f"row_number() {window_clause(get_request_group_keys(filtered, 'fid', 'area_no'), ['is_best DESC', 'city'])} = 1",
    )
