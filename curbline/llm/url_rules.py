"""URL allowlist and blocklist rules, matched with equi-joins on host suffixes and path prefixes."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from curbline.functions.expressions import extract, struct
from curbline.operators.frames import first_per_key, aggregate_by
from curbline.operators.lookups import left_join_lookup, look_up
from curbline.operators.scratch import materialize

ALLOW, BLOCK = "allow", "block"


def _ascii_lower(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


# SQL expressions that extract the host and path from the ``url`` column.
HOST_SQL = _ascii_lower(extract("coalesce(url, '')", "://([^/?#]*)", 1))
PATH_SQL = extract("coalesce(url, '')", "://[^/?#]*([^?#]*)", 1)


def apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each row's ``page_id``, ``url``, ``host`` and ``path``, with the matching ``rule`` and its ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased; the path continues
    to a ``?`` or ``#``. Both are empty if the URL is null or lacks ``://``. ``rules`` holds any number of ``host``,
    ``path`` and ``verdict`` rows. A rule matches its host and all subdomains, by path prefix. The longest rule wins,
    with ties going to the longer host and then to 'block'. If no rule matches, ``rule`` and ``verdict`` are null.

    A rule with a null path matches every path, and one with a null host never matches. URLs are not truncated,
    duplicate rows get the same result, other columns are ignored, and empty input gives empty output.
    """
    is_valid_verdict = f"verdict IN ('{ALLOW}', '{BLOCK}')"
    rules = rules.selectExpr(
        f"{_ascii_lower('host')} AS ending", "coalesce(path, '') AS start", "verdict"
    )
    rules = materialize(rules.distinct(), "rules")
    max_labels, n_invalid = rules.selectExpr(
        "coalesce(max(size(split(ending, '[.]'))), 1)",
        f"count_if(({is_valid_verdict}) IS NOT TRUE)",
    ).first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} rules have a verdict other than {ALLOW} and {BLOCK}"
        )
    prefix_lengths = materialize(
        aggregate_by(rules, ["ending"], lengths="collect_set(length(start))"),
        "rule-lengths",
    )

    parsed_urls = materialize(
        pages.selectExpr(
            "page_id", "url", f"{struct(host=HOST_SQL, path=PATH_SQL)} AS place"
        ),
        "urls",
    )
    suffixes_expr = f"array_distinct(transform(sequence(1, {max_labels}), n -> substring_index(place.host, '.', -n)))"
    host_suffixes = (
        parsed_urls.select("place")
        .distinct()
        .selectExpr("place", f"explode({suffixes_expr}) AS ending")
    )
    prefixes_expr = (
        "explode(array_distinct(transform(lengths, n -> left(place.path, n)))) AS start"
    )
    candidates = look_up(host_suffixes, prefix_lengths, ["ending"]).selectExpr(
        "place", "ending", prefixes_expr
    )
    precedence = [
        "length(ending) + length(start) DESC",
        "length(ending) DESC",
        f"verdict = '{ALLOW}'",
    ]
    best_matches = first_per_key(
        look_up(candidates, rules, ["ending", "start"]), ["place"], precedence
    )
    best_matches = materialize(
        best_matches.selectExpr("place", "concat(ending, start) AS rule", "verdict"),
        "ruled",
    )
    return left_join_lookup(parsed_urls, best_matches, "place").select(
        "page_id", "url", "place.*", "rule", "verdict"
    )
