"""The geocoder, which routes each address to the appropriate matching strategy."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from curbline.functions.lexicon import Lexicon
from curbline.functions.text import clean_address
from curbline.gazetteer.lookups import STREET_LOOKUPS
from curbline.gazetteer.model import Gazetteer
from curbline.geocoding import places, ranges, results, scoring
from curbline.geocoding.interpolation import Placement
from curbline.geocoding.results import RESULT_COLUMNS
from curbline.geocoding.series import get_request_group_keys, join_request_names
from curbline.geocoding.streets import get_search_zips, street_candidates
from curbline.operators.concurrency import run_concurrently
from curbline.operators.frames import (
    window_clause,
    with_columns,
    with_columns_no_pushdown,
)
from curbline.operators.lookups import anti_join_ids
from curbline.operators.scratch import compact_scratch, materialize
from curbline.operators.sizing import estimate_sort_partitions


def deduplicate_addresses(df: DataFrame) -> DataFrame:
    """Return one ``request`` per distinct non-null ``address``, with its ``cleaned`` text."""
    addresses = (
        df.where("address IS NOT NULL").selectExpr("address AS request").distinct()
    )
    return with_columns_no_pushdown(addresses, cleaned=clean_address("request"))


class SearchContext(NamedTuple):
    """Materialized search requests and street candidates, with the subset of the gazetteer they need.

    During matching, ``request`` is a numeric surrogate key. The caller's original identifier is kept in ``name``.
    """

    requests: DataFrame
    candidates: DataFrame
    gazetteer: Gazetteer


class Geocoder:
    """Geocodes tables of addresses in batch against one gazetteer.

    Intersection addresses are matched to street corners, falling back to houses and then places. PO boxes
    with a ZIP are matched directly to places. All other addresses are matched to houses, then places.

    Each batch reads the street lookups only for its postal areas, and prefilters any that remain large by its join keys.
    """

    def __init__(
        self, gazetteer: Gazetteer, lexicon: Lexicon, placement: Placement = Placement()
    ):
        self.spark = gazetteer.place.sparkSession
        self.gazetteer = gazetteer
        self.lexicon = lexicon
        self.placement = placement

    def geocode(self, df: DataFrame, canonical: bool = False) -> DataFrame:
        """Return all results tied for the best score for each distinct ``address``, numbered by ``result_no``.

        With ``canonical``, results use the primary city, state and county of their ZIP.
        """
        return self.all_results(deduplicate_addresses(df), canonical).withColumnRenamed(
            "request", "address"
        )

    def create_view(self, table: str, view: str, canonical: bool = False) -> None:
        """Eagerly geocode a table or view and register the results as a temporary view for SQL users."""
        materialize(
            self.geocode(self.spark.table(table), canonical), "results"
        ).createOrReplaceTempView(view)

    def all_results(self, texts: DataFrame, canonical: bool = False) -> DataFrame:
        """Like :meth:`geocode`, for input with one ``cleaned`` text per ``request``."""
        return self.answer(
            self.search(places.parse_text_requests(texts, self.lexicon)), canonical
        )

    def first_results(self, texts: DataFrame) -> DataFrame:
        """Return the first result, if any, for each ``request``, given one ``cleaned`` text per request."""
        return get_first_results(self.all_results(texts))

    def first_form_results(self, forms: DataFrame) -> DataFrame:
        """Return the first result, if any, for each ``request``, given one row of form fields per request.

        A non-null free-text ``address`` takes precedence over the form fields.
        """
        if "address" in forms.columns:
            texts = forms.where("address IS NOT NULL").selectExpr(
                "request", f"{clean_address('address')} AS cleaned"
            )
            parsed_forms = places.parse_form_requests(
                forms.where("address IS NULL"), self.lexicon
            )
            addresses = parsed_forms.union(
                places.parse_text_requests(texts, self.lexicon)
            )
        else:
            addresses = places.parse_form_requests(forms, self.lexicon)
        return get_first_results(self.answer(self.search(addresses)))

    @compact_scratch()
    def search(
        self, addresses: DataFrame, scope: Sequence[str] = (), all_streets: bool = False
    ) -> SearchContext:
        """Find candidate places and streets for parsed addresses while concurrently preparing the other lookups.

        ``scope`` lists fields of ``request`` that a street must also match, and requires a gazetteer with that scope.
        Unless ``all_streets`` is set, candidates are scored and filtered to those that :meth:`answer` can use.
        """

        def find_streets() -> SearchContext:
            requests = places.search_requests(
                addresses, self.gazetteer.place_lookup, self.lexicon
            )
            scope_columns = {field: f"request.{field}" for field in scope}
            requests = with_columns(
                requests, name="request", request="request_no", **scope_columns
            )
            street_requests = requests.where("NOT is_po_box")
            gazetteer = self.gazetteer.around(get_search_zips(street_requests))
            if all_streets:
                candidates = street_candidates(
                    street_requests, gazetteer.street_lookup, scope
                )
            else:
                closest = street_candidates(
                    street_requests,
                    gazetteer.street_lookup,
                    scope,
                    only_closest="NOT is_corner",
                )
                candidates = scoring.best_streets(closest, also="is_corner")
            return SearchContext(
                requests, materialize(candidates, "streets"), gazetteer
            )

        context, _ = run_concurrently(
            self.spark, find_streets, lambda: self.gazetteer.prepare(*STREET_LOOKUPS)
        )
        return context

    @compact_scratch()
    def answer(self, context: SearchContext, canonical: bool = False) -> DataFrame:
        """Return the results of a search, numbered within each request by ``result_no``."""
        named_results = join_request_names(
            self._results(*context, canonical),
            context.requests,
            estimate_sort_partitions(context.requests),
        )
        result_no_expr = f"row_number() {window_clause(get_request_group_keys(named_results), RESULT_COLUMNS)} AS result_no"
        return named_results.selectExpr(
            "name AS request", result_no_expr, *RESULT_COLUMNS
        )

    def _results(
        self,
        requests: DataFrame,
        candidates: DataFrame,
        gazetteer: Gazetteer,
        canonical: bool,
    ) -> DataFrame:
        def find_houses() -> DataFrame:
            matches = ranges.best_matches(
                ranges.nearest_ranges(candidates.where("is_best"), gazetteer)
            )
            return results.build_house_results(
                matches, gazetteer.side_lookup, self.placement
            ).drop("tlid")

        def find_corners() -> DataFrame:
            return results.build_corner_results(
                candidates.where("is_corner"), gazetteer.corner_lookup
            )

        house_results, corner_results = run_concurrently(
            self.spark, find_houses, find_corners
        )
        matches = materialize(
            corner_results.unionByName(house_results, allowMissingColumns=True),
            "matches",
        )
        corner_results = matches.where("precision = 'intersection'")
        street_results = corner_results.union(
            _get_unmatched_requests(matches, corner_results)
        )
        unmatched = _get_unmatched_requests(requests, matches)
        primary_places = (
            gazetteer.place_lookup.where("is_primary") if canonical else None
        )
        if canonical:
            street_results = results.join_primary_places(street_results, primary_places)
        return street_results.unionByName(
            results.place_results(unmatched, primary_places), allowMissingColumns=True
        )


def get_first_results(numbered_results: DataFrame) -> DataFrame:
    """Return the first result of each request."""
    return numbered_results.where("result_no = 1").drop("result_no")


def _get_unmatched_requests(requests: DataFrame, matches: DataFrame) -> DataFrame:
    return anti_join_ids(requests, matches, "request")
