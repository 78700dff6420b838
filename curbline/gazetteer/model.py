"""Gazetteer tables and the datasets derived from them."""

from collections.abc import Sequence
from copy import copy
from functools import cached_property, partial, reduce
from threading import Lock
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from curbline.functions.expressions import literal
from curbline.gazetteer import conversion, lookups
from curbline.gazetteer.areas import Part, area_number
from curbline.gazetteer.conversion import FEATURE_KEY
from curbline.gazetteer.lookups import EDGE_LOOKUPS, STREET_LOOKUPS, StreetData
from curbline.gazetteer.staging import StagedStreets
from curbline.operators.concurrency import run_concurrently
from curbline.operators.frames import aggregate_by, with_columns
from curbline.operators.scratch import compact_scratch, lasting_scratch, materialize
from curbline.sources.store import TableStore

TABLES = ("place", "edge", "feature", "feature_edge", "range")

# Lookups with common upstream shuffles. Deriving each pair in one job lets Spark reuse those shuffles.
_CODERIVED_LOOKUPS = (("range_lookup", "list_lookup"), ("side_lookup", "corner_lookup"))


class Gazetteer(Protocol):
    """Reference data for geocoding addresses in one country.

    place: the city names of each ZIP. edge: one packed line per ``tlid``. feature: a street name in
    a ZIP, keyed by ``fid``. feature_edge: the edges of each feature. range: the house numbers
    along one side of an edge. Geocoding reads only the lookups derived from these five tables.
    """

    place: DataFrame
    edge: DataFrame
    feature: DataFrame
    feature_edge: DataFrame
    range: DataFrame

    place_lookup: DataFrame
    street_lookup: DataFrame
    list_lookup: DataFrame
    range_lookup: DataFrame
    side_lookup: DataFrame
    corner_lookup: DataFrame

    def prepare(self, *names: str) -> None:
        """Ensure that the named street lookups are ready for use."""

    def around(self, zips: DataFrame) -> "Gazetteer":
        """Return a gazetteer whose street lookups cover at least the postal area of every ``zip`` in ``zips``."""


class StoredGazetteer:
    """The latest published version of the gazetteer in a directory. Raises FileNotFoundError if there is none."""

    def __init__(self, spark: SparkSession, path: str):
        self.store = TableStore(spark, path)
        if missing := [
            table
            for table in (*TABLES, "place_lookup", *STREET_LOOKUPS)
            if table not in self.store
        ]:
            raise FileNotFoundError(
                f"the gazetteer in {path} lacks the tables {', '.join(missing)}"
            )

    def __getattr__(self, table: str) -> DataFrame:
        """Load a table lazily on first access."""
        if table not in Gazetteer.__annotations__:
            raise AttributeError(table)
        return vars(self).setdefault(table, self.store.read(table))

    def prepare(self, *names: str) -> None:
        """Do nothing, since the lookups were published with the tables."""

    def around(self, zips: DataFrame) -> "StoredGazetteer":
        """Read only the partitions containing the postal areas of these ZIPs, and filter out their other areas."""
        areas = [
            area for (area,) in zips.selectExpr(area_number("zip")).distinct().collect()
        ]
        part_names = [
            name
            for name in self.store.parts("street_lookup")
            if Part.named(name).has_any(areas)
        ]
        area_filter = f"area_no IN ({', '.join(map(str, areas))})" if areas else "false"
        pruned = copy(self)
        vars(pruned).update(
            {
                table: self.store.read(table, part_names).where(area_filter)
                for table in STREET_LOOKUPS
            }
        )
        return pruned


class DerivedGazetteer:
    """An application-scoped gazetteer that materializes its lookups to scratch storage on first use.

    Staged rows are processed independently for each value of the ``scope`` columns, and their streets carry that value.
    The lookups never use compact storage, because their file size determines whether they are broadcast.
    """

    def __init__(
        self, staged: StagedStreets, places: DataFrame, scope: Sequence[str] = ()
    ):
        if scope:
            staged = staged.transform(
                partial(with_columns, tlid=f"struct({', '.join(scope)}, tlid)")
            )
        self._staged, self._scope = staged, scope
        self._stored_links, self._linking = None, Lock()
        self.place = conversion.add_city_phonetic_key(places)
        self.place_lookup = lookups.place_lookup(self.place)
        self.range = conversion.parse_house_ranges(staged.ranges)

    def __getattr__(self, name: str) -> DataFrame:
        """Derive a lookup lazily on first access."""
        if name not in EDGE_LOOKUPS:
            raise AttributeError(name)
        self.prepare(name)
        return vars(self)[name]

    @lasting_scratch()
    @compact_scratch(False)
    def prepare(self, *names: str) -> None:
        """Materialize the shared feature-edge links, then derive the named street lookups concurrently."""
        street_data = StreetData(
            lookups.filter_searchable_features(self._linked(), self._scope),
            self.edge,
            self.range,
        )
        missing_groups = (
            [name for name in group if name in names and name not in vars(self)]
            for group in _CODERIVED_LOOKUPS
        )
        if jobs := [
            partial(self._derive, street_data, group)
            for group in missing_groups
            if group
        ]:
            run_concurrently(self.place.sparkSession, *jobs)

    def around(self, zips: DataFrame) -> "DerivedGazetteer":
        """Return the whole gazetteer, since it is not partitioned by postal area."""
        return self

    @cached_property
    def edge(self) -> DataFrame:
        """The packed edge geometries."""
        return conversion.pack_edges(
            conversion.filter_named_edges(self._staged.edges, self._staged.ranges)
        )

    @cached_property
    def feature(self) -> DataFrame:
        """The features, with the same hashed IDs as in the lookups."""
        return with_columns(
            self._linked().drop("tlid").distinct(),
            fid=lookups.feature_hash(self._scope),
        )

    @cached_property
    def feature_edge(self) -> DataFrame:
        """The links between features and edges."""
        return conversion.build_feature_edges(self._linked(), self.feature, self._scope)

    @cached_property
    def street_lookup(self) -> DataFrame:
        """The features that an address search can match."""
        return lookups.filter_searchable_features(self.feature, self._scope)

    @lasting_scratch()
    @compact_scratch(False)
    def _linked(self) -> DataFrame:
        with self._linking:
            if self._stored_links is None:
                self._stored_links = materialize(
                    conversion.link_features_to_edges(self._staged, self._scope),
                    "links",
                )
        return self._stored_links

    def _derive(self, street_data: StreetData, names: Sequence[str]) -> None:
        lookup_dfs = {name: EDGE_LOOKUPS[name].derive(street_data) for name in names}
        tagged_dfs = (
            with_columns(df, lookup=literal(name)) for name, df in lookup_dfs.items()
        )
        combined = materialize(
            reduce(
                partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
            ),
            names[0],
        )
        for name, df in lookup_dfs.items():
            setattr(
                self, name, combined.where(combined.lookup == name).select(df.columns)
            )


def get_primary_places(place: DataFrame) -> DataFrame:
    """Return the places with the lowest ``priority`` value per ZIP, with the ZIP's total name count as ``n_names``."""
    zip_stats = aggregate_by(
        place, ["zip"], priority="min(priority)", n_names="int(count(*))"
    )
    return place.join(zip_stats, ["zip", "priority"]).select(
        "zip", "city", "state", "fips_county", "priority", "n_names"
    )


def find_street_corners(gazetteer: Gazetteer) -> DataFrame:
    """Return every edge endpoint shared by two primary street names in the same ZIP, once per pair of names."""
    links = gazetteer.feature.select("fid", *FEATURE_KEY).join(
        gazetteer.feature_edge.select("fid", "tlid"), "fid"
    )
    endpoints = lookups.find_corner_endpoints(links, gazetteer.edge)
    endpoints = materialize(
        endpoints.select("zip", "lon", "lat", "street", "street_phone").distinct(),
        "corners",
    )
    left, right = (
        endpoints.toDF("zip", "lon", "lat", f"street{n}", f"phone{n}") for n in (1, 2)
    )
    return left.join(right, ["zip", "lon", "lat"]).where(
        "array(street1, phone1) < array(street2, phone2)"
    )
