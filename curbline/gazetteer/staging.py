"""Staged street data, as delivered by the counties."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from curbline.operators.frames import first_per_key
from curbline.sources.tables import read_table

IS_STREET = "startswith(mtfcc, 'S')"


class StagedStreets(NamedTuple):
    """The geometries, names and house-number ranges of edges, each with its source ``county``."""

    edges: DataFrame
    names: DataFrame
    ranges: DataFrame

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        reader: Callable[[SparkSession, str, str], DataFrame] = read_table,
    ) -> "StagedStreets":
        """Read the three staged tables from a directory."""
        return cls(
            reader(spark, data_dir, "street_edges").selectExpr(
                "*", "concat(statefp, countyfp) AS county"
            ),
            reader(spark, data_dir, "street_names"),
            reader(spark, data_dir, "street_ranges"),
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "StagedStreets":
        """Apply one transformation, such as a county filter, to all three tables."""
        return StagedStreets(*map(func, self))

    def counties(self) -> DataFrame:
        """Return the distinct counties across all three tables."""
        edges, names, ranges = (table.select("county") for table in self)
        return edges.union(names).union(ranges).distinct()


def deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges by ``tlid``. Both counties deliver a border edge, so keep the row with the lower FIPS code."""
    return first_per_key(edges, ["tlid"], ["statefp", "countyfp"])


def filter_streets_with_geometry(edges: DataFrame) -> DataFrame:
    """Return the deduplicated edges that are streets and have a non-empty geometry."""
    return deduplicate_edges(edges).where(f"{IS_STREET} AND size(the_geom) > 0")
