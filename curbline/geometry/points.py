"""Point geometries for known locations."""

from pyspark.sql import DataFrame

from curbline.functions.expressions import struct
from curbline.functions.geohash import geohash
from curbline.functions.planar import is_valid_coordinate
from curbline.operators.frames import aggregate_by, with_columns

LOCATION_COLUMNS = ["location_id", "longitude", "latitude"]

_HAS_VALID_COORDINATES = is_valid_coordinate("longitude", "latitude")


def build_location_points(locations: DataFrame) -> DataFrame:
    """Return the distinct locations with valid coordinates, adding a ``point`` column."""
    valid_locations = (
        locations.where(_HAS_VALID_COORDINATES).select(*LOCATION_COLUMNS).distinct()
    )
    return with_columns(valid_locations, point=struct(x="longitude", y="latitude"))


def compute_geohash_density(locations: DataFrame, precision: int) -> DataFrame:
    """Count distinct points and locations per geohash ``cell``; impossible ones are 'invalid point'."""
    cell_expr = f"IF({_HAS_VALID_COORDINATES}, {geohash('longitude', 'latitude', precision)}, 'invalid point')"
    geohashed = with_columns(
        locations.select(*LOCATION_COLUMNS).distinct(), cell=cell_expr
    )
    return aggregate_by(
        geohashed,
        ["cell"],
        n_points="count(*)",
        n_locations="count(DISTINCT location_id)",
    )
