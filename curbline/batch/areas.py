"""Aggregate geocoded rows by the areas that contain them."""

from pyspark.sql import DataFrame

from curbline.batch.files import is_precise, is_geocodable
from curbline.functions.expressions import struct
from curbline.geocoding.geocoder import Geocoder, deduplicate_addresses
from curbline.geometry.containment import join_points_to_outlines
from curbline.geometry.outlines import Outlines
from curbline.operators.concurrency import run_concurrently
from curbline.operators.frames import aggregate_by
from curbline.operators.lookups import left_join_lookup
from curbline.operators.scratch import materialize


def aggregate_by_area(
    df: DataFrame, shapes_df: DataFrame, geocoder: Geocoder, threshold: float
) -> DataFrame:
    """Return the row count, distinct ``record_id`` count and mean score of precisely geocoded rows per shape.

    Each distinct address is geocoded and spatially joined once; input rows are joined back only for aggregation.
    """

    def geocode_points() -> DataFrame:
        results_df = geocoder.first_results(
            deduplicate_addresses(df).where(is_geocodable(geocoder.lexicon))
        )
        points_df = results_df.where(is_precise(threshold)).selectExpr(
            "request AS address", "score", f"{struct(x='lon', y='lat')} AS point"
        )
        return materialize(points_df, "points")

    points_df, outlines = run_concurrently(
        geocoder.spark, geocode_points, lambda: Outlines(shapes_df)
    )
    contained_df = join_points_to_outlines(points_df, outlines)
    areas_df = aggregate_by(
        contained_df, ["address", "score"], outline_ids="collect_list(outline_id)"
    )
    located_df = left_join_lookup(
        df.select("address", "record_id"), materialize(areas_df, "areas"), "address"
    )
    counts_df = aggregate_by(
        located_df.selectExpr(
            "record_id", "score", "explode(outline_ids) AS outline_id"
        ),
        ["outline_id"],
        n_rows="count(*)",
        n_records="count(DISTINCT record_id)",
        avg_score="avg(score)",
    )
    stats_df = outlines.for_each_shape(counts_df).drop("kind")
    return (
        shapes_df.select("shape_id", "kind")
        .join(stats_df, "shape_id", "left")
        .fillna(0, ["n_rows", "n_records"])
    )
