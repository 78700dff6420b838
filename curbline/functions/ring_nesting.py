"""Group the rings of a shape with many rings into polygons, without testing every hole against every shell.

Test points from the unassigned rings are sorted along both axes. Each shell looks up the points in its bounding
box using the more selective axis, and tests each point only against the segments that span its latitude.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from curbline.functions.spans import iter_batch_slices, span_indices

_CONTAINMENT_BATCH_SIZE = 2**20


@F.arrow_udf(ArrayType(IntegerType()))
def nest_rings(shapes: pa.Array) -> pa.Array:
    """Apply :func:`assign_polygon_numbers` to arrays of valid rings with ``area`` and ``points``, preserving nulls."""
    polygon_numbers = [None] * len(shapes)
    for row in np.flatnonzero(shapes.is_valid()):
        rings = shapes[row].values
        offsets = rings.field("points").offsets.to_numpy()
        vertices = np.column_stack(rings.field("points").flatten().flatten())
        polygon_numbers[row] = assign_polygon_numbers(
            vertices, offsets - offsets[0], rings.field("area").to_numpy() < 0
        )
    return pa.array(polygon_numbers, pa.list_(pa.int32()))


def assign_polygon_numbers(
    vertices: np.ndarray, offsets: np.ndarray, clockwise: np.ndarray
) -> np.ndarray:
    """Return the polygon number of each ring, negated for holes.

    Clockwise rings become shells first, followed by any rings that are still unassigned. A shell's holes
    are all unassigned rings whose first or second vertex it contains.
    """
    ccw_rings = np.flatnonzero(~clockwise)
    point_ring_indices = np.tile(ccw_rings, 2)
    test_points = vertices[np.concatenate([offsets[ccw_rings], offsets[ccw_rings] + 1])]
    sort_orders = [np.argsort(values) for values in test_points.T]
    sorted_axes = [
        (order, values[order]) for order, values in zip(sort_orders, test_points.T)
    ]
    polygon_numbers = np.zeros(len(clockwise), np.int32)
    n_polygons = 0
    for ring_index in np.concatenate([np.flatnonzero(clockwise), ccw_rings]):
        if not polygon_numbers[ring_index]:
            polygon_numbers[ring_index] = n_polygons = n_polygons + 1
            ring = vertices[offsets[ring_index] : offsets[ring_index + 1]]
            box_min, box_max = ring.min(axis=0), ring.max(axis=0)
            candidates_by_axis = (
                order[
                    np.searchsorted(values, low) : np.searchsorted(
                        values, high, "right"
                    )
                ]
                for (order, values), low, high in zip(sorted_axes, box_min, box_max)
            )
            candidates = min(candidates_by_axis, key=len)
            in_box = (
                (test_points[candidates] >= box_min)
                & (test_points[candidates] <= box_max)
            ).all(axis=1)
            if (
                candidates := candidates[
                    in_box & (polygon_numbers[point_ring_indices[candidates]] == 0)
                ]
            ).size:
                candidates = candidates[np.argsort(test_points[candidates, 1])]
                polygon_numbers[
                    point_ring_indices[
                        candidates[ring_contains(ring, test_points[candidates])]
                    ]
                ] = -n_polygons
    return polygon_numbers


def ring_contains(ring: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Test which points are inside the ring using the even-odd rule.

    ``points`` must be sorted by y. A segment's lower endpoint is inclusive and its upper endpoint exclusive.
    """
    n_points_below = np.searchsorted(points[:, 1], ring[:, 1])
    starts = np.minimum(n_points_below[:-1], n_points_below[1:])
    counts = np.abs(np.diff(n_points_below))
    crossings = np.zeros(len(points), np.int64)
    for batch in iter_batch_slices(counts, _CONTAINMENT_BATCH_SIZE):
        point_indices = span_indices(starts[batch], counts[batch])
        (ax, ay), (bx, by) = (
            np.repeat(endpoints[batch], counts[batch], axis=0).T
            for endpoints in (ring[:-1], ring[1:])
        )
        x, y = points[point_indices].T
        crossings += np.bincount(
            point_indices[x < ax + (y - ay) / (by - ay) * (bx - ax)],
            minlength=len(points),
        )
    return crossings % 2 == 1
