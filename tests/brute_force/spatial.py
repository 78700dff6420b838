"""Brute-force all-pairs spatial joins, and graph searches over the full street network."""

import math
from functools import cache
from itertools import pairwise

import numpy as np

from tests.brute_force import gazetteer, geometry
from tests.brute_force.matching import scaled_segment_vectors
from tests.brute_force.tables import (
    Row,
    distinct,
    find_connected_components,
    group_by,
    nulls_first,
    table,
)
from tests.comparison import Rounded

LOCATION_COLUMNS = "location_id longitude latitude"


class Segments:
    """Line segments stored as arrays of complex endpoints, with each segment's owner ID and sequence number."""

    def __init__(self, lines):
        segments = [
            (owner, number, complex(*a[:2]), complex(*b[:2]))
            for owner, points in lines
            for number, (a, b) in enumerate(pairwise(points), start=1)
        ]
        self.owners, self.numbers, self.a, self.b = (
            np.array([segment[i] for segment in segments], dtype)
            for i, dtype in enumerate((int, int, complex, complex))
        )

    def distances_to_point(self, point):
        return abs(closest_point_on_segment(point, self.a, self.b) - point)

    def distances_by_owner(self, points, max_distance):
        """Return the minimum distance to the given line for each owner within `max_distance` of it."""
        min_distances = {}
        margin = abs(self.b - self.a) + 2 * max_distance
        for start, end in pairwise(
            complex(*point[:2]) for point in [*points, points[-1]]
        ):
            is_near = abs(self.a - start) <= margin + abs(end - start)
            a, b = self.a[is_near], self.b[is_near]
            endpoint_checks = [
                (start, a, b),
                (end, a, b),
                (a, start, end),
                (b, start, end),
            ]
            orientations = [
                ((p - u) * np.conj(v - u)).imag for p, u, v in endpoint_checks
            ]
            crosses = (orientations[0] * orientations[1] < -1e-30) & (
                orientations[2] * orientations[3] < -1e-30
            )
            distances = np.where(
                crosses,
                0,
                np.min(
                    [
                        abs(closest_point_on_segment(p, u, v) - p)
                        for p, u, v in endpoint_checks
                    ],
                    axis=0,
                ),
            )
            for owner, distance in zip(
                self.owners[is_near].tolist(), distances.tolist()
            ):
                if distance <= max_distance + 1e-12:
                    min_distances[owner] = min(
                        distance, min_distances.get(owner, math.inf)
                    )
        return min_distances


def closest_point_on_segment(point, a, b):
    squared_length = np.maximum(abs(b - a) ** 2, 1e-300)
    return a + np.clip(((point - a) * np.conj(b - a)).real / squared_length, 0, 1) * (
        b - a
    )


def locations(data_dir):
    rows = [
        row
        for row in table(data_dir, "known_locations")
        if None not in (row.longitude, row.latitude)
    ]
    return distinct(
        [row for row in rows if abs(row.longitude) <= 180 and abs(row.latitude) <= 90],
        LOCATION_COLUMNS,
    )


@cache
def _polygons_with_bounds(data_dir):
    polygons = [
        sorted(rings, key=lambda ring: ring.role != "shell")
        for rings in group_by(geometry.rings(data_dir), "shape_id polygon_no").values()
    ]
    return polygons, np.array(
        [geometry.box(rings[0].points) for rings in polygons]
    ).reshape(-1, 4)


def find_containing_shapes(data_dir, point):
    polygons, bounds = _polygons_with_bounds(data_dir)
    candidate_indices = np.flatnonzero(
        ((bounds[:, :2] <= point) & (bounds[:, 2:] >= point)).all(axis=1)
    )
    return {
        polygons[i][0].shape_id
        for i in candidate_indices
        if all(
            geometry.ring_contains(ring.points, point) == (ring.role == "shell")
            for ring in polygons[i]
        )
    }


def _boundary_segments(data_dir, *kinds):
    return Segments(
        (r.shape_id, r.points)
        for r in geometry.rings(data_dir)
        if not kinds or r.kind in kinds
    )


def _street_segments(data_dir):
    return Segments(
        (street.tlid, street.points) for street in geometry.streets(data_dir)
    )


def _shape_kinds_by_id(data_dir):
    return {shape.shape_id: shape.kind for shape in table(data_dir, "area_shapes")}


def points_in_shapes(data_dir):
    kinds = _shape_kinds_by_id(data_dir)
    for row in locations(data_dir):
        yield from (
            Row(row, shape_id=s, kind=kinds[s])
            for s in find_containing_shapes(data_dir, (row.longitude, row.latitude))
        )


def points_near_places(data_dir):
    places = [
        place
        for place in table(data_dir, "places")
        if None not in (place.lon, place.lat)
    ]
    centres = np.array([complex(place.lon, place.lat) for place in places])
    for row in locations(data_dir):
        distances = abs(centres - complex(row.longitude, row.latitude))
        for i in np.flatnonzero(distances < 0.01 - 1e-12):
            yield places[i].only("zip city", **row, distance=distances[i])


def _snap_to_streets(data_dir):
    segments = _street_segments(data_dir)
    lengths = abs(segments.b - segments.a)
    for row in locations(data_dir):
        point = complex(row.longitude, row.latitude)
        distances = segments.distances_to_point(point)
        i = np.flatnonzero(distances <= distances.min() + 1e-12)[0]
        a = segments.a[i]
        b = segments.b[i]
        same_line = segments.owners == segments.owners[i]
        snapped = closest_point_on_segment(point, a, b)
        line_length = lengths[same_line].sum()
        yield Row(
            row,
            tlid=int(segments.owners[i]),
            segment_no=int(segments.numbers[i]),
            distance=distances[i],
            snap_x=snapped.real,
            snap_y=snapped.imag,
            fraction=(
                (lengths[:i][same_line[:i]].sum() + abs(snapped - a)) / line_length
                if line_length
                else 0.0
            ),
            side=(
                "R"
                if (b - a).real * (point - a).imag < (b - a).imag * (point - a).real
                else "L"
            ),
        )


def nearest_street(data_dir):
    return [
        row.only(f"{LOCATION_COLUMNS} tlid segment_no distance snap_x snap_y fraction")
        for row in _snap_to_streets(data_dir)
    ]


def reverse_geocode(data_dir):
    names = group_by(table(data_dir, "street_names"), "tlid paflag")
    ranges = group_by(table(data_dir, "street_ranges"), "tlid side")
    for row in _snap_to_streets(data_dir):
        extent = gazetteer.extents(data_dir).get((row.tlid, row.side))
        number = None
        if extent and None not in (extent.first_number, extent.last_number):
            fraction = 1 - row.fraction if extent.flipped else row.fraction
            number = Rounded(
                extent.first_number
                + fraction * (extent.last_number - extent.first_number)
            )
        yield row.only(
            f"{LOCATION_COLUMNS} tlid side",
            street=min(
                {name.fullname for name in names.get((row.tlid, "P"), [])} - {None},
                default=None,
            ),
            number=number,
            zip=min(
                (r.zip for r in ranges.get((row.tlid, row.side), []) if r.zip),
                default=None,
            ),
        )


def _least(rows, key):
    return [
        min(group, key=lambda row: row.distance)
        for group in group_by(rows, key).values()
    ]


def routes_near_streets(data_dir):
    streets = _street_segments(data_dir)
    pairs = [
        Row(route_id=route_id, tlid=tlid, distance=distance)
        for (route_id, _), points in geometry.lines(data_dir).items()
        for tlid, distance in streets.distances_by_owner(points, 0.0002).items()
    ]
    return _least(pairs, "route_id tlid")


def route_nearest_shapes(data_dir):
    kinds, routes = _shape_kinds_by_id(data_dir), {}
    for (route_id, _), points in geometry.lines(data_dir).items():
        routes.setdefault(route_id, []).append(points)
    for kind in ("block", "district", "water"):
        boundaries = _boundary_segments(data_dir, kind)
        for route_id, pieces in routes.items():
            search_radius = (
                boundaries.distances_to_point(complex(*pieces[0][0][:2])).min(
                    initial=math.inf
                )
                + 1e-9
            )
            candidates = [
                (0.0, s)
                for points in pieces
                for s in find_containing_shapes(data_dir, points[0][:2])
                if kinds[s] == kind
            ]
            candidates += [
                (d, s)
                for points in pieces
                for s, d in boundaries.distances_by_owner(points, search_radius).items()
            ]
            min_distance = min((distance for distance, _ in candidates), default=None)
            shape_id = min(
                (s for distance, s in candidates if distance - min_distance <= 1e-12),
                default=None,
            )
            yield Row(
                route_id=route_id, kind=kind, shape_id=shape_id, distance=min_distance
            )


def point_shape_distance(data_dir):
    boundaries = _boundary_segments(data_dir, "water")
    kinds = _shape_kinds_by_id(data_dir)
    for row in locations(data_dir):
        distances = boundaries.distances_to_point(complex(row.longitude, row.latitude))
        candidates = [
            (distances[i], int(boundaries.owners[i]))
            for i in np.flatnonzero(distances <= 0.005 + 1e-12)
        ]
        candidates += [
            (0.0, s)
            for s in find_containing_shapes(data_dir, (row.longitude, row.latitude))
            if kinds[s] == "water"
        ]
        nearest = [
            (shape_id, distance)
            for distance, shape_id in candidates
            if distance <= min(candidates)[0] + 1e-12
        ]
        shape_id, distance = min(nearest, default=(None, None))
        yield Row(row, shape_id=shape_id, distance=distance)


def street_shape_distance(data_dir):
    boundaries = _boundary_segments(data_dir, "water", "district")
    kinds = _shape_kinds_by_id(data_dir)
    for street in geometry.streets(data_dir):
        containing_ids = [
            s
            for s in find_containing_shapes(data_dir, street.points[0])
            if kinds[s] in ("water", "district")
        ]
        distances = boundaries.distances_by_owner(
            street.points, 0.0005
        ) | dict.fromkeys(containing_ids, 0.0)
        yield from (
            Row(tlid=street.tlid, shape_id=s, distance=distance)
            for s, distance in distances.items()
        )


def shape_neighbours(data_dir):
    boundaries = _boundary_segments(data_dir)
    pairs = []
    for ring in geometry.rings(data_dir):
        containing_ids = (
            find_containing_shapes(data_dir, ring.points[0])
            if ring.role == "shell"
            else []
        )
        for other_id, distance in (
            boundaries.distances_by_owner(ring.points, 0.0002)
            | dict.fromkeys(containing_ids, 0.0)
        ).items():
            if other_id != ring.shape_id:
                pairs.append(
                    Row(
                        shape_a=min(other_id, ring.shape_id),
                        shape_b=max(other_id, ring.shape_id),
                        distance=distance,
                    )
                )
    return _least(pairs, "shape_a shape_b")


def relation(p, q, a, b):
    """Classify how route segment p-q intersects street segment a-b, using integer coordinates."""

    def orientation(u, v, w):
        return (v[0] - u[0]) * (w[1] - u[1]) - (v[1] - u[1]) * (w[0] - u[0])

    def on_segment(u, v, w):
        return (
            orientation(u, v, w) == 0
            and min(u, v) <= w <= max(u, v)
            and (u != v or u == w)
        )

    crosses = (
        orientation(a, b, p) * orientation(a, b, q) < 0
        and orientation(p, q, a) * orientation(p, q, b) < 0
    )
    if not (
        crosses
        or on_segment(a, b, p)
        or on_segment(a, b, q)
        or on_segment(p, q, a)
        or on_segment(p, q, b)
    ):
        return None
    if not (
        orientation(a, b, p)
        or orientation(a, b, q)
        or orientation(p, q, a)
        or orientation(p, q, b)
    ):
        return "colinear"
    kind, endpoint = (
        ("touch", q)
        if on_segment(a, b, p)
        else ("touch", p) if on_segment(a, b, q) else ("cross", q)
    )
    return f"{kind}_{'left' if orientation(a, b, endpoint) > 0 else 'right'}"


def segment_relations(data_dir):
    streets = _street_segments(data_dir)
    margin = abs(streets.b - streets.a) + 1e-5
    for (route_id, piece), points in geometry.lines(data_dir).items():
        for number, (p, q) in enumerate(
            pairwise(complex(*point[:2]) for point in points), start=1
        ):
            for i in np.flatnonzero(abs(streets.a - p) <= margin + abs(q - p)):
                endpoints = [
                    (round(end.real * 1e6), round(end.imag * 1e6))
                    for end in (p, q, streets.a[i], streets.b[i])
                ]
                if relation_type := relation(*endpoints):
                    street = {
                        "tlid": int(streets.owners[i]),
                        "street_segment": int(streets.numbers[i]),
                    }
                    yield Row(
                        route_id=route_id,
                        piece=piece,
                        route_segment=number,
                        **street,
                        relation=relation_type,
                    )


def line_crossing_direction(data_dir):
    sorted_relations = sorted(
        segment_relations(data_dir), key=nulls_first("route_segment street_segment")
    )
    for rows in group_by(sorted_relations, "route_id piece tlid").values():
        crossing_sides, pending_touches = [], {}
        for number, segment_rows in group_by(rows, "route_segment").items():
            previous_touch = pending_touches.get(number - 1)
            effective_relation = next(
                (
                    row.relation
                    for row in segment_rows
                    if previous_touch or row.relation != "colinear"
                ),
                "colinear",
            )
            kind, _, side = effective_relation.partition("_")
            if (
                kind == "cross"
                or kind == "touch"
                and previous_touch not in (None, side)
            ):
                crossing_sides.append(side)
            else:
                pending_touches[number] = side or previous_touch
        n_left = crossing_sides.count("left")
        n_right = crossing_sides.count("right")
        first_direction = {
            "cross_left": -3,
            "touch_right": -3,
            "cross_right": 3,
            "touch_left": 3,
        }.get(rows[0].relation, 0)
        direction = (
            n_right - n_left
            if len(crossing_sides) < 2
            else {-1: -2, 1: 2, 0: first_direction}.get(n_right - n_left, 0)
        )
        yield rows[0].only(
            "route_id piece tlid", n_left=n_left, n_right=n_right, direction=direction
        )


def street_network_components(data_dir):
    streets = list(filter(gazetteer.is_street, geometry.edges(data_dir)))
    edges = [(street.tnidf, street.tnidt) for street in streets]
    for nodes in find_connected_components(
        {node for edge in edges for node in edge}, edges
    ):
        tlids = [street.tlid for street in streets if street.tnidf in nodes]
        yield from (
            Row(
                tlid=t,
                component=tlids[0],
                component_edges=len(tlids),
                component_nodes=len(nodes),
            )
            for t in tlids
        )


def distance_to_major_road(data_dir):
    streets = geometry.streets(data_dir)
    distances = {
        node: math.inf for street in streets for node in (street.tnidf, street.tnidt)
    }
    distances |= {
        n: 0.0
        for street in streets
        if street.mtfcc in ("S1100", "S1200")
        for n in (street.tnidf, street.tnidt)
    }
    edges = [
        (
            s.tnidf,
            s.tnidt,
            sum(math.hypot(*vector) for vector in scaled_segment_vectors(s.points)),
        )
        for s in streets
    ]
    edges += [(dst, src, length) for src, dst, length in reversed(edges)]
    previous_distances = None
    while distances != previous_distances:
        previous_distances = dict(distances)
        for src, dst, length in edges:
            distances[dst] = min(distances[dst], distances[src] + length)
    return [
        Row(node_id=node, distance=None if math.isinf(value) else value)
        for node, value in distances.items()
    ]
