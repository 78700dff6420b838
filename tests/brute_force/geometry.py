"""Reference implementations of the edge, route and polygon operations, processing one geometry at a time."""

import math
from fractions import Fraction
from functools import cache
from itertools import accumulate, count, groupby, pairwise, takewhile

from tests.brute_force import gazetteer
from tests.brute_force.tables import (
    Row,
    distinct,
    group_by,
    min_row_per_key,
    nulls_first,
    table,
)


def points_of(line):
    return line and [(point["x"], point["y"]) for point in line]


def length(points):
    return sum((math.dist(a, b) for a, b in pairwise(points)), 0.0)


def interpolate_point(a, b, fraction):
    return tuple(
        None if None in (start, end) else start + fraction * (end - start)
        for start, end in zip(a, b)
    )


def box(points):
    xs, ys = zip(*points)
    return min(xs), min(ys), max(xs), max(ys)


def signed_area(ring):
    exact_points = [(Fraction(x), Fraction(y)) for x, y in ring]
    return float(sum(a[0] * b[1] - b[0] * a[1] for a, b in pairwise(exact_points)) / 2)


def ring_contains(ring, point):
    x, y = point
    spanning_segments = [
        (a, b) for a, b in pairwise(ring) if min(a[1], b[1]) <= y < max(a[1], b[1])
    ]
    return (
        sum(
            interpolate_point(a, b, (y - a[1]) / (b[1] - a[1]))[0] > x
            for a, b in spanning_segments
        )
        % 2
        == 1
    )


def geohash(lon, lat, n_chars):
    intervals, bits = [[-180.0, 180.0], [-90.0, 90.0]], ""
    for position in range(5 * n_chars):
        interval = intervals[position % 2]
        value = (lon, lat)[position % 2]
        in_upper_half = value > sum(interval) / 2
        interval[0 if in_upper_half else 1] = sum(interval) / 2
        bits += str(int(in_upper_half))
    return "".join(
        "0123456789bcdefghjkmnpqrstuvwxyz"[int(bits[i : i + 5], 2)]
        for i in range(0, len(bits), 5)
    )


@cache
def edges(data_dir):
    deduped_edges = min_row_per_key(
        table(data_dir, "street_edges"), "tlid", "statefp countyfp"
    )
    return [
        Row(edge, points=points_of(edge.the_geom))
        for edge in sorted(deduped_edges, key=nulls_first("tlid"))
    ]


def streets(data_dir):
    return [
        edge for edge in edges(data_dir) if gazetteer.is_street(edge) and edge.points
    ]


@cache
def lines(data_dir):
    vertices = sorted(
        distinct(table(data_dir, "route_vertices"), "route_id piece seq x y z m"),
        key=nulls_first("seq"),
    )
    return {
        key: [row.values_of("x y z m") for row in rows]
        for key, rows in group_by(vertices, "route_id piece").items()
    }


def street_multilines(data_dir):
    named_edges = [edge for edge in streets(data_dir) if edge.fullname]
    for rows in group_by(named_edges, "statefp countyfp fullname").values():
        parts = [row.points for row in rows]
        metrics = {
            "n_lines": len(parts),
            "n_points": sum(map(len, parts)),
            "length": sum(map(length, parts)),
        }
        yield rows[0].only("statefp countyfp fullname", lines=parts, **metrics)


def line_substrings(data_dir, start=0.25, end=0.75):
    for edge in edges(data_dir):
        points = [point for point, _ in groupby(edge.points or [])]
        offsets = list(
            accumulate((math.dist(a, b) for a, b in pairwise(points)), initial=0)
        )
        if offsets[-1] > 0:
            endpoints = []
            for target in (low := start * offsets[-1], high := end * offsets[-1]):
                i = next(i for i in count() if offsets[i + 1] >= target)
                endpoints.append(
                    interpolate_point(
                        points[i],
                        points[i + 1],
                        (target - offsets[i]) / (offsets[i + 1] - offsets[i]),
                    )
                )
            interior_points = [
                point
                for point, offset in zip(points, offsets)
                if low + 1e-12 < offset < high - 1e-12
            ]
            yield Row(
                tlid=edge.tlid,
                points=[endpoints[0], *interior_points, endpoints[1]],
                length=high - low,
            )


def densify_edges(data_dir):
    for edge in filter(lambda edge: edge.points, edges(data_dir)):
        points = edge.points[:1]
        for a, b in pairwise(edge.points):
            segment_length = math.dist(a, b)
            offsets = takewhile(
                (segment_length - 1e-12).__gt__, (n * 0.0005 for n in count(1))
            )
            points += [
                *(
                    interpolate_point(a, b, offset / segment_length)
                    for offset in offsets
                ),
                b,
            ]
        yield Row(tlid=edge.tlid, points=points, n_added=len(points) - len(edge.points))


def segment_azimuths(data_dir):
    for edge in edges(data_dir):
        for segment_no, (a, b) in enumerate(pairwise(edge.points or []), start=1):
            azimuth = (
                None if a == b else math.atan2(b[0] - a[0], b[1] - a[1]) % math.tau
            )
            yield Row(tlid=edge.tlid, segment_no=segment_no, azimuth=azimuth)


def orient_edges(data_dir):
    sides = group_by(gazetteer.side_extents(data_dir), "tlid")
    for edge in edges(data_dir):
        should_reverse = edge.tlid in sides and all(
            side.flipped for side in sides[edge.tlid]
        )
        step = -1 if should_reverse else 1
        start, end = (edge.tnidf, edge.tnidt)[::step]
        yield edge.only(
            "tlid",
            reversed=should_reverse,
            from_node=start,
            to_node=end,
            points=edge.points and edge.points[::step],
        )


def county_bounding_boxes(data_dir):
    for rows in group_by(table(data_dir, "street_edges"), "statefp countyfp").values():
        boxes = {row.tlid: box(points_of(row.the_geom)) for row in rows if row.the_geom}
        envelope = (
            box([corner for b in boxes.values() for corner in (b[:2], b[2:])])
            if boxes
            else [None] * 4
        )
        yield rows[0].only(
            "statefp countyfp",
            n_boxes=len(boxes),
            n_distinct_boxes=len(set(boxes.values())),
            **dict(zip(("xmin", "ymin", "xmax", "ymax"), envelope)),
            padded=(
                [bound + 0.001 * sign for bound, sign in zip(envelope, (-1, -1, 1, 1))]
                if boxes
                else None
            ),
        )


def _group_lines_by_route(data_dir):
    return group_by(
        [
            Row(route_id=r, piece=p, points=points)
            for (r, p), points in lines(data_dir).items()
        ],
        "route_id",
    )


def route_lines(data_dir):
    for pieces in _group_lines_by_route(data_dir).values():
        totals = {
            "route_pieces": len(pieces),
            "route_points": sum(len(line.points) for line in pieces),
        }
        for line in pieces:
            yield Row(
                line,
                n_points=len(line.points),
                closed=line.points[0][:2] == line.points[-1][:2],
                **totals,
            )


def apply_vertex_edits(data_dir):
    edits = sorted(
        min_row_per_key(table(data_dir, "vertex_edits"), "edit_id", "edit_id"),
        key=nulls_first("edited_at edit_id"),
    )
    edits_by_line = group_by(edits, "route_id piece")
    for (route_id, piece), points in lines(data_dir).items():
        line_edits = edits_by_line.get((route_id, piece), [])
        n_applied = 0
        for edit in line_edits:
            n = len(points)
            new_points = [] if edit.op == "remove" else [edit.values_of("x y z m")]
            index = n if edit.op == "append" else edit.vertex_no
            index_limit = {
                "append": n + 1,
                "insert": n + 1,
                "replace": n,
                "remove": n if n >= 3 else 0,
            }.get(edit.op, 0)
            if (
                index is not None
                and 0 <= index < index_limit
                and not (new_points and None in new_points[0][:2])
            ):
                points = (
                    points[:index]
                    + new_points
                    + points[index + (edit.op in ("replace", "remove")) :]
                )
                n_applied += 1
        yield Row(
            route_id=route_id,
            piece=piece,
            points=points,
            n_applied=n_applied,
            n_rejected=len(line_edits) - n_applied,
        )


def _segment_length_3d(a, b):
    return math.dist(a[:2], b[:2]) if None in (a[2], b[2]) else math.dist(a[:3], b[:3])


def route_lengths(data_dir):
    for route_id, pieces in _group_lines_by_route(data_dir).items():
        yield Row(
            route_id=route_id,
            n_segments=sum(len(line.points) - 1 for line in pieces),
            length_2d=sum(
                length([point[:2] for point in line.points]) for line in pieces
            ),
            length_3d=sum(
                (
                    _segment_length_3d(a, b)
                    for line in pieces
                    for a, b in pairwise(line.points)
                ),
                0.0,
            ),
        )


def clip_routes_by_height(data_dir):
    for (route_id, piece), points in lines(data_dir).items():
        noded_points = points[:1]
        for a, b in pairwise(points):
            crossed_bounds = [
                z
                for z in (100.0, 150.0)
                if None not in (a[2], b[2]) and (a[2] - z) * (b[2] - z) < 0
            ]
            crossings = [
                (interpolate_point(a, b, fraction), z)
                for fraction, z in sorted(
                    ((z - a[2]) / (b[2] - a[2]), z) for z in crossed_bounds
                )
            ]
            noded_points += [*((x, y, z, m) for (x, y, _, m), z in crossings), b]
        sublines = [
            list(run)
            for in_range, run in groupby(
                noded_points, lambda point: 100 <= (point[2] or 0) <= 150
            )
            if in_range
        ]
        for subline_no, subline in enumerate(sublines, start=1):
            yield Row(
                route_id=route_id,
                piece=piece,
                stretch_no=subline_no,
                points=[point for point, _ in groupby(subline)],
            )


def locate_by_measure(data_dir):
    for (route_id, piece), points in lines(data_dir).items():
        for segment_no, (a, b) in enumerate(pairwise(points), start=1):
            for measure in (
                range(250, int(max(a[3], b[3])) + 1, 250)
                if len({a[3], b[3], None}) == 3
                else []
            ):
                if measure >= min(a[3], b[3]) and (measure != a[3] or segment_no == 1):
                    x, y, z, _ = interpolate_point(
                        a, b, (measure - a[3]) / (b[3] - a[3])
                    )
                    yield Row(
                        route_id=route_id,
                        piece=piece,
                        segment_no=segment_no,
                        m=float(measure),
                        x=x,
                        y=y,
                        z=z,
                    )


def longitude_shift(data_dir):
    for row in distinct(table(data_dir, "route_vertices"), "route_id piece seq x y"):
        yield row.only(
            "route_id piece seq y",
            shifted_x=row.x + 360 * ((row.x < 0) - (row.x > 180)),
        )


def _validate_rings(shape):
    for ring_no, points in enumerate(map(points_of, shape.rings or []), start=1):
        problem = (
            "too_few_points"
            if len(points) < 4
            else "not_closed" if points[0] != points[-1] else None
        )
        clockwise = None if problem else signed_area(points) < 0
        yield shape.only(
            "shape_id kind",
            ring_no=ring_no,
            points=points,
            problem=problem,
            clockwise=clockwise,
        )


def ring_validation(data_dir):
    for shape in table(data_dir, "area_shapes"):
        for ring in list(_validate_rings(shape)) or [
            Row(shape, ring_no=0, points=[], problem="no_rings")
        ]:
            yield ring.only(
                "shape_id ring_no problem clockwise", n_points=len(ring.points)
            )


def assemble_rings(shape):
    """Return a shape's valid rings, each assigned to a polygon as a shell or a hole."""
    valid_rings = [ring for ring in _validate_rings(shape) if not ring.problem]
    shells = []
    for ring in sorted(valid_rings, key=lambda ring: not ring.clockwise):
        is_outer_ring = ring.clockwise or len(valid_rings) == 1
        containing_shells = (
            s
            for s in shells
            if any(ring_contains(s.points, point) for point in ring.points[:2])
        )
        if not is_outer_ring and (parent_shell := next(containing_shells, None)):
            ring.update(polygon_no=parent_shell.polygon_no, role="hole", orphan=False)
        else:
            shells.append(ring)
            ring.update(polygon_no=len(shells), role="shell", orphan=not is_outer_ring)
    return valid_rings


@cache
def assembled(data_dir):
    return {
        shape.shape_id: assemble_rings(shape)
        for shape in table(data_dir, "area_shapes")
    }


def rings(data_dir):
    return [
        ring for shape_rings in assembled(data_dir).values() for ring in shape_rings
    ]


def polygon_assembly(data_dir):
    return [
        ring.only("shape_id ring_no polygon_no role orphan") for ring in rings(data_dir)
    ]


def polygon_measures(data_dir):
    for shape_id, shape_rings in assembled(data_dir).items():
        shell_areas, hole_areas = (
            [abs(signed_area(r.points)) for r in shape_rings if r.role == role]
            for role in ("shell", "hole")
        )
        yield Row(
            shape_id=shape_id,
            n_polygons=len(shell_areas),
            n_holes=len(hole_areas),
            n_points=sum(len(ring.points) for ring in shape_rings),
            area=float(sum(shell_areas) - sum(hole_areas)),
            perimeter=float(sum(length(ring.points) for ring in shape_rings)),
        )


def force_ring_orientation(data_dir):
    for ring in rings(data_dir):
        should_reverse = ring.clockwise if ring.role == "hole" else not ring.clockwise
        yield ring.only(
            "shape_id ring_no polygon_no role",
            reversed=should_reverse,
            points=ring.points[:: -1 if should_reverse else 1],
        )


def shape_geohashes(data_dir):
    for shape in table(data_dir, "area_shapes"):
        points = [point for ring in shape.rings or [] for point in points_of(ring)]
        if not points or any(abs(x) > 180 or abs(y) > 90 for x, y in points):
            yield shape.only("shape_id n_chars geohash")
            continue
        xmin, ymin, xmax, ymax = box(points)
        x, y, depth = 0.0, 0.0, 50 * (len(set(points)) == 1)
        while depth < 50 and not xmin <= x <= xmax and not ymin <= y <= ymax:
            depth += 1
            x, y = x + math.copysign(180 / 2**depth, xmin - x), y + math.copysign(
                90 / 2**depth, ymin - y
            )
        n_chars = 2 * depth // 5
        yield shape.only(
            "shape_id",
            n_chars=n_chars,
            geohash=geohash((xmin + xmax) / 2, (ymin + ymax) / 2, n_chars),
        )


def duplicate_geometries(data_dir):
    line_ids = {
        tuple(points): line_id
        for line_id, points in enumerate(lines(data_dir).values())
    }
    geometries = [
        Row(
            layer="route",
            geom_id=route_id,
            form=tuple(sorted(line_ids[tuple(line.points)] for line in pieces)),
        )
        for route_id, pieces in _group_lines_by_route(data_dir).items()
    ] + [
        Row(
            layer="shape",
            geom_id=shape.shape_id,
            form=tuple(tuple(points_of(ring)) for ring in shape.rings),
        )
        for shape in table(data_dir, "area_shapes")
        if shape.rings
    ]
    for duplicates in group_by(geometries, "layer form").values():
        kept_id = min(row.geom_id for row in duplicates)
        yield from (
            row.only("layer geom_id", kept_id=kept_id, n_copies=len(duplicates))
            for row in duplicates
        )


def point_geohash_cells(data_dir):
    points_by_cell = {}
    for row in table(data_dir, "known_locations"):
        lon, lat = row.longitude, row.latitude
        is_valid = None not in (lon, lat) and abs(lon) <= 180 and abs(lat) <= 90
        point_key = (
            row.location_id,
            *("NaN" if value != value else value for value in (lon, lat)),
        )
        points_by_cell.setdefault(
            geohash(lon, lat, 7) if is_valid else "invalid point", set()
        ).add(point_key)
    return [
        Row(cell=cell, n_points=len(keys), n_locations=len({key[0] for key in keys}))
        for cell, keys in points_by_cell.items()
    ]
