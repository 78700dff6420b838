"""Reference evaluation reports, with geodesic distances computed by numerical integration on the ellipsoid."""

import csv
import io
import json
import math
import re
from fractions import Fraction
from functools import cache

import numpy as np

from tests.brute_force.geocoding import first_result
from tests.brute_force.tables import Row, group_by, mean, nulls_first, table

# WGS84: equatorial radius in metres and flattening.
RADIUS, FLATTENING = 6378137.0, 1 / 298.257223563

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(24)


def is_valid_coordinate(lat, lon):
    return (
        lat is not None and lon is not None and -90 <= lat <= 90 and -180 <= lon <= 180
    )


@cache
def meters(lat1, lon1, lat2, lon2):
    """Return the geodesic distance using Bessel's integrals. Not valid for nearly antipodal points."""
    if not (is_valid_coordinate(lat1, lon1) and is_valid_coordinate(lat2, lon2)):
        return None
    e2 = FLATTENING * (2 - FLATTENING)
    beta1, beta2 = (
        math.atan((1 - FLATTENING) * math.tan(math.radians(lat)))
        for lat in (lat1, lat2)
    )
    delta_lon = omega = math.radians(abs(math.remainder(lon2 - lon1, 360)))
    start = np.array([math.cos(beta1), 0, math.sin(beta1)])
    for _ in range(200):
        end = np.array(
            [
                math.cos(beta2) * math.cos(omega),
                math.cos(beta2) * math.sin(omega),
                math.sin(beta2),
            ]
        )
        tangent = end - start - start * (start @ (end - start))
        if not (sin_sigma := math.sqrt(tangent @ tangent)):
            return 0.0
        sigma = math.atan2(sin_sigma, start @ end)
        sigma_nodes = sigma * (_NODES + 1) / 2
        sin_beta = start[2] * np.cos(sigma_nodes) + tangent[2] / sin_sigma * np.sin(
            sigma_nodes
        )
        arc_scale = np.sqrt(1 - e2 * (1 - sin_beta**2))
        lon_correction = (
            e2
            * start[0]
            * tangent[1]
            / sin_sigma
            * sigma
            / 2
            * (_WEIGHTS @ (1 / (1 + arc_scale)))
        )
        omega, previous_omega = delta_lon + lon_correction, omega
        if abs(omega - previous_omega) < 1e-15:
            break
    return float(RADIUS * sigma / 2 * (_WEIGHTS @ arc_scale))


def _measure_output_errors(data_dir):
    for row in table(data_dir, "run_outputs"):
        name_parts = row.file_name.rsplit(".", 1)[0].split("-")
        distance = meters(*row.values_of("true_lat true_lon lat lon"))
        yield Row(row, container=name_parts[0], state=name_parts[-1], distance=distance)


def get_usable_outputs(data_dir):
    return [row for row in _measure_output_errors(data_dir) if row.distance is not None]


def accuracy_sample(data_dir):
    columns = "location_id location_source_value latitude longitude state_abbr"
    distinct_locations = {
        row.values_of(columns) for row in table(data_dir, "known_locations")
    }
    rows = [
        Row(
            loc_id=loc_id,
            address=address,
            true_lat=lat,
            true_lon=lon,
            state_abbr=state.upper(),
        )
        for loc_id, address, lat, lon, state in distinct_locations
        if None not in (address, lat, lon, state)
        and not math.isnan(lat + lon)
        and state.upper() != "GU"
    ]
    for group in group_by(rows, "state_abbr").values():
        yield from (
            Row(row, state_rows=len(group), selected=len(group) == 10) for row in group
        )


def accuracy_point_errors(data_dir):
    return [
        row.only("loc_id container state distance")
        for row in get_usable_outputs(data_dir)
    ]


def accuracy_report(data_dir):
    rows = [
        Row(row, state=state)
        for row in _measure_output_errors(data_dir)
        for state in (row.state, None)
    ]
    for group in group_by(rows, "container state").values():
        distances = [row.distance for row in group]
        counts = {
            "n_points": len(distances) - distances.count(None),
            "n_skipped": distances.count(None),
        }
        yield group[0].only(
            "container state", **counts, avg_dist_meters=mean(distances)
        )


def run_timing_report(data_dir):
    types = {"container": (str,), "build_time": (int, float), "run_time": (int, float)}
    runs = []
    for file in table(data_dir, "landing_files"):
        for line in (
            file.content.split(b"\n") if file.file_name.endswith(".jsonl") else []
        ):
            try:
                run = json.loads(line)
            except ValueError:
                continue
            if isinstance(run, dict):
                runs.append(
                    Row(
                        {
                            name: (
                                run[name]
                                if type(run.get(name)) in types[name]
                                else None
                            )
                            for name in types
                        }
                    )
                )
    for container, rows in group_by(runs, "container").items():
        avg_times = {
            f"avg_{name}": mean(row[name] for row in rows)
            for name in ("build_time", "run_time")
        }
        yield Row(container=container, n_runs=len(rows), **avg_times)


def _geocode_sample(data_dir):
    for row in accuracy_sample(data_dir):
        result = first_result(data_dir, row.address)
        distance = meters(row.true_lat, row.true_lon, result.lat, result.lon)
        yield Row(
            row,
            precision=result.precision or "none",
            score=result.score,
            distance=distance,
        )


def accuracy_regression(data_dir):
    for rows in group_by(_geocode_sample(data_dir), "state_abbr precision").values():
        distances = [row.distance for row in rows if row.distance is not None]
        yield rows[0].only(
            "state_abbr precision",
            n_rows=len(rows),
            n_measured=len(distances),
            avg_dist_meters=mean(distances),
        )


def geocoder_matrix_run(data_dir):
    for row in accuracy_sample(data_dir):
        result = first_result(data_dir, row.address)
        point = {"scored_lat": result.lat, "scored_lon": result.lon}
        error = meters(row.true_lat, row.true_lon, result.lat, result.lon)
        yield row.only(
            "loc_id address true_lat true_lon state_abbr", **point, scored_meters=error
        )


def score_threshold_curve(data_dir):
    rows = [
        row
        for row in _geocode_sample(data_dir)
        if is_valid_coordinate(row.true_lat, row.true_lon)
    ]
    for percent in range(0, 101, 5):
        accepted = [
            r.distance
            for r in rows
            if r.precision in ("range", "street") and r.score >= percent / 100
        ]
        counts = {
            "n_total": len(rows),
            "n_accepted": len(accepted),
            "n_close": sum(d <= 100 for d in accepted),
        }
        yield Row(threshold_percent=percent, **counts, avg_dist_meters=mean(accepted))


def match_confidence_model(data_dir):
    key = "loc_id address true_lat true_lon"
    rows_by_location = group_by(
        [row for row in _geocode_sample(data_dir) if row.distance is not None], key
    )
    return [
        rows[0].only(key, is_close=rows[0].distance <= 100)
        for rows in rows_by_location.values()
    ]


def rated_result_pick(data_dir):
    rated_rows = [
        Row(
            row,
            **{
                axis: (
                    math.inf
                    if row[axis] is None or math.isnan(row[axis])
                    else row[axis]
                )
                for axis in ("lat", "lon")
            },
        )
        for row in table(data_dir, "run_outputs")
        if row.rating is not None
    ]
    for rows in group_by(rated_rows, "file_name loc_id").values():
        for pick, agg_func in (("highest", max), ("lowest", min)):
            rating = agg_func(row.rating for row in rows)
            row = min(
                (row for row in rows if row.rating == rating),
                key=nulls_first("lat lon"),
            )
            has_coords = math.inf not in (row.lat, row.lon)
            point = {
                axis: round(row[axis] / 0.00001) * 0.00001 if has_coords else None
                for axis in ("lat", "lon")
            }
            yield row.only(
                "file_name loc_id rating",
                pick=pick,
                **point,
                status="success" if has_coords else "no_results",
            )


def geocoder_comparison(data_dir):
    for loc_id, rows in group_by(get_usable_outputs(data_dir), "loc_id").items():
        errors = {
            name: min(row.distance for row in group)
            for name, group in group_by(rows, "container").items()
        }
        min_error, max_error = min(errors.values()), max(errors.values())
        best_container = min(
            name for name, error in errors.items() if error - min_error <= 0.001
        )
        yield Row(
            loc_id=loc_id,
            n_containers=len(errors),
            best_container=best_container,
            best_meters=min_error,
            worst_meters=max_error,
        )


def rating_error_model(data_dir):
    for rows in group_by(
        [row for row in get_usable_outputs(data_dir) if row.rating is not None],
        "container state",
    ).values():
        x = np.array([row.rating for row in rows])
        y = np.log1p([row.distance for row in rows])
        fit = dict.fromkeys(("intercept", "slope", "rmse"))
        if len(rows) >= 3 and len(set(x)) > 1:
            slope, intercept = np.polyfit(x, y, 1)
            fit = {
                "intercept": intercept,
                "slope": slope,
                "rmse": np.sqrt(np.mean((intercept + slope * x - y) ** 2)),
            }
        yield rows[0].only("container state", n_points=len(rows), **fit)


def _parse_integer(text, bits):
    if not re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text.strip()
    ) or math.isinf(float(text)):
        return None
    if not bits:
        return float(text)
    value = Fraction(text)
    return (
        int(value)
        if value.is_integer() and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        else None
    )


def run_output_load(data_dir):
    bit_widths = {
        "loc_id": 64,
        "true_lat": 0,
        "true_lon": 0,
        "lat": 0,
        "lon": 0,
        "rating": 32,
    }
    for file in table(data_dir, "run_files"):
        text = (
            file.content.decode("utf-8-sig")
            if file.file_name.lower().endswith(".csv")
            else ""
        )
        records = list(filter(None, csv.reader(io.StringIO(text, newline=""))))
        name_parts = file.file_name.split("/")[-1][:-4].split("-")
        for record_no, fields in enumerate(records[1:], start=1):
            raw_values = (
                dict(zip(records[0], fields)) if len(fields) == len(records[0]) else {}
            )
            row = Row(
                {
                    name: _parse_integer(raw_values.get(name, ""), bits)
                    for name, bits in bit_widths.items()
                }
            )
            is_usable = is_valid_coordinate(
                row.true_lat, row.true_lon
            ) and is_valid_coordinate(row.lat, row.lon)
            is_usable &= row.loc_id is not None
            status = "usable" if is_usable else "skipped" if raw_values else "malformed"
            metadata = file.only(
                "file_name",
                record_no=record_no,
                container=name_parts[0],
                state=name_parts[-1],
            )
            yield Row(metadata | row, status=status)
