"""Row-by-row reference implementations of the address jobs."""

from collections import Counter
from fractions import Fraction
from itertools import combinations

from tests.brute_force import parsing, spatial
from tests.brute_force.geocoding import NO_RESULT, first_result
from tests.brute_force.tables import (
    Row,
    find_connected_components,
    group_by,
    mean,
    table,
)
from tests.brute_force.words import spelling_distance

OUTCOMES = [
    "po_box",
    "institutional",
    "non_address_text",
    "imprecise_geocode",
    "geocoded",
]


def select_match_columns(result):
    matched_fields = {
        f"matched_{name}": result[name] for name in ("street", "city", "state", "zip")
    }
    return result.only("lat lon score precision", **matched_fields)


def get_geocode_status(data_dir, address):
    if parsing.is_empty(address):
        return "empty"
    return (
        "no_results"
        if None in first_result(data_dir, address).values_of("lat lon")
        else "success"
    )


def batch_geocode_all(data_dir):
    for row in table(data_dir, "addresses"):
        flags = parsing.flags(data_dir, parsing.clean_address(row.address or "")).only(
            " ".join(OUTCOMES[:3])
        )
        yield row.only(
            "row_id site_code note",
            **flags,
            **select_match_columns(first_result(data_dir, row.address)),
        )


def batch_geocode_threshold(data_dir, threshold=0.5):
    for row in table(data_dir, "addresses"):
        flags = parsing.flags(data_dir, parsing.clean_address(row.address or ""))
        active_flags = [name for name in OUTCOMES[:3] if flags[name]]
        match = select_match_columns(
            NO_RESULT if active_flags else first_result(data_dir, row.address)
        )
        if match.precision in ("range", "street") and match.score >= threshold:
            match.update(geocode_result="geocoded")
        else:
            match.update(
                geocode_result=[*active_flags, "imprecise_geocode"][0],
                lat=None,
                lon=None,
            )
        yield row.only("row_id site_code", **match)


def batch_outcome_summary(data_dir):
    counts = Counter(row.geocode_result for row in batch_geocode_threshold(data_dir))
    for outcome, n in counts.items():
        percent = float(round(Fraction(100 * n, counts.total()), 1))
        stats = {
            "n_total": counts.total(),
            "percent": percent,
            "label": f"{n} ({percent})",
        }
        yield Row(
            geocode_result=outcome,
            class_order=OUTCOMES.index(outcome) + 1,
            n=n,
            **stats,
        )


def chunked_geocode_status(data_dir):
    for row in table(data_dir, "addresses"):
        status = get_geocode_status(data_dir, row.address)
        result = (
            first_result(data_dir, row.address) if status == "success" else NO_RESULT
        )
        yield row.only(
            "row_id site_code",
            status=status,
            street_num=int(result.number) if result.number else None,
            **{name: result[name] or None for name in ("city", "state", "zip")},
            **{
                axis: result[axis] and round(result[axis] / 1e-5) * 1e-5
                for axis in ("lat", "lon")
            },
        )


def run_status_report(data_dir):
    for file_name, rows in group_by(table(data_dir, "addresses"), "file_name").items():
        counts = Counter(get_geocode_status(data_dir, row.address) for row in rows)
        yield Row(
            {
                f"n_{status}": counts[status]
                for status in ("success", "empty", "no_results", "error")
            },
            file_name=file_name,
            n_total=len(rows),
            n_failed=len(rows) - counts["success"],
            success_percent=100 * counts["success"] / len(rows),
        )


def geocode_cache_refresh(data_dir):
    cached = set()
    for (_, file_name), rows in sorted(
        group_by(table(data_dir, "addresses"), "received_at file_name").items()
    ):
        addresses = {
            parsing.clean_address(row.address)
            for row in rows
            if row.address is not None
        }
        yield Row(
            file_name=file_name,
            n_rows=len(rows),
            n_texts=len(addresses),
            n_new=len(addresses - cached),
            n_cached=len(addresses & cached),
            cache_size=len(addresses | cached),
            n_located=sum(
                get_geocode_status(data_dir, row.address) == "success" for row in rows
            ),
        )
        cached |= addresses


def stream_geocode_files(data_dir):
    for row in table(data_dir, "addresses"):
        yield row.only(
            "row_id file_name",
            **select_match_columns(first_result(data_dir, row.address)),
        )


def stream_status_counts(data_dir):
    counts = Counter(
        get_geocode_status(data_dir, row.address)
        for row in table(data_dir, "addresses")
    )
    return [
        Row(status=status, n=n, failed=status != "success")
        for status, n in counts.items()
    ]


def geocoded_area_counts(data_dir):
    classified_rows = zip(
        table(data_dir, "addresses"), batch_geocode_threshold(data_dir)
    )
    geocoded_rows = [
        Row(match, record_id=row.record_id)
        for row, match in classified_rows
        if match.geocode_result == "geocoded"
    ]
    rows_by_shape = {shape.shape_id: [] for shape in table(data_dir, "area_shapes")}
    for point, rows in group_by(geocoded_rows, "lon lat").items():
        for shape_id in spatial.find_containing_shapes(data_dir, point):
            rows_by_shape[shape_id] += rows
    for shape in table(data_dir, "area_shapes"):
        rows = rows_by_shape[shape.shape_id]
        record_ids = {row.record_id for row in rows} - {None}
        yield shape.only(
            "shape_id kind",
            n_rows=len(rows),
            n_records=len(record_ids),
            avg_score=mean(r.score for r in rows),
        )


def _is_near_duplicate(a, b):
    """Check for a normalized edit distance of at most 0.2. A character-count lower bound prunes most pairs first."""
    min_edits = (Counter(a[:255]) - Counter(b[:255])).total()
    return (
        5 * min_edits <= max(len(a), len(b)) and (spelling_distance(a, b) or 0) <= 0.2
    )


def address_duplicate_clusters(data_dir):
    parsed = [
        parsing.parse(data_dir, row.address)
        for row in table(data_dir, "addresses")
        if row.address
    ]
    candidates = [
        Row(row, prenum=row.prenum or "") for row in parsed if row.number and row.zip
    ]
    for rows in group_by(candidates, "zip prenum number sufnum").values():
        remainders = {row.cleaned: row.rest for row in rows}
        edges = [
            (a, b)
            for a, b in combinations(remainders, 2)
            if _is_near_duplicate(remainders[a], remainders[b])
        ]
        for cluster in find_connected_components(remainders, edges):
            n_rows = sum(row.cleaned in cluster for row in rows)
            yield from (
                Row(
                    cleaned=address,
                    cluster=min(cluster),
                    cluster_texts=len(cluster),
                    cluster_rows=n_rows,
                )
                for address in cluster
            )


def count_cleaned_addresses(data_dir):
    return Counter(
        parsing.clean_address(row.address)
        for row in table(data_dir, "addresses")
        if row.address is not None
    )


def distinct_texts_by_site(data_dir):
    rows = [row for row in table(data_dir, "addresses") if row.address is not None]
    groups = {
        (False, site): group for site, group in group_by(rows, "site_code").items()
    } | {(True, None): rows}
    return {
        key: (len(group), len({parsing.clean_address(row.address) for row in group}))
        for key, group in groups.items()
    }


def address_file_load(data_dir):
    for index, row in enumerate(
        sorted(table(data_dir, "addresses"), key=lambda row: row.row_id)
    ):
        string_ids = {
            name: None if row[name] is None else str(row[name])
            for name in ("row_id", "record_id")
        }
        yield row.only("site_code address note", row_index=index, **string_ids)
