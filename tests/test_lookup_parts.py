"""Tests for how much lookup data a batch reads and an added county rewrites. The country data is synthetic."""

import random

import pytest
from curbline.gazetteer import range_index
from curbline.gazetteer.areas import Part, pack_areas_into_parts
from curbline.gazetteer.model import StoredGazetteer
from curbline.operators.scratch import materialize
from curbline.sources.tables import read_table
from tests import odd_tables

_N_COUNTIES = 24
_LAST_COUNTY = f"{_N_COUNTIES:05d}"
_RANGES_SCHEMA = (
    "tlid long, side string, fromhn long, tohn long, prenum string, zip string"
)


@pytest.fixture(scope="module")
def country(tmp_path_factory):
    """Write input tables with one postal area per county and return their folder.

    The last county also extends a street of the first and adds an address range to an edge of the second.
    """
    folder = tmp_path_factory.mktemp("country")
    edges = []
    places = []
    for county_no in range(1, _N_COUNTIES + 1):
        zip_code = f"{county_no:03d}01"
        places.append(dict(zip=zip_code, city="Oakby", state="OR", priority="1"))
        for edge_no in range(30):
            name = ("Larch", "Mill", "Pond")[edge_no % 3]
            block = edge_no // 3
            edges.append(
                dict(
                    tlid=100 * county_no + edge_no,
                    county=f"{county_no:05d}",
                    statefp="00",
                    countyfp=f"{county_no:03d}",
                )
                | dict(
                    fullname=f"{name} St",
                    name=name,
                    paflag="P",
                    mtfcc="S1400",
                    zip=zip_code,
                    side="R",
                )
                | dict(
                    fromhn=f"{block}00",
                    tohn=f"{block}98",
                    the_geom=[(county_no, block), (county_no, block + 1)],
                )
            )
    last_county_fields = dict(county=_LAST_COUNTY, countyfp=_LAST_COUNTY[2:])
    edges.append(
        edges[0] | last_county_fields | dict(tlid=9000, fromhn="5000", tohn="5098")
    )
    for table in ("street_edges", "street_names"):
        odd_tables.write_table(folder, table, edges)
    odd_tables.write_table(
        folder,
        "street_ranges",
        [
            *edges,
            edges[30] | last_county_fields | dict(side="L", fromhn="1", tohn="99"),
        ],
    )
    odd_tables.write_table(folder, "places", places)
    return str(folder)


def test_small_areas_are_packed_without_overlapping_existing_parts():
    sizes = {1: 1, 2: 1, 4: 1, 9: 1, 10: 60, 11: 1}
    assert pack_areas_into_parts(sizes) == [Part(1, 9), Part(10, 10), Part(11, 11)]
    assert pack_areas_into_parts(sizes, around=[Part(3, 3)])[:2] == [
        Part(1, 2),
        Part(4, 9),
    ]


def _build_index(links_df, ranges_df):
    return materialize(
        range_index.build_range_index(links_df, ranges_df), "index"
    ), range_index.build_feature_lists(links_df, ranges_df)


def _lookup_requests_df(spark, fids, house_numbers, feature_counts):
    rows = [
        (fid, 0, (number,), count)
        for fid in fids
        for number in house_numbers
        for count in feature_counts
    ]
    return spark.createDataFrame(
        rows, "fid long, area_no int, asked struct<number: long>, n_features int"
    )


def test_edge_with_many_names_and_ranges_is_indexed_once(spark):
    links_df = spark.range(1000).selectExpr("0 AS area_no", "id AS fid", "7L AS tlid")
    ranges_df = spark.createDataFrame(
        [(7, "L", 10 * n, 10 * n + 8, "", "01001") for n in range(1000)], _RANGES_SCHEMA
    )
    index_df, lists_df = _build_index(links_df, ranges_df)
    assert index_df.count() + lists_df.count() < 6000
    matches_df = range_index.join_near_ranges(
        _lookup_requests_df(spark, [0, 999], [5004], [1]), index_df, lists_df
    )
    assert {(fid, 10 * n) for fid in (0, 999) for n in range(498, 503)} <= set(
        matches_df.select("fid", "fromhn").collect()
    )
    assert matches_df.count() < 30


def test_nearest_ranges_are_found_without_full_scan_for_any_feature_count(spark):
    rng = random.Random(3)
    house_numbers = [0, 70, 3001, 40_000, 10**7]
    feature_counts = [1, 9, 64, 65]
    starts = [int(2 ** rng.uniform(6, 20)) for _ in range(30_000)]
    rows = [
        (tlid, "L", start, start + rng.choice([8] * 999 + [10**6]), "", "")
        for tlid, start in enumerate(starts)
    ]
    ranges_df = materialize(spark.createDataFrame(rows, _RANGES_SCHEMA), "ranges")
    links_df = ranges_df.selectExpr("0 AS area_no", "1L AS fid", "tlid")
    index_df, lists_df = _build_index(links_df, ranges_df)
    requests_df = _lookup_requests_df(spark, [1], house_numbers, feature_counts)

    pairs_df = range_index.join_near_ranges(requests_df, index_df, lists_df)
    matches = set(pairs_df.select("asked.number", "n_features", "tlid").collect())
    for number in house_numbers:
        rows_by_distance = sorted(
            rows,
            key=lambda row: (min(abs(row[2] - number), abs(row[3] - number)), row[0]),
        )
        assert all(
            (number, count, row[0]) in matches
            for count in feature_counts
            for row in rows_by_distance[: 4 * count]
        )
    candidate_counts = (
        range_index.join_range_index(requests_df, index_df, lists_df)
        .groupBy("asked", "n_features")
        .count()
        .collect()
    )
    assert all(
        n < len(rows) / (4 if count > 64 else 20) for _, count, n in candidate_counts
    ) and index_df.count() < 12 * len(rows)
