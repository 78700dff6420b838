"""Tests for geocoding when many streets share a phonetic key. All streets and addresses are synthetic."""

import re
from collections import Counter

import pytest

from curbline.functions.spelling import spelling_distance, spelling_distances
from curbline.geocoding import places
from curbline.geocoding.geocoder import deduplicate_addresses
from curbline.operators import lookups, scratch
from curbline.plans.catalog import get_named_queries
from curbline.plans.inputs import build_unpersisted_geocoder
from curbline.sources.tables import SCHEMAS, read_table
from tests.brute_force import geocoding, matching
from tests.comparison import assert_same_rows

STREET_NAMES = [
    "Larch Ave",
    *(
        f"Larch {street_type}"
        for street_type in ("Rd", "St", "Ln", "Dr", "Ct", "Blvd", "Way")
    ),
]
ZIPS = ["01001", "01002", "01003"]
EDGES_PER_STREET = 6
IN_ZIP_ADDRESSES = [
    f"{number} Larch Ave, Oakby, AV 01001" for number in range(110, 700, 100)
]
WIDENED_SEARCH_ADDRESSES = [
    "150 Larch Ave, Elmby, AV 01009",
    "150 Larch Av, Elmby, AV 01003",
]
INTERSECTION_ADDRESS = "Larch Ave & Larch Rd, Oakby, AV 01001"


@pytest.fixture(scope="module")
def crowded_dir(spark, odd_dir, tmp_path_factory):
    """Write streets that share a start point in each ZIP. The last ZIP has no places row and omits the first street."""
    tables = {"street_edges": [], "street_names": [], "street_ranges": []}
    streets = [
        (zip_code, name)
        for zip_code in ZIPS
        for name in STREET_NAMES
        if (zip_code, name) != (ZIPS[-1], STREET_NAMES[0])
    ]
    for tlid, (zip_code, name, edge_index) in enumerate(
        (*street, n) for street in streets for n in range(EDGES_PER_STREET)
    ):
        line = [
            (
                -100.0 + ZIPS.index(zip_code) + n / 1000,
                40 + n * STREET_NAMES.index(name) / 1000,
            )
            for n in (edge_index, edge_index + 1)
        ]
        edge = dict(tlid=tlid, county="01001", mtfcc="S1400", fullname=name)
        range_start = 100 * (edge_index + 1)
        tables["street_edges"].append(
            dict(edge, statefp="01", countyfp="001", tnidf=0, tnidt=0, the_geom=line)
        )
        tables["street_names"].append(dict(edge, name="Larch", paflag="P"))
        tables["street_ranges"].append(
            dict(
                edge,
                fromhn=str(range_start),
                tohn=str(range_start + 98),
                side="R",
                zip=zip_code,
            )
        )
    cities = [
        ("01001", "Oakby", "1"),
        ("01001", "Ashby", "2"),
        ("01002", "Oakby", "1"),
        ("01009", "Elmby", "1"),
    ]
    tables["places"] = [
        dict(zip=zip_code, city=city, state="AV", priority=priority)
        for zip_code, city, priority in cities
    ]
    tables["addresses"] = [
        dict(row_id=n, address=text)
        for n, text in enumerate(
            [*IN_ZIP_ADDRESSES, *WIDENED_SEARCH_ADDRESSES, INTERSECTION_ADDRESS]
        )
    ]
    data_dir = tmp_path_factory.mktemp("crowded")
    for table, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.parquet(
            f"{data_dir}/{table}.parquet"
        )
    read_table(spark, odd_dir, "lexicon").write.parquet(f"{data_dir}/lexicon.parquet")
    return str(data_dir)


@pytest.fixture
def stored_tables(monkeypatch):
    """Record the row count and column types of every scratch table written during a test."""
    table_stats, original_stored = [], scratch._stored

    def spy_stored(df, path):
        stored_df = original_stored(df, path)
        table_stats.append((stored_df.count(), dict(stored_df.dtypes)))
        return stored_df

    monkeypatch.setattr(scratch, "_stored", spy_stored)
    return table_stats


@pytest.mark.parametrize(
    ("threshold", "pairs_per_tile"), [("10MB", 1000), ("-1", 1000), ("-1", 4)]
)
def test_lookup_bundles_respect_size_limit_and_match_inner_join(
    spark, monkeypatch, threshold, pairs_per_tile
):
    monkeypatch.setattr(lookups, "ROWS_PER_BUNDLE", 3)
    monkeypatch.setattr(lookups, "PAIRS_PER_TILE", pairs_per_tile)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    session.conf.set("spark.sql.files.maxPartitionBytes", 512)
    probe_df = session.range(20).selectExpr("nullif(id % 7, 2) AS key", "id AS i")
    lookup_df = session.range(40).selectExpr(
        "nullif(bigint(log2(id + 1)), 1) AS key", "id AS j"
    )
    bundles = lookups.look_up(probe_df, lookup_df, ["key"], bundle="found").collect()
    assert max(len(row.found) for row in bundles) == 3
    pairs = [(row.key, row.i, match.j) for row in bundles for match in row.found]
    assert sorted(pairs) == sorted(probe_df.join(lookup_df, "key").collect())


def test_geocoding_prunes_street_candidates_before_materializing(
    spark, crowded_dir, stored_tables
):
    addresses_df = spark.createDataFrame(
        [(address,) for address in IN_ZIP_ADDRESSES], "address string"
    )
    expected = [
        row
        for row in geocoding.geocode_dispatch(crowded_dir)
        if row.address in IN_ZIP_ADDRESSES
    ]
    assert_same_rows(
        build_unpersisted_geocoder(spark, crowded_dir).geocode(addresses_df), expected
    )
    assert [
        n_rows for n_rows, dtypes in stored_tables if "street_distance" in dtypes
    ] == [len(IN_ZIP_ADDRESSES)]


def test_street_in_requested_zip_can_outrank_closer_spellings(spark, crowded_dir):
    top_candidates = (
        get_named_queries()["candidate_scores"](spark, crowded_dir)
        .toArrow()
        .to_pylist()
    )
    assert_same_rows(top_candidates, matching.candidate_scores(crowded_dir))
    assert [
        {row["zip"] for row in top_candidates if row["address"] == text}
        for text in WIDENED_SEARCH_ADDRESSES
    ] == [set(ZIPS[:2]), {ZIPS[2]}]


@pytest.mark.parametrize(
    "lists",
    [[["mlil", None, "", "Mill", "mlil", "Café"], [], None], [[], None], [[None]]],
)
def test_array_spelling_distances_match_pairwise_distances(spark, lists):
    cases = [(text, names) for text in ("mill", "", None) for names in lists]
    df = spark.createDataFrame(cases, "text string, names array<string>").coalesce(1)
    pairs_df = df.selectExpr("text", "explode(names) AS name").select(
        "*", spelling_distance("text", "name")
    )
    distance_by_pair = {
        (text, name): distance for text, name, distance in pairs_df.collect()
    }
    array_distances = [
        distances
        for (distances,) in df.select(spelling_distances("text", "names")).collect()
    ]
    assert array_distances == [
        names and [distance_by_pair[text, name] for name in names]
        for text, names in cases
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    retained_ids = {
        row.id
        for row in lookups.bloom_filter_rows(
            spark.range(5000), spark.range(0, 5000, 10), ["id"]
        ).collect()
    }
    assert retained_ids >= set(range(0, 5000, 10)) and len(retained_ids) < 1000


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_anti_join_ids_matches_left_anti_join(spark, threshold):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    df = (
        session.range(-130, 130)
        .selectExpr("nullif(id, 7) AS n")
        .union(session.range(2**40, 2**40 + 70))
    )
    excluded_df = df.where("n IS NULL OR n % 3 = 0")
    remaining_df = lookups.anti_join_ids(df, excluded_df.union(excluded_df), "n")
    assert Counter(remaining_df.collect()) == Counter(
        df.join(excluded_df, "n", "left_anti").collect()
    )


def test_finds_unmatched_addresses_without_sort_merge_anti_join(
    spark, crowded_dir, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1kb")
    result_df = get_named_queries()["geocode_canonical"](session, crowded_dir)
    result_df.explain()
    assert not re.search("SortMergeJoin.*LeftAnti", capsys.readouterr().out)
    assert_same_rows(result_df, geocoding.geocode_canonical(crowded_dir))


@pytest.mark.usefixtures("without_broadcasts")
def test_intersection_candidates_do_not_materialize_fid_arrays(
    spark, crowded_dir, stored_tables
):
    results = (
        get_named_queries()["geocode_intersection"](spark, crowded_dir)
        .toArrow()
        .to_pylist()
    )
    assert_same_rows(results, matching.geocode_intersection(crowded_dir))
    assert [row["address"] for row in results] == [INTERSECTION_ADDRESS]
    assert {dtypes["fids"] for _, dtypes in stored_tables if "fids" in dtypes} == {
        "bigint"
    }


@pytest.mark.usefixtures("without_broadcasts")
def test_range_lookup_probe_has_no_string_columns(spark, crowded_dir, stored_tables):
    assert_same_rows(
        get_named_queries()["range_matches"](spark, crowded_dir),
        matching.range_matches(crowded_dir),
    )
    (probe_schema,) = (
        dtypes for _, dtypes in stored_tables if {"request", "block"} <= dtypes.keys()
    )
    assert not any("string" in sql_type for sql_type in probe_schema.values())


@pytest.mark.usefixtures("without_broadcasts")
def test_scored_street_lookup_probe_excludes_address_text(
    spark, crowded_dir, stored_tables
):
    top_candidates = (
        get_named_queries()["candidate_scores"](spark, crowded_dir)
        .toArrow()
        .to_pylist()
    )
    assert_same_rows(top_candidates, matching.candidate_scores(crowded_dir))
    probe_schemas = [dtypes for _, dtypes in stored_tables if "location" in dtypes]
    assert {(dtypes["request"], "name" in dtypes) for dtypes in probe_schemas} == {
        ("bigint", False)
    }


@pytest.mark.usefixtures("without_broadcasts")
def test_place_lookup_probe_excludes_address_text(spark, odd_dir, stored_tables):
    assert_same_rows(
        get_named_queries()["street_candidates"](spark, odd_dir),
        matching.street_candidates(odd_dir),
    )
    (probe_schema,) = (dtypes for _, dtypes in stored_tables if "city_phone" in dtypes)
    assert probe_schema.keys() == {"address_no", "state", "city_phone"}


def test_place_lookup_matches_broadcast_path_for_duplicate_and_null_requests(
    spark, odd_dir, geocoder, monkeypatch
):
    texts_df = deduplicate_addresses(read_table(spark, odd_dir, "addresses"))
    requests_df = texts_df.union(texts_df).union(texts_df.selectExpr("NULL", "cleaned"))
    addresses_df = places.parse_text_requests(requests_df, geocoder.lexicon)

    def collect_resolved_places():
        resolved_df = places.resolve_address_places(
            addresses_df, geocoder.gazetteer.place_lookup, geocoder.lexicon
        )
        return Counter(
            (*key, frozenset(matches))
            for *key, matches in resolved_df["request", "cleaned", "places"].collect()
        )

    broadcast_result = collect_resolved_places()
    monkeypatch.setattr(places, "fits_broadcast", lambda df: False)
    assert broadcast_result and collect_resolved_places() == broadcast_result
