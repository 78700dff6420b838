"""Tests for the shuffle and storage volume of geocoding. All streets and addresses are synthetic."""

import re
from itertools import groupby
from types import SimpleNamespace

import pytest

from curbline.batch import files, status
from curbline.batch.cache import ResultCache
from curbline.gazetteer import lookups, range_index
from curbline.gazetteer.model import StoredGazetteer
from curbline.geocoding import exports, places, ranges, results
from curbline.geocoding.geocoder import deduplicate_addresses
from curbline.geocoding.series import REQUESTS_PER_SERIES, join_request_names
from curbline.operators import scratch
from curbline.operators.lookups import left_join_lookup
from curbline.operators.sizing import stored_bytes
from curbline.plans.catalog import get_named_queries
from curbline.sources.tables import read_table
from curbline.streaming import deliveries
from tests.odd_tables import BASE_ADDRESS


def get_shuffle_partitionings(df, capsys):
    """Return the partitioning of every shuffle in a DataFrame's physical plan."""
    df.explain()
    return re.findall(r"Exchange (\w+partitioning.*)", capsys.readouterr().out)


def test_request_numbers_are_clustered_by_street(spark, geocoder):
    streets = [
        f"{name}, Oakby, AV {zip_code}"
        for name in ("Larch Ave", "Mill St")
        for zip_code in ("01001", "01002")
    ]
    input_df = spark.createDataFrame(
        [(f"{n} {street}",) for n in range(100, 150) for street in streets],
        "address string",
    )
    addresses_df = places.parse_text_requests(
        deduplicate_addresses(input_df), geocoder.lexicon
    )
    requests_df = places.search_requests(
        addresses_df, geocoder.gazetteer.place_lookup, geocoder.lexicon
    )
    ordered_rows = (
        requests_df.orderBy("request_no").select("asked.zip", "street_text").collect()
    )
    assert len(ordered_rows) == 200 and len(list(groupby(ordered_rows))) <= 2 * len(
        streets
    )


def test_join_request_names_keeps_each_series_in_one_partition(spark):
    requests_df = spark.range(10 * REQUESTS_PER_SERIES).selectExpr(
        "id AS request", "string(nullif(id, 3)) AS name"
    )
    input_df = requests_df.where("request % 3 = 0").selectExpr(
        "request", "explode(array(1, 1, NULL)) AS value"
    )
    joined_df = join_request_names(input_df, requests_df, 7)
    expected_df = input_df.join(requests_df, "request")
    assert sorted(joined_df.select(expected_df.columns).collect(), key=str) == sorted(
        expected_df.collect(), key=str
    )
    assert (
        len(set(joined_df.selectExpr("series", "spark_partition_id()").collect())) == 10
    )


def test_best_matches_partitions_requests_by_series(spark, odd_dir, capsys):
    shuffles = get_shuffle_partitionings(
        get_named_queries()["best_matches"](spark, odd_dir), capsys
    )
    assert [" div " in shuffle for shuffle in shuffles if "request" in shuffle] == [
        True,
        True,
    ]


@pytest.fixture
def loose_tables(monkeypatch):
    """Record the columns of each scratch table of addresses, input fields or requests that is not zstd-compressed."""
    non_compact_tables = []
    original_stored = scratch._stored

    def stored_spy(df, path):
        stored_df = original_stored(df, path)
        is_zstd = all(".zstd." in file for file in stored_df.inputFiles())
        if not is_zstd and {"address", "cleaned", "fields", "request"} & set(
            stored_df.columns
        ):
            non_compact_tables.append(stored_df.columns)
        return stored_df

    monkeypatch.setattr(scratch, "_stored", stored_spy)
    return non_compact_tables


def test_compact_scratch_preserves_rows_and_reduces_size(spark):
    df = spark.range(20_000).selectExpr(
        "id", "array(struct(string(nullif(id DIV 50, 7)) AS street)) AS found"
    )
    with scratch.compact_scratch():
        compact_df = scratch.materialize(df, "rows")
    assert 4 * stored_bytes(compact_df) < stored_bytes(scratch.materialize(df, "rows"))
    assert sorted(compact_df.collect()) == df.collect()


def test_scoring_writes_compact_tables(spark, odd_dir, loose_tables):
    assert (
        get_named_queries()["score_components"](spark, odd_dir).count() > 0
        and not loose_tables
    )


@pytest.mark.parametrize(
    ("prenum", "tlids"), [(None, range(48, 52)), ("", range(48, 52)), ("N", [100])]
)
def test_range_join_output_is_bounded_for_tied_streets(
    spark, monkeypatch, prenum, tlids
):
    rows = [
        (n, "L", 10 * n, 10 * n + 8, "N" if n == 100 else "", "01001")
        for n in range(101)
    ]
    ranges_df = spark.createDataFrame(
        rows,
        "tlid long, side string, fromhn long, tohn long, prenum string, zip string",
    )
    links_df = ranges_df.selectExpr(
        "0 AS area_no", "explode(sequence(0L, 2L)) AS fid", "tlid"
    )
    index_df, lists_df = scratch.materialize_concurrently(
        index=range_index.build_range_index(links_df, ranges_df),
        lists=range_index.build_feature_lists(links_df, ranges_df),
    )
    streets_df = spark.createDataFrame(
        [
            (1, fid, 0, 3, True, (prenum, 500), "Larch Ave", "LRX", "P", f"0100{fid}")
            for fid in range(3)
        ],
        """request long, fid long, area_no int, n_features int, leads_feature boolean,
        asked struct<prenum: string, number: long>, street string, street_phone string, paflag string, zip string""",
    )
    pair_counts = []

    def join_near_ranges_spy(*args):
        pairs_df = range_index.join_near_ranges(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(ranges, "join_near_ranges", join_near_ranges_spy)
    gazetteer = SimpleNamespace(range_lookup=index_df, list_lookup=lists_df)
    nearest_df = ranges.nearest_ranges(
        scratch.materialize(streets_df, "streets"), gazetteer
    )
    assert sorted(nearest_df.select("fid", "tlid").collect()) == [
        (fid, tlid) for fid in range(3) for tlid in tlids
    ]
    assert pair_counts == [3 * (12 + 1)]


@pytest.fixture
def inbox(tmp_path):
    """Create an input folder containing one CSV file with a single address."""
    (folder := tmp_path / "inbox").mkdir()
    (folder / "sent.csv").write_text(f'address\n"{BASE_ADDRESS}"\n')
    return str(folder)


def test_streaming_geocoding_writes_compact_tables(
    spark, geocoder, inbox, tmp_path, loose_tables
):
    deliveries.geocode_arrivals(
        deliveries.watch_folder(spark, inbox, "address string"),
        f"{tmp_path}/out",
        geocoder,
    )
    assert (
        deliveries.read_geocoded(spark, f"{tmp_path}/out").first().score == 1
        and not loose_tables
    )


def test_cache_refresh_writes_compact_tables(spark, geocoder, tmp_path, loose_tables):
    input_df = spark.range(1).selectExpr(
        f"'{BASE_ADDRESS}' AS address",
        "'sent.csv' AS file_name",
        "timestamp(0) AS received_at",
    )
    cache = ResultCache(geocoder, f"{tmp_path}/cache")
    cache.refresh(input_df)
    assert cache.entries().first().score == 1 and not loose_tables


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("name", ["side_lookup", "corner_lookup"])
def test_side_and_corner_lookups_use_three_shuffles(spark, capsys, name):
    edges_df = spark.range(9).selectExpr("id % 7 AS tlid", "id", "string(id) AS text")
    street_data = lookups.StreetData(
        links=edges_df.selectExpr(
            "tlid", "id AS fid", "int(id) AS area_no", "text AS zip", "text AS paflag"
        ),
        edge=edges_df.selectExpr("tlid", "array_repeat(int(id), 4) AS packed"),
        ranges=edges_df.selectExpr(
            "tlid", "text AS side", "id AS fromhn", "id AS tohn"
        ),
    )
    assert (
        len(
            get_shuffle_partitionings(
                lookups.EDGE_LOOKUPS[name].derive(street_data), capsys
            )
        )
        == 3
    )


@pytest.mark.parametrize(("threshold", "most_shuffled"), [("10MB", 100), ("-1", 2020)])
def test_collect_result_arrays_shuffles_only_tied_results(
    spark, capsys, threshold, most_shuffled
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    result_no_expr = "explode(sequence(IF(id % 200 = 0, 3, 1), 1)) AS result_no"
    results_df = session.range(2000).selectExpr("string(id) AS address", result_no_expr)
    results_df = results_df.selectExpr(
        "*", *(f"result_no AS {name}" for name in results.RESULT_COLUMNS)
    )
    arrays_df = exports._collect_result_arrays(
        scratch.materialize(results_df, "results"), "address"
    ).select("address", "results.score")
    assert sorted(arrays_df.collect()) == sorted(
        (str(n), [1] if n % 200 else [1, 2, 3]) for n in range(2000)
    )
    arrays_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert 0 < sum(map(float, shuffle_row_counts)) <= most_shuffled


def test_geocode_dispatch_writes_compact_tables(spark, odd_dir, loose_tables):
    assert (
        get_named_queries()["geocode_dispatch"](spark, odd_dir).count() > 0
        and not loose_tables
    )


@pytest.mark.parametrize(
    "second", ["xxhash64(1L)", "xxhash64(0L) + 4096"], ids=["other_bits", "same_bits"]
)
def test_corner_prefilter_drops_endpoints_at_unrelated_streets(spark, second):
    # Two long streets cross at the origin, and each crosses 499 others.
    fid_expr = f"IF(id % 2 = 0, xxhash64(0L), {second})"
    endpoints_df = spark.range(1000).selectExpr(
        f"explode(IF(id < 2, array({fid_expr}), array({fid_expr}, xxhash64(id)))) AS fid",
        "0 AS area_no",
        "IF(id < 2, 0D, id) AS lon",
        "0D AS lat",
    )
    bloom_exprs = (
        f"{sql} AS {name}"
        for name, sql in results._bloom_filter_exprs(
            "set", "OVER (PARTITION BY fids)"
        ).items()
    )
    members_df = (
        spark.range(2)
        .selectExpr("7L AS fids", f"{fid_expr} AS fid", "0 AS area_no")
        .selectExpr("*", *bloom_exprs)
    )
    candidate_lons = [
        row.lon
        for row in results._prefilter_corner_endpoints(
            members_df, endpoints_df
        ).collect()
    ]
    assert candidate_lons.count(0) == 2 and len(candidate_lons) < 20


def test_geocode_rows_writes_compact_tables(spark, geocoder, loose_tables):
    classified_df = files.geocode_rows(
        spark.range(1).selectExpr(f"'{BASE_ADDRESS}' AS address"), geocoder, 0.5
    )
    assert classified_df.first().geocode_result == "geocoded" and not loose_tables


def test_geocode_files_writes_compact_tables(geocoder, inbox, tmp_path, loose_tables):
    assert (
        files.geocode_files(inbox, f"{tmp_path}/out", geocoder, 0.5).first().score == 1
        and not loose_tables
    )


def test_geocode_in_chunks_writes_compact_tables(
    spark, geocoder, inbox, tmp_path, loose_tables
):
    output_path = status.geocode_in_chunks(inbox, f"{tmp_path}/out", geocoder)
    assert (
        spark.read.csv(f"{output_path}/*", header=True).first().status == "success"
        and not loose_tables
    )


def test_street_candidates_never_shuffles_by_request(spark, odd_dir, capsys):
    shuffles = get_shuffle_partitionings(
        get_named_queries()["street_candidates"](spark, odd_dir), capsys
    )
    assert shuffles and not any("request" in shuffle for shuffle in shuffles)


def test_candidate_scores_shuffles_by_request_once(spark, odd_dir, capsys):
    shuffles = get_shuffle_partitionings(
        get_named_queries()["candidate_scores"](spark, odd_dir), capsys
    )
    assert sum("request" in shuffle for shuffle in shuffles) == 1


def test_range_matches_joins_request_names_without_extra_shuffle(
    spark, odd_dir, capsys
):
    shuffles = get_shuffle_partitionings(
        get_named_queries()["range_matches"](spark, odd_dir), capsys
    )
    assert sum("request" in shuffle for shuffle in shuffles) == 1


@pytest.mark.usefixtures("without_broadcasts")
def test_left_join_lookup_reuses_group_by_partitioning(spark, capsys):
    grouped_df = (
        spark.range(6000)
        .selectExpr("nullif(id % 3000, 7) AS key")
        .groupBy("key")
        .count()
    )
    lookup_df = scratch.materialize(
        spark.range(0, 3000, 2).selectExpr("id AS key", "-id AS value"), "matches"
    )
    joined_df = left_join_lookup(grouped_df, lookup_df, "key")
    assert len(get_shuffle_partitionings(joined_df, capsys)) == 2
    assert sorted(joined_df.collect(), key=str) == sorted(
        grouped_df.join(lookup_df, "key", "left").collect(), key=str
    )


def test_corner_results_partition_requests_by_series(spark, geocoder, capsys):
    input_df = spark.range(1).selectExpr(
        "'Larch Ave & Mill St, Oakby, AV 01001' AS address"
    )
    search = geocoder.search(
        places.parse_text_requests(deduplicate_addresses(input_df), geocoder.lexicon)
    )
    shuffles = get_shuffle_partitionings(
        results.build_corner_results(search.candidates, search.gazetteer.corner_lookup),
        capsys,
    )
    assert {" div " in shuffle for shuffle in shuffles if "request" in shuffle} == {
        True
    }
