"""Joins against lookup tables of unknown size, with handling for heavily skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.operators.frames import (
    window_clause,
    row_hash_sql,
    aggregate_by,
    with_columns,
)
from curbline.operators.scratch import materialize
from curbline.operators.sizing import (
    get_broadcast_threshold,
    fits_broadcast,
    estimate_sort_partitions,
    stored_bytes,
    get_shuffle_parallelism,
)

SALT_COLUMN = "_salt"

# A key is hot if it accounts for at least 1 / _MAX_HOT_KEYS of the rows, which also caps the number of hot keys.
_MAX_HOT_KEYS = 1000
_SKETCH_COUNTERS = 20 * _MAX_HOT_KEYS

# A skewed key's join pairs are split into tiles of this size, up to a few tiles per task.
PAIRS_PER_TILE = 2**13
_TILES_PER_TASK = 4

# Only this many of the largest keys are tiled, so a key beyond the limit has at most 1 / _MAX_TILED_KEYS of the pairs.
_MAX_TILED_KEYS = 100_000

# Estimated broadcast size per key hash, with headroom for error in the approximate distinct count.
_BYTES_PER_KEY = 16
_MAX_PUSHDOWN_RANGES = 32

# A key with more lookup rows than this is split into multiple bundles (arrays of structs).
ROWS_PER_BUNDLE = 128


def with_join_hint(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small, or a sort-merge join hint otherwise.

    Either hint prevents the other side from being broadcast. That side is usually exploded, and Spark's
    size estimates do not account for the rows that an explode adds.
    """
    return table.hint("broadcast" if fits_broadcast(table) else "merge")


def look_up(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    bundle: str | None = None,
    stored: bool = False,
) -> DataFrame:
    """Join ``rows`` to a materialized lookup with any number of rows per key, at a cost that scales with ``rows``.

    A lookup that is too large to broadcast is first pruned to the keys in ``rows``, which is materialized for this
    unless ``stored`` says it already is. Spark then picks a broadcast or shuffle join based on the remaining size.

    If ``bundle`` is set, each key's lookup rows are collected into unordered arrays of structs in a column of that name.
    Callers can then filter the matches before exploding them into rows that must be sorted, shuffled or written.
    """
    if fits_broadcast(lookup):
        return rows.join(
            _bundle_rows(lookup, keys, bundle).hint("broadcast"), keys, how
        )
    rows = rows if stored else materialize(rows, "probes")
    return balanced_join(
        rows, prune_scan(lookup, rows, keys), keys, how, sizes_known=True, bundle=bundle
    )


def _bundle_rows(
    lookup: DataFrame, keys: Sequence[str], bundle: str | None
) -> DataFrame:
    if bundle is None:
        return lookup
    value_columns = ", ".join(name for name in lookup.columns if name not in keys)
    numbered = with_columns(
        lookup,
        _bundle=f"(row_number() {window_clause(keys, keys[:1])} - 1) DIV {ROWS_PER_BUNDLE}",
    )
    return aggregate_by(
        numbered,
        [*keys, "_bundle"],
        **{bundle: f"collect_list(struct({value_columns}))"},
    ).drop("_bundle")


def prune_scan(table: DataFrame, probe_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter ``table`` to the keys in ``probe_df``, if there are few enough. Some non-matching rows may remain.

    Both inputs should be materialized. The key hashes are broadcast. If the first key is a bigint, range predicates
    on it are also pushed down to the scan, which skips most of a table that is sorted by that key.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    is_bigint = dict(probe_df.dtypes)[keys[0]] == "bigint"
    range_key = keys[0] if is_bigint else "0"
    n_keys, min_key, max_key = probe_df.selectExpr(
        f"approx_count_distinct({key_hash})", f"min({range_key})", f"max({range_key})"
    ).first()
    if n_keys * _BYTES_PER_KEY > get_broadcast_threshold(table.sparkSession):
        return table
    if is_bigint and min_key is not None:
        binned = with_columns(
            probe_df,
            _span=f"shiftright({range_key}, {((max_key - min_key) // _MAX_PUSHDOWN_RANGES).bit_length()})",
        )
        key_ranges = (
            aggregate_by(
                binned, ["_span"], low=f"min({range_key})", high=f"max({range_key})"
            )
            .dropna()
            .collect()
        )
        table = table.where(
            " OR ".join(
                f"{range_key} >= {key_range.low}L AND {range_key} <= {key_range.high}L"
                for key_range in key_ranges
            )
        )
    probe_hashes = (
        probe_df.selectExpr(f"{key_hash} AS _key").distinct().hint("broadcast")
    )
    return (
        with_columns(table, _key=key_hash)
        .join(probe_hashes, "_key", "left_semi")
        .drop("_key")
    )


def bloom_filter_rows(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most rows whose keys are not in ``table``, using a broadcast Bloom filter to avoid shuffling them."""
    return split_by_bloom_filter(rows, table, keys)[0]


def split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows that :func:`bloom_filter_rows` keeps and the rows that it drops."""
    n_bits = 64 * (
        min(get_broadcast_threshold(rows.sparkSession), stored_bytes(table))
        // _BYTES_PER_KEY
    )
    if n_bits <= 0:
        return rows, rows.limit(0)
    bit_index = f"pmod(xxhash64({', '.join(keys)}), {n_bits})"
    return _filter_by_bitmap(rows, table, bit_index, True), _filter_by_bitmap(
        rows, table, bit_index, False
    )


def anti_join_ids(rows: DataFrame, excluded_ids: DataFrame, key: str) -> DataFrame:
    """Anti-join materialized ``rows`` on a bigint ``key`` against ``excluded_ids``, a subset of their IDs.

    Runs of consecutive IDs can be broadcast as a bitmap even when their table is far too large to broadcast.
    """
    (n_words,) = rows.selectExpr(f"approx_count_distinct(shiftright({key}, 6))").first()
    if n_words * _BYTES_PER_KEY > get_broadcast_threshold(rows.sparkSession):
        return rows.join(
            excluded_ids.select(key).hint("merge"), key, "left_anti"
        ).select(rows.columns)
    return _filter_by_bitmap(rows, excluded_ids, key, False)


def _filter_by_bitmap(
    rows: DataFrame, table: DataFrame, number: str, is_set: bool
) -> DataFrame:
    """Build a bitmap of the SQL expression ``number`` over ``table``, and keep the rows whose bit equals ``is_set``."""
    word_index = f"shiftright({number}, 6)"
    bit_mask = f"shiftleft(1L, int({number} & 63))"
    bitmap = aggregate_by(
        with_columns(table, _word=word_index), ["_word"], _bits=f"bit_or({bit_mask})"
    )
    joined = with_columns(rows, _word=word_index).join(
        bitmap.hint("broadcast"), "_word", "left"
    )
    return joined.where(f"(coalesce(_bits & {bit_mask}, 0) != 0) = {is_set}").select(
        rows.columns
    )


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sizes_known: bool = False,
    bundle: str | None = None,
) -> DataFrame:
    """Run a skew-aware inner or left-sided equi-join that counts pairs per key and splits skewed keys into tiles.

    A key's tiles form a grid: each left row is hashed to one grid row and replicated across it, and each right row
    likewise to one grid column. The join keys of both sides are scanned twice and must have the same types. Spark may
    broadcast a side only if ``sizes_known``, meaning neither side is larger than the files it reads. With ``bundle``,
    as in :func:`look_up`, right rows are bundled within their tile, and a left row and a bundle count as one pair.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    tagged_keys = left.selectExpr(f"{key_hash} AS _key", "true AS is_left").union(
        right.selectExpr(key_hash, "false")
    )
    n_right = (
        f"ceil(count_if(NOT is_left) / {ROWS_PER_BUNDLE})"
        if bundle
        else "count_if(NOT is_left)"
    )
    key_counts = aggregate_by(
        tagged_keys,
        ["_key"],
        n_left="greatest(count_if(is_left), 1D)",
        n_right=f"greatest({n_right}, 1D)",
    )
    skewed_keys = with_columns(key_counts, pairs="n_left * n_right").where(
        f"pairs > {PAIRS_PER_TILE}"
    )
    n_tiles = f"least(ceil(pairs / {PAIRS_PER_TILE}), {_TILES_PER_TASK * get_shuffle_parallelism(left.sparkSession)})"
    width = (
        f"least(greatest(floor(sqrt({n_tiles} * n_right / n_left)), 1), {n_tiles})"
        if how == "inner"
        else "1L"
    )
    tile_grids = skewed_keys.orderBy(F.desc("pairs")).limit(_MAX_TILED_KEYS)
    tile_grids = tile_grids.selectExpr(
        "_key", f"{width} AS _width", f"ceil({n_tiles} / {width}) AS _height"
    ).toArrow()
    n_partitions = (
        max(estimate_sort_partitions(left), estimate_sort_partitions(right))
        if sizes_known
        else 0
    )

    def repartition_and_bundle(
        rows: DataFrame, partition_keys: Sequence[str], bundle: str | None = None
    ) -> DataFrame:
        return _bundle_rows(
            (
                rows.repartition(n_partitions, *partition_keys)
                if n_partitions > get_shuffle_parallelism(rows.sparkSession)
                else rows
            ),
            partition_keys,
            bundle,
        )

    if not tile_grids:
        left = repartition_and_bundle(left, keys)
        right = repartition_and_bundle(right, keys, bundle)
        return left.join(right if sizes_known else right.hint("merge"), keys, how)
    tile_grids = left.sparkSession.createDataFrame(tile_grids)

    def explode_to_tiles(
        rows: DataFrame, salt_count_column: str, sequence_args: str
    ) -> DataFrame:
        with_grid = with_columns(rows, _key=key_hash).join(
            tile_grids.hint("broadcast"), "_key", "left"
        )
        salted = with_columns(
            with_grid.fillna(1, ["_width", "_height"]),
            _own=f"pmod({row_hash_sql(rows)}, {salt_count_column})",
        )
        return with_columns(salted, _tile=f"explode(sequence({sequence_args}))").drop(
            "_key", "_width", "_height", "_own"
        )

    join_keys = [*keys, "_tile"]
    left_tiled = repartition_and_bundle(
        explode_to_tiles(left, "_height", "_own * _width, _own * _width + _width - 1"),
        join_keys,
    )
    right_tiled = repartition_and_bundle(
        explode_to_tiles(right, "_width", "_own, _height * _width - 1, _width"),
        join_keys,
        bundle,
    )
    return left_tiled.join(right_tiled.hint("merge"), join_keys, how).drop("_tile")


def left_join_lookup(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join a materialized lookup that has one row per key.

    If the lookup is too large to broadcast, a frequent-items sketch detects hot keys, including null.
    Their rows are salted across all tasks, and their lookup rows are replicated for every salt. If there
    are no hot keys, rows that are already partitioned by the key are not reshuffled.
    """
    if fits_broadcast(lookup):
        return rows.join(lookup.hint("broadcast"), key, "left")
    sketch = f"approx_top_k(xxhash64({key}), {_MAX_HOT_KEYS}, {_SKETCH_COUNTERS})"
    top_keys, n_rows = rows.selectExpr(sketch, "count(*)").first()
    hot_hashes = [
        f"{key_hash}L"
        for key_hash, count in top_keys
        if count * _MAX_HOT_KEYS >= n_rows
    ]
    if not hot_hashes:
        return rows.join(lookup.hint("merge"), key, "left")
    is_hot = f"xxhash64({key}) IN ({', '.join(hot_hashes)})"
    replicated_lookup = with_salt(lookup, copy_if=is_hot).hint("merge")
    return (
        with_salt(rows, deal_if=is_hot)
        .join(replicated_lookup, [key, SALT_COLUMN], "left")
        .drop(SALT_COLUMN)
    )


def with_salt(
    rows: DataFrame, deal_if: str = "false", copy_if: str = "false"
) -> DataFrame:
    """Add the join key :data:`SALT_COLUMN`: a hashed salt if ``deal_if``, one row per salt if ``copy_if``, else 0."""
    n_salts = get_shuffle_parallelism(rows.sparkSession)
    salted = with_columns(
        rows,
        **{SALT_COLUMN: f"IF({deal_if}, pmod({row_hash_sql(rows)}, {n_salts}), 0)"},
    )
    return with_columns(
        salted,
        **{
            SALT_COLUMN: f"explode(IF({copy_if}, sequence(0, {n_salts - 1}), array({SALT_COLUMN})))"
        },
    )
