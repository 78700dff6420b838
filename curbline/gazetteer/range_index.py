"""Index for finding the ranges nearest to a house number without scanning all ranges of a street.

Ranges are grouped into sorted *lists*. Each feature has one list for its ordinary edges. An edge with both many names
and many ranges gets a separate list, shared by its features, so the index grows with the sum of names and ranges rather
than their product. The k nearest ranges of an address are merged from the k nearest in each list of its features.

Each range has a *catchment* for several values of k: the interval of house numbers for which it can be among the k
nearest in its list. Past the midpoint to the k-th next range with the same prefix, k other ranges rank higher. Long
lists are also bucketed into *blocks* of house numbers, wider for larger k, and a range is replicated to each block that
its catchment overlaps. Joining on the block and filtering by catchment leaves the results unchanged, and keeps the cost
roughly the same for every list.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from curbline.functions.expressions import let, struct
from curbline.gazetteer.conversion import RANGE_COLUMNS
from curbline.operators.frames import (
    window_clause,
    aggregate_by,
    with_columns,
    with_columns_no_pushdown,
)
from curbline.operators.lookups import look_up

# An address with f best-scoring features considers its 4 * f nearest ranges.
RANGES_PER_FEATURE = 4

# Columns that uniquely identify a range within a feature, in tie-breaking order.
RANGE_KEY = ["tlid", "side", "fromhn", "tohn", "prenum", "range_zip"]

# SQL expressions for the bounds of a range; a null bound is treated as 0.
FROM = "coalesce(fromhn, 0)"
TO = "coalesce(tohn, 0)"
LOW = f"least({FROM}, {TO})"
HIGH = f"greatest({FROM}, {TO})"

# An edge gets a separate list when both its name count and its range count exceed this threshold.
MAX_RANGE_COPIES = 8

# Maps each best-feature count for which catchments are precomputed to its block width multiplier.
_TIERS = {1: 1, 2: 1, 8: 1, 64: 8, 512: 64, 4096: 512}

# For every RANGES_PER_BLOCK ranges, a list gets one block per doubling of the house number. Numbers
# outside the bounds are clamped to the first or last block, and block 0 always holds the whole list.
RANGES_PER_BLOCK = 320
_BLOCKED_NUMBER_BOUNDS = (64, 2**20)

# A range that overlaps more blocks is stored once, in an overflow block that every address probes.
MAX_BLOCKS_PER_RANGE = 16

# Longer lists are salted and sorted in shards. This is safe: using neighbors from one shard only widens a catchment.
RANGES_PER_SORT = 100_000

_LIST_KEY = ["list_no", "area_no"]

# A transformation applied to rows holding a street and its ``ranges`` array, before the array is exploded.
BundleStep = Callable[[DataFrame], DataFrame]


def build_feature_lists(links: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the lists of each feature, with their ``resolution`` in blocks per doubling of the house number.

    Most features have only their own list, without blocks, and are omitted.
    """
    own_list_expr = (
        "named_struct('list_no', fid, 'n_ranges', IF(list_no = fid, n_ranges, 0))"
    )
    assignments = _assign_links_to_lists(links, ranges).selectExpr(
        "area_no",
        "fid",
        "list_no != fid AS shares",
        f"inline(array_distinct(array({own_list_expr}, struct(list_no, n_ranges))))",
    )
    lists = aggregate_by(
        assignments,
        ["fid", *_LIST_KEY],
        shares="any(shares)",
        resolution=_block_resolution("sum(n_ranges)"),
    )
    return lists.where("shares OR resolution > 0").drop("shares")


def build_range_index(links: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the distinct ranges of every list with their catchments, one row per range and ``block``."""
    edges = _assign_links_to_lists(links, ranges).drop("fid").distinct()
    list_sizes = aggregate_by(edges, _LIST_KEY, size="sum(n_ranges)").where(
        f"size >= {RANGES_PER_BLOCK}"
    )
    ranges = (
        ranges.select(*RANGE_COLUMNS)
        .repartition("tlid")
        .distinct()
        .withColumnRenamed("zip", "range_zip")
    )
    list_ranges = with_columns(
        edges.join(list_sizes, _LIST_KEY, "left").join(ranges, "tlid"),
        low=LOW,
        high=HIGH,
        resolution=_block_resolution("coalesce(size, 0)"),
        share=f"pmod(hash({', '.join(RANGE_KEY)}), ceil(size / {RANGES_PER_SORT}))",
    )
    with_catchments = with_columns(
        list_ranges,
        catches_from=_catchment_bounds("low", "DESC"),
        catches_to=_catchment_bounds("high", "ASC"),
    )
    max_tier_by_width = {
        width_factor: tier for tier, width_factor in enumerate(_TIERS.values())
    }
    covered_blocks = ", ".join(
        _covered_blocks(tier, width_factor)
        for width_factor, tier in max_tier_by_width.items()
    )
    blocks_expr = f"IF(resolution = 0, array(0), array_distinct(concat(array(0), {covered_blocks})))"
    return with_catchments.selectExpr(
        *_LIST_KEY,
        f"explode({blocks_expr}) AS block",
        *RANGE_KEY,
        "catches_from",
        "catches_to",
    )


def join_range_index(
    streets: DataFrame, index: DataFrame, lists: DataFrame, *steps: BundleStep
) -> DataFrame:
    """Pair each stored street with the ranges in the blocks where ``asked.number`` lies, given ``n_features``."""
    tier_expr = " + ".join(
        f"int(n_features > {max_features})" for max_features in _TIERS
    )
    width_factor_expr = (
        f"get(array({', '.join(map(str, _TIERS.values()))}), {tier_expr})"
    )
    street_lists = with_columns(
        look_up(streets, lists, ["fid", "area_no"], "left", stored=True),
        list_no="coalesce(list_no, fid)",
        tier=tier_expr,
        resolution=f"coalesce(int(resolution DIV {width_factor_expr}), 0)",
    )
    blocks_expr = f"explode(IF(resolution = 0, array(0), array({_block_id('resolution', 'asked.number')}, -resolution)))"
    street_ranges = look_up(
        with_columns(street_lists, block=blocks_expr),
        index,
        [*_LIST_KEY, "block"],
        bundle="ranges",
    )
    for step in steps:
        street_ranges = step(street_ranges)
    return street_ranges.selectExpr("* EXCEPT (ranges)", "inline(ranges)")


def join_near_ranges(
    streets: DataFrame, index: DataFrame, lists: DataFrame, *steps: BundleStep
) -> DataFrame:
    """Like :func:`join_range_index`, but filter to ranges that can be among the nearest before applying ``steps``."""
    near_ranges_expr = """filter(ranges, listed -> coalesce(asked.number >= get(listed.catches_from, tier), true)
        AND coalesce(asked.number <= get(listed.catches_to, tier), true))"""
    key_struct = struct(**{name: f"listed.{name}" for name in RANGE_KEY})
    return join_range_index(
        streets,
        index,
        lists,
        make_range_filter_step(
            f"transform({near_ranges_expr}, listed -> {key_struct})"
        ),
        *steps,
    )


def make_range_filter_step(ranges_expr: str) -> BundleStep:
    """Return a step that replaces the ``ranges`` column with the given SQL expression."""
    return (
        lambda df: with_columns_no_pushdown(df, _kept=ranges_expr)
        .drop("ranges")
        .withColumnRenamed("_kept", "ranges")
    )


def _assign_links_to_lists(links: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the links to edges that have ranges, with their ``n_ranges`` and assigned ``list_no``."""
    with_counts = links.select("area_no", "fid", "tlid").join(
        aggregate_by(ranges, ["tlid"], n_ranges="count(*)"), "tlid"
    )
    needs_shared_list = f"count(*) {window_clause(['tlid', 'area_no'])} > {MAX_RANGE_COPIES} AND n_ranges > {MAX_RANGE_COPIES}"
    return with_columns(
        with_counts, list_no=f"IF({needs_shared_list}, xxhash64(tlid), fid)"
    )


def _block_resolution(n_ranges: str) -> str:
    return f"int(least({n_ranges}, {RANGES_PER_SORT}) DIV {RANGES_PER_BLOCK})"


def _catchment_bounds(bound: str, direction: str) -> str:
    """Return SQL for each tier's midpoint between a range's bound and that of its k-th neighbor outward, if any."""
    # Among equal bounds, tie-break winners sort last so that they count as outranking the preceding rows.
    reverse_tiebreak_order = [f"{column} DESC NULLS LAST" for column in RANGE_KEY]
    window = window_clause(
        [*_LIST_KEY, "prenum", "share"],
        [f"{bound} {direction}", *reverse_tiebreak_order],
    )
    neighbors = (
        f"lead({bound}, {RANGES_PER_FEATURE * max_features}) {window}"
        for max_features in _TIERS
    )
    return f"array_compact(array({', '.join(f'({bound} + {neighbor}) div 2' for neighbor in neighbors)}))"


def _covered_blocks(tier: int, width_factor: int) -> str:
    return let(
        f"IF(last_block - first_block < {MAX_BLOCKS_PER_RANGE}, sequence(first_block, last_block), array(-per_doubling))",
        per_doubling=f"int(resolution DIV {width_factor})",
        first_block=_block_id(
            "per_doubling",
            f"coalesce(get(catches_from, {tier}), {_BLOCKED_NUMBER_BOUNDS[0]})",
        ),
        last_block=_block_id(
            "per_doubling",
            f"coalesce(get(catches_to, {tier}), {_BLOCKED_NUMBER_BOUNDS[1]})",
        ),
    )


def _block_id(resolution: str, number: str) -> str:
    """Return SQL for the block ID of a house number.

    Resolutions that differ by a factor of 8 never share an ID, since the bounds' logarithms differ by a smaller factor.
    """
    min_number, max_number = _BLOCKED_NUMBER_BOUNDS
    return f"int({resolution} * log2(least({max_number}, greatest({min_number}, {number}))))"
