"""Exact nearest neighbours of binary codes by incremental multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Each code is split into m segments, each with its own hash table. Two codes less than m * (r + 1) bits apart
differ by at most r bits in some segment. The tables are therefore probed at radius 0, 1, 2 and so on, every
candidate is verified against the full code, and a query is complete once its kth distance is below that bound.

The tables are partitioned across the cluster into cells: a segment's leading bits select the cell and the remaining
bits select a bucket within it. A query is routed only to cells within the radius, and skewed cells are salted.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.functions.spans import lengths_to_offsets, iter_batch_slices, span_indices
from curbline.llm.batches import runs
from curbline.llm.id_ranges import long_array_sql
from curbline.operators.frames import window_clause, aggregate_by, with_columns
from curbline.operators.lookups import left_join_lookup
from curbline.operators.scratch import materialize
from curbline.operators.sizing import get_shuffle_parallelism

_MAX_BUCKET_BITS = 20
_PROBES_PER_BATCH = 2**19


def sign_code(vector: str) -> Column:
    """Binarize a vector by sign: one bit per component, set if it is positive, packed 64 to a bigint.

    Null and NaN components are treated as non-positive. A null or empty vector gives a null code.
    """
    append_bit = "(bits, x) -> shiftleft(bits, 1) | IF(x > 0 AND NOT isnan(x), 1L, 0L)"
    word = f"aggregate(slice({vector}, first_bit, 64), 0L, {append_bit})"
    return F.expr(
        f"IF(size({vector}) > 0, transform(sequence(1, size({vector}), 64), first_bit -> {word}), NULL)"
    )


def find_nearest_codes(
    rows: DataFrame, queries: DataFrame, k: int = 10, cell_rows: int = 2**15
) -> DataFrame:
    """Return each query's k nearest rows as ``query_id``, 1-based ``rank``, ``id`` and Hamming ``distance``.

    Both inputs need a bigint ``id`` and an ``array<bigint>`` ``code``; other columns are ignored. Ties go to the
    lower id, and a query that is also a row matches itself. Inputs are deduplicated, rows and queries with a null
    id or code are dropped, and shorter codes are zero-padded. If there are fewer than k rows, all are returned,
    so an empty table gives an empty result. Each task indexes about ``cell_rows`` codes at a time.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    rows, queries = (
        materialize(
            df.selectExpr("CAST(id AS bigint) AS id", "code").dropna().distinct(),
            "codes",
        )
        for df in (rows, queries)
    )
    n_words = rows.union(queries).selectExpr("max(size(code))").first()[0] or 1
    padded_code = f"array({', '.join(f'coalesce(get(code, {word}), 0L)' for word in range(n_words))})"
    rows, queries = (with_columns(df, code=padded_code) for df in (rows, queries))

    # Among rows with the same code, only the k lowest ids can appear in a result.
    ranked = with_columns(rows, place=f"row_number() {window_clause(['code'], ['id'])}")
    rows = materialize(ranked.where(f"place <= {k}").drop("place"), "distinct-codes")
    top_k = _search(rows, queries.select("code").distinct(), k, n_words, cell_rows)
    matches = left_join_lookup(queries, top_k, "code").selectExpr(
        "id AS query_id", "posexplode(best) AS (place, hit)"
    )
    return matches.selectExpr("query_id", "place + 1 AS rank", "hit.id", "hit.distance")


@dataclass(frozen=True)
class _Layout:
    """The word index, bit offset and width of each segment, and the number of leading bits that select the cell."""

    segments: list[tuple[int, int, int]]
    cell_bits: int

    @classmethod
    def for_table(cls, n_rows: int, n_words: int, cell_rows: int) -> "_Layout":
        """Choose segments of about log2(n_rows) bits, so each bucket holds roughly one code."""
        segments_per_word = max(2, round(64 / log2(max(n_rows, 16))))
        bit_offsets = [
            64 * i // segments_per_word for i in range(segments_per_word + 1)
        ]
        widths = np.diff(bit_offsets).tolist()
        cell_bits = max(
            ceil(log2(max(n_rows / cell_rows, 1))), max(widths) - _MAX_BUCKET_BITS
        )
        segments = [
            (word, low, width)
            for word in range(n_words)
            for low, width in zip(bit_offsets, widths)
        ]
        return cls(segments, min(cell_bits, *widths))

    def cells(self) -> str:
        """Return SQL for the array of cell ids of ``code``, one per segment."""
        mask = 2**self.cell_bits - 1
        cell_exprs = (
            f"{i << self.cell_bits}L | (shiftright(code[{word}], {low + width - self.cell_bits}) & {mask})"
            for i, (word, low, width) in enumerate(self.segments)
        )
        return f"array({', '.join(cell_exprs)})"


def _search(
    rows: DataFrame, query_codes: DataFrame, k: int, n_words: int, cell_rows: int
) -> DataFrame:
    """Return the top k hits of each query ``code`` as ``best``, increasing the radius until every query is complete."""
    n_rows = rows.count()
    layout = _Layout.for_table(n_rows, n_words, cell_rows)
    entries = rows.selectExpr("id", "code", f"explode({layout.cells()}) AS cell")
    skewed_cells = aggregate_by(
        entries, ["cell"], parts=f"ceil(count(*) / {2 * cell_rows})"
    ).where("parts > 1")
    skewed_cells = materialize(skewed_cells, "crowded-cells")
    entries = left_join_lookup(entries, skewed_cells, "cell").selectExpr(
        "cell",
        "pmod(xxhash64(id), coalesce(parts, 1)) AS part",
        "-1 AS flips",
        "code",
        "id",
    )
    n_parts = (len(layout.segments) << layout.cell_bits) + (
        skewed_cells.selectExpr("sum(parts)").first()[0] or 0
    )
    n_partitions = min(n_parts, get_shuffle_parallelism(rows.sparkSession))

    pending = with_columns(
        query_codes, best="CAST(array() AS array<struct<distance: int, id: bigint>>)"
    )
    completed = []
    for radius in range(max(width for *_, width in layout.segments) + 1):
        routed = _route_queries(pending, skewed_cells, layout, radius, k).unionByName(
            entries, allowMissingColumns=True
        )
        routed = routed.repartition(n_partitions, "cell", "part").sortWithinPartitions(
            "cell", "part", "flips"
        )
        hits = routed.mapInArrow(
            partial(_probe_cells, layout, k),
            "code array<bigint>, distance int, id bigint",
        )
        top_k = materialize(_merge_top_k(pending, hits, k), "hits")
        bound = len(layout.segments) * (radius + 1)
        is_complete = f"size(filter(best, hit -> hit.distance < {bound})) = {min(k, n_rows)} OR {bound > 64 * n_words}"
        completed.append(top_k.where(is_complete))
        if (pending := top_k.where(f"NOT ({is_complete})")).isEmpty():
            break
    return reduce(DataFrame.union, completed)


def _route_queries(
    pending: DataFrame, skewed_cells: DataFrame, layout: _Layout, radius: int, k: int
) -> DataFrame:
    """Route each query to every cell within the radius. ``flips`` is the radius remaining for the bucket bits."""
    cell_masks = np.flatnonzero(
        np.bitwise_count(np.arange(2**layout.cell_bits)) <= radius
    )
    max_distance = f"coalesce(get(best, {k - 1}).distance, 64 * size(code)) AS reach"
    query_cells = pending.selectExpr(
        "code", max_distance, f"explode({layout.cells()}) AS home"
    )
    expanded = query_cells.selectExpr(
        "*", f"explode({long_array_sql(cell_masks)}) AS step"
    )
    probes = expanded.selectExpr(
        "home ^ step AS cell", f"{radius} - bit_count(step) AS flips", "code", "reach"
    )
    salt_expr = "explode(sequence(0L, coalesce(parts, 1) - 1))"
    return with_columns(
        left_join_lookup(probes, skewed_cells, "cell"), part=salt_expr
    ).drop("parts")


def _merge_top_k(pending: DataFrame, hits: DataFrame, k: int) -> DataFrame:
    """Merge new hits into each query's top k, deduplicating rows matched through multiple segments."""
    merged = pending.selectExpr("code", "inline_outer(best)").unionByName(hits)
    ranked = with_columns(
        merged,
        place=f"dense_rank() {window_clause(['code'], ['distance NULLS LAST', 'id'])}",
    )
    sorted_hits = (
        "sort_array(collect_set(struct(distance, id)) FILTER (WHERE id IS NOT NULL))"
    )
    return aggregate_by(ranked.where(f"place <= {k}"), ["code"], best=sorted_hits)


def _probe_cells(
    layout: _Layout, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build an index from each cell's entries, which sort first, then probe it with the cell's queries."""
    index, index_key = None, None
    for (cell, part, flips), group in runs(batches, ["cell", "part", "flips"]):
        if flips < 0:
            word, low, width = layout.segments[cell >> layout.cell_bits]
            index = _BucketIndex(
                pa.concat_batches(list(group)), word, low, width - layout.cell_bits
            )
            index_key = (cell, part)
        elif index_key == (cell, part):
            for queries in group:
                yield from index.probe(queries, flips, k)


class _BucketIndex:
    """The hash table for one cell, with its codes bucketed by ``n_bits`` bits of one word."""

    def __init__(self, entries: pa.RecordBatch, word: int, low: int, n_bits: int):
        self._word = word
        self._low = low
        self._count = 2**n_bits
        codes = _code_matrix(entries)
        buckets = self._bucket_of(codes)
        order = np.argsort(buckets)
        self._codes = codes[order]
        self._ids = entries["id"].to_numpy()[order]
        self._sizes = np.bincount(buckets, minlength=self._count)
        self._starts = lengths_to_offsets(self._sizes)

    def probe(
        self, queries: pa.RecordBatch, flips: int, k: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield each query's top k hits within distance ``reach``, from buckets exactly ``flips`` bits from its own."""
        masks = np.flatnonzero(np.bitwise_count(np.arange(self._count)) == flips)
        max_candidates = min(len(masks) * self._sizes.max(), len(self._ids))
        for chunk in iter_batch_slices(
            np.full(len(queries), len(masks) + max_candidates), _PROBES_PER_BATCH
        ):
            codes = _code_matrix(queries[chunk])
            max_distance = queries["reach"][chunk].to_numpy()
            buckets = self._bucket_of(codes)[:, None] ^ masks
            sizes = self._sizes[buckets]
            query_idx = np.repeat(np.arange(len(codes)), sizes.sum(axis=1))
            entry_idx = span_indices(self._starts[buckets.ravel()], sizes.ravel())
            distance = np.bitwise_count(codes[query_idx] ^ self._codes[entry_idx]).sum(
                axis=1, dtype=np.int32
            )

            hits = np.flatnonzero(distance <= max_distance[query_idx])
            hits = hits[
                np.lexsort(
                    (self._ids[entry_idx[hits]], distance[hits], query_idx[hits])
                )
            ]
            hits = hits[
                np.arange(len(hits)) - np.searchsorted(query_idx[hits], query_idx[hits])
                < k
            ]
            query_codes = queries["code"][chunk].take(query_idx[hits])
            yield pa.record_batch(
                {
                    "code": query_codes,
                    "distance": distance[hits],
                    "id": self._ids[entry_idx[hits]],
                }
            )

    def _bucket_of(self, codes: np.ndarray) -> np.ndarray:
        return (codes[:, self._word] >> self._low & self._count - 1).astype(np.intp)


def _code_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["code"].flatten().to_numpy().view(np.uint64).reshape(len(batch), -1)
