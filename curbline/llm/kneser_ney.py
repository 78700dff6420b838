"""Train an interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), stored as a sharded table.

Let c be an n-gram's count or, below the highest order, its continuation count (distinct preceding symbols). Then

    P(w | h) = (c(hw) - D(c(hw)) + freed(h) * P(w | h without its first symbol)) / total(h)

where D is one of three discounts and freed(h) is the total mass discounted in context h. The recursion ends at the
uniform distribution over all possible symbols, so an unseen word is also charged for its identity.

Each order takes one shuffle, which aggregates the distinct n-grams of the next higher order by suffix and by context.
Both contain the n-gram's second-to-last symbol, so the work is partitioned by that symbol into independent waves.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from curbline.functions.spans import iter_batch_slices
from curbline.llm.batches import value_sizes
from curbline.llm.packets import (
    compress,
    to_packets,
    distinct,
    decompress_rows,
    from_packets,
    split_key_ranges,
)
from curbline.llm.word_classes import extended, marked, encode_symbols
from curbline.operators.frames import aggregate_by, with_columns
from curbline.operators.scratch import (
    BucketedScratchTable,
    materialize,
    releasing_shuffles,
    short_lived_scratch,
)

BLOCK_BYTES = 2**22
GRAMS_PER_SHARD = 2**20
MAX_WAVES = 12
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
TEXT_DIGEST = "xxhash64(text)"

# Later waves are smaller because the output of earlier waves leaves less disk space for their shuffles.
_WAVE_TAPER = 1.5
_BYTES_PER_TOKEN = 5
_RANGES_PER_BUCKET = 10
_MAX_BUCKETS = 100_000
_COUNTS_SCHEMA = "shard long, grams binary, tallies binary"
# The ``census`` column holds shard statistics: the total count, then the number of n-grams with count 1, 2, 3, 4, 5+.
_SHARD_STATS_SIZE = 6
_MODEL_SCHEMA = f"{_COUNTS_SCHEMA}, census array<double>"


@dataclass(frozen=True)
class Sharding:
    """Assigns n-grams to shards by length and 64-bit hash range.

    Even n-grams with the same context are spread across shards. Length 0 holds the digests of the training texts.
    """

    order: int
    n_ranges: int

    def shards_of(self, keys: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard ids for sorted hash keys, and the offsets delimiting each shard's keys."""
        ranges, offsets = split_key_ranges(keys, self.n_ranges)
        return length * self.n_ranges + ranges, offsets

    def length_of(self, shard_rows: pa.Table) -> int:
        """Return the n-gram length for rows from a single shard."""
        return shard_rows["shard"][0].as_py() // self.n_ranges

    def is_context(self, length: int) -> bool:
        """Return whether n-grams of this length serve as contexts for longer n-grams."""
        return 0 < length < self.order


@dataclass(frozen=True)
class SmoothingParams:
    """Discounts for counts 0, 1, 2 and 3+ at each order from 1, plus the empty context's total and discounted mass."""

    discounts: list[np.ndarray]
    total: float
    freed: float


@dataclass(frozen=True)
class NgramModel:
    """A model with one row per ``shard``, holding each n-gram's count and, for contexts, total and discounted mass."""

    sharding: Sharding
    smoothing: SmoothingParams
    shards: DataFrame


def train_ngram_model(
    corpus: DataFrame,
    order: int = 3,
    shard_grams: int = GRAMS_PER_SHARD,
    block_bytes: int = BLOCK_BYTES,
    waves: int = MAX_WAVES,
) -> NgramModel:
    """Train a model on the full ``text`` of every row. Null and blank texts are ignored; duplicate rows each count.

    Rare words and n-grams are not pruned. Empty input gives the uniform model. Fixed discounts are used when counts
    are too sparse to estimate them. The last three parameters limit memory and disk usage without affecting counts.
    """
    if not 1 <= order <= 4:
        raise ValueError("the order must lie between 1 and 4")
    spark = corpus.sparkSession
    with releasing_shuffles(spark):
        n_bytes = corpus.selectExpr("sum(octet_length(text))").first()[0] or 0
    n_cores = spark.sparkContext.defaultParallelism
    n_waves = choose_wave_count(spark, n_bytes / block_bytes, waves)
    sharding = Sharding(
        order, max(ceil(n_bytes / _BYTES_PER_TOKEN / shard_grams), n_cores)
    )
    n_buckets = min(
        max(
            n_bytes // (_BYTES_PER_TOKEN * GRAMS_PER_SHARD * _RANGES_PER_BUCKET),
            n_cores,
        ),
        _MAX_BUCKETS,
    )

    with (
        BucketedScratchTable(spark, "ngram-model", "shard", n_buckets) as model_table,
        releasing_shuffles(spark),
        short_lived_scratch(),
        BucketedScratchTable(
            spark, "ngram-counts", "shard", n_buckets, part="is_longest"
        ) as counts_table,
    ):
        with short_lived_scratch():
            texts = materialize(corpus.select("text"), "trusted", compression="zstd")
            for wave in range(n_waves):
                packets = texts.mapInArrow(
                    partial(_emit_ngrams, sharding, block_bytes, wave, n_waves),
                    _COUNTS_SCHEMA,
                )
                packets = (
                    packets
                    if wave
                    else packets.union(_emit_text_digests(texts, sharding))
                )
                wave_counts = _count_all_orders(packets, sharding, n_buckets)
                partials = counts_table.append(
                    with_columns(
                        wave_counts,
                        is_longest=f"int(shard >= {order * sharding.n_ranges})",
                    )
                )
        # Only unigrams can occur in multiple waves, so the partial shards determine all higher-order discounts.
        order_discounts = _estimate_smoothing(partials, sharding).discounts
        # Free partial shards as they are merged, so the disks never hold all of them alongside the full model.
        for is_longest in (0, 1):
            by_shard = partials.where(f"is_longest = {is_longest}").groupBy("shard")
            shards = model_table.append(
                by_shard.applyInArrow(
                    lambda group: _merge_partial_shards(
                        group, sharding, order_discounts
                    ),
                    _MODEL_SCHEMA,
                )
            )
            counts_table.free(is_longest)
    return NgramModel(sharding, _estimate_smoothing(shards, sharding), shards)


def discounts(count_of_counts: Mapping[int, float]) -> tuple[float, ...]:
    """Estimate the discounts for counts 1, 2 and 3+ from the number of n-grams with each count from 1 to 4."""
    if not all(count_of_counts.get(count) for count in (1, 2, 3, 4)):
        return FALLBACK_DISCOUNTS
    y = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
    estimates = tuple(
        c - (c + 1) * y * count_of_counts[c + 1] / count_of_counts[c] for c in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def choose_wave_count(spark: SparkSession, n_blocks: float, max_waves: int) -> int:
    """Return the number of waves that gives each core about one block per wave, capped at ``max_waves``.

    Each wave's shuffle files are freed before the next wave starts.
    """
    return max(
        min(ceil(n_blocks / spark.sparkContext.defaultParallelism), max_waves), 1
    )


def _emit_text_digests(texts: DataFrame, sharding: Sharding) -> DataFrame:
    def pack_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_packets(
                batch[0].to_numpy()[:, None], np.ones((len(batch), 1)), 0, sharding
            )
            for batch in batches
        )

    return texts.selectExpr(TEXT_DIGEST).mapInArrow(pack_digests, _COUNTS_SCHEMA)


def _count_all_orders(
    packets: DataFrame, sharding: Sharding, n_buckets: int
) -> DataFrame:
    """Aggregate packets of highest-order n-grams and text digests into one partial row per shard, for every order."""
    partials = []
    for _ in range(sharding.order):
        by_shard = packets.repartition(n_buckets, "shard").groupBy("shard")
        partials.append(
            by_shard.applyInArrow(
                lambda group: _build_partial_shard(group, sharding), _MODEL_SCHEMA
            )
        )
        packets = by_shard.applyInArrow(
            lambda group: _derive_lower_order_counts(group, sharding), _COUNTS_SCHEMA
        )
    return reduce(DataFrame.union, partials)


def _estimate_smoothing(shards: DataFrame, sharding: Sharding) -> SmoothingParams:
    sums = f"array({', '.join(f'sum(census[{i}])' for i in range(_SHARD_STATS_SIZE))})"
    by_length = aggregate_by(
        with_columns(shards, length=f"shard DIV {sharding.n_ranges}"),
        ["length"],
        census=sums,
    )
    stats_by_length = dict(by_length.collect())
    order_stats = [
        stats_by_length.get(length, [0.0] * _SHARD_STATS_SIZE)
        for length in range(1, sharding.order + 1)
    ]
    order_discounts = [
        np.array([0, *discounts(dict(enumerate(stats)))]) for stats in order_stats
    ]
    total, n1, n2, *n3_plus = order_stats[0]
    return SmoothingParams(
        order_discounts, total, float(order_discounts[0][1:] @ [n1, n2, sum(n3_plus)])
    )


def _emit_ngrams(
    sharding: Sharding,
    block_bytes: int,
    wave: int,
    n_waves: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    order = sharding.order
    in_wave = (
        np.floor(np.linspace(0, 1, 2**16, endpoint=False) ** _WAVE_TAPER * n_waves)
        == wave
    )
    for batch in batches:
        for block in iter_batch_slices(value_sizes(batch["text"]), block_bytes):
            symbols, offsets = encode_symbols(batch["text"][block])
            padded, target_positions = marked(symbols, np.unique(offsets), order)
            wave_positions = target_positions[
                in_wave.take(padded.take(target_positions - (order > 1)) & 0xFFFF)
            ]
            ngrams = np.column_stack(
                [padded.take(wave_positions - lag) for lag in reversed(range(order))]
            )
            yield _build_packets(
                ngrams, np.ones((len(wave_positions), 1)), order, sharding
            )


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct key, in key order, and the summed counts for each key."""
    unique_idx, group_ids = distinct(keys)
    return unique_idx, np.column_stack(
        [np.bincount(group_ids, column) for column in counts.T]
    )


def _build_packets(
    ngrams: np.ndarray, counts: np.ndarray, length: int, sharding: Sharding
) -> pa.RecordBatch:
    keys = reduce(extended, ngrams.T)
    unique_idx, sums = _sum_by_key(keys, counts)
    shards, offsets = sharding.shards_of(keys.take(unique_idx), length)
    grams = to_packets(ngrams.take(unique_idx, axis=0), offsets)
    counts = to_packets(sums.astype(np.float32), offsets)
    return pa.record_batch({"shard": shards, "grams": grams, "tallies": counts})


def _aggregate_packets(
    packets: pa.Table, sharding: Sharding
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's distinct n-grams and their summed counts.

    The columns are the n-gram count and, for contexts, the total and the number of successors with count 1, 2 and 3+.
    """
    length = sharding.length_of(packets)
    ngrams, _ = from_packets(packets["grams"], np.int64, max(length, 1))
    counts, _ = from_packets(
        packets["tallies"], np.float32, 5 if sharding.is_context(length) else 1
    )
    unique_idx, sums = _sum_by_key(reduce(extended, ngrams.T), counts)
    return ngrams.take(unique_idx, axis=0), sums


def _derive_lower_order_counts(packets: pa.Table, sharding: Sharding) -> pa.Table:
    """For each observed n-gram, add 1 to its suffix's continuation count and add its own count to its context."""
    if not sharding.length_of(packets):
        return packets.schema.empty_table()
    ngrams, sums = _aggregate_packets(packets, sharding)
    observed = np.flatnonzero(sums[:, 0] > 0)
    ngrams = ngrams.take(observed, axis=0)
    counts = sums[observed, 0]
    increments = np.zeros((5, 2, len(observed)))
    increments[0, 0], increments[1:, 1] = 1, [
        counts,
        counts == 1,
        counts == 2,
        counts > 2,
    ]
    subgrams = np.concatenate([ngrams[:, 1:], ngrams[:, :-1]])
    return pa.table(
        _build_packets(
            subgrams,
            increments.reshape(5, len(subgrams)).T,
            subgrams.shape[1],
            sharding,
        )
    )


def _build_partial_shard(packets: pa.Table, sharding: Sharding) -> pa.Table:
    ngrams, counts = _aggregate_packets(packets, sharding)
    return _build_shard_row(packets, reduce(extended, ngrams.T), counts)


def _merge_partial_shards(
    partials: pa.Table, sharding: Sharding, order_discounts: list[np.ndarray]
) -> pa.Table:
    """Merge a shard's partial rows into one, combining each n-gram's own count with its context statistics."""
    keys, counts = decompress_rows(partials)
    unique_idx, sums = _sum_by_key(keys, counts)
    if sharding.is_context(length := sharding.length_of(partials)):
        sums = np.column_stack(
            [sums[:, :2], (sums[:, 2:] * order_discounts[length][1:]).sum(axis=1)]
        )
    return _build_shard_row(partials, keys.take(unique_idx), sums)


def _build_shard_row(
    shard_rows: pa.Table, keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    ngram_counts = counts[:, 0]
    histogram = np.bincount(
        np.minimum(ngram_counts, _SHARD_STATS_SIZE - 1).astype(np.intp),
        minlength=_SHARD_STATS_SIZE,
    )
    shard_stats = [float(value) for value in (ngram_counts.sum(), *histogram[1:])]
    return pa.table(
        {
            "shard": shard_rows["shard"][:1],
            **compress(keys, counts),
            "census": [shard_stats],
        }
    )
