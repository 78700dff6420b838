"""Document-level perplexity under a sharded Kneser-Ney model, computed without broadcasting.

Documents are grouped into blocks. Each block sends each shard one request packet with the distinct n-grams it needs.
The requests are cogrouped with the model shards, and the responses are cogrouped with the blocks for scoring.
"""

from functools import reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbline.llm.batches import sorted_set
from curbline.llm.kneser_ney import (
    BLOCK_BYTES,
    TEXT_DIGEST,
    MAX_WAVES,
    NgramModel,
    Sharding,
    SmoothingParams,
    choose_wave_count,
)
from curbline.llm.packets import to_packets, distinct, from_packets, lookup_values
from curbline.llm.word_classes import N_SYMBOLS, extended, marked, encode_symbols
from curbline.operators.frames import row_hash_sql, aggregate_by, with_columns
from curbline.operators.scratch import materialize, releasing_shuffles

_BLOCKS_PER_TASK = 8
# Each shard replica serves lookups for at most this many blocks' worth of text.
_BLOCKS_PER_SHARD = 2
# Text size is summed per hash bucket, and the buckets are then assigned to waves round-robin.
_NUM_HASH_BUCKETS = 720
_TEXT_HASH_MULTIPLIER = 0x2545F4914F6CDD1D


class _InterpolationTerms(NamedTuple):
    """Terms for one n-gram order: the count of the n-gram ending at each position, and the weights of its context."""

    count: np.ndarray
    total: np.ndarray | float
    freed: np.ndarray | float


def compute_perplexities(
    docs: DataFrame,
    model: NgramModel,
    block_bytes: int = BLOCK_BYTES,
    waves: int = MAX_WAVES,
) -> DataFrame:
    """Compute and materialize each row's ``key`` (of any type) and the ``n_tokens`` and ``perplexity`` of its ``text``.

    Training texts also get ``held_out``, the leave-one-out perplexity with the counts from all copies of the text
    removed. Texts are never truncated, and the end-of-text symbol is scored too. Null or blank texts have no tokens
    and null perplexities. All rows are returned, including duplicates. A task holds about ``block_bytes`` of text at
    a time. The job runs in at most ``waves`` passes, with only one pass's shuffle files on disk at a time.
    """
    spark = docs.sparkSession
    bucketed = with_columns(
        docs.selectExpr("key", "text", f"{TEXT_DIGEST} AS digest"),
        lot=f"pmod(digest, {_NUM_HASH_BUCKETS})",
    )
    blocks_per_bucket = dict(
        aggregate_by(
            bucketed,
            ["lot"],
            blocks=f"sum(coalesce(octet_length(text), 0) + 64) / {block_bytes}",
        ).collect()
    )
    n_waves = choose_wave_count(spark, sum(blocks_per_bucket.values()), waves)
    scores = []
    with releasing_shuffles(spark):
        for wave in range(n_waves):
            n_blocks = ceil(
                sum(
                    blocks
                    for bucket, blocks in blocks_per_bucket.items()
                    if bucket % n_waves == wave
                )
            )
            scores.append(
                materialize(
                    _score(
                        bucketed.where(f"lot % {n_waves} = {wave}"), n_blocks, model
                    ),
                    "scores",
                )
            )
    return reduce(DataFrame.union, scores)


def _score(docs: DataFrame, n_blocks: int, model: NgramModel) -> DataFrame:
    sharding = model.sharding
    smoothing = model.smoothing
    n_tasks = max(
        n_blocks // _BLOCKS_PER_TASK, docs.sparkSession.sparkContext.defaultParallelism
    )
    block_id_sql = f"pmod({row_hash_sql(docs.select('key', 'digest'))}, {n_tasks * max(ceil(n_blocks / n_tasks), 1)})"
    blocks = (
        with_columns(docs, block=block_id_sql)
        .repartitionById(n_tasks, "block")
        .groupBy("block")
    )
    requests = blocks.applyInArrow(
        lambda block: _build_lookup_requests(block, sharding),
        "block int, shard long, grams binary",
    )

    shards = model.shards.drop("census")
    group_keys = ["shard"]
    if (n_replicas := ceil(n_blocks / sharding.n_ranges / _BLOCKS_PER_SHARD)) > 1:
        shards = with_columns(shards, copy=f"explode(sequence(0, {n_replicas - 1}))")
        requests = with_columns(requests, copy=f"block % {n_replicas}")
        group_keys = ["shard", "copy"]
    shard_groups = requests.groupBy(*group_keys).cogroup(shards.groupBy(*group_keys))
    responses = shard_groups.applyInArrow(
        lambda packets, shard: _serve_lookup_requests(packets, shard, sharding),
        "block int, shard long, known binary",
    )

    schema = StructType(
        [
            docs.schema["key"],
            *StructType.fromDDL("n_tokens long, perplexity double, held_out double"),
        ]
    )
    arrow_schema = to_arrow_schema(schema := schema.toNullable())
    block_groups = blocks.cogroup(
        responses.repartitionById(n_tasks, "block").groupBy("block")
    )
    return block_groups.applyInArrow(
        lambda block, packets: _score_block(block, packets, sharding, smoothing).cast(
            arrow_schema
        ),
        schema,
    )


def _extract_ngrams(
    block: pa.Table, order: int
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return the n-gram keys by length, the positions to predict and the token count of each text.

    Length 0 holds the text digests. Every other length holds the n-gram ending at each position.
    """
    symbols, offsets = encode_symbols(block["text"].combine_chunks())
    padded, target_positions = marked(symbols, offsets, order)
    ngrams = [block["digest"].to_numpy(), padded]
    while len(ngrams) <= order:
        ngrams.append(extended(np.roll(ngrams[-1], 1), padded))
    return ngrams, target_positions, np.diff(offsets)


def _build_lookup_requests(block: pa.Table, sharding: Sharding) -> pa.Table:
    packets = []
    for length, ngrams in enumerate(
        map(sorted_set, _extract_ngrams(block, sharding.order)[0])
    ):
        shard_ids, offsets = sharding.shards_of(ngrams, length)
        block_ids = pa.repeat(block["block"][0], len(shard_ids))
        packets.append(
            pa.table(
                {
                    "block": block_ids,
                    "shard": shard_ids,
                    "grams": to_packets(ngrams[:, None], offsets),
                }
            )
        )
    return pa.concat_tables(packets)


def _width(length: int, sharding: Sharding) -> int:
    return 3 if sharding.is_context(length) else 1


def _serve_lookup_requests(
    packets: pa.Table, shard: pa.Table, sharding: Sharding
) -> pa.Table:
    """Return the weights of the n-grams requested in each packet. Unseen n-grams get zero weights."""
    query_keys, offsets = from_packets(packets["grams"], np.int64, 1)
    if len(packets) and len(shard):
        weights = lookup_values(shard, query_keys.ravel())
    else:
        weights = np.zeros(
            (
                len(query_keys),
                len(packets) and _width(sharding.length_of(packets), sharding),
            ),
            np.float32,
        )
    return pa.table(
        {
            "block": packets["block"],
            "shard": packets["shard"],
            "known": to_packets(weights, offsets),
        }
    )


def _score_block(
    block: pa.Table, responses: pa.Table, sharding: Sharding, smoothing: SmoothingParams
) -> pa.Table:
    """Compute each symbol's interpolated probability, and each document's perplexity from the mean log probability."""
    ngrams, positions, n_tokens = _extract_ngrams(block, sharding.order)
    training_counts, *weights = (
        _gather_weights(keys, length, responses, sharding)
        for length, keys in enumerate(ngrams)
    )
    doc_indices = np.repeat(np.arange(len(block)), n_tokens + 1)

    def perplexity_by_doc(
        probabilities: np.ndarray, indices: np.ndarray, is_valid: np.ndarray
    ) -> pa.Array:
        return pa.array(
            np.exp(
                -np.bincount(indices, np.log(probabilities), len(block))
                / (n_tokens + 1)
            ),
            mask=~is_valid,
        )

    all_terms = _build_interpolation_terms(
        [w[1:] for w in weights], [w[:-1] for w in weights[:-1]], smoothing
    )
    perplexity = perplexity_by_doc(
        _interpolate_probabilities(all_terms, smoothing).take(positions - 1),
        doc_indices,
        n_tokens > 0,
    )
    in_training_set = (training_counts[:, 0] > 0) & (n_tokens > 0)
    positions, doc_indices = (
        values[np.repeat(in_training_set, n_tokens + 1)]
        for values in (positions, doc_indices)
    )
    context_weights = [w.take(positions - 1, axis=0) for w in weights[:-1]]
    training_terms = _build_interpolation_terms(
        [w.take(positions, axis=0) for w in weights], context_weights, smoothing
    )
    held_out_terms = _leave_one_out_terms(
        training_terms,
        ngrams,
        positions,
        doc_indices,
        training_counts[doc_indices, 0],
        smoothing,
    )
    held_out = perplexity_by_doc(
        _interpolate_probabilities(held_out_terms, smoothing),
        doc_indices,
        in_training_set,
    )
    return pa.table(
        {
            "key": block["key"],
            "n_tokens": n_tokens,
            "perplexity": perplexity,
            "held_out": held_out,
        }
    )


def _gather_weights(
    ngrams: np.ndarray, length: int, responses: pa.Table, sharding: Sharding
) -> np.ndarray:
    """Return the weights of each n-gram. Ordered by shard, the responses cover the distinct n-grams in key order."""
    packets = responses.filter(
        responses["shard"].to_numpy() // sharding.n_ranges == length
    ).sort_by("shard")
    weights, _ = from_packets(packets["known"], np.float32, _width(length, sharding))
    first_indices, inverse = distinct(ngrams)
    if len(weights) != len(first_indices):
        raise RuntimeError(
            f"a block asked for {len(first_indices)} grams, but {len(weights)} were answered"
        )
    return weights.take(inverse, axis=0)


def _build_interpolation_terms(
    ngram_weights: list[np.ndarray],
    context_weights: list[np.ndarray],
    smoothing: SmoothingParams,
) -> list[_InterpolationTerms]:
    """Build the terms for each order from the weights of the n-grams and their contexts, both listed from length 1."""
    context_terms = [
        (smoothing.total, smoothing.freed),
        *(w.T[1:] for w in context_weights),
    ]
    return [
        _InterpolationTerms(w[:, 0], *context)
        for w, context in zip(ngram_weights, context_terms)
    ]


def _discount(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return discounts.take(counts.astype(np.intp), mode="clip")


def _interpolate_probabilities(
    terms: list[_InterpolationTerms], smoothing: SmoothingParams
) -> np.ndarray:
    probabilities = np.full(len(terms[0].count), 1 / N_SYMBOLS)
    for (count, total, backoff_mass), discounts in zip(terms, smoothing.discounts):
        np.divide(
            count - _discount(count, discounts) + backoff_mass * probabilities,
            total,
            out=probabilities,
            where=total > 0,
        )
    return probabilities


def _leave_one_out_terms(
    terms: list[_InterpolationTerms],
    ngrams: list[np.ndarray],
    positions: np.ndarray,
    doc_indices: np.ndarray,
    contributions: np.ndarray,
    smoothing: SmoothingParams,
) -> list[_InterpolationTerms]:
    """Return the terms at each position as if its document had been excluded from training.

    ``contributions`` is the amount each position added to its n-gram's count. An n-gram that occurs in no other
    document drops to zero, which decrements the continuation count of its suffix in the next lower order.
    A context uses the id of the shorter n-gram at the previous position. A document's first context therefore gets
    the id of another document's last n-gram, which is safe because that n-gram is not otherwise used as a context.
    """
    held_out_terms = []
    salt = doc_indices * _TEXT_HASH_MULTIPLIER
    distinct_by_length = {
        length: distinct(ngrams[length].take(positions) + salt)
        for length in range(1, len(terms) + 1)
    }
    for length in range(len(terms), 0, -1):
        (count, total, backoff_mass), discounts = (
            terms[length - 1],
            smoothing.discounts[length - 1],
        )
        first_indices, ngram_ids = distinct_by_length[length]
        context_ids = (
            np.roll(distinct_by_length[length - 1][1], 1) if length > 1 else doc_indices
        )
        is_first = np.zeros(len(positions), bool)
        is_first[first_indices] = True
        remaining = np.maximum(
            count - np.bincount(ngram_ids, contributions)[ngram_ids], 0
        )
        removed_mass = np.bincount(
            context_ids,
            is_first * (_discount(count, discounts) - _discount(remaining, discounts)),
        )
        held_out_terms.append(
            _InterpolationTerms(
                remaining,
                total - np.bincount(context_ids, contributions)[context_ids],
                backoff_mass - removed_mass[context_ids],
            )
        )
        contributions = is_first & (remaining == 0)
    return held_out_terms[::-1]
