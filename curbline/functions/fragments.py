"""Selection of non-overlapping string fragments with the minimum total cost.

Fragments are indexed by start offset and then by width: fragment ``n`` starts at offset
``n // MAX_FRAGMENT_WIDTH`` and is ``n % MAX_FRAGMENT_WIDTH + 1`` characters wide.
"""

from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from curbline.functions.spans import lengths_to_offsets

MAX_FRAGMENT_WIDTH = 4

_TEXT_BATCH_SIZE = 128


@F.arrow_udf(ArrayType(IntegerType()))
def cheapest_pieces(costs: pa.Array, count: pa.Array) -> pa.Array:
    """Return the indices, left to right, of the ``count`` non-overlapping fragments with the lowest total cost.

    ``costs`` holds :data:`MAX_FRAGMENT_WIDTH` values per character. Neither argument may be null,
    and ``count`` must be between 1 and the length of the string.
    """
    sizes = costs.value_lengths().to_numpy()
    counts = count.to_numpy()
    offsets = lengths_to_offsets(counts)
    selected = np.empty(offsets[-1], np.int32)
    for size, num_fragments in np.unique(np.stack([sizes, counts], axis=1), axis=0):
        for row_indices in map(
            np.array,
            batched(
                np.flatnonzero((sizes == size) & (counts == num_fragments)),
                _TEXT_BATCH_SIZE,
            ),
        ):
            cost_matrix = (
                costs.take(row_indices)
                .flatten()
                .to_numpy()
                .reshape(len(row_indices), size)
            )
            selected[offsets[row_indices, None] + np.arange(num_fragments)] = (
                _select_min_cost_fragments(cost_matrix, num_fragments)
            )
    return pa.ListArray.from_arrays(offsets, selected)


def _select_min_cost_fragments(costs: np.ndarray, count: int) -> np.ndarray:
    """Select fragments for a batch of equal-length strings by dynamic programming.

    Each total is a fragment's cost plus the minimum cost of the fragments that follow it.
    """
    starts, width_indices = np.divmod(np.arange(costs.shape[1]), MAX_FRAGMENT_WIDTH)
    stops = starts + width_indices + 1
    length = costs.shape[1] // MAX_FRAGMENT_WIDTH
    min_suffix_cost = np.full((len(costs), length + MAX_FRAGMENT_WIDTH), np.inf)
    totals = [np.where(stops <= length, costs, np.inf)]
    for _ in range(count - 1):
        min_suffix_cost[:, :length] = np.minimum.accumulate(
            totals[-1][:, ::-1], axis=1
        )[:, ::-MAX_FRAGMENT_WIDTH]
        totals.append(costs + min_suffix_cost[:, stops])

    selected = []
    min_start = np.zeros(len(costs), int)
    for total in reversed(totals):
        selected.append(
            np.where(starts >= min_start[:, None], total, np.inf).argmin(axis=1)
        )
        min_start = stops[selected[-1]]
    return np.stack(selected, axis=1)
