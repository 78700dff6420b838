"""Round-trip tests for packet serialization and compressed key-value storage."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from curbline.llm import packets

_KEYS = st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(-9, 9), min_size=1)


@settings(deadline=None, database=None)
@given(_KEYS)
def test_distinct_separates_keys_differing_only_in_low_bits(keys):
    _, first_indices, inverse_indices = np.unique(
        keys, return_index=True, return_inverse=True
    )
    assert [indices.tolist() for indices in packets.distinct(np.array(keys))] == [
        first_indices.tolist(),
        inverse_indices.tolist(),
    ]


@settings(deadline=None, database=None)
@given(_KEYS, st.integers(1, 2**30))
def test_keys_and_values_round_trip_through_packets_and_compression(keys, n_ranges):
    keys = np.unique(keys)
    values = np.arange(3 * len(keys), dtype=np.float32).reshape(-1, 3)
    ranges, offsets = packets.split_key_ranges(keys, n_ranges)
    assert ranges[0] >= 0 and ranges[-1] < n_ranges and (np.diff(ranges) > 0).all()
    assert np.array_equal(
        packets.from_packets(
            pa.chunked_array([packets.to_packets(values, offsets)]), np.float32, 3
        )[0],
        values,
    )
    assert all(
        map(
            np.array_equal,
            packets.decompress_rows(pa.table(packets.compress(keys, values))),
            (keys, values),
        )
    )


@settings(deadline=None, database=None)
@given(_KEYS, _KEYS)
def test_lookup_returns_stored_values_and_zeros_for_missing_keys(keys, extra_keys):
    keys, lookup_keys = np.unique(keys), extra_keys + keys[1::2]
    values = np.arange(1, 3 * len(keys) + 1, dtype=np.float32).reshape(-1, 3) / 3
    values_by_key = dict(zip(keys.tolist(), values.tolist()))
    actual = packets.lookup_values(
        pa.table(packets.compress(keys, values)), np.array(lookup_keys)
    )
    assert actual.tolist() == [values_by_key.get(key, [0, 0, 0]) for key in lookup_keys]
