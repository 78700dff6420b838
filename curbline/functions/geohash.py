"""Geohash encoding of points and bounding boxes using closed-form integer arithmetic."""

from curbline.functions.expressions import double

# The geohash alphabet, and the digits that ``conv`` outputs for base 32.
_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"

MAX_CHARS = 20

# Ten characters interleave 25 bits of each axis, which fits in a bigint.
_WORD_CHARS = 10
_WORD_BITS = 25
_AXIS_BITS = 2 * _WORD_BITS


def _cell_index(
    coordinate: str, limit: int, bits: int, on_line_goes_up: bool = False
) -> str:
    """Return the index of the coordinate's cell among ``2 ** bits`` equal cells from ``-limit`` to ``limit``."""
    mid_index = 2 ** (bits - 1)
    cell_width = double(limit / mid_index)
    nearest_boundary = f"rint({coordinate} / {cell_width})"
    is_above = f"{coordinate} {'>=' if on_line_goes_up else '>'} {nearest_boundary} * {cell_width}"
    return f"least({2 * mid_index - 1}L, greatest(0L, bigint({nearest_boundary}) + {mid_index}L - IF({is_above}, 0, 1)))"


def _interleave_bits(lon_index: str, lat_index: str) -> str:
    """Interleave the bits of two integers. Parsing binary digits as base 4 inserts a zero bit between them."""
    return f"(2 * bigint(conv(bin({lon_index}), 4, 10)) + bigint(conv(bin({lat_index}), 4, 10)))"


def z_order(lon: str, lat: str) -> str:
    """Return a point's ten-character geohash as an integer; sorting by it preserves spatial locality."""
    return _interleave_bits(
        _cell_index(lon, 180, _WORD_BITS), _cell_index(lat, 90, _WORD_BITS)
    )


def geohash(lon: str, lat: str, precision: int = MAX_CHARS) -> str:
    """Return the geohash of a point. A coordinate on a cell boundary is assigned to the lower cell."""
    if not 0 <= precision <= MAX_CHARS:
        raise ValueError(
            f"a geohash has from 0 to {MAX_CHARS} characters, not {precision}"
        )
    if precision <= _WORD_CHARS:
        words = [z_order(lon, lat)]
    else:
        lon_index = _cell_index(lon, 180, _AXIS_BITS)
        lat_index = _cell_index(lat, 90, _AXIS_BITS)
        words = [
            _interleave_bits(
                f"{lon_index} {operator} {2**_WORD_BITS}",
                f"{lat_index} {operator} {2**_WORD_BITS}",
            )
            for operator in ("div", "%")
        ]
    digits = ", ".join(
        f"lpad(conv({word}, 10, 32), {_WORD_CHARS}, '0')" for word in words
    )
    return f"translate(left(concat({digits}), {precision}), '{_BASE32_DIGITS}', '{_ALPHABET}')"


def geohash_length_for_box(box: str) -> str:
    """Return the geohash length for a bounding box, based on the deepest quadtree level that does not split it."""
    differing_bits = [
        f"({_cell_index(f'{box}.{axis}min', limit, _AXIS_BITS)}"
        f" ^ {_cell_index(f'{box}.{axis}max', limit, _AXIS_BITS, on_line_goes_up=True)})"
        for axis, limit in (("x", 180), ("y", 90))
    ]
    common_prefix_bits = f"({_AXIS_BITS} - length(trim(LEADING '0' FROM bin({' | '.join(differing_bits)}))))"
    is_point = f"{box}.xmin = {box}.xmax AND {box}.ymin = {box}.ymax"
    return f"IF({is_point}, {MAX_CHARS}, int(2 * {common_prefix_bits} div 5))"
