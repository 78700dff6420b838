"""Partitioning of the street lookup tables by postal area.

An address can only match streets in the postal areas of its places, and a county covers few areas. An input batch
therefore reads only the partitions for its own areas, and adding a county rewrites only the partitions it affects.
"""

from collections.abc import Collection, Iterable, Mapping
from typing import NamedTuple

from curbline.functions.expressions import literal, matches

# Three-digit ZIP prefixes map to areas 0-999. Other postal codes are hashed into areas 1000-1999.
N_AREAS = 2000

# Consecutive areas share a partition as long as it stays within this street count and this fraction of all streets.
STREETS_PER_PART = 50_000
PART_FRACTION = 1 / 16


class Part(NamedTuple):
    """A range partition covering area numbers ``first`` to ``last``, inclusive."""

    first: int
    last: int

    @classmethod
    def named(cls, name: str) -> "Part":
        """Parse a partition from its name in the store."""
        return cls(*map(int, name.split("-")))

    @property
    def name(self) -> str:
        """The partition's name in the store."""
        return f"{self.first:04d}-{self.last:04d}"

    def has_any(self, areas: Iterable[int]) -> bool:
        """Check whether the partition contains any of the given areas."""
        return any(self.first <= area <= self.last for area in areas)


def postal_area(zip_code: str) -> str:
    """Return a SQL expression for the ZIP prefix that identifies a postal area."""
    return f"left({zip_code}, 3)"


def area_number(zip_code: str) -> str:
    """Return a SQL expression for a ZIP's postal area number, which is less than :data:`N_AREAS`."""
    area = postal_area(zip_code)
    n_buckets = N_AREAS // 2
    return f"IF({matches(zip_code, '^[0-9]{3}')}, int({area}), {n_buckets} + pmod(hash({area}), {n_buckets}))"


def pack_areas_into_parts(
    street_counts: Mapping[int, int], around: Collection[Part] = ()
) -> list[Part]:
    """Pack areas into partitions by street count, without overlapping the existing partitions in ``around``."""
    capacity = min(STREETS_PER_PART, PART_FRACTION * sum(street_counts.values()))
    parts = []
    current_size = 0
    for area, count in sorted(street_counts.items()):
        extended_part = parts and Part(parts[-1].first, area)
        if (
            extended_part
            and current_size + count <= capacity
            and not extended_part.has_any(existing.first for existing in around)
        ):
            parts[-1], current_size = extended_part, current_size + count
        else:
            parts.append(Part(area, area))
            current_size = count
    return parts


def part_name(parts: Iterable[Part]) -> str:
    """Return a SQL expression for the name of the partition that contains ``area_no``."""
    names_by_area = {
        area: part.name for part in parts for area in range(part.first, part.last + 1)
    }
    names_csv = ",".join(
        names_by_area.get(area, "") for area in range(max(names_by_area, default=0) + 1)
    )
    return f"split({literal(names_csv)}, ',')[area_no]"
