"""Range partitioning on ``doc_id`` with fixed boundaries, so multiple passes over a table partition it identically.

Boundaries are computed from the id column alone, whereas Spark's built-in range partitioning samples whole rows.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from math import inf

from pyspark.sql import DataFrame

from curbline.functions.expressions import let
from curbline.operators.frames import with_columns
from curbline.operators.sizing import get_shuffle_parallelism

# Tiebreaker for rows with the same id, distributed evenly enough to split them across ranges.
TEXT_CHECKSUM = "crc32(coalesce(text, ''))"

_BYTES_PER_RANGE = 2**27
_MAX_RANGES = 2**16


def long_array_sql(values: Iterable[int | None]) -> str:
    """Return SQL for an ``array<bigint>`` constant that is cheap to parse at any length."""
    items = ",".join("null" if value is None else str(value) for value in values)
    return f"from_json('[{items}]', 'array<bigint>')"


@dataclass(frozen=True)
class IdRanges:
    """Range boundaries in id order: ``null_cuts`` splits among the null ids, which sort first, followed by ``cuts``.

    A skewed id that spans several ranges appears in ``cuts`` once per split.
    """

    null_cuts: int
    cuts: list[int]

    @classmethod
    def of(
        cls, docs: DataFrame, total_bytes: int, at_least: int | None = None
    ) -> "IdRanges":
        """Compute ranges of roughly equal row count.

        The number of ranges scales with ``total_bytes``. Its minimum, ``at_least``, defaults to shuffle parallelism.
        """
        n_ranges = min(
            max(
                at_least or get_shuffle_parallelism(docs.sparkSession),
                total_bytes // _BYTES_PER_RANGE,
                2,
            ),
            _MAX_RANGES,
        )
        ids = docs.selectExpr("coalesce(double(doc_id), double('-inf')) AS doc_id")
        quantiles = ids.approxQuantile(
            "doc_id", [i / n_ranges for i in range(1, n_ranges)], 0.1 / n_ranges
        )
        return cls(
            quantiles.count(-inf),
            sorted(min(int(bound), 2**63 - 1) for bound in quantiles if bound > -inf),
        )

    def __len__(self) -> int:
        return self.null_cuts + len(self.cuts) + 1

    def number(self, tiebreaker: str = "0L") -> str:
        """Return SQL for a row's range index. Boundary ids are split in order of the unsigned 32-bit ``tiebreaker``."""
        return let(
            f"IF(lowest = highest, lowest, lowest + int(shiftright({tiebreaker} * (highest - lowest + 1), 32)))",
            lowest=f"IF(doc_id IS NULL, 0, {self._cuts_passed('>')})",
            highest=self._cuts_passed(">="),
        )

    def partition(self, docs: DataFrame, col_name: str, tiebreaker: str) -> DataFrame:
        """Add the range index from :meth:`number` as ``col_name`` and repartition to one partition per range."""
        return with_columns(
            docs, **{col_name: self.number(tiebreaker)}
        ).repartitionById(len(self), col_name)

    def _cuts_passed(self, comparison: str) -> str:
        """Return binary search SQL that counts the null cuts plus the cuts where ``doc_id <comparison> cut`` holds."""
        steps = ", ".join(
            str(2**power) for power in reversed(range(len(self).bit_length()))
        )
        advance = f"IF(doc_id {comparison} get({long_array_sql(self.cuts)}, low + step - 1), low + step, low)"
        return (
            f"{self.null_cuts} + aggregate(array({steps}), 0, (low, step) -> {advance})"
        )
