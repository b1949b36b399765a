"""Range partitioning by id, for sorting documents in a single pass over their texts."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class IdRanges:
    """Contiguous id ranges with roughly equal document counts, defined by their lower bounds.

    The bounds are computed from the id column alone, whereas Spark's built-in range partitioning
    would scan all texts a second time to sample them.
    """

    first_ids: list[int]

    @classmethod
    def of(cls, docs: DataFrame, max_ranges: int | None = None) -> "IdRanges":
        """Compute between one and `max_ranges` ranges (default: the shuffle partition count)."""
        max_ranges = max_ranges or int(
            docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        probabilities = _constant_array(
            [index / max_ranges for index in range(max_ranges)], "double"
        )
        quantiles = F.percentile_approx(
            "doc_id", probabilities, max(10_000, 10 * max_ranges)
        )
        min_id, bounds = docs.agg(F.min("doc_id"), quantiles).first()
        return cls(sorted({min_id, *bounds}) if bounds else [0])

    def __len__(self) -> int:
        return len(self.first_ids)

    def first_id(self, index: Column) -> Column:
        """Return the first id of the range at `index`, or null if it is past the last range."""
        return F.get(_constant_array(self.first_ids, "long"), index)

    def index(self) -> Column:
        """Return the zero-based index of the range containing `doc_id`, using binary search."""
        steps = [1 << bit for bit in reversed(range(len(self).bit_length()))]

        def advance(position: Column, step: Column) -> Column:
            can_advance = self.first_id(position + step) <= F.col("doc_id")
            return F.when(can_advance, position + step).otherwise(position)

        return F.aggregate(F.lit(steps), F.lit(0), advance)


def _constant_array(numbers: list, element_type: str) -> Column:
    """Build a constant-folded array from a single literal, avoiding one expression per element."""
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast(
        f"array<{element_type}>"
    )
