"""Repartition rows into balanced partitions that each contain only a few groups.

Hash partitioning by group puts a large group in one partition, while hashing by row puts every group in every
partition. Instead, each group is assigned a contiguous range of row offsets and the full range is split evenly, so a
group gets a number of partitions proportional to its size.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sproutcast.relational.frequent import frequent_values
from sproutcast.relational.sizing import TASK

# Maximum number of groups assigned a range. Any other group has under 0.1% of the rows and is hash partitioned.
MAX_GROUPS = 1000


@dataclass(frozen=True)
class Groups:
    """Group statistics for a table of ``n_rows`` rows, with the ``sizes`` of the largest groups by hash of ``keys``."""

    keys: Sequence[str]
    n_rows: int
    sizes: dict[int, int]

    @classmethod
    def measure(cls, rows: DataFrame, keys: Sequence[str]) -> "Groups":
        n_rows, (sizes,) = frequent_values(
            rows, [F.xxhash64(*keys)], MAX_GROUPS, tracked=10 * MAX_GROUPS
        )
        return cls(keys, n_rows, sizes)

    @classmethod
    def measure_distinct(
        cls, rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
    ) -> "Groups":
        """Estimate group sizes after deduplicating on ``columns``. The ``keys`` must have low cardinality."""
        sizes = dict(
            rows.groupBy(F.xxhash64(*keys))
            .agg(F.approx_count_distinct(F.xxhash64(*columns)))
            .collect()
        )
        return cls(keys, sum(sizes.values()), sizes)

    def deal(self, rows: DataFrame, tasks: int, salt_hash: Column) -> DataFrame:
        """Assign each row a ``TASK`` and repartition by it. Rows with equal group and ``salt_hash`` are co-located."""
        return rows.withColumn(TASK, self._task(tasks, salt_hash)).repartitionById(
            tasks, TASK
        )

    def copy(self, entries: DataFrame, tasks: int) -> DataFrame:
        """Replicate each entry to every ``TASK`` of its group. Key types must match those of the measured table."""
        first = self._task(tasks, F.lit(0))
        last = self._task(tasks, F.lit(-1))
        return entries.withColumn(
            TASK, F.explode(F.sequence(first, last))
        ).repartitionById(tasks, TASK)

    def _task(self, tasks: int, offset: Column) -> Column:
        """Return the partition ID for an offset within the row's group, taken modulo the group size."""
        group_start = self._of_group(accumulate(self.sizes.values(), initial=0))
        position = group_start + F.pmod(offset, self._of_group(self.sizes.values()))
        rows_per_task = max(math.ceil(sum(self.sizes.values()) / tasks), 1)
        return F.coalesce(
            F.floor(position / rows_per_task),
            F.pmod(F.xxhash64(*self.keys), F.lit(tasks)),
        ).cast("int")

    def _of_group(self, values: Iterable[int]) -> Column:
        """Given one value per entry in ``sizes``, return the value for the row's group, or null if it is not listed."""
        value_by_hash = F.create_map(
            *(F.lit(item) for pair in zip(self.sizes, values) for item in pair)
        )
        return F.try_element_at(
            value_by_hash.cast("map<bigint, bigint>"), F.xxhash64(*self.keys)
        )
