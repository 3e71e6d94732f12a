"""Ordered window functions that never put a whole group into one task.

A plain ``Window.partitionBy(loan)`` sends all installments of a pooled loan to a single task, and
a global row number does the same to the whole table. ``SlicedWindow`` cuts the sort order into
contiguous slices of similar size, evaluates the window within each slice, and then corrects each
slice with what the earlier ones carry over. The result is exactly that of the plain window.

A row's slice is a pure function of its sort key, so a retried task puts it in the same slice.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from loanloom.functions.columns import ColumnOrName, nested_literal, null_to_zero
from loanloom.session import shuffle_partitions

# Several slices per task even out the luck of hashing slices to tasks.
SLICES_PER_TASK = 4
MIN_SLICE_ROWS = 25_000
MAX_SLICES = 2**15
SAMPLED_KEYS_PER_SLICE = 20

_SLICE = "_slice"
_CARRY = "_carry"


@dataclass(frozen=True)
class SlicedWindow:
    """Rows grouped by ``group_by`` and sorted by ``order_by``, ascending with nulls first.

    The order must have no ties within a group. Each ``with_...`` method adds one column and
    returns a new window; ``result`` gives the rows back.
    """

    rows: DataFrame
    order_by: Sequence[str]
    group_by: Sequence[str]
    # True for the rows of groups that may lie in several slices; None when there is one slice.
    is_split: Column | None

    @classmethod
    def over(
        cls,
        rows: DataFrame,
        order_by: Sequence[str],
        group_by: Sequence[str] = (),
        slices: int | None = None,
    ) -> SlicedWindow:
        """Slice at evenly spaced keys of a sample, so any distribution of keys is balanced.

        The sort columns are scanned twice right away: materialize costly ``rows`` first.
        ``slices`` is rounded down to a power of two, and follows the cluster size by default.
        """
        sort_key = [*group_by, *order_by]
        cuts = _sample_range_boundaries(rows.select(*sort_key), group_by, slices)
        is_split = _may_span_slices(group_by, cuts) if cuts else None
        return cls(_assign_slices(rows, sort_key, cuts), order_by, group_by, is_split)

    @classmethod
    def sliced_by(
        cls,
        rows: DataFrame,
        slice_number: Column,
        order_by: Sequence[str],
        group_by: Sequence[str] = (),
    ) -> SlicedWindow:
        """Slice by an expression that never falls along the order. No job runs.

        One row is broadcast per group and slice, so both must be bounded by their definition.
        """
        return cls(
            rows.withColumn(_SLICE, slice_number), order_by, group_by, F.lit(True)
        )

    def with_running_total(self, name: str, value: ColumnOrName) -> SlicedWindow:
        """Add the sum of a non-null ``value`` over the group, up to and including this row."""
        so_far = (Window.unboundedPreceding, Window.currentRow)
        before = (Window.unboundedPreceding, -1)
        return self._with_column(
            name,
            within_slice=F.sum(value).over(self._within_slice().rowsBetween(*so_far)),
            slice_summary=F.sum(value),
            carry=lambda earlier_slices: F.sum(_CARRY).over(
                earlier_slices.rowsBetween(*before)
            ),
            corrected=F.col(name) + null_to_zero(_CARRY),
        )

    def with_row_number(self, name: str) -> SlicedWindow:
        """Add the row's position within its group, from 1, as a 64-bit number."""
        return self.with_running_total(name, F.lit(1))

    def with_overall_row_number(self, name: str) -> SlicedWindow:
        """Add the row's position, from 1, when the groups follow each other in ascending order."""
        ungrouped = SlicedWindow(
            self.rows,
            order_by=[*self.group_by, *self.order_by],
            group_by=(),
            is_split=None if self.is_split is None else F.lit(True),
        )
        return replace(self, rows=ungrouped.with_row_number(name).rows)

    def with_previous(self, name: str, value: ColumnOrName) -> SlicedWindow:
        """Add the non-null ``value`` of the group's previous row; null on its first row."""
        return self._with_column(
            name,
            within_slice=F.lag(value).over(self._within_slice()),
            slice_summary=F.max_by(value, F.struct(*self.order_by)),
            carry=F.lag(_CARRY).over,
            corrected=F.coalesce(name, _CARRY),
        )

    def result(self) -> DataFrame:
        """The rows with the columns that were added."""
        return self.rows.drop(_SLICE)

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(_SLICE, *self.group_by).orderBy(*self.order_by)

    def _with_column(
        self,
        name: str,
        within_slice: Column,
        slice_summary: Column,
        carry: Callable[[WindowSpec], Column],
        corrected: Column,
    ) -> SlicedWindow:
        rows = self.rows.withColumn(name, within_slice)
        if self.is_split is None:
            return replace(self, rows=rows)

        # Only a group that continues from an earlier slice has a carry, so few are broadcast.
        part = [_SLICE, *self.group_by]
        summaries = (
            self.rows.filter(self.is_split)
            .groupBy(*part)
            .agg(slice_summary.alias(_CARRY))
        )
        carries = summaries.select(
            *[F.col(column).alias(f"_into_{column}") for column in part],
            carry(Window.partitionBy(*self.group_by).orderBy(_SLICE)).alias(_CARRY),
        ).filter(F.isnotnull(_CARRY))
        same_part = [F.equal_null(column, f"_into_{column}") for column in part]
        joined = rows.join(F.broadcast(carries), same_part, "left")
        return replace(
            self, rows=joined.withColumn(name, corrected).select(*rows.columns)
        )


def rank_by_amount(rows: DataFrame, key: str, amount: str, name: str) -> DataFrame:
    """Rank rows that have a unique ``key`` by a non-null ``amount``, largest first, ties alike.

    Ties are counted before anything is sorted, and the distinct amounts are sliced by magnitude
    in steps of 0.1%. A decimal has fewer than 200,000 such steps, whatever the data, so nothing
    is sampled and the result can be published as a view. Ranks return to their rows by a salted
    join, in which each amount is copied only for the salts that its rows have.
    """
    salted = rows.withColumn(
        "_salt", F.pmod(F.hash(key), shuffle_partitions(rows.sparkSession))
    )
    order = F.col("_descending")
    ties = (
        salted.groupBy(amount)
        .agg(F.count("*").alias("_ties"), F.collect_set("_salt").alias("_salts"))
        .withColumn("_descending", -F.col(amount))
    )
    magnitude = F.floor(F.signum(order) * F.log1p(F.abs(order)) * 1000)
    rank = F.col("_through") - F.col("_ties") + 1
    ranks = (
        SlicedWindow.sliced_by(ties, magnitude, order_by=["_descending"])
        .with_running_total("_through", "_ties")
        .result()
        .select(amount, F.explode("_salts").alias("_salt"), rank.alias(name))
    )
    return salted.join(ranks, [amount, "_salt"]).select(*rows.columns, name)


def _group_hash(group_by: Sequence[str]) -> Column:
    return F.xxhash64(*group_by) if group_by else F.lit(0)


def _may_span_slices(group_by: Sequence[str], cuts: list[Row]) -> Column:
    """Whether a cut may lie in a row's group: one probe of a bitmap with few false hits."""
    words = [0] * len(cuts)
    for cut in cuts:
        word, bit = divmod(cut.group % (32 * len(words)), 32)
        words[word] |= 1 << bit
    slot = F.pmod(_group_hash(group_by), 32 * len(words)).cast("int")
    return (
        F.bit_get(
            nested_literal(words, "array<bigint>")[F.shiftright(slot, 5)], slot % 32
        )
        == 1
    )


def _sample_range_boundaries(
    keys: DataFrame, group_by: Sequence[str], slices: int | None
) -> list[Row]:
    """Pick 2**n - 1 ascending sort keys, as JSON, with the hash of the group that each lies in."""
    row_count = keys.count()
    if slices is None:
        tasks = shuffle_partitions(keys.sparkSession)
        slices = min(SLICES_PER_TASK * tasks, row_count // MIN_SLICE_ROWS)
    if slices < 2 or row_count == 0:
        return []

    slices = 2 ** int(math.log2(min(slices, MAX_SLICES)))
    # The sample grows with the slices, not with the rows: it has at most some 650,000 keys.
    sample = (
        keys.sample(min(1.0, SAMPLED_KEYS_PER_SLICE * slices / row_count), seed=0)
        .repartition(1)
        .sortWithinPartitions(*keys.columns)
        .select(
            F.to_json(F.struct("*")).alias("key"), _group_hash(group_by).alias("group")
        )
        .collect()
    )
    return [sample[cut * len(sample) // slices] for cut in range(1, slices) if sample]


def _assign_slices(
    rows: DataFrame, sort_key: Sequence[str], cuts: list[Row]
) -> DataFrame:
    """Number each row by the cuts below its key: a binary search with one step per projection."""
    cut_type = ArrayType(rows.select(*sort_key).schema)
    sliced = rows.withColumns({_SLICE: F.lit(0), "_key": F.struct(*sort_key)})
    step = (len(cuts) + 1) // 2
    while step:
        midpoints = ",".join(cut.key for cut in cuts[step - 1 :: 2 * step])
        midpoint = F.from_json(F.lit(f"[{midpoints}]"), cut_type)[F.col(_SLICE)]
        upper_half = (F.col("_key") > midpoint).cast("int")
        sliced = sliced.withColumn(_SLICE, 2 * F.col(_SLICE) + upper_half)
        step //= 2
    return sliced.drop("_key")
