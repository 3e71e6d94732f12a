"""Array expressions that scale near-linearly with document length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda reads it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in O(log n) passes, doubling the stride on each pass."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    last_step = F.floor(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int")
    return F.aggregate(F.sequence(F.lit(0), last_step), values, scan_step)


def covered_length(spans: Column) -> Column:
    """Return the length of the union of the half-open [``start``, ``end``) spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reached"], span["end"])
        added_length = max_end - F.greatest(acc["reached"], span["start"])
        return F.struct(
            (acc["covered"] + added_length).alias("covered"), max_end.alias("reached")
        )

    zero = F.lit(0).cast("long")
    initial_state = F.struct(zero.alias("covered"), zero.alias("reached"))
    return F.aggregate(F.sort_array(spans), initial_state, merge_span)["covered"]
