"""Column expression helpers for arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    concat,
    element_at,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

_CUMSUM_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def value_counts(values: Column) -> Column:
    """Return a (``value``, ``count``) struct per distinct element by sorting the array, which must not contain nulls."""

    def count_sorted(sorted_values: Column) -> Column:
        def encode_runs(starts: Column) -> Column:
            def encode_run(start: Column, run_idx: Column) -> Column:
                end = coalesce(get(starts, run_idx + 1), size(sorted_values))
                return struct(
                    sorted_values[start].alias("value"), (end - start).alias("count")
                )

            return transform(starts, encode_run)

        boundaries = transform(
            sorted_values,
            lambda value, i: when(~value.eqNullSafe(get(sorted_values, i - 1)), i),
        )
        return let(array_compact(boundaries), encode_runs)

    return let(sort_array(values), count_sorted)


def cumulative_sum(values: Column) -> Column:
    """Return the cumulative sums of a non-empty array, computed in blocks to avoid copying all sums at each step."""

    def append_sum(totals: Column, value: Column) -> Column:
        return concat(totals, array(element_at(totals, -1) + value))

    def append_block(totals: Column, start: Column) -> Column:
        block_totals = aggregate(
            F.slice(values, start, _CUMSUM_BLOCK_SIZE),
            F.slice(totals, -1, 1),
            append_sum,
        )
        return concat(totals, F.slice(block_totals, 2, _CUMSUM_BLOCK_SIZE))

    zero = array(lit(0)).cast("array<int>")
    block_starts = sequence(lit(1), size(values), lit(_CUMSUM_BLOCK_SIZE))
    return F.slice(aggregate(block_starts, zero, append_block), 2, size(values))
