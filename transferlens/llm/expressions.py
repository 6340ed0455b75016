"""Column expressions that process the arrays and strings within a row in near-linear time."""

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once no matter how often it is referenced."""
    return transform(array(value), body)[0]


def record(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum or maximum.

    The stride doubles on each iteration, so the scan takes O(n log n) steps instead of O(n^2).
    """

    def scan_step(acc: Column, iteration: Column) -> Column:
        stride = call_function("shiftleft", lit(1), iteration)
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(x, acc[i - stride]))
        )

    return let(
        values,
        lambda arr: aggregate(
            sequence(lit(0), log2(size(arr) + 1).cast("int")), arr, scan_step
        ),
    )


def find_regex_matches(text: Column, pattern: str, context_chars: int) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``, which must not match the empty string.

    Each match is a struct of ``start`` and exclusive ``end`` offsets in code points, the matched ``value``, and
    ``before``: up to ``context_chars`` preceding characters, going back no further than the previous match's end.
    """

    def add_offsets(pairs: Column) -> Column:
        ends = prefix_scan(
            transform(pairs, lambda pair: length(pair.gap) + length(pair.value)),
            operator.add,
        )
        return zip_with(pairs, ends, build_match)

    def build_match(pair: Column, end: Column) -> Column:
        before = right(pair.gap, lit(context_chars))
        return record(
            start=end - length(pair.value), end=end, value=pair.value, before=before
        )

    def pair_with_gaps(matches: Column) -> Column:
        gaps = when(
            size(matches) > 0, F.slice(split(text, pattern), 1, size(matches))
        ).otherwise(matches)
        return zip_with(gaps, matches, lambda gap, value: record(gap=gap, value=value))

    return let(
        let(regexp_extract_all(text, lit(pattern), 0), pair_with_gaps), add_offsets
    )
