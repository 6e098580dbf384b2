"""Array expressions that group equal elements within a row, avoiding a ``groupBy`` shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    expr,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark re-evaluates expressions in a lambda for each element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def _map_runs(sorted_array: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Call ``func(start, length)`` for each run of equal elements in a sorted array without nulls."""
    boundaries = F.filter(
        sequence(lit(0), size(sorted_array)),
        lambda i: ~get(sorted_array, i).eqNullSafe(get(sorted_array, i - 1)),
    )
    return let(
        boundaries,
        lambda starts: transform(
            F.slice(starts, 2, size(starts)),
            lambda end, i: func(get(starts, i), end - get(starts, i)),
        ),
    )


def term_counts(terms: Column) -> Column:
    """Return a ``(term, occurrences)`` struct for each distinct element of ``terms``, in ascending term order."""

    def count_runs(sorted_terms: Column) -> Column:
        return _map_runs(
            sorted_terms,
            lambda start, length: struct(
                get(sorted_terms, start).alias("term"), length.alias("occurrences")
            ),
        )

    return let(sort_array(terms), count_runs)


def term_positions(terms: Column) -> Column:
    """Like ``term_counts``, but also return each term's 1-based ``positions`` in ascending order."""

    def group_positions(sorted_terms: Column, positions: Column) -> Column:
        return _map_runs(
            sorted_terms,
            lambda start, length: struct(
                get(sorted_terms, start).alias("term"),
                length.alias("occurrences"),
                F.slice(positions, start + 1, length).alias("positions"),
            ),
        )

    sorted_pairs = sort_array(
        transform(
            terms, lambda term, i: struct(term.alias("term"), (i + 1).alias("at"))
        )
    )
    unzipped = let(
        sorted_pairs,
        lambda pairs: struct(
            pairs["term"].alias("terms"), pairs["at"].alias("positions")
        ),
    )
    return let(
        unzipped, lambda arrays: group_positions(arrays["terms"], arrays["positions"])
    )


def array_or_empty(array: Column) -> Column:
    return coalesce(array, F.array())


def elementwise_sum(array_col: str, width: int) -> Column:
    """Sum an array column element-wise across rows, using scalar sums to get partial aggregation before the shuffle."""
    return expr(f"array({', '.join(f'sum(`{array_col}`[{i}])' for i in range(width))})")


def collect_in_order(value: Column, *order_by: Column) -> Column:
    """Collect a group's values into an array in ascending ``order_by`` order. Group size must be bounded."""
    sort_keys = [key.alias(f"key{i}") for i, key in enumerate(order_by)]
    return sort_array(collect_list(struct(*sort_keys, value.alias("value"))))["value"]
