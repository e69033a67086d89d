"""Null-safe predicates and ordered rule evaluation.

District rules treat a missing value as unequal to every code. Under SQL's three-valued logic, such a comparison
and its negation are both null; the null-safe predicates here always return true or false.
"""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

# A (condition, result) pair, where the result is a literal or a column.
Rule = tuple[Column, Any]


def is_true(condition: Column) -> Column:
    """Return `condition`, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def is_distinct_from(value: Column, other: Any) -> Column:
    """Check null-safe inequality, equivalent to SQL `IS DISTINCT FROM`."""
    return ~value.eqNullSafe(other)


def is_null_or_not_in(value: Column, excluded_values: Iterable[Any]) -> Column:
    """Check whether `value` is null or not in `excluded_values`."""
    return ~is_true(value.isin(*excluded_values))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with AND. Returns true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with OR. Returns false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the `conditions` that are true for each row."""
    return reduce(
        operator.add,
        (is_true(condition).cast("int") for condition in conditions),
        F.lit(0),
    )


def first_match(rules: Sequence[Rule], default: Any = None) -> Column:
    """Return the result of the first matching rule, or `default` if none match."""
    if not rules:
        return F.lit(default)
    case_expr = F.when(*rules[0])
    for condition, result in rules[1:]:
        case_expr = case_expr.when(condition, result)
    return case_expr.otherwise(default)


def all_matches(rules: Sequence[Rule]) -> Column:
    """Return the results of all matching rules as an array, in rule order."""
    return F.array_compact(
        F.array(*[F.when(condition, result) for condition, result in rules])
    )
