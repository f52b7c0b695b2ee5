"""Helpers for composing column expressions."""

import json
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import and_, or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(or_, conditions)


def first_match(cases: Iterable[tuple[Column, Any]]) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs; null if none matches."""
    head, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, F.when(*head))


def switch(column: str, values: Mapping[str, Any]) -> Column:
    """Look up the named column's value in ``values``; null if no key matches."""
    key_column = F.col(column)
    return first_match((key_column == key, value) for key, value in values.items())


def string_map_literal(values: Mapping[str, str]) -> Column:
    """Build a constant string map from a single literal, regardless of the number of entries."""
    return F.from_json(F.lit(json.dumps(dict(values))), "map<string, string>")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, so ``body`` can reuse it inside higher-order array functions."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown for expensive expressions.

    Catalyst pushes a filter below a projection by inlining the projected expressions,
    which would re-parse every row for each condition. It never does so for a generator.
    """
    passthrough_columns = [name for name in df.columns if name not in columns]
    new_columns = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(*passthrough_columns, F.inline(F.array(new_columns)))


def with_binary_search(
    df: DataFrame, name: str, predicate: Callable[[Column], Column], max_length: int
) -> DataFrame:
    """Add a column counting the leading elements of a sorted array that satisfy a predicate.

    ``predicate(index)`` tests one element and is null out of bounds. The array has at most
    ``max_length`` elements. The binary search runs in generated code, one bit per projection.
    """
    count = F.col(name)
    df = df.withColumn(name, F.lit(0))
    for bit in reversed(range(max_length.bit_length())):
        step = 1 << bit
        next_count = F.when(predicate(count + (step - 1)), count + step)
        df = df.withColumn(name, next_count.otherwise(count))
    return df
