"""Helpers for building literals, structs and boolean conditions."""

import json
import operator
from collections.abc import Callable, Iterable, Mapping
from functools import cache, reduce, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F


def built_once(build: Callable) -> Callable:
    """Memoize an expression builder per SparkContext, since each Column operation requires a JVM call."""
    cached_build = cache(lambda _context, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def make_struct(**fields: Column | str | int) -> Column:
    """Build a struct from the given fields, treating non-Column values as literals."""
    return F.named_struct(*(F.lit(part) for field in fields.items() for part in field))


def complex_literal(value: list | dict, dtype: str) -> Column:
    """Build an array or map literal, sent to the JVM as one JSON string that the optimizer constant-folds."""
    return F.from_json(F.lit(json.dumps(value)), dtype)


def string_array_literal(values: Iterable[str]) -> Column:
    return complex_literal(list(values), "array<string>")


def string_map_literal(mapping: Mapping[str, str]) -> Column:
    return complex_literal(dict(mapping), "map<string, string>")


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Return whether any condition is true, treating null as false."""
    return F.coalesce(reduce(operator.or_, conditions), F.lit(False))


def all_not_null(columns: Iterable[str]) -> Column:
    return all_of(F.isnotnull(column) for column in columns)


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def with_null_guard(column: str, string_expr: Column) -> Column:
    """Wrap ``string_expr``, derived from ``column`` and null only when it is, so the optimizer can infer this.

    Joins push a not-null filter on their keys down to the scan, which would otherwise evaluate the expression twice.
    """
    return F.when(F.isnotnull(column), F.coalesce(string_expr, F.lit("")))


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive ``expr`` that Spark would otherwise re-evaluate at each reference in a branch."""
    return F.get(F.transform(F.array(expr), func), 0)
