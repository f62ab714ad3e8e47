"""Helpers for column expressions, and for keeping a caller's columns apart from working ones."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, transform

_PASSTHROUGH_PREFIX = "carried:"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with `value` computed once, even if `body` uses it for each of many items."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_column_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column through a generator, so that no filter or projection gets a copy of `value`."""
    return rows.withColumn(name, explode(array(value)))


def stash_columns(rows: DataFrame, **working: Column) -> DataFrame:
    """The `working` columns, and all of the caller's under names that cannot clash with them."""
    own = (_quoted_col(name).alias(_PASSTHROUGH_PREFIX + name) for name in rows.columns)
    return rows.select(*own, *(value.alias(name) for name, value in working.items()))


def restore_columns(carried: DataFrame, **results: Column) -> DataFrame:
    """Undo `carrying`, and add `results`. Each takes the place of any column of its name."""
    added = {name: value.alias(name) for name, value in results.items()}
    names = (
        name.removeprefix(_PASSTHROUGH_PREFIX)
        for name in carried.columns
        if name.startswith(_PASSTHROUGH_PREFIX)
    )
    kept = [
        added.pop(name.lower(), _quoted_col(_PASSTHROUGH_PREFIX + name).alias(name))
        for name in names
    ]
    return carried.select(*kept, *added.values())


def _quoted_col(name: str) -> Column:
    return col(f"`{name.replace('`', '``')}`")
