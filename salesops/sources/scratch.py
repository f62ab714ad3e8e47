"""Intermediate tables materialized in the cluster's shared checkpoint directory.

Materializing a DataFrame truncates its lineage, and the result survives executor loss. It also
gives the optimizer accurate size statistics, so later joins broadcast only tables that are small.
"""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salesops.sources.files import SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_materializations: ContextVar[list[DataFrame]] = ContextVar("made_in_block")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory in local mode only."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


@cache
def _get_session_dir(spark: SparkSession, parent: str) -> str:
    session_dir = f"{parent}/salesops-{uuid4().hex}"
    SharedPath(spark, session_dir).create_temporary_folder()
    return session_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path that is cleaned up when the application exits."""
    return f"{_get_session_dir(spark, get_checkpoint_dir(spark))}/{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write `df` to scratch storage and return a DataFrame that reads it back."""
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    _scoped_materializations.get([]).append(materialized_df)
    return materialized_df


def materialize_with_metrics(
    df: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and compute the named SQL aggregates in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(F.expr(f"{expr} AS {name}") for name, expr in metrics.items())
    )
    return materialize(observed_df), observation.get


def discard(*dfs: DataFrame) -> None:
    """Delete the files behind DataFrames returned by `materialize`. Do not read them afterwards."""
    for df in dfs:
        SharedPath(df.sparkSession, _materialized_paths.pop(df)).remove_folder()


@contextmanager
def discarded_afterwards() -> Iterator[None]:
    """Discard the block's materialized tables on exit, so long-running processes don't leak them."""
    materialized_dfs: list[DataFrame] = []
    token = _scoped_materializations.set(materialized_dfs)
    try:
        yield
    finally:
        _scoped_materializations.reset(token)
        discard(*(df for df in materialized_dfs if df in _materialized_paths))


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Delete each query's shuffle files when it finishes instead of at garbage collection.

    A chain of materializations then needs local disk for only one step's shuffle files at a time.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def stored_alone(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame operator to materialize its result and discard its intermediates."""

    @wraps(operator)
    def wrapper(df: DataFrame, /, *args: Any, **kwargs: Any) -> DataFrame:
        with shuffles_released(df.sparkSession), discarded_afterwards():
            materialize(operator(df, *args, **kwargs))
            result = _scoped_materializations.get().pop()
        _scoped_materializations.get([]).append(result)
        return result

    return wrapper
