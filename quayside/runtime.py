"""Execution utilities for task sizing, result caching and concurrent Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

BLOCK_ROWS_SETTING = "spark.quayside.blockRows"
DEFAULT_BLOCK_ROWS = 250_000

_result_cache: ContextVar[dict[Hashable, Future] | None] = ContextVar(
    "shared_results", default=None
)


def block_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))


@contextmanager
def sharing_results() -> Iterator[None]:
    """Cache ``get_or_compute`` results so that reports run in this context can reuse them.

    Input tables must not change while the context is active.
    """
    token = _result_cache.set({})
    try:
        yield
    finally:
        _result_cache.reset(token)


def get_or_compute(
    key: Hashable, compute: Callable[[], Any], keep: Callable | None = None
) -> Any:
    """Return the result of ``compute``, memoized by ``key`` within ``sharing_results``.

    ``keep`` is applied to the result only when it is cached, for example to materialize it.
    """
    cache, future = _result_cache.get(), Future()
    if cache is None:
        return compute()
    if cache.setdefault(key, future) is future:
        try:
            future.set_result(keep(compute()) if keep else compute())
        except BaseException as exc:
            future.set_exception(exc)
    return cache[key].result()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` while several actions read it. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def map_concurrently(
    spark: SparkSession, action: Callable[[Any], Any], items: Iterable
) -> list:
    """Submit independent Spark actions concurrently so that short ones can use idle executors.

    Results follow the order of ``items``. Actions inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run zero-argument actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
