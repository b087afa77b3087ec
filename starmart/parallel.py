"""Submit independent Spark jobs concurrently so that executors do not idle between them."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so small tables do not queue behind large ones.

    Jobs inherit the caller's job group and scheduler pool. All actions finish before the first
    error is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [_submit(pool, spark, action, item) for item in items]
    return [future.result() for future in futures]


def prefetch(
    spark: SparkSession,
    prepare: Callable[[Item], Result],
    items: Iterable[Item],
    lookahead: int = 3,
) -> Iterator[tuple[Item, Future[Result]]]:
    """Yield `(item, future)` pairs in order while preparing the next `lookahead` items.

    File drops must be applied sequentially, but can be read and validated independently. An error
    from `prepare` is raised only when that item's result is requested.
    """
    with ThreadPoolExecutor(lookahead + 1) as pool:
        pending = deque()
        for item in items:
            pending.append((item, _submit(pool, spark, prepare, item)))
            if len(pending) > lookahead:
                yield pending.popleft()
        yield from pending


def _submit(
    pool: ThreadPoolExecutor,
    spark: SparkSession,
    action: Callable[[Item], Result],
    item: Item,
) -> Future[Result]:
    """Submit `action` with the caller's Spark local properties and scratch scope."""
    return pool.submit(
        copy_context().run, inheritable_thread_target(spark)(action), item
    )
