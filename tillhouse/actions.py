"""Helpers for running Spark actions concurrently and retrying failed writes."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

Result = TypeVar("Result")

WRITE_RETRIES = 5
FIRST_PAUSE_SECONDS = 0.2


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], at_once: int = 8
) -> list[Result]:
    """Run independent actions concurrently so that small tables don't leave the cluster idle.

    Results are returned in input order. Exceptions are raised only after all actions have finished. The
    threads inherit the caller's job group, so stopping a stream also cancels its writes.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def with_retries(
    write: Callable[[], Result], after: type[Exception] = Exception
) -> Result:
    """Run an idempotent write, retrying up to five times with exponential backoff."""
    for attempt in range(WRITE_RETRIES):
        try:
            return write()
        except after as error:
            log.warning(
                "Write failed, retry %d of %d follows: %s",
                attempt + 1,
                WRITE_RETRIES,
                format_error(error),
            )
            time.sleep(FIRST_PAUSE_SECONDS * 2**attempt)
    return write()


def format_error(error: Exception) -> str:
    """Format an exception's type and message on one line, without the JVM stack trace."""
    message = str(error).split("\n\tat ")[0]
    return f"{type(error).__name__}: {' '.join(message.split())}"
