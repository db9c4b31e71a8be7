"""Let bindings for intermediate values within a column expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it.

    A projection containing a lambda is also compiled into many small methods. Fused into a single method, the
    conversions for fifty fields would be too large for the JVM to JIT-compile.
    """
    return F.get(F.transform(F.array(value), body), 0)
