"""Column expressions for composite keys."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_complete(key_cols: Iterable[Column | str]) -> Column:
    """Return whether all key columns are non-null. A key containing a null never matches or conflicts with another."""
    return reduce(operator.and_, map(F.isnotnull, key_cols))


def hash_key(key_cols: Iterable[str]) -> Column:
    """Return the SHA-256 hash of a key, deterministic across loads and engines.

    Each value is encoded as ``length:text`` and null as ``-``, so distinct keys have distinct encodings.
    """
    values = [F.col(name).cast("string") for name in key_cols]
    encoded_values = [
        F.coalesce(F.concat(F.length(value), F.lit(":"), value), F.lit("-"))
        for value in values
    ]
    return F.sha2(F.concat_ws("|", *encoded_values), 256)
