"""Parse JSON messages into typed sale fields. All transformations are row-wise and support streaming."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import json_text
from tillhouse.functions.keys import is_complete
from tillhouse.model import FIELDS, SALE_COLUMNS, STREAM_KEY_FIELDS
from tillhouse.operators.frames import (
    with_columns_evaluated_once,
    with_struct_evaluated_once,
)

# Fields that a message may omit and still pass strict validation.
OPTIONAL_FIELDS = (
    "id",
    "customer_postal_code",
    "seller_postal_code",
    "sale_customer_id",
    "sale_seller_id",
    "sale_product_id",
    "sale_quantity",
    "sale_total_price",
    "store_state",
)

FACT_KEY_FIELDS = (*STREAM_KEY_FIELDS, "sale_date")


def parse_fields(
    messages_df: DataFrame, names: Sequence[str] = SALE_COLUMNS
) -> DataFrame:
    """Add ``fault`` (null for a well-formed message), the named fields, and their raw ``texts`` in the same order.

    Parsing is permissive: missing or invalid fields become null. Request only the fields a job needs
    to avoid casting the rest.
    """
    parsed_struct, field_exprs = _build_field_parsers(tuple(names))
    return with_struct_evaluated_once(messages_df, parsed_struct).withColumns(
        field_exprs
    )


@cache
def _build_field_parsers(names: tuple[str, ...]) -> tuple[Column, dict[str, Column]]:
    """Build the parsing expressions. They are large, so they are cached rather than rebuilt for each micro-batch."""
    fields = [FIELDS[name] for name in names]
    raw_values = F.col("texts")
    field_exprs = {
        field.name: json_text.cast_json_value(raw_values[i], field)
        for i, field in enumerate(fields)
    }
    return json_text.parse_json_object(F.col("payload"), fields), field_exprs


def mark_rejected(
    parsed_df: DataFrame, reason: str, failed_fields: Column
) -> DataFrame:
    """Set ``fault`` on otherwise well-formed messages whose ``failed_fields`` array is not empty."""
    error = F.when(
        F.size(failed_fields) > 0,
        F.concat(F.lit(f"{reason}: "), F.array_join(failed_fields, ", ")),
    )
    # Block predicate pushdown: inlining this many field expressions into a filter would take hours to optimize.
    validated_df = with_columns_evaluated_once(
        parsed_df, _fault=F.coalesce("fault", error)
    )
    return validated_df.drop("fault").withColumnRenamed("_fault", "fault")


def filter_well_formed(parsed_df: DataFrame) -> DataFrame:
    """Return the well-formed sales from the output of ``parse_fields``."""
    return parsed_df.filter(F.col("fault").isNull()).drop("fault")


def parse_sales(
    messages_df: DataFrame, names: Sequence[str] = SALE_COLUMNS
) -> DataFrame:
    """Return ``seq`` and the named fields of every well-formed message."""
    return filter_well_formed(parse_fields(messages_df, names)).select("seq", *names)


def dead_letters(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed messages from the output of ``parse_fields``, with their payload and rejection reason."""
    return parsed_df.filter(F.col("fault").isNotNull()).select(
        "seq", "payload", F.col("fault").alias("reason")
    )


def is_loadable() -> Column:
    """Return a predicate for sales that have every key field required by the streaming fact table."""
    return is_complete(FACT_KEY_FIELDS)


def invalid_fields() -> Column:
    """Return the required fields that are null or are integers with a decimal point, in ``SALE_COLUMNS`` order.

    Expects messages for which ``parse_fields`` has parsed all of ``SALE_COLUMNS``.
    """

    def is_invalid(name: str) -> Column:
        if not FIELDS[name].is_integer:
            return F.isnull(name)
        return F.isnull(name) | F.get("texts", SALE_COLUMNS.index(name)).contains(".")

    required_fields = [name for name in SALE_COLUMNS if name not in OPTIONAL_FIELDS]
    return F.array_compact(
        F.array(*[F.when(is_invalid(name), name) for name in required_fields])
    )
