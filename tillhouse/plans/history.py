"""Rebuild the SCD Type 2 history of each customer, seller, product and store from the message log.

A version starts at a key's first message and whenever an attribute differs from the key's previous message. One
key may account for a third of all messages, so the topic is range-partitioned by ``seq``. Versions are detected
within each range, then merged across ranges using one summary row per key and range.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.actions import run_concurrently
from tillhouse.folders import ScratchSpace
from tillhouse.functions.keys import is_complete
from tillhouse.functions.measures import MONEY, money_sum_or_zero
from tillhouse.model import (
    BIGINT,
    SALE_COLUMNS,
    STREAM_KEYED_DIMENSIONS,
    TEXT,
    Dimension,
    Table,
    sale_types,
    schema_of,
)
from tillhouse.operators.frames import alias_columns
from tillhouse.operators.messages import parse_sales
from tillhouse.operators.sizes import get_shuffle_partitions
from tillhouse.sources.stores import Store

VERSION_COLUMNS = {
    **dict.fromkeys(
        ("first_seq", "version_no", "valid_from_seq", "valid_to_seq"), BIGINT
    ),
    "changed": TEXT,
    "messages": BIGINT,
    "revenue": MONEY,
}
_FIELDS = {
    dim: [name for name in SALE_COLUMNS if name in dim.staged(dim.attributes)]
    for dim in STREAM_KEYED_DIMENSIONS
}
HISTORIES = {
    dim: Table(
        f"{dim.entity}_history",
        schema_of(**sale_types(fields), **VERSION_COLUMNS),
        "valid_from_seq",
    )
    for dim, fields in _FIELDS.items()
}


def write_histories(messages_df: DataFrame, store: Store) -> None:
    """Write a table per dimension with each version's attributes, validity, changed fields, message count and revenue.

    A version is valid from ``valid_from_seq`` until ``valid_to_seq``, which is null for the current version.
    """
    spark = messages_df.sparkSession
    fields = [name for dim_fields in _FIELDS.values() for name in dim_fields]
    partitioned_df = messages_df.select("seq", "payload").repartitionByRange(
        get_shuffle_partitions(spark), "seq"
    )
    with ScratchSpace(spark) as scratch:
        sales_df = parse_sales(
            partitioned_df, [*fields, "sale_total_price"]
        ).withColumn("range", F.spark_partition_id())
        sales_df = scratch.table(sales_df)

        def write_history(dim: Dimension) -> None:
            versions_df = _build_versions(
                scratch.table(_runs(sales_df, dim)), _FIELDS[dim]
            )
            store.create(HISTORIES[dim], versions_df.to(HISTORIES[dim].schema))

        run_concurrently(
            spark, [partial(write_history, dim) for dim in STREAM_KEYED_DIMENSIONS]
        )


def _runs(sales_df: DataFrame, dim: Dimension) -> DataFrame:
    """Group consecutive messages with equal ``attributes`` into runs, numbered from 1 within each key and range."""
    key = dim.staged(dim.stream_key)
    range_window = Window.partitionBy("key", "range").orderBy("seq")
    keyed_df = sales_df.filter(is_complete(key)).withColumns(
        {"key": F.struct(*key), "attributes": F.struct(*_FIELDS[dim])}
    )
    keyed_df = keyed_df.withColumn("previous", F.lag("attributes").over(range_window))
    runs_df = keyed_df.withColumn(
        "run",
        F.count_if(~F.col("attributes").eqNullSafe(F.col("previous"))).over(
            range_window
        ),
    )
    return runs_df.groupBy("key", "range", "run").agg(
        *alias_columns(
            seq=F.min("seq"),
            attributes=F.first("attributes"),
            previous=F.min_by("previous", "seq"),
        ),
        *alias_columns(
            messages=F.count("*"), revenue=money_sum_or_zero("sale_total_price")
        ),
    )


def _build_versions(runs_df: DataFrame, fields: list[str]) -> DataFrame:
    boundary_aggs = alias_columns(
        first=F.min_by("attributes", "seq"), last=F.max_by("attributes", "seq")
    )
    ranges_df = runs_df.groupBy("key", "range").agg(
        *boundary_aggs, *alias_columns(seq=F.min("seq"), runs=F.count("*"))
    )
    key_window = Window.partitionBy("key").orderBy("range")
    ranges_df = ranges_df.withColumns(
        {
            "first_seq": F.min("seq").over(key_window),
            "entered_with": F.lag("last").over(key_window),
        }
    )
    new_version_count = F.col("runs") - F.col("first").eqNullSafe(
        F.col("entered_with")
    ).cast("int")
    ranges_df = ranges_df.withColumn(
        "shift", F.sum(new_version_count).over(key_window) - F.col("runs")
    ).drop("seq")

    previous_attrs = F.coalesce("previous", "entered_with")
    current_attrs = F.col("attributes")
    field_diffs = [
        F.when(~current_attrs[name].eqNullSafe(previous_attrs[name]), name)
        for name in fields
    ]
    changed_fields = F.when(previous_attrs.isNotNull(), F.concat_ws(",", *field_diffs))
    numbered_df = runs_df.join(ranges_df, ["key", "range"]).withColumn(
        "version_no", F.col("run") + F.col("shift")
    )
    versions_df = numbered_df.groupBy("first_seq", "version_no").agg(
        *alias_columns(
            valid_from_seq=F.min("seq"),
            attributes=F.first("attributes"),
            changed=F.min_by(changed_fields, "seq"),
        ),
        *alias_columns(
            messages=F.sum("messages"), revenue=money_sum_or_zero("revenue")
        ),
    )
    next_versions_df = versions_df.selectExpr(
        "first_seq", "version_no - 1 AS version_no", "valid_from_seq AS valid_to_seq"
    )
    return versions_df.join(
        next_versions_df, ["first_seq", "version_no"], "left"
    ).select("attributes.*", *VERSION_COLUMNS)
