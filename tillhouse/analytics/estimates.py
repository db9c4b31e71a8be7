"""Non-additive metrics that can't be rolled up from the marts, approximated with fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_number, year_month
from tillhouse.functions.measures import coalesce_unknown, total
from tillhouse.functions.sketches import (
    distinct_sketch,
    sketch_merge_salt,
    estimate_distinct_count,
    merge_sketches,
)
from tillhouse.operators.frames import create_small_dataframe, alias_columns

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The maximum rank error is the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 10_000


def estimate_customer_reach(sales_df: DataFrame, stores_df: DataFrame) -> DataFrame:
    """Return order counts and approximate distinct customer counts per store, per country and overall.

    One sketch per store is built from the fact table; higher rollup levels merge those sketches.
    """
    store_sketches_df = (
        sales_df.select("store_id", "customer_id")
        .groupBy("store_id", sketch_merge_salt())
        .agg(
            *alias_columns(
                orders=F.count("*"), customers=distinct_sketch("customer_id")
            )
        )
        .groupBy("store_id")
        .agg(
            *alias_columns(
                orders=F.sum("orders"), customers=merge_sketches("customers")
            )
        )
        .join(stores_df.select("store_id", "country"), "store_id", "left")
        .withColumn("country", coalesce_unknown("country"))
    )
    level = F.lit(["store", "country", "all"])[
        F.grouping("country") + F.grouping("store_id")
    ]
    measures = alias_columns(
        level=level,
        total_orders=F.sum("orders"),
        unique_customers=estimate_distinct_count("customers"),
    )
    rollup_df = store_sketches_df.rollup("country", "store_id").agg(*measures)

    # A rollup over empty input has no grand total row, so add a placeholder.
    grand_total_df = create_small_dataframe(
        sales_df.sparkSession, [("all",)], "level string"
    )
    return (
        rollup_df.unionByName(grand_total_df, allowMissingColumns=True)
        .groupBy("level", "country", "store_id")
        .agg(
            *alias_columns(
                total_orders=total("total_orders"),
                unique_customers=total("unique_customers"),
            )
        )
    )


def monthly_order_quantiles(sales_df: DataFrame) -> DataFrame:
    """Return approximate p50, p90 and p99 order values per month. Each is an observed price, not interpolated."""
    quantiles = F.percentile_approx(
        "total_price", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    monthly_df = (
        sales_df.dropna(subset=["sale_date", "total_price"])
        .groupBy(month_number("sale_date").alias("month"))
        .agg(*alias_columns(priced_orders=F.count("*"), quantiles=quantiles))
    )
    quantile_columns = [
        F.col("quantiles")[index].alias(name) for index, name in enumerate(_QUANTILES)
    ]
    return monthly_df.select(
        year_month(F.col("month")).alias("year_month"),
        "priced_orders",
        *quantile_columns,
    )
