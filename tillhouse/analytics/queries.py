"""Query entry points that run the estimates and models on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.estimates import (
    estimate_customer_reach,
    monthly_order_quantiles,
)
from tillhouse.analytics.forecast import forecast_store_revenue
from tillhouse.analytics.identity import resolve_identities
from tillhouse.analytics.regression import fit_units_sold
from tillhouse.analytics.segments import segment_customers
from tillhouse.folders import ScratchSpace, materialize, new_work_folder
from tillhouse.marts.catalog import PRODUCT_TOTALS
from tillhouse.model import CUSTOMERS, SALES, STORES
from tillhouse.sources.stores import ParquetStore


def store_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer counts per store, per country and overall."""
    warehouse = ParquetStore(spark, data_dir)
    return estimate_customer_reach(warehouse.read(SALES), warehouse.read(STORES))


def order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order values per month."""
    return monthly_order_quantiles(ParquetStore(spark, data_dir).read(SALES))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer row's identity group (likely one person or household) and the group's total spend."""
    warehouse = ParquetStore(spark, data_dir)
    with ScratchSpace(spark) as scratch:
        groups_df = resolve_identities(
            warehouse.read(CUSTOMERS), warehouse.read(SALES), scratch
        )
        return materialize(groups_df, new_work_folder(spark, "identity-groups"))


def rating_sales_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of units sold on product rating and review count for each category."""
    return fit_units_sold(PRODUCT_TOTALS.compute(ParquetStore(spark, data_dir)))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers with at least one purchase into five segments by purchase count and spend."""
    with ScratchSpace(spark) as scratch:
        segments_df = segment_customers(
            ParquetStore(spark, data_dir).read(SALES), scratch
        )
        return materialize(segments_df, new_work_folder(spark, "segments"))


def store_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each store's monthly revenue for the next twelve months."""
    with ScratchSpace(spark) as scratch:
        forecast_df = forecast_store_revenue(
            ParquetStore(spark, data_dir).read(SALES), scratch
        )
        return materialize(forecast_df, new_work_folder(spark, "forecast"))
