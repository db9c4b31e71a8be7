"""Predefined queries that build and deliver marts from a directory of Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.folders import new_work_folder
from tillhouse.functions.measures import total
from tillhouse.marts import catalog
from tillhouse.marts.delivery import refresh_customers, refresh_marts
from tillhouse.model import CUSTOMERS, SALES
from tillhouse.operators.frames import create_small_dataframe, union_all
from tillhouse.sinks.targets import HistoryTarget, KeyedTarget
from tillhouse.sources.stores import ParquetStore


def product_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold, revenue, sales count, rating and review count for each product with sales."""
    return catalog.PRODUCT_SALES.compute(ParquetStore(spark, data_dir))


def top_10_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by units sold, breaking ties by lowest id."""
    return catalog.TOP_PRODUCTS.compute(ParquetStore(spark, data_dir))


def category_revenue_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, units and number of products sold by category. Unknown products have a null category."""
    return catalog.CATEGORY_REVENUE.compute(ParquetStore(spark, data_dir))


def product_ratings_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating and review count of every product, with nulls replaced by 0."""
    return catalog.PRODUCT_RATINGS.compute(ParquetStore(spark, data_dir))


def product_quality_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating, review count, units sold, revenue and average unit price for each product with sales."""
    return catalog.PRODUCT_QUALITY.compute(ParquetStore(spark, data_dir))


def highest_rated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 highest-rated products with sales and at least 10 reviews."""
    return catalog.HIGHEST_RATED.compute(ParquetStore(spark, data_dir))


def lowest_rated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 lowest-rated products with sales and at least one review."""
    return catalog.LOWEST_RATED.compute(ParquetStore(spark, data_dir))


def most_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most-reviewed products with sales."""
    return catalog.MOST_REVIEWED.compute(ParquetStore(spark, data_dir))


def correlation_analysis_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate rating with units sold, revenue and review count across products with sales and reviews."""
    return catalog.CORRELATIONS.compute(ParquetStore(spark, data_dir))


def customer_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend, purchase count and average order value for each customer with purchases."""
    return catalog.CUSTOMER_SALES.compute(ParquetStore(spark, data_dir))


def top_10_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 customers by total spend, breaking ties by lowest id."""
    return catalog.TOP_CUSTOMERS.compute(ParquetStore(spark, data_dir))


def customer_country_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchasing customer count and total spend by country, highest spend first."""
    return catalog.CUSTOMER_COUNTRIES.compute(ParquetStore(spark, data_dir))


def pet_type_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales count, customer count and revenue by customer pet type and product category."""
    return catalog.PET_TYPE_SALES.compute(ParquetStore(spark, data_dir))


def monthly_trends_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, order count and average order size by month, in chronological order."""
    return catalog.MONTHLY_TRENDS.compute(ParquetStore(spark, data_dir))


def yearly_trends_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, order count and average order size by year, in chronological order."""
    return catalog.YEARLY_TRENDS.compute(ParquetStore(spark, data_dir))


def monthly_comparison_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and order count by calendar month, averaged across years to show seasonality."""
    return catalog.MONTHLY_COMPARISON.compute(ParquetStore(spark, data_dir))


def store_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, order count, distinct customers, units sold and average order value by store."""
    return catalog.STORE_SALES.compute(ParquetStore(spark, data_dir))


def top_5_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 stores by revenue, breaking ties by lowest id."""
    return catalog.TOP_STORES.compute(ParquetStore(spark, data_dir))


def store_geo_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store count, order count and revenue by country and city, highest revenue first."""
    return catalog.STORE_GEO_DISTRIBUTION.compute(ParquetStore(spark, data_dir))


def seller_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, order count, distinct customers and average order value by seller."""
    return catalog.SELLER_SALES.compute(ParquetStore(spark, data_dir))


def supplier_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, sales count, distinct products and unit price range by supplier."""
    return catalog.SUPPLIER_SALES.compute(ParquetStore(spark, data_dir))


def top_5_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 suppliers by revenue, breaking ties by lowest id."""
    return catalog.TOP_SUPPLIERS.compute(ParquetStore(spark, data_dir))


def supplier_country_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return supplier count, sales count and revenue by supplier country, highest revenue first."""
    return catalog.SUPPLIER_COUNTRIES.compute(ParquetStore(spark, data_dir))


def mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the twenty published marts to two new targets and return the row counts read back from each.

    A failed delivery is logged and reported with a row count of 0.
    """
    targets = {
        name: HistoryTarget(spark, new_work_folder(spark, name))
        for name in ("primary", "secondary")
    }
    deliveries = refresh_marts(ParquetStore(spark, data_dir), targets)
    zero_counts = [(delivery.mart, delivery.target, 0) for delivery in deliveries]
    count_dfs = [
        create_small_dataframe(
            spark, zero_counts, "mart string, target string, row_count bigint"
        )
    ]
    for name in {delivery.target for delivery in deliveries if delivery.succeeded}:
        count_dfs.append(
            targets[name]
            .row_counts()
            .withColumnRenamed("name", "mart")
            .withColumn("target", F.lit(name))
        )
    return (
        union_all(count_dfs)
        .groupBy("mart", "target")
        .agg(total("row_count").alias("row_count"))
    )


def mart_history_append(
    spark: SparkSession,
    data_dir: str,
    load_dates: Sequence[date] = (
        date(2025, 1, 15),
        date(2025, 1, 31),
        date(2025, 2, 1),
    ),
    load_month: int = 202501,
) -> DataFrame:
    """Append a product ratings snapshot for each load date and return the rows for ``load_month``."""
    mart = catalog.PRODUCT_RATINGS
    target = HistoryTarget(spark, new_work_folder(spark, "history"))
    snapshot_df = mart.compute(ParquetStore(spark, data_dir))
    for load_date in load_dates:
        target.write(mart, mart.stamp(snapshot_df, load_date))
    month_df = target.read(mart).filter(F.col("load_month") == load_month)
    return month_df.select(mart.date_column, "load_month", *snapshot_df.columns)


def mart_upsert(
    spark: SparkSession,
    data_dir: str,
    first_run: date = date(2023, 7, 1),
    second_run: date = date(2024, 1, 1),
) -> DataFrame:
    """Load the customer mart from sales before ``first_run``, then upsert customers with newer or undated sales."""
    warehouse = ParquetStore(spark, data_dir)
    target = KeyedTarget(spark, new_work_folder(spark, "keyed"))
    sales_df = warehouse.read(SALES)
    customers_df = warehouse.read(CUSTOMERS)
    initial_sales_df = sales_df.filter(F.col("sale_date") < first_run)
    new_sales_df = sales_df.filter(
        (F.col("sale_date") >= first_run) | F.col("sale_date").isNull()
    )
    refresh_customers(
        initial_sales_df, initial_sales_df, customers_df, target, first_run
    )
    refresh_customers(sales_df, new_sales_df, customers_df, target, second_run)
    return target.read(catalog.CUSTOMER_SALES)
