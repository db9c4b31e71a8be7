"""Reconcile published marts against the fact table to detect partial, stale or duplicate writes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import money_sum_or_zero
from tillhouse.marts import catalog
from tillhouse.marts.catalog import Mart
from tillhouse.operators.frames import alias_columns, union_all
from tillhouse.sinks.targets import Target

# Maps each revenue breakdown mart to its revenue column and the fact column that must be non-null to include a sale.
BREAKDOWNS: dict[Mart, tuple[str, str]] = {
    catalog.PRODUCT_QUALITY: ("total_revenue", "sale_id"),
    catalog.CATEGORY_REVENUE: ("category_revenue", "sale_id"),
    catalog.CUSTOMER_SALES: ("total_spent", "sale_id"),
    catalog.CUSTOMER_COUNTRIES: ("total_spent_by_country", "sale_id"),
    catalog.STORE_SALES: ("total_revenue", "sale_id"),
    catalog.STORE_GEO_DISTRIBUTION: ("total_revenue_by_location", "sale_id"),
    catalog.MONTHLY_TRENDS: ("monthly_revenue", "sale_date"),
    catalog.YEARLY_TRENDS: ("yearly_revenue", "sale_date"),
    catalog.SUPPLIER_SALES: ("total_revenue", "supplier_id"),
    catalog.SUPPLIER_COUNTRIES: ("total_revenue_by_country", "supplier_id"),
}


def reconcile_revenue(sales: DataFrame, target: Target, load_date: date) -> DataFrame:
    """Compare each mart's revenue in the target for the load date with the revenue of the facts it covers."""
    expected_totals, mart_dfs = [], []
    for mart, (revenue_column, required_column) in BREAKDOWNS.items():
        fact_revenue = money_sum_or_zero(
            F.when(F.isnotnull(required_column), F.col("total_price"))
        )
        expected_totals.append(
            F.struct(*alias_columns(mart=F.lit(mart.name), fact_revenue=fact_revenue))
        )
        mart_df = target.read(mart).filter(F.col(mart.date_column) == load_date)
        mart_dfs.append(
            mart_df.select(
                *alias_columns(mart=F.lit(mart.name), revenue=F.col(revenue_column))
            )
        )

    expected_df = sales.agg(F.array(*expected_totals).alias("marts")).select(
        F.inline("marts")
    )
    combined_df = expected_df.unionByName(union_all(mart_dfs), allowMissingColumns=True)
    totals = alias_columns(
        fact_revenue=money_sum_or_zero("fact_revenue"),
        mart_revenue=money_sum_or_zero("revenue"),
    )
    return (
        combined_df.groupBy("mart")
        .agg(*totals)
        .withColumn("passed", F.col("fact_revenue") == F.col("mart_revenue"))
    )
