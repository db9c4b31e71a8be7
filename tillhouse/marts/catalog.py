"""Mart definitions: name, schema, key, sort order and source rollup."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.marts import customers, outlets, products, suppliers, trends
from tillhouse.model import (
    CUSTOMERS,
    PETS,
    PRODUCTS,
    SALES,
    SELLERS,
    STORES,
    SUPPLIERS,
    Table,
)
from tillhouse.sinks.targets import TableLayout
from tillhouse.sources.stores import TableSource


@dataclass(frozen=True)
class Rollup:
    """A single-pass aggregation over warehouse tables, shared by related marts."""

    aggregate: Callable[..., DataFrame]
    inputs: tuple[Table, ...]

    def compute(self, warehouse: TableSource) -> DataFrame:
        return self.aggregate(*map(warehouse.read, self.inputs))


@dataclass(frozen=True, kw_only=True)
class Mart(TableLayout):
    """A reporting table built from a rollup, optionally transformed, and cast to the declared schema."""

    rollup: Rollup
    derive: Callable[[DataFrame], DataFrame] | None = None

    def from_rollup(self, rollup_df: DataFrame) -> DataFrame:
        return (self.derive(rollup_df) if self.derive else rollup_df).to(self.schema)

    def compute(self, warehouse: TableSource) -> DataFrame:
        return self.from_rollup(self.rollup.compute(warehouse))


PRODUCT_TOTALS = Rollup(products.product_totals, (SALES, PRODUCTS))
CUSTOMER_TOTALS = Rollup(customers.customer_totals, (SALES, CUSTOMERS))
MONTH_TOTALS = Rollup(trends.month_totals, (SALES,))
STORE_TOTALS = Rollup(outlets.store_totals, (SALES, STORES))
SUPPLIER_TOTALS = Rollup(suppliers.supplier_totals, (SALES, SUPPLIERS))

# Schemas shared by a mart and its top-N variants.
_PRODUCT_COLUMNS = (
    "product_id bigint, name string, category string, total_quantity bigint, total_revenue decimal(18,2), "
    "sales_count bigint, rating decimal(5,3), reviews bigint"
)
_QUALITY_COLUMNS = (
    "product_id bigint, name string, category string, rating decimal(18,1), reviews bigint, "
    "total_sold bigint, total_revenue decimal(18,2), sales_count bigint, avg_sale_price decimal(18,6)"
)
_CUSTOMER_COLUMNS = (
    "customer_id bigint, first_name string, last_name string, country string, total_spent decimal(18,2), "
    "purchase_count bigint, avg_order_value decimal(18,2)"
)
_STORE_COLUMNS = (
    "store_id bigint, name string, city string, country string, total_revenue decimal(18,2), "
    "total_orders bigint, unique_customers bigint, total_quantity_sold bigint, avg_order_value decimal(18,2)"
)
_SUPPLIER_COLUMNS = (
    "supplier_id bigint, name string, country string, contact string, total_revenue decimal(18,2), "
    "total_sales bigint, unique_products_sold bigint, total_quantity_sold bigint, "
    "avg_product_price decimal(18,6), min_product_price decimal(18,2), max_product_price decimal(18,2)"
)

PRODUCT_SALES = Mart(
    name="product_sales_mart",
    columns=_PRODUCT_COLUMNS,
    key=("product_id",),
    sort_by=("category", "product_id"),
    rollup=PRODUCT_TOTALS,
)
TOP_PRODUCTS = Mart(
    name="top_10_products",
    columns=_PRODUCT_COLUMNS,
    key=("product_id",),
    sort_by=("total_quantity", "product_id"),
    rollup=PRODUCT_TOTALS,
    derive=products.best_sellers,
)
CATEGORY_REVENUE = Mart(
    name="category_revenue_mart",
    columns="category string, category_revenue decimal(18,2), category_total_quantity bigint, "
    "products_count bigint",
    key=("category",),
    sort_by=("category",),
    rollup=PRODUCT_TOTALS,
    derive=products.by_category,
)
PRODUCT_RATINGS = Mart(
    name="product_ratings_mart",
    columns="product_id bigint, name string, category string, rating decimal(5,3), reviews bigint",
    key=("product_id",),
    sort_by=("category", "rating"),
    rollup=Rollup(products.ratings, (PRODUCTS,)),
)

CUSTOMER_SALES = Mart(
    name="customer_sales_mart",
    columns=_CUSTOMER_COLUMNS,
    key=("customer_id",),
    sort_by=("country", "customer_id"),
    rollup=CUSTOMER_TOTALS,
)
TOP_CUSTOMERS = Mart(
    name="top_10_customers",
    columns=_CUSTOMER_COLUMNS,
    key=("customer_id",),
    sort_by=("total_spent",),
    rollup=CUSTOMER_TOTALS,
    derive=customers.top_spenders,
)
CUSTOMER_COUNTRIES = Mart(
    name="customer_country_distribution",
    columns="country string, customer_count bigint, total_spent_by_country decimal(18,2)",
    key=("country",),
    sort_by=("country",),
    rollup=CUSTOMER_TOTALS,
    derive=customers.by_country,
)
PET_TYPE_SALES = Mart(
    name="pet_type_sales",
    columns="pet_type string, category string, sales_count bigint, customers bigint, revenue decimal(18,2)",
    key=("pet_type", "category"),
    sort_by=("pet_type", "category"),
    rollup=Rollup(customers.by_pet_type, (SALES, PETS, PRODUCTS)),
)

MONTHLY_TRENDS = Mart(
    name="monthly_trends_mart",
    columns="year int, month int, year_month string, monthly_revenue decimal(18,2), monthly_orders bigint, "
    "avg_order_size_monthly decimal(18,2)",
    key=("year", "month"),
    sort_by=("year_month",),
    rollup=MONTH_TOTALS,
    derive=trends.monthly,
)
YEARLY_TRENDS = Mart(
    name="yearly_trends_mart",
    columns="year int, yearly_revenue decimal(18,2), yearly_orders bigint, "
    "avg_order_size_yearly decimal(18,2)",
    key=("year",),
    sort_by=("year",),
    rollup=MONTH_TOTALS,
    derive=trends.yearly,
)
MONTHLY_COMPARISON = Mart(
    name="monthly_comparison_mart",
    columns="month int, avg_monthly_revenue decimal(18,2), avg_monthly_orders decimal(18,2)",
    key=("month",),
    sort_by=("month",),
    rollup=MONTH_TOTALS,
    derive=trends.seasons,
)

STORE_SALES = Mart(
    name="store_sales_mart",
    columns=_STORE_COLUMNS,
    key=("store_id",),
    sort_by=("country", "city"),
    rollup=STORE_TOTALS,
)
TOP_STORES = Mart(
    name="top_5_stores",
    columns=_STORE_COLUMNS,
    key=("store_id",),
    sort_by=("total_revenue",),
    rollup=STORE_TOTALS,
    derive=outlets.top_stores,
)
STORE_GEO_DISTRIBUTION = Mart(
    name="store_geo_distribution",
    columns="country string, city string, total_revenue_by_location decimal(18,2), store_count bigint, "
    "total_orders_by_location bigint, avg_order_value_by_location decimal(18,6)",
    key=("country", "city"),
    sort_by=("country", "city"),
    rollup=STORE_TOTALS,
    derive=outlets.by_place,
)
SELLER_SALES = Mart(
    name="seller_sales_mart",
    columns="seller_id bigint, first_name string, last_name string, country string, "
    "total_revenue decimal(18,2), total_orders bigint, unique_customers bigint, "
    "avg_order_value decimal(18,2)",
    key=("seller_id",),
    sort_by=("country", "seller_id"),
    rollup=Rollup(outlets.seller_totals, (SALES, SELLERS)),
)

SUPPLIER_SALES = Mart(
    name="supplier_sales_mart",
    columns=_SUPPLIER_COLUMNS,
    key=("supplier_id",),
    sort_by=("country", "supplier_id"),
    rollup=SUPPLIER_TOTALS,
)
TOP_SUPPLIERS = Mart(
    name="top_5_suppliers",
    columns=_SUPPLIER_COLUMNS,
    key=("supplier_id",),
    sort_by=("total_revenue",),
    rollup=SUPPLIER_TOTALS,
    derive=suppliers.top_suppliers,
)
SUPPLIER_COUNTRIES = Mart(
    name="supplier_country_distribution",
    columns="country string, total_revenue_by_country decimal(18,2), supplier_count bigint, "
    "total_sales_by_country bigint, avg_product_price_by_country decimal(18,10)",
    key=("country",),
    sort_by=("country",),
    rollup=SUPPLIER_TOTALS,
    derive=suppliers.by_country,
)

PRODUCT_QUALITY = Mart(
    name="product_quality_mart",
    columns=_QUALITY_COLUMNS,
    key=("product_id",),
    sort_by=("category", "rating"),
    rollup=PRODUCT_TOTALS,
    derive=products.quality,
)
HIGHEST_RATED = Mart(
    name="highest_rated_products",
    columns=_QUALITY_COLUMNS,
    key=("product_id",),
    sort_by=("rating",),
    rollup=PRODUCT_TOTALS,
    derive=products.highest_rated,
)
LOWEST_RATED = Mart(
    name="lowest_rated_products",
    columns=_QUALITY_COLUMNS,
    key=("product_id",),
    sort_by=("rating",),
    rollup=PRODUCT_TOTALS,
    derive=products.lowest_rated,
)
MOST_REVIEWED = Mart(
    name="most_reviewed_products",
    columns=_QUALITY_COLUMNS,
    key=("product_id",),
    sort_by=("reviews",),
    rollup=PRODUCT_TOTALS,
    derive=products.most_reviewed,
)
CORRELATIONS = Mart(
    name="correlation_analysis_mart",
    columns="corr_rating_sales double, corr_rating_revenue double, corr_rating_reviews double",
    key=("analysis_date",),
    date_column="analysis_date",
    rollup=PRODUCT_TOTALS,
    derive=products.rating_correlations,
)

# The marts included in a refresh by default.
PUBLISHED_MARTS = (
    TOP_PRODUCTS,
    CATEGORY_REVENUE,
    PRODUCT_RATINGS,
    CUSTOMER_SALES,
    TOP_CUSTOMERS,
    CUSTOMER_COUNTRIES,
    MONTHLY_TRENDS,
    YEARLY_TRENDS,
    MONTHLY_COMPARISON,
    STORE_SALES,
    TOP_STORES,
    STORE_GEO_DISTRIBUTION,
    SUPPLIER_SALES,
    TOP_SUPPLIERS,
    SUPPLIER_COUNTRIES,
    PRODUCT_QUALITY,
    HIGHEST_RATED,
    LOWEST_RATED,
    MOST_REVIEWED,
    CORRELATIONS,
)
MARTS = {
    mart.name: mart
    for mart in (*PUBLISHED_MARTS, PRODUCT_SALES, SELLER_SALES, PET_TYPE_SALES)
}
