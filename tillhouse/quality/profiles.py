"""Data profiling for the staging table: overall counts and four grouped reports."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.actions import run_concurrently
from tillhouse.functions.keys import is_complete
from tillhouse.functions.measures import float_mean, money_sum, total
from tillhouse.functions.sketches import (
    distinct_sketch,
    sketch_merge_salt,
    estimate_distinct_count,
)
from tillhouse.operators.frames import alias_columns
from tillhouse.sinks.targets import TableLayout, Target

# Maps each distinct count in the overview to the column that identifies the entity.
_ENTITIES = {
    "unique_customers": "sale_customer_id",
    "unique_sellers": "sale_seller_id",
    "unique_products": "sale_product_id",
    "unique_stores": "store_name",
    "unique_suppliers": "supplier_name",
}


def overview(staged: DataFrame) -> DataFrame:
    """Return one row with counts of records, distinct entities and records missing a customer or product."""
    return staged.agg(
        *alias_columns(
            total_records=F.count("*"),
            **{name: F.count_distinct(column) for name, column in _ENTITIES.items()},
            null_customer_count=F.count_if(
                ~is_complete(["customer_first_name", "customer_email"])
            ),
            null_product_count=F.count_if(
                ~is_complete(["product_name", "product_category"])
            ),
        )
    )


def estimated_overview(staged: DataFrame) -> DataFrame:
    """Estimate the distinct counts in ``overview`` with about 1% error, shuffling only five sketches per task."""
    sketches = {name: distinct_sketch(column) for name, column in _ENTITIES.items()}
    grouped = (
        staged.select(*_ENTITIES.values())
        .groupBy(sketch_merge_salt())
        .agg(*alias_columns(rows=F.count("*"), **sketches))
    )
    return grouped.agg(
        *alias_columns(
            total_records=total("rows"),
            **{name: estimate_distinct_count(name) for name in sketches},
        )
    )


def customers_by_country(staged: DataFrame) -> DataFrame:
    measures = alias_columns(
        customer_count=F.count("*"),
        avg_age=float_mean("customer_age"),
        pet_types_count=F.count_distinct("customer_pet_type"),
    )
    return (
        staged.groupBy("customer_country")
        .agg(*measures)
        .orderBy(F.desc("customer_count"))
    )


def products_by_category(staged: DataFrame) -> DataFrame:
    measures = alias_columns(
        product_count=F.count("*"),
        avg_price=float_mean("product_price"),
        min_price=F.min("product_price"),
        max_price=F.max("product_price"),
        avg_rating=float_mean("product_rating"),
    )
    return (
        staged.groupBy("product_category")
        .agg(*measures)
        .orderBy(F.desc("product_count"))
    )


def sales_by_country(staged: DataFrame) -> DataFrame:
    """Aggregate sales by store country. Countries with null revenue sort first so they are easy to spot."""
    measures = alias_columns(
        total_revenue=money_sum("sale_total_price"),
        avg_sale_amount=float_mean("sale_total_price"),
        total_sales=F.count("*"),
    )
    return (
        staged.groupBy("store_country")
        .agg(*measures)
        .orderBy(F.desc_nulls_first("total_revenue"))
    )


def suppliers_by_country(staged: DataFrame) -> DataFrame:
    measures = alias_columns(
        supplier_count=F.count_distinct("supplier_name"),
        categories_covered=F.count_distinct("product_category"),
    )
    return (
        staged.groupBy("supplier_country")
        .agg(*measures)
        .orderBy(F.desc("supplier_count"))
    )


OVERVIEW = TableLayout(
    name="profile_overview",
    columns="total_records bigint, unique_customers bigint, unique_sellers bigint, unique_products bigint, "
    "unique_stores bigint, unique_suppliers bigint, null_customer_count bigint, null_product_count bigint",
    key=("created_date",),
)
CUSTOMER_REPORT = TableLayout(
    name="profile_customers",
    columns="customer_country string, customer_count bigint, avg_age double, pet_types_count bigint",
    key=("customer_country",),
)
PRODUCT_REPORT = TableLayout(
    name="profile_products",
    columns="product_category string, product_count bigint, avg_price double, min_price decimal(10,2), "
    "max_price decimal(10,2), avg_rating double",
    key=("product_category",),
)
SALES_REPORT = TableLayout(
    name="profile_sales",
    columns="store_country string, total_revenue decimal(18,2), avg_sale_amount double, total_sales bigint",
    key=("store_country",),
)
SUPPLIER_REPORT = TableLayout(
    name="profile_suppliers",
    columns="supplier_country string, supplier_count bigint, categories_covered bigint",
    key=("supplier_country",),
)
REPORTS: dict[TableLayout, Callable[[DataFrame], DataFrame]] = {
    OVERVIEW: overview,
    CUSTOMER_REPORT: customers_by_country,
    PRODUCT_REPORT: products_by_category,
    SALES_REPORT: sales_by_country,
    SUPPLIER_REPORT: suppliers_by_country,
}


def write_profile_reports(
    staged: DataFrame, target: Target, load_date: date | None = None
) -> None:
    """Write the overview and the four reports to a target. Each reads only the columns it needs."""

    def write_report(layout: TableLayout) -> None:
        target.write(layout, layout.stamp(REPORTS[layout](staged), load_date))

    run_concurrently(
        staged.sparkSession, [partial(write_report, layout) for layout in REPORTS]
    )
