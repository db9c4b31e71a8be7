"""Query entry points that run the batch loads against a directory of Parquet tables.

The input directory is never modified. Jobs write their output to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.folders import ScratchSpace, materialize, new_work_folder
from tillhouse.functions.measures import money_sum
from tillhouse.marts.catalog import CATEGORY_REVENUE
from tillhouse.marts.delivery import check_deliveries
from tillhouse.model import (
    CUSTOMERS,
    FACT_DIMENSIONS,
    MESSAGES,
    PETS,
    PRODUCTS,
    SALES,
    SELLERS,
    STAGING,
    STORES,
    STREAM_KEYED_DIMENSIONS,
    SUPPLIERS,
    Dimension,
)
from tillhouse.operators.dimensions import (
    build_match_key_lookup,
    hash_keys,
    insert_new_rows,
    resolve_pet_owners,
    count_variants,
)
from tillhouse.operators.frames import alias_columns, union_all
from tillhouse.operators.numbering import get_max_id, assign_dense_ids
from tillhouse.plans.backfill import backfill, describe_backfill
from tillhouse.plans.history import HISTORIES, VERSION_COLUMNS, write_histories
from tillhouse.plans.incremental import load_delivery
from tillhouse.plans.repair import REPAIRS, repair_warehouse
from tillhouse.plans.star_load import load_star, load_star_and_marts
from tillhouse.sinks.targets import HistoryTarget
from tillhouse.sources.database import Database, database_or_default
from tillhouse.sources.stores import ParquetStore


def star_then_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new star schema, publish its twenty marts to two targets, and read back the category revenue mart."""
    star = ParquetStore(spark, new_work_folder(spark, "star"))
    targets = {
        name: HistoryTarget(spark, new_work_folder(spark, name))
        for name in ("primary", "secondary")
    }
    check_deliveries(load_star_and_marts(ParquetStore(spark, data_dir), star, targets))
    return (
        targets["primary"]
        .read(CATEGORY_REVENUE)
        .drop(CATEGORY_REVENUE.date_column, "load_month")
    )


def _merge_dimension(
    spark: SparkSession, data_dir: str, dim: Dimension, staged: DataFrame | None = None
) -> DataFrame:
    source = ParquetStore(spark, data_dir)
    candidates_df = count_variants(
        source.read(STAGING) if staged is None else staged, dim
    )
    return materialize(
        insert_new_rows(source.read(dim), candidates_df, dim),
        new_work_folder(spark, dim.name),
    )


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a copy of the customer dimension with new staged customers inserted."""
    return _merge_dimension(spark, data_dir, CUSTOMERS)


def load_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a copy of the seller dimension with new staged sellers inserted."""
    return _merge_dimension(spark, data_dir, SELLERS)


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a copy of the product dimension with new staged products inserted."""
    return _merge_dimension(spark, data_dir, PRODUCTS)


def load_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a copy of the store dimension with new staged stores inserted."""
    return _merge_dimension(spark, data_dir, STORES)


def load_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a copy of the supplier dimension with new staged suppliers inserted."""
    return _merge_dimension(spark, data_dir, SUPPLIERS)


def load_pets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a copy of the pet table with new staged pets inserted, skipping those with unknown owners."""
    source = ParquetStore(spark, data_dir)
    with ScratchSpace(spark) as scratch:
        pets_df = resolve_pet_owners(
            source.read(STAGING),
            build_match_key_lookup(source.read(CUSTOMERS), CUSTOMERS),
            scratch,
        )
        return _merge_dimension(spark, data_dir, PETS, pets_df)


def incremental_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staging table into the warehouse as one delivery, and report rows added and reused per table."""
    source = ParquetStore(spark, data_dir)
    warehouse = ParquetStore(spark, new_work_folder(spark, "warehouse"), base=source)
    return load_delivery(source.read(STAGING), warehouse, STAGING.name)


def assign_dense_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the staged sales with consecutive sale ids starting after the fact table's maximum id."""
    source = ParquetStore(spark, data_dir)
    sales_df = source.read(STAGING).select(
        "id",
        "sale_customer_id",
        "sale_product_id",
        "sale_date",
        "sale_quantity",
        "sale_total_price",
    )
    max_id = get_max_id(source.read(SALES), SALES.id_column)
    with ScratchSpace(spark) as scratch:
        numbered = assign_dense_ids(sales_df, SALES.id_column, scratch, above=max_id)
        return materialize(numbered.rows, new_work_folder(spark, "numbered-sales"))


def assign_hash_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a hash key for every staged customer, seller, product, store and supplier, without a lookup."""
    staged = ParquetStore(spark, data_dir).read(STAGING)
    return union_all(hash_keys(staged, dim) for dim in FACT_DIMENSIONS)


def warehouse_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the warehouse without duplicate or orphaned rows, and return the rows removed or changed."""
    repaired_store = ParquetStore(spark, new_work_folder(spark, "repaired"))
    repair_warehouse(ParquetStore(spark, data_dir), repaired_store)
    return repaired_store.read(REPAIRS)


def backfill_stream_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the streaming star schema from the warehouse, and return the facts with dimension attributes."""
    star = ParquetStore(spark, new_work_folder(spark, "backfill"))
    backfill(ParquetStore(spark, data_dir), star)
    attributes = (
        "customer_pet_name",
        "product_price",
        "supplier_name",
        "sale_date",
        "sale_day_of_week",
    )
    return describe_backfill(
        star, *[dim.id_column for dim in STREAM_KEYED_DIMENSIONS], *attributes
    )


def dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the version history of customers, sellers, products and stores from the messages."""
    store = ParquetStore(spark, new_work_folder(spark, "histories"))
    write_histories(ParquetStore(spark, data_dir).read(MESSAGES), store)
    return union_all(
        store.read(table).select(F.lit(dim.entity).alias("dimension"), *VERSION_COLUMNS)
        for dim, table in HISTORIES.items()
    )


def database_round_trip(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Copy the fact table to a database, read it back in parallel, and return control totals per store."""
    control_totals = alias_columns(
        row_count=F.count("*"),
        min_sale_id=F.min("sale_id"),
        max_sale_id=F.max("sale_id"),
        first_date=F.min("sale_date"),
        last_date=F.max("sale_date"),
        total_quantity=F.sum("quantity"),
        total_revenue=money_sum("total_price"),
        unit_price_sum=money_sum("unit_price"),
    )
    with database_or_default(spark, database) as database:
        database.create(SALES, ParquetStore(spark, data_dir).read(SALES))
        totals_df = database.read(SALES).groupBy("store_id").agg(*control_totals)
        return materialize(totals_df, new_work_folder(spark, "control-totals"))
