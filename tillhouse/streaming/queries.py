"""Query entry points that run the streaming jobs over a folder of Parquet tables.

Each query streams all available data from ``sale_messages``, writes its tables to a new folder under
``spark.checkpoint.dir``, and returns the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.folders import ScratchSpace, materialize, get_size_bytes, new_work_folder
from tillhouse.model import (
    CUSTOMERS,
    MESSAGES,
    SELLERS,
    STAGING,
    STREAM_KEYED_DIMENSIONS,
)
from tillhouse.operators.messages import dead_letters, parse_sales, parse_fields
from tillhouse.operators.sizes import repartition_if_small
from tillhouse.plans.incremental import extend_dimensions
from tillhouse.sources.database import Database, database_or_default
from tillhouse.sources.stores import ParquetStore
from tillhouse.sources.topics import FolderTopic
from tillhouse.streaming import marts, star
from tillhouse.streaming.jobs import AppendJob, RunningRanking, RunningTotal
from tillhouse.streaming.lookups import FactLookupStream, PendingFactStream


def _read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message table. These queries stop at its end, so its current size is their total input size."""
    path = f"{data_dir}/{MESSAGES.name}.parquet"
    return repartition_if_small(
        FolderTopic(spark, path).stream(), "seq", get_size_bytes(spark, path)
    )


def stream_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every well-formed message to a table of typed sales. Invalid fields become null."""
    job = AppendJob(
        parse_sales(_read_message_stream(spark, data_dir)),
        new_work_folder(spark, "parsed-sales"),
    )
    job.catch_up()
    return job.read()


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every malformed message to a dead-letter table, with its payload and error reason."""
    dead_letters_df = dead_letters(
        parse_fields(_read_message_stream(spark, data_dir), names=())
    )
    job = AppendJob(dead_letters_df, new_work_folder(spark, "dead-letters"))
    job.catch_up()
    return job.read()


def stream_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the streaming star schema and return its facts joined to the final dimension attributes."""
    job = star.StarStream(
        _read_message_stream(spark, data_dir), new_work_folder(spark, "stream-star")
    )
    job.catch_up()
    return job.describe_facts(
        "customer_email",
        "customer_postal_code",
        "seller_email",
        "seller_last_name",
        "product_name",
        "product_brand",
        "product_price",
        "supplier_name",
        "store_name",
        "store_location",
        "store_phone",
        "sale_date",
        "sale_day_of_week",
    )


def stream_dimensions_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the five dimensions from complete messages only, and return the per-message validation results."""
    job = star.StrictDimensionStream(
        _read_message_stream(spark, data_dir),
        new_work_folder(spark, "strict-dimensions"),
    )
    job.catch_up()
    return job.verdicts()


def _run_dimension_stream(
    spark: SparkSession, data_dir: str, dim: star.StreamDimension
) -> DataFrame:
    job = star.DimensionStream(
        _read_message_stream(spark, data_dir), new_work_folder(spark, dim.name), [dim]
    )
    job.catch_up()
    return job.tables[dim].read()


def stream_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert customers by email, keeping the latest customer and pet attributes."""
    return _run_dimension_stream(spark, data_dir, star.CUSTOMER)


def stream_dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert sellers by email, keeping the latest attributes."""
    return _run_dimension_stream(spark, data_dir, star.SELLER)


def stream_dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert stores by name and location, keeping the latest attributes."""
    return _run_dimension_stream(spark, data_dir, star.STORE)


def stream_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert products by name and brand, keeping the latest attributes but the earliest supplier."""
    return _run_dimension_stream(spark, data_dir, star.PRODUCT)


def stream_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct sale dates with their calendar attributes."""
    return _run_dimension_stream(spark, data_dir, star.TIME).drop("last_seq")


def stream_fact_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a fact for every streamed sale whose four dimension rows already exist in the warehouse."""
    warehouse = ParquetStore(spark, data_dir)
    job = FactLookupStream(
        _read_message_stream(spark, data_dir),
        new_work_folder(spark, "streamed-facts"),
        warehouse,
    )
    job.catch_up()
    return job.facts.read()


def stream_pending_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store unmatched sales as pending, load the staged dimension rows, and retry the lookups."""
    tables = ParquetStore(spark, data_dir)
    warehouse = ParquetStore(spark, new_work_folder(spark, "warehouse"), base=tables)
    job = PendingFactStream(
        _read_message_stream(spark, data_dir),
        new_work_folder(spark, "pending-facts"),
        warehouse,
    )
    job.catch_up()
    with ScratchSpace(spark) as scratch:
        extend_dimensions(
            tables.read(STAGING),
            warehouse,
            STREAM_KEYED_DIMENSIONS,
            STAGING.name,
            scratch,
        )
    job.retry()
    return job.ever_held().select(
        "seq", "missing", "released", "sale_date", "sale_total_price"
    )


def stream_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain monthly revenue, order count and average order size, including late-arriving sales."""
    trends = marts.monthly_trends(_read_message_stream(spark, data_dir))
    job = RunningTotal(
        trends,
        new_work_folder(spark, "monthly-trends"),
        key=["year", "month"],
        few_groups=True,
    )
    job.catch_up()
    return job.read()


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top ten products by quantity sold."""
    totals = marts.product_totals(_read_message_stream(spark, data_dir))
    job = RunningRanking(
        totals,
        new_work_folder(spark, "top-products"),
        star.PRODUCT.key,
        by="total_quantity",
    )
    job.catch_up()
    return job.read()


def stream_store_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each store's revenue, exact distinct customer count, and latest city and country."""
    job = RunningTotal(
        marts.store_totals(_read_message_stream(spark, data_dir)),
        new_work_folder(spark, "store-mart"),
        star.STORE.key,
    )
    job.catch_up()
    return job.read()


def stream_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily counts of received, malformed, loadable and incomplete messages."""
    counters = marts.daily_progress(_read_message_stream(spark, data_dir))
    job = RunningTotal(
        counters, new_work_folder(spark, "progress"), key=["sent_day"], few_groups=True
    )
    job.catch_up()
    return job.read()


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of sales deduplicated by payload, so resent messages appear only once."""
    sales = marts.distinct_sales(_read_message_stream(spark, data_dir))
    job = RunningTotal(
        sales, new_work_folder(spark, "distinct-sales"), key=["payload_digest"]
    )
    job.catch_up()
    return job.read().drop("payload_digest")
