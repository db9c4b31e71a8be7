"""Streaming aggregations for marts and counters. The functions also accept batch DataFrames of messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_day
from tillhouse.functions.keys import is_complete
from tillhouse.functions.measures import (
    money_mean,
    money_sum,
    money_sum_or_zero,
    coalesce_unknown,
    total,
)
from tillhouse.marts.catalog import MONTHLY_TRENDS
from tillhouse.marts.trends import month_totals
from tillhouse.operators.frames import alias_columns
from tillhouse.operators.messages import (
    FACT_KEY_FIELDS,
    is_loadable,
    parse_sales,
    parse_fields,
    filter_well_formed,
)
from tillhouse.streaming.star import MEASURES, PRODUCT, STORE


def monthly_trends(messages: DataFrame) -> DataFrame:
    """Build the monthly trends mart using the same aggregation as the batch job."""
    sales = parse_sales(messages, ["sale_date", "sale_total_price"])
    return month_totals(sales, "sale_total_price").to(MONTHLY_TRENDS.schema)


def product_totals(messages: DataFrame) -> DataFrame:
    """Aggregate quantity, revenue and sales count per product.

    Rankings need totals for all products, since refunds can push any product out of the top N.
    """
    return (
        parse_sales(messages, [*PRODUCT.key, "product_category", *MEASURES])
        .filter(is_complete(PRODUCT.key))
        .groupBy(*PRODUCT.key)
        .agg(
            *alias_columns(
                product_category=F.max_by("product_category", "seq"),
                total_quantity=total("sale_quantity"),
                total_revenue=money_sum_or_zero("sale_total_price"),
                sales_count=F.count("*"),
            )
        )
    )


def daily_progress(messages: DataFrame) -> DataFrame:
    """Count malformed, loadable and incomplete (missing a key or date) messages by UTC send date."""
    is_malformed = F.col("fault").isNotNull()
    counters = alias_columns(
        messages=F.count("*"),
        malformed=F.count_if(is_malformed),
        loadable=F.count_if(~is_malformed & is_loadable()),
        incomplete=F.count_if(~is_malformed & ~is_loadable()),
        first_seq=F.min("seq"),
        last_seq=F.max("seq"),
    )
    return (
        parse_fields(messages, FACT_KEY_FIELDS)
        .groupBy(utc_day("sent_at").alias("sent_day"))
        .agg(*counters)
    )


def distinct_sales(messages: DataFrame) -> DataFrame:
    """Deduplicate sales by payload, returning the first ``seq`` and occurrence count of each.

    The state stores a SHA-256 digest instead of the payload. It never expires, as duplicates can arrive at any time.
    """
    fields = ["customer_email", "sale_date", *MEASURES]
    digest = F.unhex(F.sha2("payload", 256)).alias("payload_digest")
    return (
        filter_well_formed(parse_fields(messages, fields))
        .groupBy(digest, *fields)
        .agg(*alias_columns(seq=F.min("seq"), copies=F.count("*")))
        .select("payload_digest", "seq", "copies", *fields)
    )


def store_totals(messages: DataFrame) -> DataFrame:
    """Build the store mart with exact distinct customer counts.

    Each (store, customer) pair is a separate state key, so a large store such as the web shop can have any number
    of customers. Pairs are deduplicated before aggregation, so each is counted only once.
    """
    orders = parse_sales(
        messages, [*STORE.key, "store_city", "store_country", *MEASURES]
    )
    store_customers = (
        parse_sales(messages, [*STORE.key, "customer_email"])
        .drop("seq")
        .dropna()
        .dropDuplicates()
    )
    measures = alias_columns(
        city=coalesce_unknown(F.max_by("store_city", "seq")),
        country=coalesce_unknown(F.max_by("store_country", "seq")),
        total_revenue=money_sum("sale_total_price"),
        total_orders=F.count("seq"),
        unique_customers=F.count("customer_email"),
        total_quantity_sold=F.sum("sale_quantity"),
        avg_order_value=money_mean("sale_total_price", 2),
    )
    events = orders.filter(is_complete(STORE.key)).unionByName(
        store_customers, allowMissingColumns=True
    )
    return events.groupBy(*STORE.key).agg(*measures)
